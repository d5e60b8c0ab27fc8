"""Finds benchmark passages in training documents.

Each run of documents (a shard) gets an FM-index over its words: a wavelet
matrix over the word before each sorted suffix. Backward search takes all
benchmark windows through it together, a word at a time; sampled suffix
positions say where the hits lie; hits are merged into spans for removal.

Only benchmark words have symbols of their own. A run of other words is one
break that nothing matches, so sorting stops at breaks and the index stays
small. The benchmark reaches the tasks in blocks of bounded size; a benchmark
of several blocks is searched block after block over the same rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm import text_arrays as ta
from basketlens.sources.tables import table_path

#: Words in a window, unless an item has fewer.
WINDOW = 13
#: A document is contaminated when this share of its words (one in 20) is hit.
ONE_HIT_IN = 20
#: Benchmark text that one search block holds, in characters.
BLOCK_CHARS = 8 << 20
#: Every so many suffix positions are stored.
SAMPLED = 16

#: Words are runs of digits, letters and everything beyond ASCII.
IS_WORD = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])

FOUND = "struct<n_words:bigint,spans:array<struct<first:int,last:int,start:int,end:int>>,items:array<string>>"
FOUND_ARROW = pa.struct([("n_words", pa.int64()), ("spans", pa.list_(pa.struct([(n, pa.int32()) for n in ("first", "last", "start", "end")]))), ("items", pa.list_(pa.string()))])


def split_words(texts: pa.Array):
    data, edges = ta.utf8(texts)
    data = ta.LOWER[data]
    is_word = IS_WORD[data]
    starts, ends = ta.word_bounds(is_word, edges)
    return data, edges, starts, ends, ta.word_array(data, is_word, starts, ends)


class Windows:
    """The distinct windows of a block of benchmark items, as numbers of words."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int):
        _, edges, starts, _, words = split_words(pa.array([text for _, text in items], pa.large_string()))
        self.vocabulary = pc.unique(words)
        symbols = pc.index_in(words, self.vocabulary).to_numpy(zero_copy_only=False).astype(np.int64) + 1
        bounds = np.searchsorted(starts, edges)
        owners: dict[tuple[int, ...], set[str]] = {}
        for (name, _), first, last in zip(items, bounds[:-1], bounds[1:]):
            for at in range(first, max(last - window, first) + 1 if last > first else first):
                owners.setdefault(tuple(symbols[at : min(at + window, last)]), set()).add(name or "")
        self.lengths = np.array([len(w) for w in owners], np.int64)
        self.symbols = np.zeros((len(owners), window), np.int64)
        for row, words_of in enumerate(owners):
            self.symbols[row, : len(words_of)] = words_of
        self.names = sorted({name for names in owners.values() for name in names})
        number = {name: i for i, name in enumerate(self.names)}
        self.item_counts = np.array([len(names) for names in owners.values()], np.int64)
        self.items = np.array([number[name] for names in owners.values() for name in names], np.int64)


def sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Each suffix's rank. Breaks (0) sort first, by position, and end every
    comparison; ranks are refined by doubling where suffixes still tie."""
    breaks = symbols == 0
    n_breaks = int(breaks.sum())
    counts = np.bincount(symbols)
    first_row = np.cumsum(counts) - counts
    rank = first_row[symbols]
    rank[breaks] = np.arange(n_breaks)
    todo = np.flatnonzero(~breaks & (counts[symbols] > 1))
    step = 1
    while len(todo):
        order = np.argsort(rank[todo] * len(symbols) + rank[todo + step])
        todo = todo[order]
        group, after = rank[todo], rank[todo + step]
        new_group = np.concatenate([[True], group[1:] != group[:-1]])
        new_rank = new_group | np.concatenate([[True], after[1:] != after[:-1]])
        at = np.arange(len(todo))
        rank[todo] = group + np.maximum.accumulate(np.where(new_rank, at, 0)) - np.maximum.accumulate(np.where(new_group, at, 0))
        tied = ~(new_rank & np.concatenate([new_rank[1:], [True]]))
        todo = todo[tied]
        step *= 2
    return rank


class FmIndex:
    """Finds runs of words in ``symbols``, which starts and ends with a break."""

    def __init__(self, symbols: np.ndarray):
        n = len(symbols)
        rank = sort_suffixes(symbols)
        self.before = np.zeros(n, np.int64)
        self.before[rank[1:]] = symbols[:-1]
        counts = np.bincount(symbols)
        self.first_row = np.cumsum(counts) - counts
        self.row_end = np.cumsum(counts)
        # A walk back from a hit ends at a sample and never has to cross a break.
        sampled = np.flatnonzero((np.arange(n) % SAMPLED == 0) | np.concatenate([[True], symbols[:-1] == 0]))
        order = np.argsort(rank[sampled])
        self.sample_rows, self.sample_positions = rank[sampled][order], sampled[order]
        self.levels = []
        row = self.before
        for bit in reversed(range(max(1, int(len(counts) - 1).bit_length()))):
            ones = (row >> bit) & 1 == 1
            packed = np.packbits(ones, bitorder="little")
            blocks = np.zeros(n // 64 + 1, np.uint64)
            blocks.view(np.uint8)[: len(packed)] = packed
            sums = np.concatenate([[0], np.cumsum(np.bitwise_count(blocks), dtype=np.int64)])
            self.levels.append((bit, blocks, sums, n - int(sums[-1])))
            row = np.concatenate([row[~ones], row[ones]])

    def step(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """Rows of the suffixes that ``symbol`` followed by the given rows make."""
        at, start = row, np.zeros_like(row)
        for bit, blocks, sums, zeros in self.levels:
            one = (symbol >> bit) & 1 == 1

            def through(i):
                low = (np.uint64(1) << (i & 63).astype(np.uint64)) - np.uint64(1)
                ones = sums[i >> 6] + np.bitwise_count(blocks[i >> 6] & low).astype(np.int64)
                return np.where(one, zeros + ones, i - ones)

            at, start = through(at), through(start)
        return self.first_row[symbol] + at - start

    def find(self, windows: Windows) -> tuple[np.ndarray, np.ndarray]:
        """(window, position) of every occurrence."""
        live = np.flatnonzero(windows.lengths > 0)
        last = windows.symbols[live, windows.lengths[live] - 1]
        known = last < len(self.first_row)
        live, last = live[known], last[known]
        low, high = self.first_row[last], self.row_end[last]
        for back in range(2, windows.symbols.shape[1] + 1):
            grows = windows.lengths[live] >= back
            symbol = windows.symbols[live, np.maximum(windows.lengths[live] - back, 0)]
            possible = (low < high) & (~grows | (symbol < len(self.first_row)))
            live, low, high, grows, symbol = (x[possible] for x in (live, low, high, grows, symbol))
            low[grows], high[grows] = self.step(symbol[grows], low[grows]), self.step(symbol[grows], high[grows])
        counts = np.maximum(high - low, 0)
        window = np.repeat(live, counts)
        rows = np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        return window, self.locate(rows)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        position = np.zeros(len(rows), np.int64)
        live, back = np.arange(len(rows)), 0
        while len(live):
            near = np.minimum(np.searchsorted(self.sample_rows, rows), len(self.sample_rows) - 1)
            here = self.sample_rows[near] == rows
            position[live[here]] = self.sample_positions[near[here]] + back
            live, rows = live[~here], rows[~here]
            rows = self.step(self.before[rows], rows)
            back += 1
        return position


def search(texts: pa.Array, windows: Windows, earlier: pa.Array) -> pa.Array:
    """Spans and items of one shard; ``earlier`` holds what other blocks found."""
    data, edges, starts, ends, words = split_words(texts)
    symbols = pc.fill_null(pc.index_in(words, windows.vocabulary), -1).to_numpy(zero_copy_only=False).astype(np.int64) + 1
    bounds = np.searchsorted(starts, edges)
    n_words = np.diff(bounds)
    # Breaks between documents, then one for each run of other words.
    spread = np.zeros(len(symbols) + len(texts) + 1, np.int64)
    word_of = np.arange(len(symbols)) + np.repeat(np.arange(1, len(texts) + 1), n_words)
    spread[word_of] = symbols
    kept = np.flatnonzero((spread > 0) | np.concatenate([[True], spread[:-1] > 0]))
    reduced = spread[kept]
    if reduced[-1]:
        kept, reduced = np.append(kept, 0), np.append(reduced, 0)
    window, position = FmIndex(reduced).find(windows)
    first = np.searchsorted(word_of, kept[position])
    doc = np.searchsorted(bounds, first, side="right") - 1

    marks = np.bincount(first, minlength=len(symbols) + 1) - np.bincount(first + windows.lengths[window], minlength=len(symbols) + 1)
    old_doc, old = pc.list_parent_indices(earlier.field("spans")).to_numpy(), earlier.field("spans").flatten()
    if len(old):
        marks += np.bincount(bounds[old_doc] + old.field("first").to_numpy(), minlength=len(marks)) - np.bincount(bounds[old_doc] + old.field("last").to_numpy(), minlength=len(marks))
    hit_starts, hit_ends = ta.word_bounds(np.cumsum(marks)[:-1] > 0, bounds)
    hit_doc = np.searchsorted(bounds, hit_starts, side="right") - 1
    characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    spans = [hit_starts - bounds[hit_doc], hit_ends - bounds[hit_doc]]
    spans += [characters[x] - characters[edges[hit_doc]] for x in ((starts[hit_starts], ends[hit_ends - 1]) if len(hit_starts) else (hit_starts, hit_ends))]

    pairs = np.unique(doc * max(1, len(windows.lengths)) + window)
    doc, window = pairs // max(1, len(windows.lengths)), pairs % max(1, len(windows.lengths))
    counts, ends_of = windows.item_counts[window], np.cumsum(windows.item_counts)
    items = windows.items[np.repeat(ends_of[window] - np.cumsum(counts), counts) + np.arange(counts.sum())]
    found = [set(x or ()) for x in earlier.field("items").to_pylist()]
    for d, i in np.unique(np.stack([np.repeat(doc, counts), items]), axis=1).T:
        found[d].add(windows.names[i])
    return pa.StructArray.from_arrays(
        [
            pa.array(n_words, pa.int64()),
            ta.lists(pa.StructArray.from_arrays([pa.array(x.astype(np.int32)) for x in spans], ["first", "last", "start", "end"]), np.bincount(hit_doc, minlength=len(texts))),
            pa.array([sorted(x) for x in found], pa.list_(pa.string())),
        ],
        ["n_words", "spans", "items"],
    )


def searcher(windows: Broadcast):
    """The search for one block of the benchmark, as a function on columns."""

    def scan(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        parts, at = [], 0
        for part in ta.passes(texts):
            parts.append(search(part, windows.value, earlier.slice(at, len(part))).cast(FOUND_ARROW))
            at += len(part)
        return pa.concat_arrays(parts) if parts else pa.array([], FOUND_ARROW)

    return F.arrow_udf(scan, FOUND).asNondeterministic()


def benchmark_blocks(benchmark: DataFrame, block_chars: int) -> Iterator[list[tuple[str | None, str | None]]]:
    """The items in blocks of about ``block_chars`` characters, one at a time."""
    block, chars = [], 0
    for item in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        block.append((item[0], item[1]))
        chars += len(item[1] or "")
        if chars >= block_chars:
            yield block
            block, chars = [], 0
    if block:
        yield block


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Adds to ``docs`` (with a column ``text``) what it shares with ``benchmark``
    (``item_id``, ``text``).

    New columns: ``n_words``; ``n_hit``, its words inside any shared window;
    ``items``, the sorted ids of the items with a shared window; ``spans``, the
    merged hits (``first`` and ``last``: words, ``start`` and ``end``: code
    points, ends exclusive), ready for removal; ``contaminated``. Columns of
    these names are replaced. A null or empty text has no words and no hits.
    An item without words matches nothing, one without an id is listed as ''.
    Repeated rows are each judged alike, and an id of several items counts once.
    """
    context = docs.sparkSession.sparkContext
    found = F.lit(None).cast(FOUND)
    name = "_contamination"
    for block in [*benchmark_blocks(benchmark, block_chars)] or [[]]:
        windows = context.broadcast(Windows(block, window))

        docs = docs.withColumn(name, searcher(windows)("text", found))
        found = F.col(name)
    n_hit = F.aggregate(F.col(f"{name}.spans"), F.lit(0).cast("bigint"), lambda n, s: n + s["last"] - s["first"])
    docs = docs.withColumn(name, F.struct(f"{name}.*", n_hit.alias("n_hit")))
    judged = (F.col(f"{name}.n_hit") > 0) & (F.col(f"{name}.n_hit") * ONE_HIT_IN >= F.col(f"{name}.n_words"))
    docs = docs.withColumn(name, F.struct(f"{name}.*", judged.alias("contaminated")))
    return ta.replace_columns(docs, name, "n_words", "n_hit", "items", "spans", "contaminated")


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold benchmark passages, and how much of them."""
    benchmark = spark.read.parquet(table_path(data_dir, "benchmark"))
    found = find_contamination(ta.read_documents(spark, data_dir, "doc_id", "text"), benchmark)
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )
