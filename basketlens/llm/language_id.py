"""Names the language of a text by how few phrases it takes to spell it.

Each language has a suffix automaton of sample text. A text is cut, from the
left, into the longest phrases that occur in the sample; a letter that the
sample lacks ends a phrase too. Text in the sample's
language has long matches and so needs few phrases; the language with the
fewest, each weighed by what it costs to point into the sample, wins.

Texts are parsed in blocks of a fixed number of letters, all blocks and
languages in step with each other.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketlens.llm import text_arrays as ta
from basketlens.llm.near_duplicates import only

#: Sample of each language: documents chosen by a hash of doc_id, and letters taken from them together.
SAMPLE_DOCUMENTS, SAMPLE_LETTERS = 60, 16_000
#: Letters in a block, and text that one pass parses.
BLOCK, PASS_BYTES = 128, 2 << 20
UNKNOWN = "und"
#: Letters, and some numbers such as fractions, which are told apart one by one.
MAYBE_LETTER = re.compile(r"[^\W\d_]")

#: Letters and everything beyond ASCII stand for themselves, the rest for a gap.
FOLDED = np.array([b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in ta.LOWER], np.uint8)


def letters(data: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Folded bytes with one gap between words, and the texts' new edges."""
    data = FOLDED[data]
    kept = data != 0x20
    kept[1:] |= data[:-1] != 0x20
    return data[kept], np.concatenate([[0], np.cumsum(kept)])[edges]


def suffix_automaton(sample: np.ndarray, n_symbols: int) -> np.ndarray:
    """Next states by state and symbol; -1 where no match goes on. State 0 is
    the empty match."""
    after, link, length = [{}], [-1], [0]
    last = 0
    for symbol in sample.tolist():
        new = len(after)
        after.append({}), link.append(0), length.append(length[last] + 1)
        at = last
        while at >= 0 and symbol not in after[at]:
            after[at][symbol] = new
            at = link[at]
        if at >= 0:
            old = after[at][symbol]
            if length[at] + 1 < length[old]:
                after.append(dict(after[old])), link.append(link[old]), length.append(length[at] + 1)
                copy = len(after) - 1
                while at >= 0 and after[at].get(symbol) == old:
                    after[at][symbol] = copy
                    at = link[at]
                link[old] = old = copy
            link[new] = old
        last = new
    table = np.full((len(after), n_symbols), -1, np.int32)
    for state, moves in enumerate(after):
        table[state, list(moves)] = list(moves.values())
    return table


@dataclass
class Languages:
    """The automata of all languages, one below the other."""

    names: list[str]
    symbols: np.ndarray
    table: np.ndarray
    roots: np.ndarray
    cost: np.ndarray

    @staticmethod
    def learn(samples: dict[str, list[str]], most: int = SAMPLE_LETTERS) -> Languages:
        """``samples`` has texts by language; an equal share of each is used."""
        names, taken = sorted(samples), []
        for name in names:
            share = -(-most // max(1, len(samples[name])))
            parts = [letters(*ta.utf8(pa.array([t])))[0][:share] for t in samples[name]]
            taken.append(np.concatenate([*parts, np.zeros(0, np.uint8)]))
        known = np.unique(np.concatenate([*taken, np.zeros(0, np.uint8)]))
        # Symbol 0 is in no sample; the last one fills blocks up and changes nothing.
        symbols = np.zeros(256, np.int64)
        symbols[known] = np.arange(1, len(known) + 1)
        tables, roots = [], []
        for sample in taken:
            root = sum(map(len, tables))
            table = suffix_automaton(symbols[sample], len(known) + 2)
            table[:, -1] = np.arange(len(table))
            tables.append(np.where(table >= 0, table + root, -1))
            roots.append(root)
        return Languages(names, symbols, np.concatenate(tables) if tables else np.zeros((0, 2), np.int32), np.array(roots, np.int64), np.log([len(s) + 2 for s in taken]))

    def phrases(self, texts: pa.Array) -> np.ndarray:
        """The number of phrases of each text (row) in each language."""
        data, edges = letters(*ta.utf8(texts))
        sizes = np.diff(edges)
        n_blocks = -(-sizes // BLOCK)
        start = (np.cumsum(n_blocks) - n_blocks) * BLOCK
        width = self.table.shape[1]
        filled = np.full(int(n_blocks.sum()) * BLOCK, width - 1, np.int64)
        filled[np.arange(len(data)) + np.repeat(start - edges[:-1], sizes)] = self.symbols[data]
        flat = self.table.ravel()
        state = np.repeat(self.roots[:, None], n_blocks.sum(), axis=1)
        count = np.ones(state.shape, np.int64)
        for symbol in filled.reshape(-1, BLOCK).T:
            after = flat[state * width + symbol]
            ended = after < 0
            count += ended
            again = flat[self.roots[:, None] * width + symbol]
            state = np.where(ended, np.where(again < 0, self.roots[:, None], again), after).astype(np.int64)
        total = np.concatenate([np.zeros((len(self.names), 1), np.int64), np.cumsum(count, axis=1)], axis=1)
        ends = np.concatenate([[0], np.cumsum(n_blocks)])
        return (total[:, ends[1:]] - total[:, ends[:-1]]).T

    def name(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """The language of each text and how sure it is, from 0 to 1."""
        cost = self.phrases(texts) * self.cost
        chance = np.exp(np.maximum(cost.min(1, keepdims=True) - cost, -700))
        best = cost.argmin(1)
        spelled = [any(m[0].isalpha() for m in MAYBE_LETTER.finditer(t.as_py() or "")) for t in texts]
        return [self.names[b] if s else UNKNOWN for b, s in zip(best, spelled)], np.where(spelled, 1 / chance.sum(1), 0.0)


def fit(docs: DataFrame) -> Languages:
    """Learns from ``docs`` (``doc_id``, ``text``, ``lang``): of each language,
    SAMPLE_DOCUMENTS documents that a hash chooses, and SAMPLE_LETTERS letters of
    those. The letters come from a place in the text that a hash chooses too (after
    its end the text begins anew), for many texts open with the same lines. Rows
    without a language or text are not used."""
    known = docs.where("lang is not null and doc_id is not null and text is not null")
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    chosen = known.select("doc_id", "lang", place.alias("place")).where(F.col("place") <= SAMPLE_DOCUMENTS).select("doc_id").distinct()
    start = F.pmod(F.xxhash64(F.lit(1), "doc_id"), F.greatest(F.length("text"), F.lit(1))).cast("int")
    turned = F.concat(F.substring("text", start + 1, F.lit(SAMPLE_LETTERS)), F.left("text", F.least(start, F.lit(SAMPLE_LETTERS))))
    samples: dict[str, list[str]] = {}
    for row in only(known, chosen).select("lang", turned.alias("text")).orderBy("doc_id").collect():
        samples.setdefault(row["lang"], []).append(row["text"])
    return Languages.learn(samples)


def language(languages: Languages, text: str) -> Column:
    """(lang_pred, score) of a text column: a learnt language, or ``und`` with
    score 0 if the text is null or has no letter. Equal languages are settled by
    name."""
    kind = pa.struct([("lang_pred", pa.string()), ("score", pa.float64())])

    def named(texts: pa.Array) -> pa.Array:
        parts = []
        for part in ta.passes(texts, PASS_BYTES):
            names, scores = languages.name(part) if languages.names else ([UNKNOWN] * len(part), np.zeros(len(part)))
            parts.append(pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"]))
        return pa.concat_arrays(parts) if parts else pa.array([], kind)

    return F.arrow_udf(named, "struct<lang_pred:string,score:double>").asNondeterministic()(text)


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document; a fifth of them, chosen by
    doc_id, is never learnt from."""
    docs = ta.read_documents(spark, data_dir, "doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    named = language(fit(docs.where(~held_out)), "text")
    return docs.select("doc_id", held_out.alias("held_out"), named.alias("found")).select("doc_id", "held_out", "found.*")
