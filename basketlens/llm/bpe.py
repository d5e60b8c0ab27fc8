"""Byte-pair encoding of whole texts, exactly as the tokenizer file defines it.

Merging pairs word by word is slow. Here the longest vocabulary entries are
taken greedily from each new word, and the guess is tested: a sequence of
tokens is the exact encoding if merging leaves every token and every two
neighbours as they are. Those tests are looked up for all neighbours of all
new words at once; only words that fail are merged pair by pair.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm import text_arrays as ta

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?{L}+| ?{N}+| ?[^\s{L}{N}]+|\s+(?!\S)|\s+"""
ANY_WORD = regex.compile(PATTERN.replace("{L}+", r"\p{L}+").replace("{N}+", r"\p{N}+").replace("{L}{N}", r"\p{L}\p{N}"))
#: The same for ASCII and Latin letters, where plain character classes are enough and faster.
LETTERS, NUMBERS = "A-Za-zªµºÀ-ÖØ-öø-ɏ", "0-9²³¹¼½¾"
LATIN_WORD = re.compile(PATTERN.replace("{L}+", f"[{LETTERS}]+").replace("{N}+", f"[{NUMBERS}]+").replace("{L}{N}", LETTERS + NUMBERS))
NOT_LATIN = re.compile(r"[^\t-\r -~ -ɏ]")

#: Text in one pass, and words whose tokens a task remembers.
PASS_BYTES = 2 << 20
REMEMBERED = 200_000

TOKENS = "array<int>"


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the tokenizer file: visible
    characters for themselves, the other bytes in order from U+0100."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


class Encoder:
    """Encodes and decodes with a byte-level BPE tokenizer file's content."""

    def __init__(self, file_text: str):
        rules = json.loads(file_text)
        letters = byte_letters()
        to_bytes = lambda token: bytes(letters[c] for c in token)
        self.ids = {to_bytes(token): i for token, i in rules["model"]["vocab"].items()}
        self.specials = {t["content"]: t["id"] for t in rules["added_tokens"]}
        by_id = {i: token for token, i in self.ids.items()} | {i: t.encode() for t, i in self.specials.items()}
        self.tokens = pa.array([by_id.get(i, b"") for i in range(max(by_id) + 1)], pa.large_binary())
        self.n = len(self.tokens)
        self.merges = {}
        for rank, pair in enumerate(rules["model"]["merges"]):
            left, right = (to_bytes(part) for part in (pair.split(" ") if isinstance(pair, str) else pair))
            self.merges[self.ids[left], self.ids[right]] = rank, self.ids[left + right]
        sizes: dict[bytes, set[int]] = {}
        for token in self.ids:
            sizes.setdefault(token[:2], set()).add(len(token))
        self.sizes = {start: sorted(found, reverse=True) for start, found in sizes.items()}
        self.special = re.compile("(" + "|".join(map(re.escape, self.specials)) + ")") if self.specials else None
        self.fits: dict[int, bool] = {}
        self.known: dict[bytes, list[int]] = {}

    def merge(self, word: bytes) -> list[int]:
        """Joins the pair of lowest rank, leftmost first, until none is left."""
        ids = [self.ids[word[i : i + 1]] for i in range(len(word))]
        after, before = [*range(1, len(ids)), -1], [*range(-1, len(ids) - 1)]
        pairs = [(*self.merges[p], i, *p) for i in range(len(ids) - 1) if (p := (ids[i], ids[i + 1])) in self.merges]
        pairs = [(rank, i, new, a, b) for rank, new, i, a, b in pairs]
        heapq.heapify(pairs)
        while pairs:
            _, i, new, a, b = heapq.heappop(pairs)
            j = after[i]
            if ids[i] != a or j < 0 or ids[j] != b:
                continue
            ids[i], ids[j], after[i] = new, -1, after[j]
            if after[i] >= 0:
                before[after[i]] = i
            for left in (before[i], i):
                if left >= 0 and (right := after[left]) >= 0 and (p := (ids[left], ids[right])) in self.merges:
                    heapq.heappush(pairs, (self.merges[p][0], left, self.merges[p][1], *p))
        return [i for i in ids if i >= 0]

    def guess(self, word: bytes) -> list[int]:
        """The longest entry at each place."""
        if word in self.ids:
            return [self.ids[word]]
        out, at = [], 0
        while at < len(word):
            for size in self.sizes.get(word[at : at + 2], ()):
                if (token := self.ids.get(word[at : at + size])) is not None and at + size <= len(word):
                    break
            else:
                size, token = 1, self.ids[word[at : at + 1]]
            out.append(token)
            at += size
        return out

    def fit(self, pair: int) -> bool:
        """Whether merging leaves two neighbours (or, below n, one token) alone."""
        ids = [pair] if pair < self.n else [pair // self.n - 1, pair % self.n]
        return self.merge(b"".join(self.tokens[i].as_py() for i in ids)) == ids

    def learn(self, words: list[bytes]) -> None:
        """Adds the exact tokens of new words to what is known."""
        guesses = [self.guess(word) for word in words]
        counts = np.fromiter(map(len, guesses), np.int64, len(guesses))
        ids = np.fromiter((i for g in guesses for i in g), np.int64, counts.sum())
        first = np.zeros(len(ids), bool)
        first[np.cumsum(counts) - counts] = True
        # A word's first token is tested alone, each other one with the token before it.
        tests, which = np.unique(np.where(first, ids, (np.roll(ids, 1) + 1) * self.n + ids), return_inverse=True)
        for test in (t for t in tests.tolist() if t not in self.fits):
            self.fits[test] = self.fit(test)
        right = np.fromiter(map(self.fits.get, tests.tolist()), bool, len(tests))[which]
        exact = np.logical_and.reduceat(right, np.cumsum(counts) - counts)
        for i in np.flatnonzero(~exact):
            guesses[i] = self.merge(words[i])
        self.known.update(zip(words, guesses))

    def words(self, text: str) -> list[str]:
        """The text cut where no token may cross; special tokens stay whole."""
        cut = (ANY_WORD if NOT_LATIN.search(text) else LATIN_WORD).findall
        if not self.special or not any(s in text for s in self.specials):
            return cut(text)
        return [w for part in self.special.split(text) for w in ([f"\0{part}"] if part in self.specials else cut(part))]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All tokens end to end, and the number of tokens of each text."""
        words, n_words = [], []
        for text in texts:
            own = self.words(text.as_py() or "")
            words += own
            n_words.append(len(own))
        coded = pa.array(words, pa.large_string()).dictionary_encode()
        distinct = coded.dictionary.cast(pa.large_binary()).to_pylist()
        if len(self.known) > REMEMBERED:
            self.known = {}
        if len(self.fits) > 4 * REMEMBERED:
            self.fits = {}
        for name, i in self.specials.items():
            self.known[b"\0" + name.encode()] = [i]
        if new := [w for w in distinct if w not in self.known]:
            self.learn(new)
        tokens = [self.known[w] for w in distinct]
        size = np.fromiter(map(len, tokens), np.int64, len(tokens))
        flat = np.fromiter((i for t in tokens for i in t), np.uint32, size.sum())
        at = coded.indices.to_numpy()
        counts = size[at]
        ids = flat[np.repeat((np.cumsum(size) - size)[at] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())]
        ends = np.concatenate([[0], np.cumsum(counts)])[np.cumsum([0, *n_words])]
        return ids, np.diff(ends)

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> pa.Array:
        """The texts that the tokens spell; bytes that are no UTF-8 become U+FFFD."""
        spelled = self.tokens.take(pa.array(ids))
        ends = np.concatenate([[0], np.cumsum(pc.binary_length(spelled).to_numpy())])[np.concatenate([[0], np.cumsum(counts)])]
        whole = memoryview(spelled.buffers()[2] or b"")
        return pa.array([str(whole[a:b], "utf-8", "replace") for a, b in zip(ends[:-1], ends[1:])], pa.large_string())


def tokenizer_path(path: str | None = None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encode(docs: DataFrame, path: str | None = None, pass_bytes: int = PASS_BYTES) -> DataFrame:
    """Adds to ``docs`` (with a column ``text``) the column ``tokens`` with the
    text's ids, and ``decoded`` with the text that they spell.

    ``path`` is the tokenizer file, by default the 50k byte-level one in
    TOKENIZER_DIR; the Spark driver reads it. Special tokens in a text are
    encoded as such and none are added. A null text is encoded as an empty one.
    Columns of the new names are replaced. With fewer ``pass_bytes`` of text in one
    pass, a worker needs less memory and somewhat more time.
    """
    with open(tokenizer_path(path), encoding="utf-8") as file:
        encoder = docs.sparkSession.sparkContext.broadcast(Encoder(file.read()))
    kind = pa.struct([("tokens", pa.list_(pa.int32())), ("decoded", pa.string())])

    def both_ways(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Each pass leaves at once, so a worker never holds the tokens of a whole batch.
        for texts in batches:
            for part in ta.passes(texts, pass_bytes):
                ids, counts = encoder.value.encode(part)
                tokens = ta.lists(pa.array(ids.astype(np.int32)), counts)
                yield pa.StructArray.from_arrays([tokens, encoder.value.decode(ids, counts).cast(pa.string())], ["tokens", "decoded"]).cast(kind)

    coded = F.arrow_udf(both_ways, f"struct<tokens:{TOKENS},decoded:string>").asNondeterministic()("text")
    return ta.replace_columns(docs.withColumn("_coded", coded), "_coded", "tokens", "decoded")


def token_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document's ids and decoded text."""
    coded = encode(ta.read_documents(spark, data_dir, "doc_id", "text"))
    return coded.select("doc_id", F.size("tokens").cast("bigint").alias("n_tokens"), ids_digest("tokens").alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def ids_digest(tokens: str):
    """SHA-256 of ids as little-endian unsigned 32-bit integers."""

    def digests(ids: pa.Array) -> pa.Array:
        import hashlib

        flat = ids.flatten().to_numpy().astype("<u4")
        ends = np.cumsum([0, *pc.list_value_length(ids).to_pylist()])
        return pa.array([hashlib.sha256(flat[a:b].tobytes()).hexdigest() for a, b in zip(ends[:-1], ends[1:])], pa.string())

    return F.arrow_udf(digests, "string")(tokens)
