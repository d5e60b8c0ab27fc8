"""Counts the tokens of whole texts for a tokenizer that joins letters to words.

Most words of ordinary text are one token. Which strings of the vocabulary are,
is proved once, before the texts are read: a string counts if merging its
letters gives back that one token. Words among them need only be counted;
merging runs for the other words, once for each in a task.
"""

from __future__ import annotations

import os
import re

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from basketlens.llm import text_arrays as ta
from basketlens.llm.bpe import LETTERS, NOT_LATIN, NUMBERS, byte_letters

WORD = r"'s|'t|'re|'ve|'m|'ll|'d|[{L}]+|[{N}]|[^\s{L}{N}]+"
ANY_WORD = regex.compile(WORD.format(L=r"\p{L}", N=r"\p{N}"))
#: The same for ASCII and Latin letters, where plain character classes are enough and faster.
LATIN_WORD = re.compile(WORD.format(L=LETTERS, N=NUMBERS))

#: Words whose number of tokens a task remembers, beyond those of one token.
REMEMBERED = 300_000

#: Texts with more tokens than this do not fit the context that they are meant for.
TOKEN_LIMIT = 2048


def whole_words(tokenizer: Tokenizer) -> set[str]:
    """The vocabulary's words that are encoded as one token when they stand alone."""
    ends = tokenizer.model.end_of_word_suffix
    letters = byte_letters()
    proved = set()
    for token in tokenizer.get_vocab(with_added_tokens=False):
        word = token.removesuffix(ends)
        if word != token and len(tokenizer.model.tokenize(word)) == 1:
            try:
                proved.add(bytes(letters[c] for c in word).decode())
            except UnicodeDecodeError:
                pass  # Half of a character never stands alone.
    return proved


class WordSizes(dict):
    """Tokens of each word; a new word is merged when it is first asked for."""

    def __init__(self, tokenizer: Tokenizer, whole: set[str]):
        super().__init__(dict.fromkeys(whole, 1))
        self.model = tokenizer.model
        self.spelling = {byte: letter for letter, byte in byte_letters().items()}
        self.most = len(self) + REMEMBERED

    def __missing__(self, word: str) -> int:
        size = len(self.model.tokenize("".join(map(self.spelling.get, word.encode()))))
        if len(self) < self.most:
            self[word] = size
        return size


class TokenCounter:
    """Counts as the tokenizer file's own library does. It travels to the tasks
    as the file's text and the proved words; each Python worker builds the rest."""

    def __init__(self, file_text: str):
        self.file_text = file_text
        self.whole = whole_words(Tokenizer.from_str(file_text))
        self.sizes = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"sizes": None}

    def start(self) -> None:
        tokenizer = Tokenizer.from_str(self.file_text)
        self.normalise = tokenizer.normalizer.normalize_str
        specials = [re.escape(t.content) for t in tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(specials)) if specials else None
        self.sizes = WordSizes(tokenizer, self.whole)

    def words(self, text: str) -> list[str]:
        lower = text.lower()
        # Latin text is in its composed form already, so lowering is all that is left to do.
        return ANY_WORD.findall(self.normalise(text)) if NOT_LATIN.search(lower) else LATIN_WORD.findall(lower)

    def count(self, text: str | None) -> int:
        if self.sizes is None:
            self.start()
        parts = self.special.split(text or "") if self.special else [text or ""]
        return len(parts) - 1 + sum(sum(map(self.sizes.__getitem__, self.words(part))) for part in parts)


def tokenizer_path(path: str | None = None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def count_tokens(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Adds to ``docs`` (with a column ``text``) the column ``n_tokens``.

    ``path`` is the tokenizer file, by default the 49k one with word ends in
    TOKENIZER_DIR; the Spark driver reads it. Special tokens inside a text count
    as one each and none are added. A null text has no tokens, nor has one of
    white space. Each text is counted whole, however long, and repeated rows are
    counted one by one. An empty table stays empty. A column ``n_tokens`` is replaced.
    """
    with open(tokenizer_path(path), encoding="utf-8") as file:
        counter = docs.sparkSession.sparkContext.broadcast(TokenCounter(file.read()))

    def counts(texts: pa.Array) -> pa.Array:
        return pa.array([counter.value.count(text.as_py()) for text in texts], pa.int64())

    counted = F.arrow_udf(counts, "bigint").asNondeterministic()("text")
    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() != "n_tokens"]
    return docs.select(*kept, counted.alias("n_tokens"))


def token_count_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context."""
    counted = count_tokens(ta.read_documents(spark, data_dir, "doc_id", "text"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    return counted.select("doc_id", size.alias("n_bytes"), "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))
