"""Counts must be those of the tokenizers library."""

from tokenizers import Tokenizer

from basketlens.llm.token_counts import TokenCounter, count_tokens, tokenizer_path
from tests.llm.test_bpe import made_up_texts

ODD = ["İstanbul ȺȾ", "ΣΑΣ ς", "K Å ẞ", "é ñ", "x<|startoftext|>Y<|endoftext|>", "<|endoftext", "I'M it'S 'Tis '''re", "1²3½ ٣", "a\x1cb\x85c d", "Ǆ ǅ ŉ", "ﬁ ﬀ", "𝒳 🇩🇪 👩‍👩‍👧", "﻿the"]


def test_counts_match_the_library(spark):
    library = Tokenizer.from_file(tokenizer_path())
    texts = [*made_up_texts(), *ODD, "the " * 200_000]
    docs = spark.createDataFrame([(t, "given", 1) for t in texts], "text string, N_tokens string, `a.b` int").repartition(4)
    counted = count_tokens(docs)
    assert counted.columns == ["text", "a.b", "n_tokens"]
    rows = counted.collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert row.n_tokens == len(library.encode(row.text or "", add_special_tokens=False).ids), row.text
    assert count_tokens(docs.limit(0)).count() == 0


def test_words_of_one_token_are_not_merged():
    with open(tokenizer_path(), encoding="utf-8") as file:
        counter = TokenCounter(file.read())
    assert counter.count("The house, the river") == 5
    assert len(counter.sizes) == len(counter.whole)
    assert counter.count("zqxv") > 1
    assert "zqxv" in counter.sizes and "zqxv" not in counter.whole
