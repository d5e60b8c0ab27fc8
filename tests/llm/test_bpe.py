"""Encoding must give the ids of the tokenizers library, and decode to the text."""

import random

from tokenizers import Tokenizer

from basketlens.llm.bpe import encode, tokenizer_path


def made_up_texts():
    rng = random.Random(4)
    pieces = ["the", " The", "ing", "tion", "don't", "é", "Straße", " 12345", "½", "²", "٣", "　", "\xa0", "\x1c", "\x85", "  ", "\n\n", "\t", "!!", "$%", "漢字", "😀", "é", "_", "'ll", "'", "a", "q", "zz", "\0", "<|endoftext|>"]
    yield from (None, "", " ", "a" * 30_000, "\0<|endoftext|>", "".join(rng.choice("abcdefgh") for _ in range(20_000)))
    for _ in range(1500):
        yield "".join(rng.choice(pieces) for _ in range(rng.randrange(30)))
    for _ in range(500):
        yield " ".join("".join(rng.choice(["er", "on", "th", "nd", "re", "ß", "qu", "x"]) for _ in range(rng.randrange(1, 9))) for _ in range(20))


def test_ids_and_text_match_the_library(spark):
    library = Tokenizer.from_file(tokenizer_path())
    texts = [*made_up_texts()]
    docs = spark.createDataFrame([(t, "given") for t in texts], "text string, Tokens string").repartition(4)
    coded = encode(docs)
    assert coded.columns == ["text", "tokens", "decoded"]
    rows = coded.collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert row.tokens == ids, row.text
        assert row.decoded == library.decode(ids, skip_special_tokens=False)
    assert encode(docs.limit(0)).count() == 0


def test_small_passes_give_the_same_tokens(spark):
    docs = spark.createDataFrame([(t,) for t in made_up_texts()], "text string").repartition(2)
    assert encode(docs, pass_bytes=100).exceptAll(encode(docs)).isEmpty()
