"""Phrase counts against a plain search, and accuracy on held-out documents."""

import random

import pyarrow as pa
from pyspark.sql import functions as F

from basketlens.llm.language_id import BLOCK, Languages, fit, language, language_report


def plain_phrases(text, sample):
    count = 0
    for start in range(0, len(text), BLOCK):
        phrase, count = "", count + 1
        for letter in text[start : start + BLOCK]:
            if phrase + letter in sample:
                phrase += letter
            else:
                phrase, count = letter if letter in sample else "", count + 1
    return count


def test_phrases_are_longest_matches():
    rng = random.Random(1)
    words = lambda alphabet, n: " ".join("".join(rng.choice(alphabet) for _ in range(4)) for _ in range(n))
    samples = {"x": words("abc", 200), "y": words("bcd", 200)}
    languages = Languages.learn({k: [v] for k, v in samples.items()}, 10_000)
    texts = [words("abcd", n) for n in (1, 3, 50, 300)] + [samples["x"], ""]
    counts = languages.phrases(pa.array(texts))
    for text, row in zip(texts, counts):
        assert list(row) == [plain_phrases(text, samples[k]) for k in "xy"]


def test_held_out_accuracy_and_odd_texts(spark, sf_mid):
    docs = spark.read.parquet(f"{sf_mid}/documents.parquet").select("doc_id", "lang")
    found = language_report(spark, sf_mid).where("held_out").join(docs, "doc_id")
    right = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0]
    assert right > 0.97
    languages = Languages.learn({"en": ["the and of"]})
    odd = spark.createDataFrame([(None,), ("",), ("12 !?",), ("漢",), ("the",)], "text string").select("text", language(languages, "text").alias("l"))
    assert {r.text: r.l.lang_pred for r in odd.collect()} == {None: "und", "": "und", "12 !?": "und", "漢": "en", "the": "en"}


def test_numbers_are_no_letters():
    names, scores = Languages.learn({"en": ["the and of"]}).name(pa.array(["½ ² 12", "½ a"]))
    assert names == ["und", "en"] and scores[0] == 0


def test_texts_that_open_alike_are_told_apart(spark):
    rng = random.Random(6)
    opening = "all rights reserved by the owner of this page and its partners " * 8
    spoken = {"x": "abcde", "y": "fghij"}
    rows = [(i, opening + " ".join("".join(rng.choice(spoken["xy"[i % 2]]) for _ in range(5)) for _ in range(300)), "xy"[i % 2]) for i in range(80)]
    learnt = fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert learnt.name(pa.array(["abcde badce", "fghij gjihf"]))[0] == ["x", "y"]
