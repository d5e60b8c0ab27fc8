"""Text statistics against plain loops, and the outlier verdict on texts made for it."""

import random
import re

from basketlens.llm.quality_rules import apply_rules


def counted(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside)


def test_statistics_and_verdict(spark):
    rng = random.Random(3)
    prose = lambda n: " ".join("".join(rng.choice("abcdeé") for _ in range(rng.randrange(2, 9))) for _ in range(n))
    texts = [None, "", "\n \n", "a\na\n\na b", " ".join("xyz"[i % 3] for i in range(90)), prose(30) + "\n" + prose(9)]
    phrase = prose(10)
    texts += [f"{phrase} {prose(40)}\t{phrase}\n{phrase}", prose(6000)]
    clean = [prose(rng.randrange(60, 900)) for _ in range(150)]
    junk = [prose(100).replace(" ", "$%&# ") for _ in range(12)]
    rows = [(i, t, "en", "web", 1) for i, t in enumerate(texts + clean + junk)] + [(999, clean[0], None, None, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_words int").repartition(3)
    got = {r.doc_id: r for r in apply_rules(docs).collect()}
    assert len(got) == len(rows)
    for doc_id, text, *_ in rows:
        r = got[doc_id]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counted(text)
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)
    first = len(texts)
    assert all(got[first + i].kept for i in range(len(clean))) and got[999].kept
    assert not any(got[first + len(clean) + i].kept for i in range(len(junk)))
    assert apply_rules(docs.limit(0)).count() == 0


def test_sources_of_few_texts_lose_outliers_too(spark):
    rng = random.Random(6)
    prose = lambda n: " ".join("".join(rng.choice("abcdeé") for _ in range(rng.randrange(2, 9))) for _ in range(n))
    # Made up: each source has four plain texts, and every third one a text full of signs.
    rows = [(10 * s + k, prose(rng.randrange(60, 900)), "en", f"s{s}") for s in range(30) for k in range(4)]
    rows += [(10 * s + 9, prose(100).replace(" ", "$%&# "), "en", f"s{s}") for s in range(0, 30, 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    assert {r.doc_id for r in apply_rules(docs).collect() if not r.kept} == {10 * s + 9 for s in range(0, 30, 3)}
