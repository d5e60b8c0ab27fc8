"""Benchmark passages in documents, against a search by comparing every window."""

import random
import re

from basketlens.llm.decontamination import find_contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def expected(text, items):
    words = words_of(text)
    hit, ids = set(), set()
    for item_id, item in items:
        own = words_of(item)
        size = min(13, len(own))
        windows = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if own else set()
        for at in range(len(words)):
            if size and tuple(words[at : at + size]) in windows:
                hit |= set(range(at, at + size))
                ids.add(item_id)
    return len(words), len(hit), sorted(ids), len(hit) > 0 and 20 * len(hit) >= len(words)


def made_up_rows():
    rng = random.Random(5)
    words = ["The", "ação", "x1", "of", "be", "über", "a", "in"]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    items = [(str(i), prose(rng.choice([3, 12, 13, 14, 40]))) for i in range(12)]
    items += [("9", items[0][1]), ("empty", ""), ("none", None), ("signs", "?! --")]
    texts = [None, "", "?!", "the", prose(3000)]
    for _ in range(40):
        parts = [prose(rng.randrange(40)), rng.choice(items)[1] or "", "Other words, here." * rng.randrange(9), rng.choice(items)[1] or ""]
        texts.append("; ".join(parts).upper() if rng.random() < 0.2 else "\n".join(parts))
    return items, texts + texts[-3:]


def test_matches_a_plain_search_in_one_block_or_many(spark):
    items, texts = made_up_rows()
    docs = spark.createDataFrame([(t, "kept", 7) for t in texts], "text string, Items string, n_hit int").repartition(3)
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    for block_chars in (1 << 20, 300):
        found = find_contamination(docs, benchmark, block_chars=block_chars)
        assert [c for c in found.columns if c.lower() == "items"] == ["items"]
        for row in found.collect():
            assert (row.n_words, row.n_hit, row["items"], row.contaminated) == expected(row.text, items), row.text
            for span in row.spans:
                assert words_of(row.text[span.start : span.end]) == words_of(row.text)[span.first : span.last]


def test_empty_tables(spark):
    docs = spark.createDataFrame([("a b",), (None,)], "text string")
    items = spark.createDataFrame([("1", "a b")], "item_id string, text string")
    assert find_contamination(docs.limit(0), items).count() == 0
    assert {r.contaminated for r in find_contamination(docs, items.limit(0)).collect()} == {False}
