"""Secrets in texts and the ledger of what was scanned. All secrets are made up."""

import random
import re

from basketlens.llm.secrets import find, find_secrets

PATTERNS = {
    "assign": (re.compile(r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), lambda m: len(m[2]) >= 12),
    "access": (re.compile("AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 18),
    "hex": (re.compile("[0-9a-f]+"), lambda m: len(m[0]) >= 16),
}


def test_base_spans_are_those_of_the_patterns():
    rng = random.Random(6)
    pieces = ["password", "passwd", "Secret", "Token", "api_key", "APIKEY", "toſen", "=", ": ", '"', "'", " ", "AKIA", "AKIAABCDEFGH", "QWERTY12", "0123456789abcdef", "abc", "-", "é", "G", "\n"]
    for _ in range(4000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randrange(14)))
        want = sorted((m.start(), i, m.end(), kind) for i, (kind, (p, good)) in enumerate(PATTERNS.items()) for m in p.finditer(text) if good(m))
        assert [(a, b, k) for a, b, k in find(text) if k != "key"] == [(a, b, k) for a, _, b, k in want], text


def test_ledger_scans_new_contents_only(spark, tmp_path):
    path = str(tmp_path / "ledger")
    first = spark.createDataFrame([(1, None), (2, "token=abcdefghijkl"), (3, "token=abcdefghijkl"), (4, "")], "id int, text string")
    rows = {r.id: [tuple(s) for s in r.secrets] for r in find_secrets(first, path).collect()}
    assert rows == {1: [], 2: [("assign", 0, 18)], 3: [("assign", 0, 18)], 4: []}
    assert spark.read.parquet(path).count() == 2
    more = first.union(spark.createDataFrame([(5, "0123456789abcdef0")], "id int, text string"))
    assert {r.id: len(r.secrets) for r in find_secrets(more, path).collect()} == {1: 0, 2: 1, 3: 1, 4: 0, 5: 1}
    assert spark.read.parquet(path).count() == 3
    find_secrets(first, path, rules=2)
    assert spark.read.parquet(path).count() == 5


def test_run_after_one_that_was_stopped(spark, tmp_path):
    (tmp_path / "ledger" / "_temporary").mkdir(parents=True)
    docs = spark.createDataFrame([(1, "token=abcdefghijkl")], "id int, text string")
    assert len(find_secrets(docs, str(tmp_path / "ledger")).first().secrets) == 1
    assert find_secrets(docs.limit(0), str(tmp_path / "ledger")).count() == 0
