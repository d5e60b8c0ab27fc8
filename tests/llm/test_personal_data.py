"""Personal data in texts. All names, numbers and addresses are made up."""

import random
import re

from basketlens.llm.personal_data import find, identifiers, personal_data, redact

PATTERNS = (
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+",
    r"\+[0-9][\x20().0-9-]+[0-9]",
)


def luhn(digits):
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def by_plain_patterns(text):
    out = []
    for kind, pattern in enumerate(PATTERNS):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            good = (True, all(int(p) <= 255 for p in m[0].split(".")) if kind == 1 else True, 16 <= len(digits) <= 19 and luhn(digits), 8 <= len(digits) <= 15)
            if good[kind]:
                out.append((kind, *m.span()))
    return out


def test_plain_identifiers_are_those_of_the_patterns():
    rng = random.Random(2)
    pieces = ["a@b.co", "@", "._x@y.z", ".", "..", "-", " ", "+", "4111 1111 1111 1111", "4111111111111111", "10.0.0.1", "256.1.1.1", "1.2.3.4.5.6.7.8", "0007", "+1 (555) 010-9999", "é", "x", "(", "\n"]
    for _ in range(3000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randrange(14)))
        assert identifiers(text) == by_plain_patterns(text), text


def test_disguised_identifiers_map_to_source_characters():
    cases = {
        "Write to ann.lee (at) mail (dot) example [dot] com today": ("email", "ann.lee (at) mail (dot) example [dot] com"),
        "reach bob at example dot org, please": ("email", "bob at example dot org"),
        "é аnn@mаil.example.com é": ("email", "аnn@mаil.example.com"),
        "host １０.0.0.7 up": ("ip", "１０.0.0.7"),
        "call plus one five five five zero one zero nine nine nine nine now": ("phone", "plus one five five five zero one zero nine nine nine nine"),
        "pay four one one one 1111 1111 1111 soon": ("card", "four one one one 1111 1111 1111"),
    }
    for text, (kind, source) in cases.items():
        found = [(("email", "ip", "card", "phone")[k], text[a:b]) for k, a, b, _ in find(text)]
        assert (kind, source) in found, (text, found)
    for text in ("Meet me at one dot five", "one two three four", "", "a dot b at noon"):
        assert find(text) == []


def test_long_texts_take_linear_time():
    for text in ("a" * 300_000 + "@", "1" * 300_000, "@" * 300_000, "1." * 150_000, "+1" + " " * 300_000, "one " * 60_000):
        find(text)


def test_columns(spark):
    docs = spark.createDataFrame([(None,), ("",), ("a@b.co 10.0.0.1",)], "text string").repartition(2)
    rows = {r.text: r for r in docs.select("text", personal_data("text").alias("found"), redact("text").alias("clean")).collect()}
    assert rows[None].found == rows[""].found == [] and rows[None].clean is None
    assert rows["a@b.co 10.0.0.1"].clean == "[email] [ip]"


def test_long_numbers_with_leading_zeros():
    zeros = "0" * 5000
    assert [span[:3] for span in find(zeros + ".0.0.1")] == [(1, 0, 5006)]
    assert find("1" * 5000 + ".0.0.1") == []
