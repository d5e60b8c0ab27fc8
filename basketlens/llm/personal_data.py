"""Finds personal data in text, disguised or not, and says where it stands.

Plain identifiers are found in the text itself. A text with signs of a
disguise also goes through small transducers: look-alike letters and wide
digits become ASCII, spelled digits become digits, "(at)" and "dot" become
their signs. Each piece of the rewritten text keeps the source range that it
came from, so what is found there maps back to source characters.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm import text_arrays as ta

KINDS = ("email", "ip", "card", "phone")

LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
#: Matches never start inside a run of digits, so a long run is read once.
ADDRESS = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NOT_DIGITS = re.compile(r"[^0-9]+")

#: Cyrillic and Greek letters that look like Latin ones, and the Latin ones.
LOOKS_LIKE = dict(zip("авекмнорстухіјѕԁАВЕКМНОРСТУХІЈЅαικνορτυχΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "abekmhopctyxijsdABEKMHOPCTYXIJSaikvoptuxABEZHIKMNOPTYX", strict=True))
#: Full-width forms are ASCII moved up by 0xFEE0.
LATIN = str.maketrans(LOOKS_LIKE | {chr(c + 0xFEE0): chr(c) for c in range(0x21, 0x7F)})

DIGIT_WORDS = ("zero", "one", "two", "three", "four", "five", "six", "seven", "eight", "nine")
DIGIT = "|".join(DIGIT_WORDS)
#: What makes a text worth rewriting.
DISGUISED = re.compile(rf"[Ͱ-ԯ！-～\u200b-\u200d\u2060\ufeff]|[\[({{<]\s?(?:at|dot)\s?[\])}}>]|\bdot\b|\b(?:{DIGIT})[ -](?:{DIGIT})[ -](?:{DIGIT})\b", re.I)
REWRITE = re.compile(
    rf"(?P<at>[\[({{<]\s?at\s?[\])}}>]|\bat\b(?=\s[\w-]{{1,63}}(?:\s?[\[({{<]\s?|\s)dot\b))"
    rf"|(?P<dot>[\[({{<]\s?dot\s?[\])}}>]|\bdot\b)|(?P<plus>\bplus\b(?=\s(?:[0-9]|{DIGIT})))"
    rf"|(?P<digit>\b(?:{DIGIT})\b(?:[ -](?=(?:{DIGIT})\b))?)|(?P<gone>[\u200b-\u200d\u2060\ufeff]+)",
    re.I,
)


def luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def emails(text: str) -> list[tuple[int, int]]:
    """Each @ with the characters before it that a name may have, and a domain
    behind it. Reads every character a fixed number of times."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(LOCAL))
        free = at + 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            found.append((start, domain.end()))
            free = domain.end()
        at = text.find("@", free)
    return found


def identifiers(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of plain identifiers, by kind and then start."""
    found = [(0, *span) for span in emails(text)] if "@" in text else []
    found += [(1, *m.span()) for m in ADDRESS.finditer(text) if all(len(part) < 4 and int(part or 0) <= 255 for part in (p.lstrip("0") for p in m[0].split(".")))]
    found += [(2, *m.span()) for m in CARD.finditer(text) if len(m[0]) >= 16 and 16 <= len(digits := NOT_DIGITS.sub("", m[0])) <= 19 and luhn(digits)]
    if "+" in text:
        found += [(3, *m.span()) for m in PHONE.finditer(text) if 8 <= len(NOT_DIGITS.sub("", m[0])) <= 15]
    return found


def undisguise(text: str) -> tuple[str, list[int], list[int]]:
    """The rewritten text, and for each of its characters the start and the end
    of the source range that it stands for."""
    text = text.translate(LATIN)
    out, starts, ends, done = [], [], [], 0

    def copy(to: int) -> None:
        out.extend(text[done:to])
        starts.extend(range(done, to))
        ends.extend(range(done + 1, to + 1))

    for m in REWRITE.finditer(text):
        copy(m.start())
        done = m.end()
        sign = {"at": "@", "dot": ".", "plus": "+", "gone": ""}.get(m.lastgroup)
        if m.lastgroup == "digit":
            word = m[0].rstrip(" -").lower()
            sign, end = str(DIGIT_WORDS.index(word)), m.start() + len(word)
        elif sign:
            while m.lastgroup != "plus" and out and out[-1].isspace():
                out.pop(), starts.pop(), ends.pop()
            end = m.end()
            while done < len(text) and text[done].isspace():
                done += 1
        if sign:
            out.append(sign), starts.append(m.start()), ends.append(end)
    copy(len(text))
    return "".join(out), starts, ends


def find(text: str) -> list[tuple[int, int, int, bool]]:
    """(kind, start, end, plain) of all identifiers, by kind and then start. A
    disguised one is added only where no plain one stands."""
    found = [(*x, True) for x in identifiers(text)]
    if DISGUISED.search(text):
        rewritten, starts, ends = undisguise(text)
        plain = sorted(x[1:3] for x in found)
        # "me at one dot five" is no address: a hidden e-mail's last label has to be letters.
        hidden = [(kind, starts[a], ends[b - 1], False) for kind, a, b in identifiers(rewritten) if kind or rewritten[a:b].rpartition(".")[2].isalpha()]
        found += [x for x in hidden if not any(a < x[2] and x[1] < b for a, b in plain)]
    return sorted(found)


SPANS = "array<struct<kind:string,start:int,end:int,plain:boolean>>"
SPANS_ARROW = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("plain", pa.bool_())]))


def _spans(texts: pa.Array) -> pa.Array:
    rows = ([{"kind": KINDS[k], "start": a, "end": b, "plain": p} for k, a, b, p in find(t.as_py() or "")] for t in texts)
    return pa.array(rows, SPANS_ARROW)


def _redacted(texts: pa.Array) -> pa.Array:
    def clean(text: str | None) -> str | None:
        parts, done = [], 0
        for start, end, kind in sorted((a, b, k) for k, a, b, _ in find(text or "")):
            if start >= done:
                parts += [text[done:start], f"[{KINDS[kind]}]"]
            done = max(done, end)
        return "".join([*parts, text[done:]]) if parts else text

    return pa.array((clean(t.as_py()) for t in texts), pa.string())


def personal_data(text: str) -> Column:
    """The spans of personal data in a text column: kind, start and end in code
    points (end exclusive), and whether it stands there undisguised. They are
    sorted by kind, then start. Null and empty texts have none."""

    def spans(texts: pa.Array) -> pa.Array:
        return _spans(texts)

    return F.arrow_udf(spans, SPANS).asNondeterministic()(text)


def redact(text: str) -> Column:
    """The text with each piece of personal data replaced by its kind in
    brackets. Null stays null."""

    def redacted(texts: pa.Array) -> pa.Array:
        return _redacted(texts)

    return F.arrow_udf(redacted, "string").asNondeterministic()(text)


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = ta.read_documents(spark, data_dir, "doc_id", "text").select("doc_id", personal_data("text").alias("found"))
    plain = F.filter("found", lambda s: s["plain"])

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, KINDS), F.sha2(joined(plain), 256).alias("base_sha256"), joined(F.col("found")).alias("spans"))
