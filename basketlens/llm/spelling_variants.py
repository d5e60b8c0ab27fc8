"""Groups rare spellings of a word with the spelling that most texts use.

Two spellings are near if one letter more, less or other tells them apart. To
find near words without comparing all pairs, each word is seen as its grams, the
pairs of neighbouring letters. The three rarest are its prefix, and two of them
that share no letter, chosen for the fewest words that hold them, are its pivots.
One edit leaves one of two such pivots whole. So of two near words, the one whose
prefix ends with the rarer gram has a pivot in the other's prefix, and it stands
at the same distance from the start or from the end of the word. The place also
tells which letters around it must be the same, so words meet under the pivot
together with those, and are then compared letter by letter.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.sources import storage

#: Letters of words; capitals of A-Z only are lowered, so there are 90 letters and at most 8,100 grams.
LETTERS = "a-zÀ-ÿ"
LEAST_LENGTH = 7
LEAST_COUNT = 2

#: A near word is the usual form of a word that is this many times rarer.
RARER = 10

#: About this many letters are left open where the edit may be; all others must
#: match. In long words, one of so many pieces is left open.
OPEN = 2
PIECES = 6


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` and ``n``, how often it occurs, for long enough words that occur repeatedly."""
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = docs.select(F.explode(F.regexp_extract_all(lower, F.lit(f"([{LETTERS}]{{{LEAST_LENGTH},}})"))).alias("word"))
    return words.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= LEAST_COUNT)


def gram_counts(words: DataFrame) -> dict[str, int]:
    """In how many places of all distinct words each gram stands."""
    places = F.sequence(F.lit(1), F.length("word") - 1)
    grams = words.select(F.explode(F.transform(places, lambda i: F.col("word").substr(i, F.lit(2)))).alias("gram"))
    return dict(grams.groupBy("gram").count().collect())


def choose_pivots(first: dict[str, int], last: dict[str, int], counts: dict[str, int]) -> tuple[int, int]:
    """The cheapest two places that share no letter: the first place of one gram
    and, further right, the last place of one. For each right place in turn, the
    cheapest left one that ends before it is already known."""
    lefts, left, best = sorted((at, counts[gram]) for gram, at in first.items()), None, None
    for right, cost in sorted((at, counts[gram]) for gram, at in last.items()):
        while lefts and lefts[0][0] + 2 <= right:
            left = min(filter(None, (left, lefts.pop(0)[::-1])))
        if left and (best is None or left[0] + cost < best[0]):
            best = left[0] + cost, left[1], right
    return best[1:]


def keys(word: str, at: int, after: bool) -> set[str]:
    """Keys that the word shares with each near word that has the same gram, if
    the edit comes ``after`` the gram ``at`` this place, or else before it.

    On the side without the edit all letters must match. The other side is cut
    into short pieces, and each key leaves one out, so that a key's words differ
    in few places. Lengths are rounded down to even ones, of both the side's own
    length and one less: two sides whose lengths differ by one share such a length."""
    same, open_side = (word[:at], word[at + 2 :]) if after else (word[at + 2 :], word[:at][::-1])
    size, found = len(open_side), set()
    for length in {n - n % 2 for n in (size, size - 1) if n >= 0}:
        pieces = max(1, min(PIECES, length // OPEN))
        for piece in range(pieces):
            start, rest = piece * length // pieces, length - (piece + 1) * length // pieces
            found.add(f"{word[at:at + 2]}{'<>'[after]}{same} {open_side[:start]} {open_side[size - rest:]} {length}")
    return found


def signature(word: str, counts: dict[str, int]) -> tuple[set[str], set[str]]:
    """Keys under which a word is found, and keys under which it looks for others."""
    places = range(len(word) - 1)
    rarest = sorted((counts[word[i : i + 2]], word[i : i + 2]) for i in places)[:3]
    prefix = {gram for _, gram in rarest}
    # Before an edit, a gram's first place is the same in both words; after it, the last one is.
    first = {word[i : i + 2]: i for i in reversed(places) if word[i : i + 2] in prefix}
    last = {word[i : i + 2]: i for i in places if word[i : i + 2] in prefix}
    left, right = choose_pivots(first, last, counts)
    found = {key for places, after in ((first, True), (last, False)) for at in places.values() for key in keys(word, at, after)}
    return found, keys(word, left, True) | keys(word, right, False)


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for each two words (``word``, ``n``) that
    one inserted, deleted or replaced letter tells apart, in both directions."""
    counts = gram_counts(words)

    def signatures(column: pa.Array) -> pa.Array:
        found = [signature(word.as_py(), counts) for word in column]
        kind = pa.list_(pa.string())
        return pa.StructArray.from_arrays([pa.array([list(f[i]) for f in found], kind) for i in (0, 1)], ["prefix", "pivots"])

    signed = words.withColumn("keys", F.arrow_udf(signatures, "struct<prefix:array<string>,pivots:array<string>>").asNondeterministic()("word"))
    # Only checksums of the keys are sent; two keys with one checksum add nothing but a comparison.
    found = signed.select(F.struct("word", "n").alias("a"), F.explode("keys.prefix").alias("key")).withColumn("key", F.xxhash64("key"))
    looking = signed.select(F.struct("word", "n").alias("b"), F.explode("keys.pivots").alias("key")).withColumn("key", F.xxhash64("key"))
    met = found.join(looking, "key").where((F.col("a.word") != F.col("b.word")) & (F.levenshtein("a.word", "b.word", 1) == 1))
    pairs = met.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    both = pairs.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("pair"))
    return both.select("pair.a.word", F.col("pair.b.word").alias("near"), F.col("pair.b.n").alias("near_n"))


def last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of the chain of forms (``word``, ``form``)
    that starts at the word. Each turn doubles the steps taken. A form is several
    times as frequent as its word, so chains are short and never closed."""
    roots = storage.materialise(forms.select("word", F.col("form").alias("root")))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = storage.materialise(roots.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")))
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return roots


def group_spellings(docs: DataFrame) -> DataFrame:
    """Every repeated word of seven or more letters in the texts of ``docs``:

    * ``word``, and ``n``, how often it occurs;
    * ``form``: its most frequent near word (of equals, the first by code points),
      if that is at least ten times as frequent, and ``form_n``; else null;
    * ``root``: the last form that is reached from the word by following forms;
    * ``n_near``: how many near words it has.

    A null or empty text has no words, and an empty table gives an empty one.
    Repeated rows are counted one by one. Texts and words may be of any length.
    Columns other than ``text`` are ignored.
    """
    words = storage.materialise(word_counts(docs))
    usual = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("usual")
    best = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), usual)
    is_form = -F.col("usual.less") >= RARER * F.col("n")
    linked = storage.materialise(
        words.join(best, "word", "left").select(
            "word",
            F.when(is_form, F.col("usual.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
            F.when(is_form, -F.col("usual.less")).alias("form_n"),
        )
    )
    roots = last_forms(linked.where("form is not null"))
    return linked.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
