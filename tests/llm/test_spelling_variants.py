"""Near words must be those that a comparison of all pairs finds."""

import random
import re
from collections import Counter

from basketlens.llm.spelling_variants import choose_pivots, group_spellings


def are_near(a, b):
    """Whether the words are equal but for one letter after their common start."""
    a, b = sorted((a, b), key=len)
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and a[same + (len(a) == len(b)) :] == b[same + 1 :]


def plain_groups(texts):
    lower = lambda text: re.sub("[A-Z]", lambda m: m[0].lower(), text)
    counts = Counter(w for text in texts for w in re.findall("[a-zÀ-ÿ]+", lower(text or "")) if len(w) >= 7)
    counts = {w: n for w, n in counts.items() if n >= 2}
    near = {w: [v for v in counts if are_near(v, w)] for w in counts}
    best = {w: min(near[w], key=lambda v: (-counts[v], v), default=None) for w in counts}
    forms = {w: v for w, v in best.items() if v and counts[v] >= 10 * counts[w]}

    def root(w):
        return root(forms[w]) if w in forms else w

    return {(w, forms.get(w), root(w), n, len(near[w]), counts.get(forms.get(w))) for w, n in counts.items()}


def test_groups_equal_those_of_all_pairs(spark):
    rng = random.Random(5)
    words = ["".join(rng.choice("abcéÀ÷") for _ in range(rng.randrange(6, 11))) for _ in range(60)]
    words += ["aaaaaaa", "aaaaaaaa", "abababab", "bababab", "aaaaaab", "baaaaaa", "x" * 5000, "x" * 4999 + "y", "x" * 2000 + "z" + "x" * 2999]

    def misspelt(word):
        at, letter = rng.randrange(len(word)), rng.choice("abcé")
        return rng.choice([word[:at] + word[at + 1 :], word[:at] + letter + word[at:], word[:at] + letter + word[at + 1 :]])

    texts = [None, "", "short words only", "COMMITTEE committee, Committee committee commitee commitee " * 5]
    texts += [" ".join([word] * rng.choice([2, 3, 30, 400])) for word in words if len(word) < 100] + words[-3:] * 2
    texts += [", ".join([misspelt(w).upper() if w.isascii() else misspelt(w)] * rng.choice([1, 2, 5, 25])) for w in words * 8 if len(w) < 100]
    grouped = group_spellings(spark.createDataFrame([(t, "given") for t in texts], "text string, Word string").repartition(4))
    assert grouped.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    rows = [tuple(row) for row in grouped.collect()]
    expected = plain_groups(texts)
    assert any(form and root != form for _, form, root, *_ in expected)
    assert len(rows) == len(expected) and set(rows) == expected


def test_no_words_give_no_rows(spark):
    assert group_spellings(spark.createDataFrame([(None,), ("a b",)], "text string")).count() == 0
    assert group_spellings(spark.createDataFrame([], "text string")).count() == 0


def test_pivots_are_the_cheapest_apart():
    counts = {"ab": 1, "bc": 9, "cd": 3, "xy": 5}
    places = {"ab": 2, "bc": 3, "cd": 4, "xy": 0}
    assert choose_pivots(places, places, counts) == (2, 4)
    assert choose_pivots(places, places | {"ab": 8}, counts) == (2, 8)
    assert choose_pivots(places, places, counts | {"cd": 20}) == (0, 2)
