"""Codes must be those of plain k-means that compares every part with every entry."""

import math
import random
import uuid

from basketlens.llm.vector_codes import ENTRIES, PARTS, ROUNDS, Codebook, compress

SCHEMA = "id bigint, vector array<double>, label int, codes string"


def plain_codes(rows):
    """(id, codes, error) of each row, with nothing but integers and loops."""
    vectors = sorted((i, [math.floor(1024 * x) for x in v]) for i, v, *_ in rows)
    width = len(vectors[0][1]) // PARTS
    parts = [[v[p * width : (p + 1) * width] for _, v in vectors] for p in range(PARTS)]
    books = [part[:ENTRIES] for part in parts]
    gap = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    for turn in range(ROUNDS + 1):
        found = [[min((gap(x, e), k) for k, e in enumerate(book)) for x in part] for part, book in zip(parts, books)]
        for p in range(PARTS if turn < ROUNDS else 0):
            for k in range(len(books[p])):
                members = [x for x, (_, code) in zip(parts[p], found[p]) if code == k]
                if members:
                    books[p][k] = [sum(column) // len(members) for column in zip(*members)]
    codes = [(i, bytes(f[r][1] for f in found), sum(f[r][0] for f in found)) for r, (i, _) in enumerate(vectors)]
    return codes, books


def clustered(n, seed, spread):
    rng = random.Random(seed)
    centres = [[rng.uniform(-1, 1) for _ in range(8)] for _ in range(12)]
    return [(i, [x + rng.gauss(0, spread) for x in rng.choice(centres)], i % 3 or None, "given") for i in range(n)]


def check(spark, scratch, rows, expected_rows=None):
    coded, books = compress(spark.createDataFrame(rows, SCHEMA).repartition(5), f"{scratch}/{uuid.uuid4().hex}")
    codes, plain_books = plain_codes(expected_rows or rows)
    assert sorted((r.id, bytes(r.codes), r.error) for r in coded.collect()) == sorted(codes)
    assert books.tolist() == plain_books


def test_codes_equal_those_of_plain_k_means(spark, scratch):
    check(spark, scratch, clustered(900, 1, 0.05))


def test_ties_repeated_vectors_and_large_components(spark, scratch):
    rows = [(i, [float(i * k % 7 - 3) for k in range(8)], 1, None) for i in range(500)]
    check(spark, scratch, rows + [(500 + i, [9e4, -9e4, 0.5, i / 2048, -0.0, 1e-9, -1e-9, 3.0], None, None) for i in range(9)])


def test_odd_vectors_are_left_out(spark, scratch):
    good = clustered(20, 2, 0.2)
    odd = [None, [], [1.0] * 7, [1.0] * 4, [1.0] * 7 + [None], [1.0] * 7 + [math.nan], [-math.inf] + [1.0] * 7]
    check(spark, scratch, good + [(100 + i, v, 1, None) for i, v in enumerate(odd)] + [(-1, [2.0] * 4, 1, None)], good)
    coded, books = compress(spark.createDataFrame([], SCHEMA), f"{scratch}/{uuid.uuid4().hex}")
    assert coded.collect() == [] and books.size == 0


def test_stable_cores_are_not_compared():
    import numpy as np

    book = Codebook(np.array([[0, 0], [100, 0], [102, 0]]))
    reach = np.searchsorted(book.quarter[0], [49**2, 50**2, 51**2], side="right")
    assert reach.tolist() == [1, 2, 3]
