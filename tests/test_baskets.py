"""Common buyers, against plain counts; one user bought nearly everything."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

from basketlens.plans import baskets
from basketlens.sources import schemas


def test_heavy_buyers_are_shared_without_changing_counts(spark):
    owned = {1: range(0, 95), 2: range(0, 10), 3: range(5, 16), 4: [3], 5: range(90, 100)}
    bought = spark.createDataFrame([(u, i) for u, items in owned.items() for i in items], "user_id long, item_id long")
    expected = Counter(pair for items in owned.values() for pair in combinations(items, 2))
    for block in (1, 10, 1000):
        assert {(r.item_a, r.item_b): r.n_common for r in baskets.common_buyers(bought, block).collect()} == expected


def test_lift_and_ties(spark):
    # Made-up purchases: users 1 and 2 buy 10 and 20, user 1 also 30 twice, user 3 only 40; user 4 clicks.
    rows = [(1, 10), (1, 20), (1, 30), (1, 30), (2, 10), (2, 20), (3, 40)]
    log = spark.createDataFrame([(u, i, 1, 1, None, "1111", 2) for u, i in rows] + [(4, 10, 1, 1, None, "1111", 0)], schemas.USER_LOG)
    found = sorted(map(tuple, baskets.items_also_bought(log).collect()))
    assert found == [(10, 1, 20, 2, 1.5), (10, 2, 30, 1, 1.5), (20, 1, 10, 2, 1.5), (20, 2, 30, 1, 1.5), (30, 1, 10, 1, 1.5), (30, 2, 20, 1, 1.5)]
    assert baskets.items_also_bought(log.limit(0)).count() == 0
