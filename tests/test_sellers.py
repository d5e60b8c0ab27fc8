"""Sellers on the sale day and against rivals, with answers worked out by hand.

All log rows are made up for the tests.
"""

from __future__ import annotations

from basketlens.plans import model, sellers
from basketlens.plans.features import feature_columns
from basketlens.sources import schemas


def shop_log(spark, rows):
    """Rows of (user, category, seller, day, action)."""
    return spark.createDataFrame([(u, 1, c, s, None, day, a) for u, c, s, day, a in rows], schemas.USER_LOG)


def test_uplift_over_a_normal_day(spark):
    rows = [(1, 1, 7, "1101", 2), (1, 1, 7, "1101", 2), (2, 1, 9, "1102", 0), (1, 1, 7, "1105", 2)]
    rows += [(u, 1, 7, "1111", 2) for u in range(5)] + [(1, 1, 8, "1111", 2)]
    # No calendar days, so neither sales nor normal days; seller 10 has nothing else.
    rows += [(1, 1, 7, "0229", 2), (1, 1, 7, " 1101", 2), (1, 1, 10, None, 2)]
    found = {r.seller_id: tuple(r)[1:] for r in sellers.promotion_uplift(shop_log(spark, rows)).collect()}
    assert found == {7: (5, 1.0, 1 / 7, 5.0), 8: (1, 0.0, 0.0, None)}
    only_sale_day = sellers.promotion_uplift(shop_log(spark, [(1, 1, 8, "1111", 2)])).collect()
    assert [tuple(r) for r in only_sale_day] == [(8, 1, None, 0.0, None)]
    assert sellers.promotion_uplift(shop_log(spark, rows).limit(0)).count() == 0


def test_lost_shoppers(spark):
    rows = [
        (1, 1, 7, "1001", 1), (1, 1, 8, "1001", 2),  # lost to 8 on the same day
        (1, 2, 7, "1001", 3), (1, 2, 8, "1005", 2),  # and once more in another category
        (2, 1, 7, "1003", 3), (2, 1, 8, "1002", 2),  # bought before saving: lost to nobody
        (3, 1, 7, "1001", 1), (3, 1, 7, None, 2), (3, 1, 8, "1002", 2),  # bought from 7 after all
        (4, 1, 7, "1001", 1), (4, 2, 8, "1002", 2),  # another kind of item
        (5, 1, 7, "1001", 0), (5, 1, 8, "1002", 2),  # only clicked
    ]
    found = sellers.shoppers_lost_to_rivals(shop_log(spark, rows + rows)).collect()
    assert [tuple(r) for r in found] == [(7, 8, 1, 3)]


def test_drift_of_features(spark):
    columns = ", ".join(f"{c} double" for c in feature_columns())
    matrix = lambda values: spark.createDataFrame([(v,) * len(feature_columns()) for v in values], columns)
    drift = lambda a, b: {r.feature: tuple(r)[1:] for r in model.feature_drift(matrix(a), matrix(b)).collect()}
    # At most 1: 3 of 4 rows against 1 of 4.
    assert drift([0.0, 1.0, 1.0, 4.0], [1.0, 2.0, 2.0, None])["clicks"] == (1.5, 1.25, 0.25)
    assert set(drift([1.0, 2.0], [2.0, 1.0, 1.0, 2.0]).values()) == {(1.5, 1.5, 0.0)}
    assert set(drift([1.0], [5.0]).values()) == {(1.0, 5.0, 1.0)}
    nothing = drift([1.0], [])
    assert len(nothing) == 22 and set(nothing.values()) == {(1.0, None, None)}
    assert set(drift([], []).values()) == {(None, None, None)}
