"""Recommended sellers must beat the most bought ones, and see nothing later."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from basketlens.functions.columns import day_number
from basketlens.plans import recommendations
from basketlens.sources import schemas, tables


@pytest.fixture(scope="module")
def log(spark, sf_mid):
    return tables.user_log(spark, sf_mid)


@pytest.fixture(scope="module")
def recommended(log):
    return recommendations.recommend_sellers(log).checkpoint()


def test_more_purchases_are_found_than_among_the_most_bought(log, recommended):
    earlier = log.where(day_number(F.col("time_stamp")) < 1111)
    top = earlier.where("action_type = 2").groupBy("seller_id").count().orderBy(F.desc("count"), "seller_id").limit(10)
    tested = log.where("time_stamp = '1111' and action_type = 2").select("user_id", "seller_id").distinct()
    tested = tested.join(recommended.select("user_id").distinct(), "user_id", "left_semi").checkpoint()
    assert tested.count() >= 500
    found = tested.join(recommended, ["user_id", "seller_id"], "left_semi").count()
    assert found > 1.05 * tested.join(top, "seller_id", "left_semi").count()


def test_every_earlier_user_gets_ten_sellers_in_order(log, recommended):
    users = {r.user_id for r in log.where(day_number(F.col("time_stamp")) < 1111).select("user_id").distinct().collect()}
    rows = {}
    for r in recommended.orderBy("user_id", "rank").collect():
        rows.setdefault(r.user_id, []).append(r)
    assert set(rows) == users
    for own in rows.values():
        assert [r.rank for r in own] == list(range(1, 11)) and len({r.seller_id for r in own}) == 10
        assert all(a.score >= b.score for a, b in zip(own, own[1:]))


def test_few_sellers_and_later_rows(spark):
    # Made-up rows: user 1 knows seller 5; seller 6 sells more; the rest is too late or has no day.
    rows = [(1, 5, "0801", 0), (2, 6, "0801", 2), (2, 6, "0802", 2), (1, 7, "1111", 2), (3, 7, "1112", 2), (3, 7, None, 2)]
    log = spark.createDataFrame([(u, 1, 1, s, None, d, a) for u, s, d, a in rows], schemas.USER_LOG)
    found = sorted((r.user_id, r.rank, r.seller_id) for r in recommendations.recommend_sellers(log).collect())
    assert found == [(1, 1, 5), (1, 2, 6), (2, 1, 6), (2, 2, 5)]
    assert recommendations.recommend_sellers(log.limit(0)).count() == 0
