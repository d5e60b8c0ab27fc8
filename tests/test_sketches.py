"""Approximate answers against brute-force exact ones, within their bounds."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from basketlens.operators import sketches
from basketlens.plans import approx, demographics
from basketlens.sources import schemas, tables


def test_heavy_hitters_bound_on_skewed_input(spark):
    rng = random.Random(3)
    # Made-up skewed keys: one key holds a third of the rows, a few are warm,
    # the long tail is unique.
    keys = [1] * 3000 + [rng.choice([2, 3, 4, 5]) for _ in range(2000)] + list(range(1000, 5000))
    rng.shuffle(keys)
    df = spark.createDataFrame([(k,) for k in keys], "k long").repartition(7)
    eps = 0.01
    est = {r.k: r.estimate for r in sketches.heavy_hitters(df, "k", eps).collect()}
    exact = {}
    for k in keys:
        exact[k] = exact.get(k, 0) + 1
    n = len(keys)
    for k, c in exact.items():
        e = est.get(k, 0)
        assert e <= c
        assert c - e <= eps * n
        if c > eps * n:
            assert k in est


def test_approx_hot_items_meets_its_bound(spark, sf_mid):
    log = tables.user_log(spark, sf_mid)
    counted = log.where((F.col("time_stamp") == "1111") & F.col("action_type").isin(1, 2, 3))
    true = {r.item_id: r["count"] for r in counted.groupBy("item_id").count().collect()}
    n = sum(true.values())
    kth = sorted(true.values(), reverse=True)[99]
    got = {r.item_id: r.n_events for r in approx.approx_hot_items(log).collect()}
    assert len(got) == 100
    for item, estimate in got.items():
        assert abs(true[item] - estimate) <= 0.001 * n
    for item, count in true.items():
        if count > 0.002 * n + kth:
            assert item in got


def test_approx_distinct_counts_within_five_percent(spark, sf_mid):
    log = tables.user_log(spark, sf_mid)
    info = tables.user_info(spark, sf_mid)
    exact = {r.gender_label: r.n_buyers for r in demographics.buyers_by_gender(log, info).collect()}
    est = {r.gender_label: r.n_buyers for r in approx.approx_buyers_by_gender(log, info).collect()}
    assert set(est) == {"man", "woman"}
    for label, count in exact.items():
        assert abs(est[label] - count) <= 0.05 * count
    per_seller = log.groupBy("seller_id").agg(F.count_distinct("user_id").alias("exact"))
    joined = approx.approx_distinct_users_per_seller(log).join(per_seller, "seller_id").collect()
    assert len(joined) == per_seller.count()
    for r in joined:
        assert r.n_users >= 1
        assert abs(r.n_users - r.exact) <= 0.05 * r.exact


def test_approx_buyers_is_exact_zero_without_buyers(spark):
    log = spark.createDataFrame([(1, 1, 1, 1, 1, "1111", 0)], schemas.USER_LOG)
    info = spark.createDataFrame([(1, 1, 1)], schemas.USER_INFO)
    assert [tuple(r) for r in approx.approx_buyers_by_gender(log, info).collect()] == [("man", 0), ("woman", 0)]


def test_activity_quantiles_rank_bounds(spark, sf_mid):
    log = tables.user_log(spark, sf_mid)
    counts = [r[0] for r in log.groupBy("user_id").count().select("count").collect()]
    u = len(counts)
    for r in approx.approx_user_activity_quantiles(log).collect():
        below = sum(1 for c in counts if c < r.n_events)
        at_most = sum(1 for c in counts if c <= r.n_events)
        assert r.n_events in counts
        assert below <= (r.probability + 0.01) * u
        assert at_most >= (r.probability - 0.01) * u


def test_sketches_on_tiny_and_empty_inputs(spark):
    from tests import fixture_data

    t = fixture_data.frames(spark)
    exact = [tuple(r) for r in approx.approx_hot_items(t["user_log"]).collect()]
    assert sorted(exact) == [(1, 100, 3), (2, 200, 3), (3, 201, 3), (4, 101, 2), (5, 300, 1)]
    empty = t["user_log"].limit(0)
    assert approx.approx_hot_items(empty).count() == 0
    assert approx.approx_distinct_users_per_seller(empty).count() == 0
    assert [tuple(r) for r in approx.approx_buyers_by_gender(empty, t["user_info"]).collect()] == [
        ("man", 0),
        ("woman", 0),
    ]


def test_small_sellers_are_counted_within_five_percent(spark):
    users = spark.range(20_000 * 12).select(F.col("id").alias("user_id"), (F.col("id") % 20_000).alias("seller_id"))
    counts = approx.approx_distinct_users_per_seller(users.union(users))
    assert counts.where("n_users <> 12").count() == 0
