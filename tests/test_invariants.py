"""Laws that hold between reports, and independence from partitioning."""

from __future__ import annotations

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from basketlens.functions import codes
from basketlens.operators import ranking
from basketlens.plans import activity, demographics, features, quality, rankings
from basketlens.sources import schemas, tables


@pytest.fixture(scope="module")
def log(spark, sf_mid):
    return tables.read_table(spark, sf_mid, "user_log")


@pytest.fixture(scope="module")
def info(spark, sf_mid):
    return tables.user_info(spark, sf_mid)


def _bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_default_dedication_columns_are_equal(log):
    rows = features.user_features(log).collect()
    assert rows
    assert all(r.dedicated_on_brand == r.dedicated_on_seller == r.dedicated_on_cat for r in rows)


def test_periods_split_total_for_well_formed_days(log):
    clean = log.where(F.col("time_stamp").rlike("^[0-9]{4}$") & (F.col("time_stamp") != "1000"))
    for r in features.pair_features(clean).collect():
        assert r.time3 + r.time4 == r.total_logs


def test_corrected_distinct_counts_are_bounded_by_purchases(log):
    for r in features.user_features(log, corrected=True).collect():
        assert 0 < r.purchase_rate <= 1
        for c in (r.dedicated_on_brand, r.dedicated_on_seller, r.dedicated_on_cat):
            assert 1 <= c


def test_young_sellers_never_exceed_the_exclusion_variant(log, info):
    day = log.where((F.col("time_stamp") == codes.SALE_DAY))
    young = cohorts_counts(day.where(F.col("action_type").isin(1, 2, 3)).join(
        info.where(F.col("age_range").isin(1, 2, 3) & F.col("gender").isNotNull()).select("user_id").distinct(),
        "user_id",
        "left_semi",
    ))
    wide = rankings.young_sellers_by_exclusion(log, info, k=10**6).collect()
    wide = {r.seller_id: r.n_events for r in wide}
    for seller, n in young.items():
        assert n <= wide.get(seller, 0)


def cohorts_counts(rows):
    return {r.seller_id: r["count"] for r in rows.groupBy("seller_id").count().collect()}


def test_hot_items_by_day_agrees_with_the_sale_day_report(log):
    by_day = rankings.hot_items_by_day(log).where(F.col("time_stamp") == "1111").drop("time_stamp")
    assert _bag(by_day) == _bag(rankings.hot_items(log))


def test_non_click_counts_cover_engagement_counts(log):
    engaged = {r.item_id: r.n_events for r in rankings.hot_items(log, k=10**6).collect()}
    wider = {r.item_id: r.n_events for r in rankings.hot_items_non_click(log, k=10**6).collect()}
    assert all(wider[i] >= n for i, n in engaged.items())


def test_per_day_gender_counts_match_the_sale_day_report(log, info):
    per_day = demographics.buyers_by_gender_per_day(log, info).where(F.col("time_stamp") == "1111")
    assert _bag(per_day.drop("time_stamp")) == _bag(demographics.buyers_by_gender(log, info))


def test_daily_counts_sum_to_the_log(log):
    total = activity.daily_action_counts(log).agg(F.sum("n_events")).first()[0]
    assert total == log.count()


def test_duplicates_agree_with_the_quality_report(log):
    dup = quality.duplicate_log_rows(log).agg(F.sum("n_copies") - F.count("*")).first()[0]
    report = {r.check: r.n_rows for r in quality.log_quality_report(log).collect()}
    assert dup == report["repeated_row"]


def test_matrix_has_one_row_per_pair_with_unique_profiles(spark, sf_mid, log):
    info = tables.user_info(spark, sf_mid).dropDuplicates(["user_id"])
    train = tables.train_pairs(spark, sf_mid)
    matrix = features.train_matrix(log, info, train)
    assert matrix.count() == train.count()


@pytest.mark.parametrize("partitions", [1, 13])
def test_results_do_not_depend_on_partitioning(log, info, partitions):
    moved = log.repartition(partitions)
    assert _bag(rankings.hot_items(moved)) == _bag(rankings.hot_items(log))
    assert _bag(demographics.buyers_by_age(moved, info)) == _bag(demographics.buyers_by_age(log, info))
    assert _bag(features.merchant_features(moved, log.limit(0).selectExpr(
        "user_id", "seller_id AS merchant_id", "1 AS label"))) == _bag(features.merchant_features(
            log, log.limit(0).selectExpr("user_id", "seller_id AS merchant_id", "1 AS label")))


rows_strategy = st.lists(
    st.tuples(
        st.integers(1, 6),
        st.integers(100, 108),
        st.sampled_from(["1111", "1110", " 1111", None]),
        st.sampled_from([0, 1, 2, 3, 9, None]),
    ),
    min_size=0,
    max_size=40,
)


@settings(max_examples=15, deadline=None)
@given(rows=rows_strategy, k=st.integers(1, 5))
def test_top_k_matches_brute_force(spark, rows, k):
    data = [(u, i, 1, i % 3, None, t, a) for u, i, t, a in rows]
    log = spark.createDataFrame(data, schemas.USER_LOG)
    got = [(r.rank, r.item_id, r.n_events) for r in rankings.hot_items(log, k=k).collect()]
    counts = {}
    for _, i, t, a in rows:
        if t == "1111" and a in (1, 2, 3):
            counts[i] = counts.get(i, 0) + 1
    ordered = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:k]
    assert sorted(got) == [(n + 1, i, c) for n, (i, c) in enumerate(ordered)]


def test_top_k_per_group_matches_brute_force(spark):
    rng = random.Random(11)
    data = [(rng.choice("abc"), rng.randint(1, 30), rng.randint(1, 9)) for _ in range(300)]
    df = spark.createDataFrame(data, "g string, key long, n long").groupBy("g", "key").agg(F.sum("n").alias("n"))
    got = {(r.g, r.rank, r.key) for r in ranking.top_k_per_group(df, ["g"], "n", "key", 4).collect()}
    want = set()
    for g in "abc":
        items = {}
        for gg, key, n in data:
            if gg == g:
                items[key] = items.get(key, 0) + n
        for pos, (key, _) in enumerate(sorted(items.items(), key=lambda kv: (-kv[1], kv[0]))[:4]):
            want.add((g, pos + 1, key))
    assert got == want


def test_period_filter_and_sort(spark):
    from basketlens.operators import filters

    data = [(1, 1, 1, 1, 1, t, 0) for t in ["0511", "511", " 0615", "0700", "0820", "1111", "", None, "x1"]]
    log = spark.createDataFrame(data, schemas.USER_LOG)
    got = sorted(r.time_stamp for r in filters.in_period(log, after=400, before=700).collect())
    assert got == [" 0615", "0511", "511"]
    assert filters.in_period(log, after=1000).count() == 1
    counts = spark.createDataFrame([(3, 2), (1, 5), (2, 5)], "key long, n long")
    assert [r.key for r in ranking.sort_by_count(counts, "n", "key").collect()] == [1, 2, 3]
