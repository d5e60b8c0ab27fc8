"""Physical plan shapes: pushed filters, partial top-k, no Python UDF."""

from __future__ import annotations

import re

import pytest

from basketlens.plans import activity, demographics, features, rankings
from basketlens.sources import tables


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def log(spark, sf_small):
    return tables.user_log(spark, sf_small)


@pytest.fixture(scope="module")
def info(spark, sf_small):
    return tables.user_info(spark, sf_small)


def test_ranking_is_a_take_ordered_with_pushed_filters(spark, sf_small, log):
    text = plan_text(rankings.hot_items(tables.read_table(spark, sf_small, "user_log")))
    assert "TakeOrderedAndProject" in text
    assert "PushedFilters: [IsNotNull(time_stamp), EqualTo(time_stamp,1111)" in text
    assert "ReadSchema: struct<item_id:bigint,time_stamp:string,action_type:int>" in text
    # Spreading a small input over the cores keeps the filters at the scan
    # and reads only the hash keys besides the needed columns.
    text_of_plan = plan_text(rankings.hot_items(log))
    assert "PushedFilters: [IsNotNull(time_stamp), EqualTo(time_stamp,1111)" in text_of_plan
    assert "ReadSchema: struct<item_id:bigint,time_stamp:string,action_type:int>" in text_of_plan


def test_per_group_top_k_limits_before_the_shuffle(log):
    text = plan_text(rankings.hot_items_by_day(log))
    assert "WindowGroupLimit" in text


@pytest.mark.parametrize(
    "build",
    [
        lambda log, info: rankings.young_sellers(log, info),
        lambda log, info: demographics.buyers_by_age(log, info),
        lambda log, info: activity.seller_conversion(log),
        lambda log, info: features.pair_features(log),
        lambda log, info: features.merchant_features(log, log.select("user_id").limit(0).selectExpr(
            "user_id", "user_id AS merchant_id", "1 AS label")),
    ],
)
def test_no_python_in_report_plans(log, info, build):
    text = plan_text(build(log, info))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "MapInPandas" not in text


def test_aggregations_combine_partially(log):
    text = plan_text(activity.seller_conversion(log))
    assert "partial_count" in text or "partial_sum" in text


def test_sales_are_summed_up_before_rows_are_repeated(spark, sf_small, log):
    text = plan_text(features.merchant_features(log, tables.train_pairs(spark, sf_small)))
    assert "Exchange" in text.partition("Expand")[2].partition("FileScan")[0]


@pytest.mark.parametrize(
    "build",
    [
        features.pair_features,
        lambda log: features.pair_features(log, corrected=True),
        activity.user_activity_summary,
    ],
)
def test_distinct_counts_per_key_shuffle_each_row_once(log, build):
    text = plan_text(build(log))
    assert "Expand" not in text and text.count("Exchange") == 1


@pytest.mark.parametrize("column", ["browse_days", "categories", "time2", "time3", "time4"])
def test_log_is_not_sorted_to_find_listed_pairs(spark, sf_small, log, info, column):
    matrix = features.train_matrix(log, info, tables.train_pairs(spark, sf_small))
    joins = [line for line in plan_text(matrix.select(column)).splitlines() if "LeftSemi" in line]
    assert joins and all("ShuffledHashJoin" in line for line in joins)


def test_a_longer_log_gives_more_parts_not_larger_ones(spark, sf_small, log, info):
    train = tables.train_pairs(spark, sf_small)
    for times in (1, 3):
        longer = log
        for _ in range(times - 1):
            longer = longer.unionByName(log)
        parts = tables.PARTS * times * log.rdd.getNumPartitions()
        plan = plan_text(features.train_matrix(longer, info, train))
        for keys in (r"user_id#\d+L?, seller_id#\d+L?", r"user_id#\d+L?"):
            assert re.search(rf"hashpartitioning\({keys}, {parts}\), REPARTITION_BY_NUM", plan), plan


def test_matrix_shuffles_each_log_row_once(spark, sf_small, log, info):
    """Rows for the pair features once; for the other features, only counts."""
    plan = plan_text(features.train_matrix(log, info, tables.train_pairs(spark, sf_small)).select("browse_days", "logs_per_purchase"))
    # The exchanges above each scan of the log, and whether rows are counted before them.
    above, found = [], []
    for line in plan.splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        above = [(d, node) for d, node in above if d < depth] + [(depth, line)]
        if "FileScan" in line and "user_log" in line:
            nodes = [node for _, node in above]
            first_count = max(i for i, node in enumerate(nodes) if "partial_" in node)
            found.append(sum("Exchange" in node for node in nodes[first_count:]))
    assert sorted(found) == [0, 1], plan
