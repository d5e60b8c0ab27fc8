"""Repaired logs, profiles and CSV loads, with answers worked out by hand."""

from __future__ import annotations

import os

from basketlens.plans import activity, repairs
from basketlens.sources import schemas
from tests.conftest import rows_of_spark


def log_of(spark, *rows):
    """Made-up rows of user, item, brand, day and action."""
    return spark.createDataFrame([(u, i, 1, 1, b, d, a) for u, i, b, d, a in rows], schemas.USER_LOG)


def short(df):
    return sorted(((r.user_id, r.item_id, r.brand_id, r.time_stamp, r.action_type) for r in df.collect()), key=repr)


def test_days_and_brands_are_repaired(spark):
    log = log_of(
        spark,
        (1, 10, None, "511", 2), (1, 10, None, "511", 2), (2, 10, 7, " 0511 ", None),
        (3, 20, 5, "0000", 1), (3, 20, None, "0229", 9),
        (4, 30, 5, "1111", 1), (4, 30, 6, "1111", 1), (4, 30, None, "1111", 1),
        (5, 40, None, "1131", 0), (5, 40, None, "", 0), (5, 40, None, None, 0), (5, 40, None, "11111", 0),
    )
    repaired, quarantined = repairs.repair_log(log)
    assert short(repaired) == [
        (1, 10, 7, "0511", 2), (1, 10, 7, "0511", 2), (2, 10, 7, "0511", None), (3, 20, 5, "0229", 9),
        (4, 30, 5, "1111", 1), (4, 30, 6, "1111", 1), (4, 30, None, "1111", 1),
    ]
    assert sorted(str(r.time_stamp) for r in quarantined.collect()) == ["", "0000", "11111", "1131", "None"]
    assert repaired.columns == quarantined.columns == log.columns


def test_profiles_agree_or_are_unknown(spark):
    info = spark.createDataFrame([(1, 3, None), (1, None, 1), (2, 3, 0), (2, 4, 0), (3, 0, 2), (4, 9, 0), (4, 9, 1)], schemas.USER_INFO)
    once = repairs.one_profile_per_user(info)
    assert rows_of_spark(once) == [(1, 3, 1), (2, 0, 0), (3, 0, 2), (4, 0, 2)]
    assert rows_of_spark(repairs.one_profile_per_user(once)) == rows_of_spark(once)


def test_csv_files_are_typed_and_described(spark, scratch):
    files = os.path.join(scratch, "csv_load")
    for name, text in {
        "user_info": "gender,user_id,age_range\n1,5,\n,6, 3\n1,5,\n",
        "user_log": 'user_id,item_id,cat_id,seller_id,brand_id,time_stamp,action_type\n1,2,3,4,,"05,""1\n1",2\n1,2,3,4,, 511,2\n',
        "train_pairs": "user_id,merchant_id,label\n",
    }.items():
        os.makedirs(os.path.join(files, name))
        with open(os.path.join(files, name, "part.csv"), "w", encoding="utf-8") as fh:
            fh.write(text)
    target = os.path.join(scratch, "csv_tables")
    for _ in range(2):
        found = {(r.table_name, r.column_name): tuple(r)[2:] for r in repairs.load_csv_files(spark, files, ["user_info", "user_log", "train_pairs"], target).collect()}
    assert len(found) == 13
    assert found["user_info", "age_range"] == (3, 2, 1, "other") and found["user_info", "gender"] == (3, 1, 1, "integer")
    assert found["user_log", "time_stamp"] == (2, 0, 2, "other") and found["user_log", "brand_id"] == (2, 2, 0, "none")
    assert found["train_pairs", "label"] == (0, 0, 0, "none")
    info = spark.read.parquet(f"{target}/user_info.parquet")
    assert info.columns == schemas.USER_INFO.names and rows_of_spark(info) == [(5, None, 1), (5, None, 1), (6, 3, None)]
    assert {r.time_stamp for r in spark.read.parquet(f"{target}/user_log.parquet").collect()} == {'05,"1\n1', " 511"}


def test_retention_has_cells_without_buyers(spark):
    log = log_of(spark, (1, 1, 1, "511", 2), (1, 1, 1, "0530", 2), (1, 1, 1, " 0701", 2), (2, 1, 1, "0501", 2), (3, 1, 1, "0610", 2), (4, 1, 1, "1" * 400, 2), (4, 1, 1, "0501", 0))
    assert rows_of_spark(activity.buyer_retention_by_month(log)) == [
        (5, 5, 2, 2, 1.0), (5, 6, 2, 0, 0.0), (5, 7, 2, 1, 0.5), (6, 6, 1, 1, 1.0), (6, 7, 1, 0, 0.0),
    ]


def test_lead_counts_calendar_days(spark):
    sale = [(u, 1, 1, "1111", 2) for u in (1, 1, 2, 3, 4, 5)]
    log = log_of(spark, *sale, (1, 1, 1, "1110", None), (2, 1, 1, "0511", 0), (2, 1, 1, "1001", 3), (3, 1, 1, "511", 1), (3, 1, 1, "0229", 1), (4, 1, 1, "1112", 1), (5, 2, 1, "1110", 1))
    assert rows_of_spark(activity.promotion_purchase_lead(log)) == [(0, 3, 0), (1, 1, 0), (184, 1, 1)]
