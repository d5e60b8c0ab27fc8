"""Round trips through the stored tables and the text and CSV writers."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from basketlens.plans import demographics, rankings, storage as jobs
from basketlens.sources import schemas, sinks, storage
from tests import fixture_data

# Made-up rows with the day texts that trip partitioned storage.
ODD_DAYS = [
    (1, 1, 1, 1, 1, "1111", 2),
    (1, 1, 1, 1, 1, "1111", 2),
    (2, 2, 2, 2, None, " 1111", 1),
    (3, 3, 3, 3, 3, "", 0),
    (4, 4, 4, 4, 4, None, 3),
    (5, 5, 5, 5, 5, "511", None),
    (6, 6, 6, 6, 6, "0511", 9),
]


def _bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_log_by_day_round_trip_and_pruning(spark, scratch):
    path = os.path.join(scratch, "by_day")
    log = spark.createDataFrame(ODD_DAYS, schemas.USER_LOG)
    jobs.write_log_by_day(log, path)
    assert _bag(jobs.read_log_by_day(spark, path)) == _bag(log)
    day = jobs.read_log_by_day(spark, path, "1111")
    assert _bag(day) == _bag(log.where(F.col("time_stamp") == "1111"))
    plan = day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(time_stamp" in plan
    # Filtering the stored table on time_stamp, read with the day as text,
    # also reads one folder.
    direct = spark.read.schema(jobs.BY_DAY_SCHEMA).parquet(path).where(F.col("time_stamp") == "0511")
    assert "PartitionFilters: [isnotnull(time_stamp" in direct._jdf.queryExecution().executedPlan().toString()
    assert direct.count() == 1
    assert _bag(jobs.read_log_by_day(spark, path, "")) == _bag(log.where(F.col("time_stamp") == ""))
    # A rerun replaces rather than adds.
    jobs.write_log_by_day(log, path)
    assert jobs.read_log_by_day(spark, path).count() == len(ODD_DAYS)


def test_replace_with_day_is_staged_and_repeatable(spark, scratch):
    table = os.path.join(scratch, "day_only")
    log = spark.createDataFrame(ODD_DAYS, schemas.USER_LOG)
    sinks.write_table(log, table)
    first = _bag(jobs.replace_with_day(spark, table, table + "_staging"))
    assert first == _bag(log.where(F.col("time_stamp") == "1111"))
    assert not storage.path_exists(spark, table + "_staging")
    assert _bag(jobs.replace_with_day(spark, table, table + "_staging")) == first


def test_replace_with_day_resumes_from_a_finished_staged_copy(spark, scratch):
    table = os.path.join(scratch, "day_only_resume")
    staging = table + "_staging"
    log = spark.createDataFrame(ODD_DAYS, schemas.USER_LOG)
    # A previous run staged the day's rows and stopped while overwriting.
    sinks.write_table(log.where(F.col("time_stamp") == "1111"), staging)
    os.makedirs(table)
    result = jobs.replace_with_day(spark, table, staging)
    assert _bag(result) == _bag(log.where(F.col("time_stamp") == "1111"))
    # The staged copy is still there; later runs see the table's new rows, not its own.
    for item in (71, 72):
        changed = log.where(F.col("time_stamp") == "1111").withColumn("item_id", F.lit(item).cast("bigint"))
        sinks.write_table(changed, table)
        assert _bag(jobs.replace_with_day(spark, table, staging)) == _bag(changed)


def test_rank_report_and_pair_lines(spark, scratch):
    t = fixture_data.frames(spark)
    ranked = rankings.hot_items(t["user_log"])
    report = os.path.join(scratch, "report_rank")
    pairs = os.path.join(scratch, "report_pairs")
    sinks.write_rank_report(ranked, report, "item_id", "n_events")
    sinks.write_pair_lines(ranked, pairs, "item_id", "n_events")
    files = [f for f in os.listdir(report) if f.startswith("part-")]
    assert len(files) == 1
    with open(os.path.join(report, files[0]), encoding="utf-8") as fh:
        lines = fh.read().splitlines()
    assert lines == ["排名1:100,共计3次", "排名2:200,共计3次", "排名3:201,共计3次", "排名4:101,共计2次", "排名5:300,共计1次"]
    assert [r.value for r in spark.read.text(pairs).collect()] == ["(100,3)", "(200,3)", "(201,3)", "(101,2)", "(300,1)"]


def test_count_writers(spark, scratch):
    t = fixture_data.frames(spark)
    by_age = demographics.buyers_by_age(t["user_log"], t["user_info"])
    path = os.path.join(scratch, "report_age")
    sinks.write_count_lines(by_age, path, "n_buyers", "band_order")
    assert [r.value for r in spark.read.text(path).collect()] == ["1", "1", "1", "0", "0", "0", "2"]
    by_gender = demographics.buyers_by_gender_by_exclusion(t["user_log"], t["user_info"])
    split = os.path.join(scratch, "report_gender")
    sinks.write_split_counts(by_gender, split, "gender_label", "n_buyers")
    assert sorted(f for f in os.listdir(split) if not f.startswith(".")) == [
        "_SUCCESS",
        "gender_label=man",
        "gender_label=woman",
    ]
    assert spark.read.text(os.path.join(split, "gender_label=man")).first().value == "3"


def test_csv_round_trip(spark, scratch):
    preds = spark.createDataFrame([(1, 500, 0.25), (3, 500, None)], "user_id long, merchant_id long, prob float")
    path = os.path.join(scratch, "preds_csv")
    sinks.write_csv(preds, path)
    header = [
        open(os.path.join(path, f), encoding="utf-8").readline().strip()
        for f in os.listdir(path)
        if f.startswith("part-") and os.path.getsize(os.path.join(path, f)) > 0
    ]
    assert set(header) == {"user_id,merchant_id,prob"}
    back = spark.read.option("header", True).schema("user_id long, merchant_id long, prob float").csv(path)
    assert _bag(back) == _bag(preds)


def test_overwrite_from_itself_with_any_query(spark, scratch):
    table = os.path.join(scratch, "purchases_only")
    log = spark.createDataFrame(ODD_DAYS, schemas.USER_LOG)
    sinks.write_table(log, table)
    result = jobs.overwrite_from_itself(
        spark, table, table + "_staging", lambda df: df.where(F.col("action_type") == 2).dropDuplicates()
    )
    assert _bag(result) == [(1, 1, 1, 1, 1, "1111", 2)]
    assert not storage.path_exists(spark, table + "_staging")
