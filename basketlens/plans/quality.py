"""Data-quality checks on the log, the profiles and the pair lists.

They tell whether a load is fit for the reports before the reports run:
defect counts, exact duplicate rows, disagreeing duplicate profiles, users
missing on either side, and pairs that the log never saw.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.functions.columns import FOUR_DIGITS, count_when
from basketlens.functions import codes
from basketlens.sources import schemas, tables


def duplicate_log_rows(log: DataFrame) -> DataFrame:
    """Every log row that occurs more than once, with its number of copies.

    Rows are compared on all seven columns, NULL equal to NULL.
    """
    return (
        log.groupBy(*schemas.LOG_COLUMNS)
        .agg(F.count("*").alias("n_copies"))
        .where(F.col("n_copies") >= 2)
    )


def log_quality_report(log: DataFrame) -> DataFrame:
    """One row per defect check with the number of log rows failing it.

    Checks: null_brand, null_time_stamp, bad_time_stamp (not exactly four
    digits), null_action, unknown_action (not 0-3), repeated_row (rows
    beyond the first copy of an identical row).

    Every check depends on the row alone, so all six come from one grouping
    of the log by all its columns: each distinct row carries its number of
    copies, a check adds the copies of the rows failing it, and the repeats
    are the copies beyond the first. The log is scanned once.
    """
    ts = F.col("time_stamp")
    action = F.col("action_type")
    rows = log.groupBy(*schemas.LOG_COLUMNS).agg(F.count("*").alias("copies"))
    failing = {
        "null_brand": F.col("brand_id").isNull(),
        "null_time_stamp": ts.isNull(),
        "bad_time_stamp": ts.isNotNull() & ~ts.rlike(FOUR_DIGITS),
        "null_action": action.isNull(),
        "unknown_action": action.isNotNull() & ~action.isin(*codes.KNOWN_ACTIONS),
    }
    totals = rows.agg(
        *[F.sum(F.when(cond, F.col("copies")).otherwise(0)).alias(name) for name, cond in failing.items()],
        F.sum(F.col("copies") - 1).alias("repeated_row"),
    )
    checks = [*failing, "repeated_row"]
    return totals.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("check"), F.coalesce(F.col(c), F.lit(0)).cast("long").alias("n_rows"))
                    for c in checks
                ]
            )
        ).alias("c")
    ).select("c.check", "c.n_rows")


def duplicate_profiles(info: DataFrame) -> DataFrame:
    """Users with two or more profile rows, with the number of distinct
    (age, gender) versions among them (NULL counting as a value)."""
    return (
        info.groupBy("user_id")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct(F.struct("age_range", "gender")).alias("n_versions"),
        )
        .where(F.col("n_rows") >= 2)
        .withColumn("conflicting", F.col("n_versions") > 1)
    )


def profile_coverage(log: DataFrame, info: DataFrame) -> DataFrame:
    """Users present in only one of log and profiles: 'no_profile' for log
    users without a profile row, 'no_events' for profiled users with no log
    row, with the row counts on each side."""
    events = log.groupBy("user_id").agg(F.count("*").alias("n_events"))
    profiles = info.groupBy("user_id").agg(F.count("*").alias("n_profile_rows"))
    both = events.join(profiles, "user_id", "full_outer")
    return both.where(F.col("n_events").isNull() | F.col("n_profile_rows").isNull()).select(
        "user_id",
        F.when(F.col("n_profile_rows").isNull(), F.lit("no_profile")).otherwise(F.lit("no_events")).alias(
            "status"
        ),
        F.coalesce("n_events", F.lit(0)).cast("long").alias("n_events"),
        F.coalesce("n_profile_rows", F.lit(0)).cast("long").alias("n_profile_rows"),
    )


def pairs_without_events(train: DataFrame, test: DataFrame, log: DataFrame) -> DataFrame:
    """Train or test pairs whose user never acted with that merchant, and
    whether the user has any log row at all."""
    pairs = train.select(F.lit("train").alias("source"), "user_id", "merchant_id").unionByName(
        test.select(F.lit("test").alias("source"), "user_id", "merchant_id")
    )
    log_pairs = log.select("user_id", F.col("seller_id").alias("merchant_id")).distinct()
    log_users = log_pairs.select("user_id").distinct().withColumn("user_has_events", F.lit(True))
    missing = pairs.join(log_pairs, ["user_id", "merchant_id"], "left_anti")
    return missing.join(log_users, "user_id", "left").select(
        "source", "user_id", "merchant_id", F.coalesce("user_has_events", F.lit(False)).alias("user_has_events")
    )


# Jobs over an input folder -------------------------------------------------


def log_quality_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return log_quality_report(tables.user_log(spark, data_dir))


def duplicate_log_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_log_rows(tables.user_log(spark, data_dir))


def duplicate_profiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_profiles(tables.user_info(spark, data_dir))


def profile_coverage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile_coverage(tables.user_log(spark, data_dir), tables.user_info(spark, data_dir))


def pairs_without_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return pairs_without_events(
        tables.train_pairs(spark, data_dir),
        tables.test_pairs(spark, data_dir),
        tables.user_log(spark, data_dir),
    )


# Checking SQL (DuckDB) over views named after the input tables -------------

LOG_QUALITY_REPORT_SQL = """
SELECT 'null_brand' AS "check", count(*) FILTER (WHERE brand_id IS NULL) AS n_rows FROM user_log
UNION ALL SELECT 'null_time_stamp', count(*) FILTER (WHERE time_stamp IS NULL) FROM user_log
UNION ALL SELECT 'bad_time_stamp',
  count(*) FILTER (WHERE time_stamp IS NOT NULL AND NOT regexp_full_match(time_stamp, '[0-9]{4}')) FROM user_log
UNION ALL SELECT 'null_action', count(*) FILTER (WHERE action_type IS NULL) FROM user_log
UNION ALL SELECT 'unknown_action',
  count(*) FILTER (WHERE action_type IS NOT NULL AND action_type NOT IN (0, 1, 2, 3)) FROM user_log
UNION ALL SELECT 'repeated_row', (SELECT count(*) FROM user_log) - (SELECT count(*) FROM (SELECT DISTINCT * FROM user_log))
"""

DUPLICATE_LOG_ROWS_SQL = """
SELECT user_id, item_id, cat_id, seller_id, brand_id, time_stamp, action_type, count(*) AS n_copies
FROM user_log
GROUP BY user_id, item_id, cat_id, seller_id, brand_id, time_stamp, action_type
HAVING count(*) >= 2
"""

DUPLICATE_PROFILES_SQL = """
SELECT user_id, count(*) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT age_range, gender FROM user_info x WHERE x.user_id = i.user_id)) AS n_versions,
       (SELECT count(*) FROM (SELECT DISTINCT age_range, gender FROM user_info x WHERE x.user_id = i.user_id)) > 1 AS conflicting
FROM user_info i GROUP BY user_id HAVING count(*) >= 2
"""

PROFILE_COVERAGE_SQL = """
WITH e AS (SELECT user_id, count(*) AS n FROM user_log GROUP BY user_id),
     p AS (SELECT user_id, count(*) AS n FROM user_info GROUP BY user_id)
SELECT e.user_id, 'no_profile' AS status, e.n AS n_events, 0::BIGINT AS n_profile_rows
FROM e WHERE e.user_id NOT IN (SELECT user_id FROM p)
UNION ALL
SELECT p.user_id, 'no_events', 0::BIGINT, p.n FROM p WHERE p.user_id NOT IN (SELECT user_id FROM e)
"""

PAIRS_WITHOUT_EVENTS_SQL = """
WITH pairs AS (
  SELECT 'train' AS source, user_id, merchant_id FROM train_pairs
  UNION ALL SELECT 'test', user_id, merchant_id FROM test_pairs
)
SELECT source, user_id, merchant_id,
       user_id IN (SELECT user_id FROM user_log) AS user_has_events
FROM pairs p
WHERE NOT EXISTS (SELECT 1 FROM user_log l WHERE l.user_id = p.user_id AND l.seller_id = p.merchant_id)
"""
