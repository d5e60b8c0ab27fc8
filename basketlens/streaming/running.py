"""Running versions of the reports, kept current as log rows arrive.

Each report is a streaming aggregation at the finest grain its answer
needs (per item, per (day, user), ...), maintained in Spark's state store
and written through a batch-id keyed changelog (see :mod:`changelog`).
Rankings and distinct counts are finished when the current table is read:
distinct counts are counts of state rows, which keeps them exact, and late
rows simply update their own day's state.

Every ``*_stream`` function takes the arriving log as a streaming
DataFrame. The ``run_*`` functions run one over a source folder until
everything available is processed and return the current result; calling
them again with the same locations resumes from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketlens.functions import codes
from basketlens.functions.columns import count_when
from basketlens.operators import cohorts, filters, ranking
from basketlens.plans import demographics
from basketlens.sources import log_lines, schemas, storage, tables
from basketlens.streaming import changelog

_L = T.LongType()
_S = T.StringType()
_I = T.IntegerType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


ITEM_COUNTS = _schema(("item_id", _L), ("n_events", _L))
SELLER_COUNTS = _schema(("seller_id", _L), ("n_events", _L))
ITEM_DAY_COUNTS = _schema(("time_stamp", _S), ("item_id", _L), ("n_events", _L))
DAY_BUYERS = _schema(("time_stamp", _S), ("user_id", _L), ("n_purchases", _L))
DAY_ACTION_USERS = _schema(("time_stamp", _S), ("action_type", _I), ("user_id", _L), ("n", _L))
SELLER_DAY_USERS = _schema(("seller_id", _L), ("time_stamp", _S), ("user_id", _L), ("n", _L), ("purchases", _L))


def hot_item_counts_stream(log: DataFrame, day: str = codes.SALE_DAY) -> DataFrame:
    rows = filters.with_actions(filters.on_day(log, day), codes.ENGAGEMENT_ACTIONS)
    return rows.groupBy("item_id").agg(F.count("*").alias("n_events"))


def young_seller_counts_stream(log: DataFrame, info: DataFrame, day: str = codes.SALE_DAY) -> DataFrame:
    # The profiles are a fixed table: the cohort is derived once and
    # checkpointed, so micro-batches join against it without re-reading and
    # re-aggregating the profiles each time.
    young = storage.materialise(cohorts.users_with_ages(info, codes.YOUNG_AGES, require_gender=True))
    rows = filters.with_actions(filters.on_day(log, day), codes.ENGAGEMENT_ACTIONS)
    return rows.join(young, "user_id", "left_semi").groupBy("seller_id").agg(F.count("*").alias("n_events"))


def item_day_counts_stream(log: DataFrame) -> DataFrame:
    rows = filters.with_actions(log, codes.ENGAGEMENT_ACTIONS).where(F.col("time_stamp").isNotNull())
    return rows.groupBy("time_stamp", "item_id").agg(F.count("*").alias("n_events"))


def day_buyers_stream(log: DataFrame) -> DataFrame:
    rows = filters.with_action(log, codes.PURCHASE).where(F.col("time_stamp").isNotNull())
    return rows.groupBy("time_stamp", "user_id").agg(F.count("*").alias("n_purchases"))


def day_action_users_stream(log: DataFrame) -> DataFrame:
    return log.groupBy("time_stamp", "action_type", "user_id").agg(F.count("*").alias("n"))


def seller_day_users_stream(log: DataFrame) -> DataFrame:
    rows = filters.with_actions(log, codes.ENGAGEMENT_ACTIONS).where(F.col("time_stamp").isNotNull())
    return rows.groupBy("seller_id", "time_stamp", "user_id").agg(
        F.count("*").alias("n"), count_when(F.col("action_type") == codes.PURCHASE).alias("purchases")
    )


# Finishing the current tables into report rows ------------------------------


def hot_items_from_counts(counts: DataFrame, k: int = 100) -> DataFrame:
    return ranking.top_k(counts, "n_events", "item_id", k)


def young_sellers_from_counts(counts: DataFrame, k: int = 100) -> DataFrame:
    return ranking.top_k(counts, "n_events", "seller_id", k)


def buyers_by_gender_per_day_from_state(day_buyers: DataFrame, info: DataFrame) -> DataFrame:
    return demographics.gender_counts_per_day(day_buyers.select("time_stamp", "user_id"), info)


def daily_action_counts_from_state(state: DataFrame) -> DataFrame:
    return state.groupBy("time_stamp", "action_type").agg(
        F.sum("n").cast("long").alias("n_events"), F.count("*").alias("n_users")
    )


def seller_daily_engagement_from_state(state: DataFrame) -> DataFrame:
    return state.groupBy("seller_id", "time_stamp").agg(
        F.sum("n").cast("long").alias("n_events"),
        F.count("*").alias("n_users"),
        count_when(F.col("purchases") > 0).alias("n_buyers"),
    )


# Runs over a source folder ---------------------------------------------------


def _log(spark: SparkSession, data_dir: str, pattern: str | None) -> DataFrame:
    """The arriving log: files matching ``pattern`` in data_dir, or the
    user_log table of data_dir when no pattern is given."""
    if pattern:
        return changelog.log_stream(spark, data_dir, pattern)
    return changelog.table_stream(spark, data_dir, "user_log", schemas.USER_LOG)


# Version of the running reports' state layout. A stream restarts from its
# checkpoint only with the same aggregation, so a change to any state schema
# bumps this and starts fresh locations instead of failing on restart.
STATE_VERSION = "v1"


def _locations(spark: SparkSession, data_dir: str, name: str, root: str | None):
    base = root or storage.job_path(spark, data_dir, "streams", STATE_VERSION, name)
    return f"{base}/changes", f"{base}/checkpoint"


def _run_state(spark, stream_df, name, data_dir, root, keys, schema) -> DataFrame:
    changes, checkpoint = _locations(spark, data_dir, name, root)
    changelog.run_available(stream_df, name, changelog.batch_writer(changes), checkpoint)
    return changelog.current(spark, changes, keys, schema)


def run_hot_items(spark: SparkSession, data_dir: str, root: str | None = None, pattern: str | None = None) -> DataFrame:
    """Day-1111 hot items kept current over arriving log rows."""
    stream = hot_item_counts_stream(_log(spark, data_dir, pattern))
    counts = _run_state(spark, stream, "hot_items", data_dir, root, ["item_id"], ITEM_COUNTS)
    return hot_items_from_counts(counts)


def run_young_sellers(
    spark: SparkSession, data_dir: str, root: str | None = None, pattern: str | None = None
) -> DataFrame:
    """Day-1111 young-user seller ranking over arriving rows, profiles fixed."""
    info = tables.user_info(spark, data_dir)
    stream = young_seller_counts_stream(_log(spark, data_dir, pattern), info)
    counts = _run_state(spark, stream, "young_sellers", data_dir, root, ["seller_id"], SELLER_COUNTS)
    return young_sellers_from_counts(counts)


def run_item_day_counts(
    spark: SparkSession, data_dir: str, root: str | None = None, pattern: str | None = None
) -> DataFrame:
    """Engagement counts per (day, item), late rows updating past days."""
    stream = item_day_counts_stream(_log(spark, data_dir, pattern))
    return _run_state(spark, stream, "item_day_counts", data_dir, root, ["time_stamp", "item_id"], ITEM_DAY_COUNTS)


def run_day_buyers_by_gender(
    spark: SparkSession, data_dir: str, root: str | None = None, pattern: str | None = None
) -> DataFrame:
    """Distinct buyers per day and gender as purchases arrive, profiles fixed."""
    stream = day_buyers_stream(_log(spark, data_dir, pattern))
    state = _run_state(spark, stream, "day_buyers", data_dir, root, ["time_stamp", "user_id"], DAY_BUYERS)
    return buyers_by_gender_per_day_from_state(state, tables.user_info(spark, data_dir))


def run_daily_action_counts(
    spark: SparkSession, data_dir: str, root: str | None = None, pattern: str | None = None
) -> DataFrame:
    """Events and distinct users per (day, action) as the log arrives."""
    stream = day_action_users_stream(_log(spark, data_dir, pattern))
    keys = ["time_stamp", "action_type", "user_id"]
    state = _run_state(spark, stream, "day_action_users", data_dir, root, keys, DAY_ACTION_USERS)
    return daily_action_counts_from_state(state)


def run_seller_daily_engagement(
    spark: SparkSession, data_dir: str, root: str | None = None, pattern: str | None = None
) -> DataFrame:
    """Per-seller, per-day engagement for live dashboards."""
    stream = seller_day_users_stream(_log(spark, data_dir, pattern))
    keys = ["seller_id", "time_stamp", "user_id"]
    state = _run_state(spark, stream, "seller_day_users", data_dir, root, keys, SELLER_DAY_USERS)
    return seller_daily_engagement_from_state(state)


def run_load_log_lines(
    spark: SparkSession, data_dir: str, root: str | None = None, pattern: str | None = None
) -> DataFrame:
    """Loads raw log lines continuously into the typed log, quarantining
    unusable lines. Each micro-batch writes under its batch id, so a replay
    after a stop rewrites rather than repeats, and the checkpoint records
    which input was consumed."""
    base = root or storage.job_path(spark, data_dir, "streams", STATE_VERSION, "load_log_lines")
    typed, quarantine, checkpoint = f"{base}/typed", f"{base}/quarantine", f"{base}/checkpoint"
    lines = (
        changelog.log_stream(spark, data_dir, pattern, schema=log_lines.LOG_LINES_INPUT)
        if pattern
        else changelog.table_stream(spark, data_dir, "log_lines", log_lines.LOG_LINES_INPUT)
    )

    def load(batch: DataFrame, batch_id: int) -> None:
        parsed = log_lines.parse_lines(batch).persist()
        log_lines.usable_rows(parsed).write.mode("overwrite").parquet(f"{typed}/{changelog.BATCH_COL}={batch_id}")
        log_lines.quarantined_rows(parsed).write.mode("overwrite").parquet(
            f"{quarantine}/{changelog.BATCH_COL}={batch_id}"
        )
        parsed.unpersist()

    changelog.run_available(lines, "load_log_lines", load, checkpoint, output_mode="append")
    return changelog.appended(spark, typed, log_lines.LOADED_SCHEMA)


# Checking SQL (DuckDB) for the running results once all rows are in ---------

ITEM_DAY_COUNTS_SQL = """
SELECT time_stamp, item_id, count(*) AS n_events FROM user_log
WHERE action_type IN (1, 2, 3) AND time_stamp IS NOT NULL
GROUP BY time_stamp, item_id
"""
