"""Jobs that keep the log as stored tables.

* the typed load of raw deliveries, with quarantine (see sources.log_lines);
* the item rankings of the days that late deliveries touch;
* the log stored split by day, so a one-day report reads only that day;
* the replacement of a stored log with one day's rows, staged first.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketlens.functions import codes
from basketlens.operators import filters, ranking
from basketlens.sources import log_lines, schemas, sinks, storage, tables

# The exact day text kept beside the time_stamp folder key: folder names
# round-trip every text except the empty one, which reads back as NULL.
DAY_TEXT = "time_stamp_text"
BY_DAY_SCHEMA = T.StructType(
    [f for f in schemas.USER_LOG.fields if f.name != "time_stamp"]
    + [T.StructField(DAY_TEXT, T.StringType()), T.StructField("time_stamp", T.StringType())]
)


def write_log_by_day(log: DataFrame, table_path: str) -> None:
    """Stores the log split into one folder per time_stamp text, replacing
    any earlier content.

    Readers that filter the stored table on time_stamp, reading it with
    ``BY_DAY_SCHEMA`` so the folder key stays text ('0511' is not 511), read
    only that day's folder (partition pruning). The exact text also stays in the data files
    as time_stamp_text, constant within a folder and so nearly free, because
    an empty day text and a NULL day share the default folder. A rebalance
    on the day before the write lets adaptive execution pack small days into
    one task and split the peak day over several, so each task writes a few
    well-sized files instead of one small file per day it happens to hold.
    """
    with_text = log.withColumn(DAY_TEXT, F.col("time_stamp"))
    sinks.write_table(with_text.hint("rebalance", "time_stamp"), table_path, ["time_stamp"])


def read_log_by_day(spark: SparkSession, table_path: str, day: str | None = None) -> DataFrame:
    """Reads the day-split log with its exact day texts; with a day, only
    that day's folder is read and only rows whose text equals the day are
    kept."""
    df = spark.read.schema(BY_DAY_SCHEMA).parquet(table_path)
    if day is not None:
        # An empty day text is stored in the default (NULL) folder.
        folder = F.col("time_stamp").isNull() if day == "" else F.col("time_stamp") == F.lit(day)
        df = df.where(folder & (F.col(DAY_TEXT) == F.lit(day)))
    return df.select(*[F.col(DAY_TEXT).alias(c) if c == "time_stamp" else F.col(c) for c in schemas.LOG_COLUMNS])


def overwrite_from_itself(
    spark: SparkSession,
    table_path: str,
    staging_path: str,
    query: Callable[[DataFrame], DataFrame],
    schema: T.StructType = schemas.USER_LOG,
) -> DataFrame:
    """Replaces a Parquet table with a query over that same table.

    Spark cannot overwrite a table it is reading, so the query's result is
    staged first and the table is overwritten from the staged copy; the
    staged copy is removed only after the overwrite succeeds. If the table
    itself is unfinished, an earlier run stopped while replacing it; that run's
    staged copy is then the source, and it stays for the operator to remove. A
    finished table is always staged afresh, over any older copy.
    """
    staged_now = False
    if storage.is_complete(spark, table_path) or not storage.is_complete(spark, staging_path):
        current = spark.read.schema(schema).parquet(table_path)
        sinks.write_table(query(current), staging_path)
        staged_now = True
    staged = spark.read.schema(schema).parquet(staging_path)
    sinks.write_table(staged, table_path)
    if staged_now:
        storage.delete_path(spark, staging_path)
    return spark.read.schema(schema).parquet(table_path)


def replace_with_day(
    spark: SparkSession, table_path: str, staging_path: str, day: str = codes.SALE_DAY
) -> DataFrame:
    """Replaces a stored log table with its rows of one day (see
    :func:`overwrite_from_itself`)."""
    return overwrite_from_itself(spark, table_path, staging_path, lambda log: filters.on_day(log, day))


LATE_RANKS = T.StructType(
    [
        T.StructField("time_stamp", T.StringType()),
        T.StructField("rank", T.IntegerType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("n_events", T.LongType()),
        T.StructField("n_late", T.LongType()),
    ]
)


def hot_items_with_late_rows(log: DataFrame, late: DataFrame, days: DataFrame, k: int = 100) -> DataFrame:
    """The top items of each of the ``days`` over the log and the late rows
    together, and how many of an item's events came late."""
    columns = ["time_stamp", "item_id", "action_type"]
    both = log.select(*columns, F.lit(0).alias("late")).union(late.select(*columns, F.lit(1).alias("late")))
    rows = filters.with_actions(both, codes.ENGAGEMENT_ACTIONS).join(days, "time_stamp", "left_semi")
    counts = rows.groupBy("time_stamp", "item_id").agg(F.count("*").alias("n_events"), F.sum("late").alias("n_late"))
    return ranking.top_k_per_group(counts, ["time_stamp"], "n_events", "item_id", k).select(*LATE_RANKS.names)


def backfill_late_files(spark: SparkSession, log: DataFrame, files_path: str, target_dir: str) -> DataFrame:
    """Adds late text files under ``files_path`` to the stored log and ranks the
    items of the days they touch anew; returns the stored rankings of all days
    touched so far.

    ``target_dir`` keeps the delivered rows with their quarantine, the ledger of
    finished files, and the rankings in a folder for each day. Other days'
    folders stay as they are. Files count as finished only when their days are
    ranked, so a rerun after a stop neither loses nor repeats anything.
    """
    stored, ranks = f"{target_dir}/lines", f"{target_dir}/rankings"

    def rank_touched_days(files: DataFrame) -> None:
        late = log_lines.read_loaded(spark, stored)
        days = late.join(files, "file_name", "left_semi").select("time_stamp").where("time_stamp is not null").distinct()
        # Day texts can be empty or long; a checksum always makes a folder name.
        fresh = hot_items_with_late_rows(log, late, days).withColumn("day", F.md5("time_stamp"))
        fresh.hint("rebalance", "day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(ranks)

    log_lines.load_log_lines(spark, log_lines.scan_text_files(spark, files_path), stored, f"{target_dir}/ledger", rank_touched_days)
    if not storage.path_exists(spark, ranks):
        return spark.createDataFrame([], LATE_RANKS)
    return spark.read.schema(LATE_RANKS).parquet(ranks).select(*LATE_RANKS.names)


# Jobs over an input folder -------------------------------------------------


def log_by_day_table(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Stores the log split by day and returns the stored rows."""
    path = table_path or storage.job_path(spark, data_dir, "tables", "user_log_by_day")
    write_log_by_day(tables.user_log(spark, data_dir), path)
    return read_log_by_day(spark, path)


def overwrite_log_with_day(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Loads the log into a typed table, then replaces it with the sale
    day's rows through a staged copy."""
    path = table_path or storage.job_path(spark, data_dir, "tables", "user_log_day_only")
    sinks.write_table(tables.user_log(spark, data_dir), path)
    return replace_with_day(spark, path, path + "_staging")


# Version of the line parser's output. Files are loaded once, so a change to
# the parsing rules loads into a fresh table instead of keeping rows parsed
# by the old rules.
PARSER_VERSION = "v2"


def load_log_lines_job(spark: SparkSession, data_dir: str, target_dir: str | None = None) -> DataFrame:
    """Loads every delivered file of log_lines once into the typed log table,
    with unusable lines quarantined; returns the table's rows."""
    root = target_dir or storage.job_path(spark, data_dir, "tables", "delivered_log", PARSER_VERSION)
    return log_lines.load_log_lines(spark, tables.log_lines(spark, data_dir), f"{root}/lines", f"{root}/ledger")


# Checking SQL (DuckDB) over views named after the input tables -------------

LOG_BY_DAY_TABLE_SQL = """
SELECT user_id, item_id, cat_id, seller_id, brand_id, time_stamp, action_type FROM user_log
"""

OVERWRITE_LOG_WITH_DAY_SQL = """
SELECT user_id, item_id, cat_id, seller_id, brand_id, time_stamp, action_type FROM user_log
WHERE time_stamp = '1111'
"""


def _int_field(i: int, type_name: str) -> str:
    f = f"trim(split_part_list[{i}])"
    return f"CASE WHEN regexp_full_match({f}, '-?[0-9]+') THEN TRY_CAST({f} AS {type_name}) END"


LOAD_LOG_LINES_SQL = f"""
WITH t AS (
  SELECT file_name, line_no, regexp_replace(line, '\\r$', '') AS text FROM log_lines
), s AS (
  SELECT file_name, line_no, string_split(text, ',') AS split_part_list FROM t
  WHERE text <> '' AND text <> '{log_lines.HEADER}'
), p AS (
  SELECT file_name, line_no,
         {_int_field(1, 'BIGINT')} AS user_id, {_int_field(2, 'BIGINT')} AS item_id,
         {_int_field(3, 'BIGINT')} AS cat_id, {_int_field(4, 'BIGINT')} AS seller_id,
         {_int_field(5, 'BIGINT')} AS brand_id, split_part_list[6] AS time_stamp,
         {_int_field(7, 'INTEGER')} AS action_type
  FROM s
)
SELECT * FROM p
WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND cat_id IS NOT NULL AND seller_id IS NOT NULL
"""
