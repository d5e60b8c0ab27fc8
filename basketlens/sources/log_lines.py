"""Parsing and loading of raw comma-separated log deliveries.

Delivered files arrive as text lines (file_name, line_no, line). A line is
split positionally on every comma, with no quote handling, into the seven
log fields. Integer fields are read after trimming spaces and become NULL
when they are not an optional minus sign and digits that fit the type; the
day text is kept exactly as delivered. Lines missing any of user, item,
category or seller are unusable and go to quarantine with their text.

Loading is idempotent per file: rows are written into folders keyed by the
delivered file with dynamic partition overwrite, and a ledger of finished
files is appended last. A rerun after a stop rewrites the unfinished files'
folders rather than adding their rows twice, and skips finished files. Each
delivery is written once: usable rows and quarantined lines lie in folders of
one table, and readers of either skip the other's.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketlens.functions.columns import parse_integer
from basketlens.sources import schemas, storage

HEADER = ",".join(schemas.LOG_COLUMNS)
_INTEGER_FIELDS = {
    "user_id": "bigint",
    "item_id": "bigint",
    "cat_id": "bigint",
    "seller_id": "bigint",
    "brand_id": "bigint",
    "action_type": "int",
}
REQUIRED = ("user_id", "item_id", "cat_id", "seller_id")
LOADED_COLUMNS = ("file_name", "line_no", *schemas.LOG_COLUMNS)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parses every non-skipped line into the seven fields plus ``usable``.

    One trailing carriage return is dropped; empty lines and header lines
    are skipped. Fields past the seventh are ignored; missing ones are NULL.
    """
    text = F.regexp_replace(F.col("line"), "\r\\z", "")
    kept = lines.select("file_name", "line_no", text.alias("text")).where(
        (F.col("text") != "") & (F.col("text") != F.lit(HEADER))
    )
    fields = F.split(F.col("text"), ",", -1)
    parsed = {}
    for i, name in enumerate(schemas.LOG_COLUMNS):
        raw = F.get(fields, i)
        parsed[name] = raw if name == "time_stamp" else parse_integer(raw, _INTEGER_FIELDS[name])
    out = kept.select("file_name", "line_no", "text", *[parsed[n].alias(n) for n in schemas.LOG_COLUMNS])
    usable = F.lit(True)
    for name in REQUIRED:
        usable = usable & F.col(name).isNotNull()
    return out.withColumn("usable", usable)


def scan_text_files(spark: SparkSession, path: str) -> DataFrame:
    """Reads raw comma-separated log files as (file_name, line_no, line)
    lines, ready for :func:`parse_lines`. ``file_name`` is the path below ``path``.

    Large files are read by several tasks, one for each block that Spark cuts
    them into. Lines are numbered within their block, and a block's first number
    follows from a count of the lines in the blocks before it, so a line's number
    does not depend on where the file was cut. That count is a scan of its own;
    should it have cut the files otherwise, the read fails and can be repeated.
    """
    block = ["file_name", "block"]
    lines = spark.read.option("recursiveFileLookup", True).text(path, lineSep="\n").select(
        F.substring_index("_metadata.file_path", f"{path.rstrip('/')}/", -1).alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("seen"),
        F.col("value").alias("line"),
    )
    earlier = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = lines.groupBy(*block).agg(F.count("*").alias("n")).select(*block, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    numbered = lines.withColumn("place", F.row_number().over(Window.partitionBy(*block).orderBy("seen")))
    start = F.coalesce("before", F.raise_error(F.lit("files were cut differently while they were counted; read them again")).cast("bigint"))
    return numbered.join(starts, block, "left").select("file_name", (start + F.col("place")).alias("line_no"), "line")


def usable_rows(parsed: DataFrame) -> DataFrame:
    return parsed.where("usable").select(*LOADED_COLUMNS)


def quarantined_rows(parsed: DataFrame) -> DataFrame:
    return parsed.where(~F.col("usable")).select("file_name", "line_no", F.col("text").alias("line"))


LOADED_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType())]
    + list(schemas.USER_LOG.fields)
)
LOG_LINES_INPUT = schemas.LOG_LINES
#: The stored table: usable rows without their text, and unusable lines with it.
STORED_SCHEMA = T.StructType([*LOADED_SCHEMA.fields, T.StructField("text", T.StringType()), T.StructField("usable", T.BooleanType())])
LEDGER_SCHEMA = T.StructType([T.StructField("file_name", T.StringType())])


def _read_stored(spark: SparkSession, table_path: str) -> DataFrame:
    if not storage.path_exists(spark, table_path):
        return spark.createDataFrame([], STORED_SCHEMA)
    return spark.read.schema(STORED_SCHEMA).parquet(table_path)


def read_loaded(spark: SparkSession, table_path: str) -> DataFrame:
    """The typed log rows written by :func:`load_log_lines`, in column order."""
    return usable_rows(_read_stored(spark, table_path))


def read_quarantine(spark: SparkSession, table_path: str) -> DataFrame:
    """The unusable lines written by :func:`load_log_lines`."""
    return quarantined_rows(_read_stored(spark, table_path))


def load_log_lines(
    spark: SparkSession,
    lines: DataFrame,
    table_path: str,
    ledger_path: str,
    follow_up: Callable[[DataFrame], None] | None = None,
) -> DataFrame:
    """Adds the lines of files not loaded before to the table, usable ones as
    typed rows and the others as quarantined text; returns the typed rows.

    Each delivered file is loaded at most once. ``follow_up`` gets the names of
    the new files once their rows are stored, and before they count as loaded:
    after a stop it is called for them again.
    """
    if storage.path_exists(spark, ledger_path):
        done = spark.read.schema(LEDGER_SCHEMA).parquet(ledger_path)
        lines = lines.join(done, "file_name", "left_anti")
    files = storage.materialise(lines.select("file_name").distinct())
    if files.take(1):
        rows = parse_lines(lines).withColumn("text", F.when(~F.col("usable"), F.col("text")))
        # Rebalance on the file so each task writes few folders; a large file is shared by several tasks.
        (
            rows.hint("rebalance", "file_name")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("usable", "file_name")
            .parquet(table_path)
        )
        if follow_up:
            follow_up(files)
        files.write.mode("append").parquet(ledger_path)
    return read_loaded(spark, table_path)
