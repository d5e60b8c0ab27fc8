"""Readers for the input tables.

Each table lives as ``<data_dir>/<name>.parquet`` (a file or a folder of part
files). Readers always apply the declared schema from :mod:`schemas`, so
column pruning and filter pushdown reach the Parquet scan and no schema
inference pass runs over the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketlens.sources import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Reads one input table with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))


def user_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The behaviour log, the one large fact table."""
    return read_table(spark, data_dir, "user_log")


#: Parts to make of each one read, which holds 128 MB of a file at most by default.
PARTS = 16


def parts(rows: DataFrame) -> int:
    """Into how many parts to deal a table, so that a task can sort one in memory."""
    return PARTS * rows.rdd.getNumPartitions()


def dealt(rows: DataFrame, *keys: str) -> DataFrame:
    """Deals a table's rows out by some keys, into parts that a task can sort in
    memory. Their number grows with the table, their size hardly does."""
    return rows.repartition(parts(rows), *keys)


def user_info(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "user_info")


def train_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "train_pairs")


def test_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "test_pairs")


def log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "log_lines")


def read_csv_header(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Reads comma-separated files with a header line.

    With a schema, fields are typed on read and an unparsable field becomes
    NULL; without one, every column is a string and an empty field is NULL. Every
    other text is kept exactly, with its spaces, quotes and line breaks.
    """
    reader = spark.read.options(header=True, mode="PERMISSIVE", multiLine=schema is None, escape='"')
    reader = reader.options(ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Reads comma-separated files with a header and inferred column types.

    Inference costs a full pass over the input; prefer :func:`read_csv_header`
    with a schema for large inputs.
    """
    return spark.read.options(header=True, inferSchema=True).csv(path)


def load_csv_table(
    spark: SparkSession,
    csv_path: str,
    schema,
    table_path: str,
    mode: str = "append",
    partition_by: list[str] | None = None,
) -> DataFrame:
    """Reads header-led comma-separated files with a declared schema (an
    unparsable field reads as NULL) and appends them to a Parquet table,
    optionally split into folders by ``partition_by`` for partition
    pruning. Returns the table."""
    rows = read_csv_header(spark, csv_path, schema)
    writer = rows.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(table_path)
    return spark.read.schema(schema).parquet(table_path)
