"""Writers for reports, pair lists, counts, predictions and tables.

Ranked reports are small (top-k rows), so they are written as one text file
in rank order; everything else is written in parallel by the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.functions import columns


def _write_lines(lines: DataFrame, path: str, order: str) -> None:
    (
        lines.coalesce(1)
        .sortWithinPartitions(order)
        .select("value")
        .write.mode("overwrite")
        .option("encoding", "UTF-8")
        .text(path)
    )


def write_rank_report(ranked: DataFrame, path: str, key: str, count: str, rank: str = "rank") -> None:
    """One UTF-8 text file in rank order, each line 排名{rank}:{id},共计{count}次."""
    lines = ranked.select(
        F.col(rank), columns.format_rank_line(F.col(rank), F.col(key), F.col(count)).alias("value")
    )
    _write_lines(lines, path, rank)


def write_pair_lines(ranked: DataFrame, path: str, key: str, count: str, rank: str = "rank") -> None:
    """One text file in rank order, each line ({id},{count})."""
    lines = ranked.select(F.col(rank), columns.format_pair_line(F.col(key), F.col(count)).alias("value"))
    _write_lines(lines, path, rank)


def write_labelled_counts(counts: DataFrame, path: str, label: str, count: str, order: Column) -> None:
    """One text file, each line {label}:{count}, in the given order."""
    lines = counts.select(
        order.alias("line_order"),
        F.concat_ws(":", F.col(label), F.col(count).cast("string")).alias("value"),
    )
    _write_lines(lines, path, "line_order")


def write_count_lines(counts: DataFrame, path: str, count: str, order: str) -> None:
    """One text file of bare counts, one per line, in the given order."""
    lines = counts.select(F.col(order), F.col(count).cast("string").alias("value"))
    _write_lines(lines, path, order)


def write_split_counts(counts: DataFrame, path: str, split_by: str, count: str) -> None:
    """Each group's bare count in its own output folder (``split_by=<value>``)."""
    (
        counts.select(F.col(split_by), F.col(count).cast("string").alias("value"))
        .coalesce(1)
        .write.mode("overwrite")
        .partitionBy(split_by)
        .text(path)
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Comma-separated files with a header line, written by the executors."""
    df.write.mode("overwrite").option("header", True).csv(path)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replaces a Parquet table with the frame's rows."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
