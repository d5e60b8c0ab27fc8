"""Top-k selection and rank numbering.

Ties are broken by key ascending, so results are deterministic. A global
top-k is an ``orderBy(...).limit(k)``: Spark plans it as
``TakeOrderedAndProject``, keeping only k rows per partition before one
small merge, and numbers the at most k survivors afterwards. A top-k per
group is a ``row_number() <= k`` filter, which Spark plans with a partial
``WindowGroupLimit`` before the shuffle, so a hot group ships at most k rows
per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sort_by_count(counts: DataFrame, by: str, key: str) -> DataFrame:
    """All rows by descending ``by``, ties by ``key`` ascending (a global
    range-partitioned sort; use :func:`top_k` when only the head is needed)."""
    return counts.orderBy(F.col(by).desc(), F.col(key).asc())


def top_k(counts: DataFrame, by: str, key: str, k: int = 100, rank_col: str = "rank") -> DataFrame:
    """The k rows with the largest ``by``, ties by ``key`` ascending, numbered
    1..k in that order; rank is the first column."""
    order = [F.col(by).desc(), F.col(key).asc()]
    top = counts.orderBy(*order).limit(k)
    ranked = top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select(rank_col, *[c for c in counts.columns])


def top_k_per_group(
    counts: DataFrame,
    groups: Sequence[str],
    by: str,
    key: str,
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """The k rows with the largest ``by`` within each group, ties by ``key``
    ascending, numbered 1..k per group."""
    w = Window.partitionBy(*groups).orderBy(F.col(by).desc(), F.col(key).asc())
    return (
        counts.withColumn(rank_col, F.row_number().over(w).cast("int"))
        .where(F.col(rank_col) <= k)
    )
