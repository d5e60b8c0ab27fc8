"""Mergeable summaries for answers that must fit in bounded memory.

Heavy hitters use the Misra-Gries frequent-items summary in its mergeable
form (Agarwal et al., "Mergeable Summaries", PODS 2012): each task keeps at
most ``capacity`` counters whatever its input size, summaries merge by
adding counters, and every estimate undercounts its item by at most
N / (capacity + 1) for N counted rows in total. Spark partitions the input;
each task folds its Arrow batches into its own summary, and the per-task
summaries (at most capacity rows each) meet in one small aggregation.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def capacity_for_error(epsilon: float) -> int:
    """Counters needed so that N / (capacity + 1) stays below epsilon * N."""
    return int(math.ceil(1.0 / epsilon))


def _summarise(key: str, capacity: int):
    """The per-task fold. Everything it uses is defined inside it, so Spark
    ships it to executors by value and they need only pandas."""

    def reduce_to_capacity(counters):
        # Subtract the (capacity+1)-th largest count from every counter and
        # drop those that reach zero, leaving at most capacity counters.
        if len(counters) <= capacity:
            return counters
        cut = counters.nlargest(capacity + 1).iloc[-1]
        return counters[counters > cut] - cut

    def run(batches):
        counters = pd.Series(dtype="int64")
        for pdf in batches:
            batch = pdf[key].dropna().astype("int64").value_counts()
            counters = counters.add(batch, fill_value=0).astype("int64")
            counters = reduce_to_capacity(counters)
        yield pd.DataFrame(
            {key: counters.index.to_numpy(dtype="int64"), "estimate": counters.to_numpy(dtype="int64")}
        )

    return run


def heavy_hitters(df: DataFrame, key: str, epsilon: float) -> DataFrame:
    """Estimated counts of the frequent values of a BIGINT column.

    Every value whose true count exceeds epsilon * N is present, and each
    estimate is at most its true count and at least the true count minus
    epsilon * N. Columns: key, estimate.
    """
    capacity = capacity_for_error(epsilon)
    schema = T.StructType([T.StructField(key, T.LongType()), T.StructField("estimate", T.LongType())])
    partial = df.select(key).mapInPandas(_summarise(key, capacity), schema)
    return partial.groupBy(key).agg(F.sum("estimate").cast("long").alias("estimate"))
