"""Compresses vectors to one byte for each quarter, with codebooks learnt by k-means.

A quarter ("part") is replaced by the index of its nearest codebook entry. Five
assignments are needed, four to learn and one to encode, and comparing every part
with every entry each time is wasteful. Here each entry is the centre of a ball
that holds the parts assigned to it before:

* an entry can only take parts from another's ball if it lies within twice the
  ball's radius, which gives each ball its neighbour entries;
* a part whose distance to its own entry is less than half that to the nearest
  other entry is in the ball's stable core and is not compared at all;
* outside the core, rings around the centre tell how many of the neighbours,
  nearest first, can be nearer; only those are compared.

All numbers are whole, so the results are exact and do not depend on the order of
rows or the number of tasks.
"""

from __future__ import annotations

import hashlib
import uuid
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from basketlens.sources import storage
from basketlens.sources.tables import table_path

PARTS = 4
ENTRIES = 256
ROUNDS = 4

#: Components become whole steps of 1/1024 and are held within 2**27 steps, so
#: that squared distances of parts of up to 128 components fit 64 bits.
STEPS = 1024
FURTHEST = 1 << 27


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """``id``, ``label`` and ``vector`` as whole steps, of rows whose vector is
    complete and finite and can be cut into equal parts."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    steps = F.transform("vector", lambda x: F.floor(F.greatest(F.least(x.cast("double") * STEPS, F.lit(FURTHEST)), F.lit(-FURTHEST))).cast("int"))
    fits = (F.size("vector") > 0) & (F.size("vector") % PARTS == 0)
    return vectors.where(F.col("vector").isNotNull() & fits & finite).withColumn("vector", steps)


def first_entries(vectors: DataFrame) -> list[list[int]]:
    """The vectors of the smallest ids, at most one for each entry."""
    return [row.vector for row in vectors.orderBy("id", "vector").limit(ENTRIES).collect()]


class Codebook:
    """One part position's entries, and for each entry the others by distance."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        gaps = np.stack([((entries - entry) ** 2).sum(1) for entry in entries])
        self.nearest = np.argsort(gaps, axis=1, kind="stable")
        # With squares, an entry is within twice a distance if a quarter of its own is not larger.
        self.quarter = np.take_along_axis(-(-gaps // 4), self.nearest, axis=1)

    def assign(self, parts: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each part's nearest entry (the lowest of equals) and its squared
        distance, given the entry that it belonged to before."""
        own = ((parts - self.entries[before]) ** 2).sum(1)
        codes, errors = before.copy(), own.copy()
        order = np.argsort(before, kind="stable")
        balls, starts = np.unique(before[order], return_index=True)
        for ball, members in zip(balls, np.split(order, starts[1:])):
            reach = np.searchsorted(self.quarter[ball], own[members], side="right")
            # Rings end where the number of neighbours in reach doubles; the first is the core.
            ring = np.ceil(np.log2(np.maximum(reach, 1))).astype(int)
            for width in np.unique(ring[ring > 0]):
                rows = members[ring == width]
                near = self.nearest[ball, : 1 << width]
                codes[rows], errors[rows] = closest(parts[rows], self.entries[near], near)
        return codes, errors


def closest(parts: np.ndarray, entries: np.ndarray, names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest of the given entries, exactly; the lowest name among equals."""
    peak = max(int(np.abs(parts).max()), int(np.abs(entries).max()))
    # Products of whole doubles are exact below 2**53, and much faster than those of integers.
    kind = np.float64 if 4 * peak * peak * parts.shape[1] < 1 << 53 else np.int64
    by_name = np.argsort(names)
    parts, entries = parts.astype(kind), entries[by_name].astype(kind)
    gaps = (parts**2).sum(1)[:, None] - 2 * (parts @ entries.T) + (entries**2).sum(1)
    best = gaps.argmin(1)
    return names[by_name][best], gaps[np.arange(len(best)), best].astype(np.int64)


def add_up(parts: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """For each entry, the number of its parts and the sum of each component."""
    order = np.argsort(codes, kind="stable")
    found, starts = np.unique(codes[order], return_index=True)
    sums = np.zeros((ENTRIES, parts.shape[1] + 1), np.int64)
    sums[found, 0] = np.diff([*starts, len(codes)])
    sums[found, 1:] = np.add.reduceat(parts[order], starts)
    return sums


ASSIGNED = pa.schema(
    {"id": pa.int64(), "label": pa.int32(), "vector": pa.list_(pa.int32()), "codes": pa.binary(), "error": pa.int64(), "sums": pa.list_(pa.int64())}
)


def assign_all(vectors: DataFrame, entries: np.ndarray) -> DataFrame:
    """Assigns every part to its nearest entry. Each task adds one row without a
    vector that holds ``sums``: its part of :func:`add_up` for all part positions.

    ``entries`` (parts x entries x components) has at most 256 entries a part
    and travels with the function."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = [Codebook(part) for part in entries]
        total = np.zeros((PARTS, ENTRIES, entries.shape[2] + 1), np.int64)
        for batch in filter(len, batches):
            n = len(batch)
            parts = batch["vector"].flatten().to_numpy().astype(np.int64).reshape(n, PARTS, -1)
            before = np.frombuffer(b"".join(batch["codes"].to_pylist()), np.uint8).reshape(n, PARTS).astype(np.int64)
            codes, error = np.empty((n, PARTS), np.uint8), np.zeros(n, np.int64)
            for at, book in enumerate(books):
                codes[:, at], distance = book.assign(parts[:, at], before[:, at])
                error += distance
                total[at] += add_up(parts[:, at], codes[:, at])
            packed = [row.tobytes() for row in codes]
            yield batch_of(batch["id"], batch["label"], batch["vector"], packed, error, [None] * n)
        yield batch_of([None], [None], [None], [None], [None], [total.ravel()])

    return vectors.select("id", "label", "vector", "codes").mapInArrow(work, from_arrow_schema(ASSIGNED))


def batch_of(*columns) -> pa.RecordBatch:
    arrays = [c.cast(f.type) if isinstance(c, pa.Array) else pa.array(c, f.type) for c, f in zip(columns, ASSIGNED)]
    return pa.RecordBatch.from_arrays(arrays, schema=ASSIGNED)


def moved_entries(assigned: DataFrame, entries: np.ndarray) -> np.ndarray:
    """Each entry at the mean of its parts, rounded down; unused ones stay.
    At most 256 sums a part and component reach the Spark driver."""
    cells = assigned.where("sums is not null").select(F.posexplode("sums").alias("place", "value"))
    sums = np.zeros((PARTS, ENTRIES, entries.shape[2] + 1), np.int64)
    for place, value in cells.groupBy("place").agg(F.sum("value")).collect():
        sums.flat[place] = value
    sums = sums[:, : entries.shape[1]]
    count = sums[:, :, :1]
    return np.where(count > 0, sums[:, :, 1:] // np.maximum(count, 1), entries)


def compress(vectors: DataFrame, folder: str) -> tuple[DataFrame, np.ndarray]:
    """Learns the codebooks from all ``vectors`` (``id``, ``vector``, ``label``)
    and encodes them: ``id``, ``label``, ``vector`` in whole steps, ``codes``
    (one byte a part) and ``error``, the squared distance to what the codes
    stand for. Also returns the codebooks (parts x entries x components).

    Left out are rows whose vector is null, holds a null, NaN or infinite
    component, or has another length than most of the first vectors or one that
    four does not divide. With fewer vectors than entries there are fewer
    entries. Repeated rows count as often as they occur. A null label is kept.
    Other columns are ignored. An empty table gives an empty one.

    Each assignment is written to a table in ``folder``, a new folder that all
    executors reach: the next one starts from its codes, and a lost executor
    costs only its own tasks.
    """
    spark = vectors.sparkSession
    vectors = whole_vectors(vectors.select("id", "label", "vector"))
    first = first_entries(vectors)
    lengths = Counter(map(len, first)).most_common()
    width = lengths[0][0] if lengths else PARTS
    vectors = vectors.where(F.size("vector") == width).withColumn("codes", F.lit(bytes(PARTS)))
    if len(lengths) > 1:
        first = first_entries(vectors)
    entries = np.array(first, np.int64).reshape(-1, PARTS, width // PARTS).transpose(1, 0, 2)
    for turn in range(ROUNDS + 1 if first else 0):
        if turn:
            entries = moved_entries(assigned, entries)
        assign_all(vectors, entries).write.parquet(f"{folder}/{turn}")
        assigned = spark.read.parquet(f"{folder}/{turn}")
        vectors = assigned.where("vector is not null").drop("sums")
    return vectors if first else vectors.withColumn("error", F.lit(0).cast("bigint")), entries


def codebooks_digest(entries: np.ndarray) -> str:
    """SHA-256 of all components as decimal numbers, by part, entry and position."""
    return hashlib.sha256(",".join(map(str, entries.ravel().tolist())).encode()).hexdigest()


def vector_code_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's code and error, and the error of its whole label."""
    table = spark.read.parquet(table_path(data_dir, "embeddings"))
    vectors = table.select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"), F.col("label").cast("int"))
    coded, entries = compress(vectors, storage.job_path(spark, data_dir, "vector_codes", uuid.uuid4().hex))
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        F.col("id").alias("vec_id"),
        F.lower(F.hex("codes")).alias("code"),
        "error",
        "label_error",
        F.lit(codebooks_digest(entries)).alias("codebooks_sha256"),
    )
