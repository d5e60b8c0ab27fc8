"""Running aggregates kept by Structured Streaming and read as tables.

A running report is a stateful streaming aggregation: Spark keeps the
per-key totals in its state store under the query's checkpoint, so a
stopped query restarts exactly where it left off. In update mode each
micro-batch emits only the keys whose totals changed; ``foreachBatch``
writes them to a folder named after the batch id, overwriting it, so a
micro-batch replayed after a failure rewrites the same rows instead of
adding them twice. The current table is the latest row per key, found with
a ``max_by`` aggregate that combines partially before its shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketlens.sources import schemas, storage

BATCH_COL = "batch_id"


def log_stream(
    spark: SparkSession,
    source_dir: str,
    pattern: str = "*.parquet",
    max_files_per_trigger: int | None = None,
    schema: T.StructType = schemas.USER_LOG,
) -> DataFrame:
    """Parquet files arriving in a folder, read as a stream with a declared
    schema; ``pattern`` picks the files by name."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def table_stream(
    spark: SparkSession,
    data_dir: str,
    name: str,
    schema: T.StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """An input table read as a stream: ``<data_dir>/<name>.parquet`` when it
    is a single file, or the Parquet files inside it when it is a folder
    that deliveries are added to."""
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    if storage.is_directory(spark, path):
        return log_stream(spark, path, "*.parquet", max_files_per_trigger, schema)
    return log_stream(spark, data_dir, f"{name}.parquet", max_files_per_trigger, schema)


def batch_writer(path: str) -> Callable[[DataFrame, int], None]:
    """A foreachBatch function writing each micro-batch under its batch id."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/{BATCH_COL}={batch_id}")

    return write


def run_available(
    query: DataFrame,
    name: str,
    sink: Callable[[DataFrame, int], None],
    checkpoint_path: str,
    output_mode: str = "update",
) -> None:
    """Processes everything available now, then stops; the checkpoint keeps
    progress and state for the next start."""
    handle = (
        query.writeStream.queryName(name)
        .outputMode(output_mode)
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    handle.awaitTermination()
    error = handle.exception()
    if error is not None:
        raise error


def start(
    query: DataFrame,
    name: str,
    sink: Callable[[DataFrame, int], None],
    checkpoint_path: str,
    interval: str = "1 minute",
    output_mode: str = "update",
):
    """Starts a long-running query that wakes at the given interval."""
    return (
        query.writeStream.queryName(name)
        .outputMode(output_mode)
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint_path)
        .trigger(processingTime=interval)
        .start()
    )


SNAPSHOT_DIR = "_snapshot"


def _latest_snapshot(spark: SparkSession, path: str) -> int | None:
    """The batch id covered by the newest finished snapshot, if any."""
    root = f"{path}/{SNAPSHOT_DIR}"
    if not storage.path_exists(spark, root):
        return None
    jvm = spark.sparkContext._jvm
    hroot = jvm.org.apache.hadoop.fs.Path(root)
    fs = hroot.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    covered = []
    for status in fs.listStatus(hroot):
        name = status.getPath().getName()
        if name.startswith("upto=") and storage.is_complete(spark, f"{root}/{name}"):
            covered.append(int(name.split("=", 1)[1]))
    return max(covered) if covered else None


def _latest_per_key(changes: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    latest = changes.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(v) for v in values]), F.col(BATCH_COL)).alias("latest")
    )
    return latest.select(*keys, *[F.col(f"latest.{v}").alias(v) for v in values])


def current(spark: SparkSession, path: str, keys: Sequence[str], schema: T.StructType) -> DataFrame:
    """The latest row per key: the newest snapshot, updated by the batches
    written after it."""
    values = [f.name for f in schema.fields if f.name not in keys]
    if not storage.path_exists(spark, path):
        return spark.createDataFrame([], schema)
    with_batch = T.StructType(list(schema.fields) + [T.StructField(BATCH_COL, T.LongType())])
    changes = spark.read.schema(with_batch).parquet(path)
    covered = _latest_snapshot(spark, path)
    if covered is not None:
        snapshot = spark.read.schema(schema).parquet(f"{path}/{SNAPSHOT_DIR}/upto={covered}")
        changes = changes.where(F.col(BATCH_COL) > covered).unionByName(
            snapshot.withColumn(BATCH_COL, F.lit(covered).cast("long"))
        )
    return _latest_per_key(changes, keys, values)


def compact(
    spark: SparkSession, path: str, keys: Sequence[str], schema: T.StructType, upto_batch: int
) -> None:
    """Folds every batch up to ``upto_batch`` (a batch the stream has
    committed, so its folder is complete) into one snapshot, so reading the
    current table no longer scans those batches. Batch folders are kept;
    removing folded ones is left to the operator."""
    values = [f.name for f in schema.fields if f.name not in keys]
    with_batch = T.StructType(list(schema.fields) + [T.StructField(BATCH_COL, T.LongType())])
    changes = spark.read.schema(with_batch).parquet(path).where(F.col(BATCH_COL) <= upto_batch)
    covered = _latest_snapshot(spark, path)
    if covered is not None:
        if covered >= upto_batch:
            return
        snapshot = spark.read.schema(schema).parquet(f"{path}/{SNAPSHOT_DIR}/upto={covered}")
        changes = changes.where(F.col(BATCH_COL) > covered).unionByName(
            snapshot.withColumn(BATCH_COL, F.lit(covered).cast("long"))
        )
    folded = _latest_per_key(changes, keys, values)
    folded.write.mode("overwrite").parquet(f"{path}/{SNAPSHOT_DIR}/upto={upto_batch}")


def appended(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Every row written by append-style micro-batches."""
    if not storage.path_exists(spark, path):
        return spark.createDataFrame([], schema)
    full = T.StructType(list(schema.fields) + [T.StructField(BATCH_COL, T.LongType())])
    return spark.read.schema(full).parquet(path).select(*schema.fieldNames())
