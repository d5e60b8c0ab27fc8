"""Turns the ``documents`` table into token sequences for training.

Each stage reads the table that the stage before it wrote, so a lost executor
or a stopped run costs one stage.

Every stage keeps the columns of its input, whatever their names, and gives an
empty table for an empty one. Texts that are null or empty have no near
duplicates, benchmark passages or personal data, and no tokens; repeated rows
with one doc_id count as copies of one document.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm import bpe, decontamination, near_duplicates, personal_data, quality_classifier, text_arrays
from basketlens.sources import storage
from basketlens.sources.tables import table_path


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops the documents that the quality classifier rejects."""
    classifier = quality_classifier.fit_to_labels(spark, docs, sf_dir)
    return docs.where(quality_classifier.quality(classifier, "text") >= 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops the documents that quote the benchmark."""
    benchmark = spark.read.parquet(table_path(sf_dir, "benchmark"))
    # Packed, for the columns that are added could replace some of the documents' own.
    rows = docs.select("text", F.struct(*text_arrays.columns(docs)).alias("document"))
    return decontamination.find_contamination(rows, benchmark).where(~F.col("contaminated")).select("document.*")


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces personal data by its kind and counts the characters anew."""
    redacted = docs.withColumn("text", personal_data.redact("text"))
    return redacted.withColumn("n_chars", F.length("text").cast("bigint")).select(*text_arrays.columns(docs))


#: Text encoded in one pass. Executors still hold memory of the stages before, so this is little.
ENCODED_BYTES = 1 << 19


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces the text by its tokens."""
    return bpe.encode(docs, pass_bytes=ENCODED_BYTES).withColumn("n_tokens", F.size("tokens").cast("bigint")).drop("text", "decoded")


ROW_GROUP_BYTES = 16 << 20

STAGES = [
    ("quality", keep_good),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", redact_personal_data),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each one's table stays in the shared folder."""
    folder = storage.job_path(spark, sf_dir, "corpus", uuid.uuid4().hex)
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        # Whole texts fill a writer's buffer quickly; small row groups keep it small.
        stage(spark, docs, sf_dir).write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
