"""Finds secrets in texts that come again and again, scanning each only once.

A ledger keeps the findings by content address (the text's SHA-256) and rule
version. A run scans only contents that the ledger lacks for its rules, adds
them, and joins the findings back to every row that holds such a text.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm import text_arrays as ta
from basketlens.sources import storage

#: Changes whenever a rule does, so that older findings are not used for it.
RULES = 1
#: Order of kinds that start at the same place.
KINDS = ("assign", "access", "hex", "key")
BASE = KINDS[:3]

ASSIGN = re.compile(r"""(?ai)(?:password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?([A-Za-z0-9+/_.=-]+)""")
PATTERNS = (
    ("access", re.compile(r"AKIA[A-Z0-9]{14,}")),
    ("hex", re.compile(r"(?<![0-9a-f])[0-9a-f]{16,}")),
    ("key", re.compile(r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----")),
)
LEAST_VALUE = 12

#: Declared, for a first run that was stopped leaves a ledger without any file.
LEDGER = "_blob string, rules int, secrets array<struct<kind:string,start:int,end:int>>"
SPANS = "array<struct<kind:string,start:int,end:int>>"
SPANS_ARROW = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def find(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of all secrets, by start and then kind."""
    found = [(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[1]) >= LEAST_VALUE]
    found += [(*m.span(), kind) for kind, pattern in PATTERNS for m in pattern.finditer(text)]
    return sorted(found, key=lambda x: (x[0], KINDS.index(x[2])))


def scan(texts: pa.Array) -> pa.Array:
    return pa.array(([{"kind": k, "start": a, "end": b} for a, b, k in find(t.as_py() or "")] for t in texts), SPANS_ARROW)


def scanner():
    def spans(texts: pa.Array) -> pa.Array:
        return scan(texts)

    return F.arrow_udf(spans, SPANS).asNondeterministic()


def find_secrets(docs: DataFrame, ledger_path: str, rules: int = RULES) -> DataFrame:
    """Adds ``secrets`` to ``docs`` (with a column ``text``): kind, start and end
    in code points (end exclusive). Null and empty texts have none.

    The ledger at ``ledger_path`` is made on first use and only ever grows. A
    stopped run leaves it whole; should two runs scan the same content, either
    finding serves.
    """
    spark = docs.sparkSession
    blob = F.sha2(F.coalesce("text", F.lit("")), 256)
    unseen = docs.select(blob.alias("_blob"), "text")
    if storage.path_exists(spark, ledger_path):
        done = spark.read.schema(LEDGER).parquet(ledger_path).where(F.col("rules") == rules).select("_blob")
        unseen = unseen.join(done, "_blob", "left_anti")
    fresh = unseen.dropDuplicates(["_blob"]).select("_blob", F.lit(rules).alias("rules"), scanner()("text").alias("secrets"))
    fresh.write.mode("append").parquet(ledger_path)
    # Most contents have no secret, so only the others are joined.
    ledger = spark.read.schema(LEDGER).parquet(ledger_path).where((F.col("rules") == rules) & (F.size("secrets") > 0))
    kept = docs.select(*(F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("secrets", "_blob")), blob.alias("_blob"))
    found = kept.join(ledger.dropDuplicates(["_blob"]).select("_blob", "secrets"), "_blob", "left")
    return found.withColumn("secrets", F.coalesce("secrets", F.array().cast(SPANS))).drop("_blob")


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of secrets in every document."""
    docs = ta.read_documents(spark, data_dir, "doc_id", "text")
    found = find_secrets(docs, storage.job_path(spark, data_dir, "secret_ledger")).drop("text")
    base = F.filter("secrets", lambda s: s["kind"].isin(*BASE))

    def count(kind: str):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select("doc_id", *map(count, BASE), F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"))
