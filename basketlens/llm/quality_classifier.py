"""Scores text quality with a classifier that learns from good examples only.

Labels name trusted good documents; everything else is unlabelled web text of
which an unknown share is good too. That share (the class prior) is estimated
first. The classifier then minimises the non-negative unbiased risk: the
risk of unlabelled text as bad, less the part that the good share accounts
for, and never below zero, which would reward fitting the sample by heart.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm import text_arrays as ta
from basketlens.sources.tables import table_path

#: Documents that the classifier is fitted on, about; the sample is chosen by a hash of doc_id.
FITTED_ON = 24_000
STEPS, RATE, DECAY = 600, 0.05, 1e-4

#: Bytes from 128 up are counted together, by the number of the block of 16.
BYTE_GROUP = np.array([b if b < 128 else 128 + b % 128 // 16 for b in range(256)])
N_FEATURES = 136 + 6


def features(texts: pa.Array) -> np.ndarray:
    """A row for each text: how often each byte occurs, and how words and lines
    repeat. An empty text's row is zero."""
    out = np.zeros((len(texts), N_FEATURES), np.float32)
    for row, text in zip(out, texts):
        if not (text := text.as_py()):
            continue
        words, lines = text.split(), text.split("\n")
        data = np.frombuffer(text.encode(), np.uint8)
        row[:136] = np.sqrt(np.bincount(BYTE_GROUP, np.bincount(data, minlength=256), 136) / len(data))
        n = max(1, len(words))
        row[136:] = (
            np.log1p(len(words)) / 10,
            len(set(words)) / n,
            sum(map(eq, words, words[1:])) / n,
            np.log1p(len(text) / n) / 3,
            1 - len(set(lines)) / len(lines),
            sum(map(str.isupper, words)) / n,
        )
    return out


@dataclass
class Classifier:
    """A linear score on scaled features."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float

    def margin(self, rows: np.ndarray) -> np.ndarray:
        return np.clip((rows - self.mean) / self.scale, -8, 8) @ self.weights + self.bias

    def score(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margin(rows), -30, 30)))


def minimise(positive: np.ndarray, unlabelled: np.ndarray, prior: float, corrected: bool = True) -> Classifier:
    """Fits a classifier by the logistic loss with Adam steps. Without the
    correction it simply separates the two samples."""
    mean, scale = unlabelled.mean(0), unlabelled.std(0) + 1e-3
    p, u = (np.clip((x - mean) / scale, -8, 8) for x in (positive, unlabelled))
    p, u = (np.hstack([x, np.ones((len(x), 1), x.dtype)]) for x in (p, u))
    w = np.zeros(p.shape[1])
    first, second = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, STEPS + 1):
        zp, zu = p @ w, u @ w
        sp, su = 1 / (1 + np.exp(-zp)), 1 / (1 + np.exp(-zu))
        as_good = p.T @ (sp - 1) / len(p)
        if corrected:
            bad_risk = np.logaddexp(0, zu).mean() - prior * np.logaddexp(0, zp).mean()
            as_bad = u.T @ su / len(u) - prior * (p.T @ sp) / len(p)
            slope = prior * as_good + as_bad if bad_risk >= 0 else -as_bad
        else:
            slope = as_good + u.T @ su / len(u)
        slope = slope + DECAY * w
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
        w = w - RATE * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return Classifier(mean, scale, w[:-1], float(w[-1]))


def estimate_prior(positive: np.ndarray, unlabelled: np.ndarray) -> float:
    """The share of good text among the unlabelled.

    A classifier separates one half of both samples. Among the other half's
    highest scores nearly all text is good, so there the unlabelled texts
    above a score, divided by the good ones above it, are the share. The
    smallest such ratio, with its sampling error added, is taken.
    """
    model = minimise(positive[::2], unlabelled[::2], 0.5, corrected=False)
    good, mixed = (np.sort(model.margin(x[1::2]))[::-1] for x in (positive, unlabelled))
    above_good = np.arange(1, len(good) + 1) / len(good)
    above_mixed = np.searchsorted(-mixed, -good, side="right") / len(mixed)
    error = np.sqrt(np.log(20) / 2) * (1 / np.sqrt(len(good)) + 1 / np.sqrt(len(mixed)))
    best = np.argmin((above_mixed + error) / above_good)
    return float(np.clip(above_mixed[best] / above_good[best], 0.05, 0.99))


def fit(docs: DataFrame, good: DataFrame, fitted_on: int = FITTED_ON) -> Classifier | None:
    """Learns from ``docs`` (``doc_id``, ``text``), of which ``good`` holds the
    ids of trusted ones.

    About ``fitted_on`` documents and as many trusted ones are used, or all if
    there are fewer; a hash of doc_id chooses them. The two are sampled apart, so
    that few trusted documents are all used, however large the corpus is. Only the
    samples' features reach the Spark driver. Without at least ten trusted and
    twenty documents there is no classifier. Null texts count as empty ones,
    repeated rows as often as they occur, and other columns are ignored.
    """
    describe = F.arrow_udf(feature_bytes(), "binary").asNondeterministic()

    def chosen(ids: DataFrame) -> DataFrame:
        share = min(1.0, fitted_on / max(1, ids.count()))
        return ids.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))

    def rows(sample: DataFrame) -> np.ndarray:
        found = sample.select(describe("text").alias("row")).collect()
        return np.array([np.frombuffer(row[0], np.float32) for row in found]).reshape(-1, N_FEATURES)

    docs = docs.select("doc_id", "text")
    present = docs.select("doc_id").join(good.select("doc_id").distinct(), "doc_id", "left_semi")
    trusted, mixed = rows(docs.join(F.broadcast(chosen(present).distinct()), "doc_id", "left_semi")), rows(chosen(docs))
    if len(trusted) < 10 or len(mixed) < 20:
        return None
    return minimise(trusted, mixed, estimate_prior(trusted, mixed))


def feature_bytes():
    def as_bytes(texts: pa.Array) -> pa.Array:
        return pa.array([row.tobytes() for row in features(texts)], pa.binary())

    return as_bytes


def quality(classifier: Classifier | None, text: str) -> Column:
    """How likely a text is good, from 0 to 1. Null is scored as an empty text.
    Without a classifier every text gets 0.5."""
    if classifier is None:
        return F.lit(0.5)

    def scores(texts: pa.Array) -> pa.Array:
        return pa.array(classifier.score(features(texts)).astype(np.float64), pa.float64())

    return F.arrow_udf(scores, "double").asNondeterministic()(text)


def held_out() -> Column:
    """True for the third of the documents whose labels are never learnt from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def fit_to_labels(spark: SparkSession, docs: DataFrame, data_dir: str) -> Classifier | None:
    """Learns from the documents that are not held out and their labels."""
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    return fit(docs.where(~held_out()), labels.where(~held_out() & (F.col("quality") == 1)))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document."""
    docs = ta.read_documents(spark, data_dir, "doc_id", "text")
    scored = docs.select("doc_id", held_out().alias("held_out"), quality(fit_to_labels(spark, docs, data_dir), "text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
