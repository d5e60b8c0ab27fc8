"""Quality on labels that were not learnt from, and with few labels in many documents."""

from pyspark.sql import functions as F

from basketlens.llm import quality_classifier as qc


def test_held_out_labels_are_told_apart(spark, sf_mid):
    labels = spark.read.parquet(f"{sf_mid}/labels.parquet")
    scored = qc.quality_report(spark, sf_mid)
    assert scored.where("score is null or score < 0 or score > 1").count() == 0
    right = scored.where("held_out").join(labels, "doc_id").agg(F.avg((F.col("predicted") == F.col("quality")).cast("double"))).first()[0]
    assert right > 0.95


def test_few_labels_are_all_used_in_a_large_corpus(spark, sf_mid):
    docs = spark.read.parquet(f"{sf_mid}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{sf_mid}/labels.parquet")
    good = labels.where("quality = 1").orderBy("doc_id").limit(40)
    # A sample of a tenth would leave four trusted documents.
    classifier = qc.fit(docs, good, fitted_on=100)
    scored = docs.join(labels, "doc_id").select("quality", qc.quality(classifier, "text").alias("score")).toPandas()
    assert scored[scored.quality == 1].score.mean() > scored[scored.quality == 0].score.mean() + 0.3


def test_odd_texts_and_missing_classifier(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "word " * 100_000)], "doc_id long, text string")
    assert qc.fit(docs, docs.select("doc_id")) is None
    assert {r[0] for r in docs.select(qc.quality(None, "text")).collect()} == {0.5}
    assert qc.fit(docs.limit(0), docs.limit(0)) is None
