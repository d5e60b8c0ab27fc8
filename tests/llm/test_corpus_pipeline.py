"""Each stage keeps what it should, with all columns, whatever their names."""

import random
import uuid

import pytest

import corpus_pipeline as pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, n_words int, `dotted.name` int, Contaminated string"
BENCHMARK = "which of these seven rivers flows through the largest number of countries before it reaches the sea"


def made_up_text(seed, n=60):
    rng = random.Random(seed)
    return " ".join(rng.choice("stone river light paper garden winter table music letter bread".split()) + str(rng.randrange(90)) for _ in range(n))


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "en", "web", len(t or ""), 777, 5, "own") for i, t in enumerate(texts)], COLUMNS)


@pytest.fixture(scope="module")
def data_dir(spark, scratch):
    folder = f"{scratch}/{uuid.uuid4().hex}"
    spark.createDataFrame([(1, BENCHMARK)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    # Made-up labels: even documents are good.
    spark.createDataFrame([(i, 1 - i % 2, 0) for i in range(400)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def ids(df):
    return sorted(r.doc_id for r in df.collect())


@pytest.mark.parametrize("name,stage", pipeline.STAGES, ids=[name for name, _ in pipeline.STAGES])
def test_columns_nulls_and_empty_tables(spark, data_dir, name, stage):
    docs = documents(spark, [None, "", "two words", made_up_text(1)])
    kept = stage(spark, docs, data_dir)
    assert kept.count() == 4
    assert all(r["n_words"] == 777 and r["dotted.name"] == 5 and r["Contaminated"] == "own" for r in kept.collect())
    if name != "encoding":
        assert kept.columns == docs.columns
    assert stage(spark, docs.limit(0), data_dir).count() == 0


def test_stages_drop_what_they_should(spark, data_dir):
    text = made_up_text(2)
    docs = documents(spark, [text, text, text + " end", made_up_text(3), BENCHMARK + " " + made_up_text(4)])
    assert ids(pipeline.drop_near_duplicates(spark, docs, data_dir)) == [0, 3, 4]
    assert ids(pipeline.drop_contaminated(spark, docs, data_dir)) == [0, 1, 2, 3]
    private = documents(spark, ["mail to jo@example.org now"])
    redacted = pipeline.redact_personal_data(spark, private, data_dir).first()
    assert "jo@example.org" not in redacted.text and redacted.n_chars == len(redacted.text)


def test_quality_keeps_good_documents(spark, data_dir):
    texts = [made_up_text(i) if i % 2 == 0 else "$$ ## buy buy buy buy " * 9 + str(i) for i in range(400)]
    kept = ids(pipeline.keep_good(spark, documents(spark, texts), data_dir))
    assert len([i for i in kept if i % 2 == 0]) >= 196 and len([i for i in kept if i % 2]) <= 4
