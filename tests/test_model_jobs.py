"""The jobs that train, keep and apply the repeat-buyer model."""

from __future__ import annotations

import math
import shutil
import uuid

import pytest
from pyspark.sql import functions as F

from basketlens.plans import features, model
from basketlens.sources import storage, tables


@pytest.fixture(scope="module")
def data_dir(sf_small, scratch) -> str:
    """A copy of the small tables, whose files tests may change."""
    return shutil.copytree(sf_small, f"{scratch}/{uuid.uuid4().hex}", copy_function=shutil.copyfile)


def keys(df):
    return sorted(tuple(row) for row in df.select("user_id", "merchant_id").collect())


@pytest.mark.parametrize(
    "job",
    [model.repeat_buyer_scoring, model.repeat_buyer_scoring_unweighted, model.repeat_buyer_scoring_forest, model.repeat_buyer_scoring_corrected],
)
def test_scoring_jobs_give_each_pair_a_probability(spark, data_dir, scratch, job):
    out = f"{scratch}/{uuid.uuid4().hex}"
    scored = job(spark, data_dir, out)
    assert scored.columns == ["user_id", "merchant_id", "prob"]
    assert keys(scored) == keys(features.stored_matrix(spark, data_dir, "test"))
    assert all(0 <= row.prob <= 1 for row in scored.collect())
    written = spark.read.csv(out, header=True, schema="user_id long, merchant_id long, prob float")
    assert sorted(map(tuple, written.collect())) == sorted(map(tuple, scored.collect()))


def test_counts_evaluation_and_new_buyers(spark, data_dir):
    counts = model.repeat_buyer_prediction_counts(spark, data_dir).first()
    assert sum(counts) == features.stored_matrix(spark, data_dir, "test").count()
    report = model.repeat_buyer_model_evaluation(spark, data_dir).first()
    assert report.n_train > report.n_held_out > report.n_held_out_positive >= 0
    bought = tables.user_log(spark, data_dir).where("time_stamp = '1111' and action_type = 2").select("user_id", F.col("seller_id").alias("merchant_id"))
    scored = model.score_new_buyer_pairs(spark, data_dir)
    assert set(keys(scored)) == set(keys(bought)) and scored.where("prob between 0 and 1").count() == scored.count()


def test_weights_give_the_stored_models_probabilities(spark, data_dir):
    weights = dict(model.repeat_buyer_model_weights(spark, data_dir).collect())
    assert list(weights) == [*features.feature_columns(), "intercept"]
    matrix = features.stored_matrix(spark, data_dir, "train")
    codes = {(r.feature, r.value): r.category_index for r in model.categorical_feature_index(matrix).collect()}
    scored = model.predict(model.trained_model(spark, data_dir), model.filled_features(matrix), carry=tuple(features.feature_columns()))
    for row in scored.collect():
        score = weights["intercept"] + sum(w * codes.get((name, row[name]), row[name]) for name, w in weights.items() if name != "intercept")
        assert row.prob == pytest.approx(1 / (1 + math.exp(-score)), abs=1e-6)


def test_stored_matrix_and_model_are_used_until_inputs_change(spark, data_dir, monkeypatch):
    features.stored_matrix(spark, data_dir, "train")
    fitted = model.trained_model(spark, data_dir)
    place = features.matrix_location(spark, data_dir, "train")

    def not_again(*args, **kwargs):
        raise AssertionError("built again")

    with monkeypatch.context() as patched:
        patched.setattr(features, "train_matrix", not_again)
        patched.setattr(model, "fit_pipeline", not_again)
        assert features.stored_matrix(spark, data_dir, "train").count() > 0
        assert model.trained_model(spark, data_dir).stages[3].coefficients == fitted.stages[3].coefficients
    pairs = tables.train_pairs(spark, data_dir).toPandas()
    pairs.iloc[1:].to_parquet(tables.table_path(data_dir, "train_pairs"))
    assert not storage.is_complete(spark, features.matrix_location(spark, data_dir, "train"))
    matrix = features.stored_matrix(spark, data_dir, "train")
    assert set(keys(matrix)) == set(zip(pairs.user_id[1:], pairs.merchant_id[1:]))
    assert place != features.matrix_location(spark, data_dir, "train")


def test_late_rows_change_only_the_second_score(spark, data_dir, scratch):
    rescored = model.repeat_buyer_rescoring(spark, data_dir)
    before = sorted(map(tuple, model.repeat_buyer_scoring(spark, data_dir).collect()))
    assert sorted((r.user_id, r.merchant_id, r.prob_before) for r in rescored.collect()) == before
    assert rescored.where("prob_before <> prob_after").count() > 0
    none = tables.user_log(spark, data_dir).limit(0)
    unchanged = model.rescore_with_late_rows(spark, data_dir, none, f"{scratch}/{uuid.uuid4().hex}")
    assert sorted((r.user_id, r.merchant_id, r.prob_after) for r in unchanged.collect()) == before


@pytest.mark.parametrize("label", [0, 1])
def test_one_label_is_always_predicted(spark, data_dir, label):
    matrix = features.stored_matrix(spark, data_dir, "train").withColumn("label", F.lit(label))
    for classifier in (model.logistic(), model.random_forest(num_trees=3)):
        fitted = model.fit_pipeline(matrix, classifier)
        assert {r.prob for r in model.predict(fitted, matrix).collect()} == {label}
    assert model.model_weights(fitted)[-1] == ("intercept", math.inf if label else -math.inf)


def test_held_out_labels_do_not_reach_predictions(spark, sf_small, monkeypatch):
    """Flipping the labels of one fold must leave its predictions as they are."""
    monkeypatch.setattr(model, "CLASSIFIERS", {"logistic": model.unweighted_logistic})
    log, info, pairs = (tables.read_table(spark, sf_small, name) for name in features.MATRIX_INPUTS["train"])
    first_fold = F.pmod(F.xxhash64("user_id", F.lit(11)), F.lit(model.FOLDS)) == 0
    seen = []
    monkeypatch.setattr(model, "auc", lambda scored: seen.append(sorted(scored.select("user_id", "merchant_id", "prob").collect())) or 0.5)
    for labels in (pairs, pairs.withColumn("label", F.when(first_fold, 1 - F.col("label")).otherwise(F.col("label")))):
        assert model.compare_classifiers(features.train_matrix(log, info, labels).checkpoint(), labels) == {"logistic": 0.5}
    held = set(keys(pairs.where(first_fold)))
    before, after = ([rows for rows in half if {(r.user_id, r.merchant_id) for r in rows} == held] for half in (seen[: len(seen) // 2], seen[len(seen) // 2 :]))
    assert before == after and before
