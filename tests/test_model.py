"""Model quality on held-out labelled pairs, and the probability column."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from basketlens.plans import features, model
from basketlens.sources import tables
from tests import fixture_data


@pytest.fixture(scope="module")
def split_matrix(spark, sf_mid):
    log = tables.user_log(spark, sf_mid)
    info = tables.user_info(spark, sf_mid)
    train = tables.train_pairs(spark, sf_mid)
    held = model.held_out(F.col("user_id"))
    # No feature sees the labels of the pairs that are held out.
    fit_pairs = train.where(~held)
    return features.train_matrix(log, info, fit_pairs).checkpoint(), features.test_matrix(log, info, train.where(held), fit_pairs).checkpoint()


@pytest.mark.parametrize(
    "make_classifier",
    [
        lambda: model.logistic(),
        lambda: model.logistic(weighted=False, max_iter=10, reg_param=0.05),
        lambda: model.random_forest(num_trees=50),
    ],
    ids=["weighted_logistic", "unweighted_logistic", "weighted_forest"],
)
def test_held_out_auc_beats_point_seven(split_matrix, make_classifier):
    fit_rows, held = split_matrix
    fitted = model.fit_pipeline(fit_rows, make_classifier())
    scored = model.predict(fitted, held).join(held.select("user_id", "merchant_id", "label"), ["user_id", "merchant_id"])
    probs = [r.prob for r in scored.collect()]
    assert all(0.0 <= p <= 1.0 for p in probs)
    assert model.auc(scored) > 0.7


def test_positive_index_follows_label_one_when_positives_dominate(spark):
    tables_ = fixture_data.frames(spark)
    # Flip the fixture's labels so that label 1 is the majority class.
    train = tables_["train_pairs"].withColumn("label", F.when(F.col("user_id") == 1, 1).otherwise(1 - F.col("label")))
    matrix = features.train_matrix(tables_["user_log"], tables_["user_info"], train)
    fitted = model.fit_pipeline(matrix, model.logistic(max_iter=5))
    assert list(fitted.stages[1].labels)[0] == "1"
    assert model.positive_index(fitted) == 0
    probs = model.predict(fitted, matrix).collect()
    assert all(0.0 <= r.prob <= 1.0 for r in probs)


@pytest.mark.parametrize(
    "make_classifier", [lambda: model.logistic(max_iter=5), lambda: model.random_forest(num_trees=5)]
)
def test_unseen_category_values_do_not_fail_scoring(spark, make_classifier):
    tables_ = fixture_data.frames(spark)
    train_m = features.train_matrix(tables_["user_log"], tables_["user_info"], tables_["train_pairs"])
    fitted = model.fit_pipeline(train_m, make_classifier())
    # A made-up scoring row whose gender and age codes never occur in training.
    odd = train_m.limit(1).withColumn("gender", F.lit(7)).withColumn("age_range", F.lit(9))
    assert model.predict(fitted, odd).count() == 1


def test_prediction_counts_split_at_threshold(spark):
    preds = spark.createDataFrame([(1, 1, 0.2), (2, 2, 0.5), (3, 3, 0.9)], "user_id long, merchant_id long, prob float")
    row = model.prediction_counts(preds).first()
    assert (row.n_at_or_above, row.n_below) == (2, 1)


def test_categorical_index_matches_the_fitted_indexer(spark, sf_small):
    log = tables.user_log(spark, sf_small)
    info = tables.user_info(spark, sf_small)
    matrix = features.train_matrix(log, info, tables.train_pairs(spark, sf_small))
    fitted = model.fit_pipeline(matrix, model.logistic(max_iter=5))
    maps = fitted.stages[2].categoryMaps
    names = features.feature_columns()
    expected = {(names[i], float(v), int(idx)) for i, m in maps.items() for v, idx in m.items()}
    got = {(r.feature, r.value, r.category_index) for r in model.categorical_feature_index(matrix).collect()}
    assert got == expected


def test_corrected_features_also_rank_held_out_pairs(spark, sf_mid):
    log = tables.user_log(spark, sf_mid)
    info = tables.user_info(spark, sf_mid)
    train = tables.train_pairs(spark, sf_mid)
    matrix = features.train_matrix(log, info, train, corrected=True).withColumn(
        "held", model.held_out(F.col("user_id"))
    ).checkpoint()
    fit_rows, held = matrix.where(~F.col("held")), matrix.where(F.col("held"))
    fitted = model.fit_pipeline(fit_rows, model.logistic(), corrected=True)
    assert model.auc(model.predict(fitted, held, corrected=True, carry=("label",))) > 0.7
