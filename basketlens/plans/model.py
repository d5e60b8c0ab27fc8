"""The repeat-buyer model: preparing the matrix, training and scoring.

The model learns from the training matrix whether a (user, merchant) pair
becomes a repeat buyer. Steps, all distributed:

* NULL features are filled (gender with 2, everything else with 0) and
  packed into a vector in matrix order;
* features with at most five distinct training values are re-coded as
  categories (0 first, then ascending), and values unseen in training are
  kept as an extra category instead of failing the scoring;
* rare repeat buyers are up-weighted: with r the share of label-0 rows,
  label 1 weighs r and label 0 weighs 1 - r;
* a classifier (weighted L2 logistic regression by default) is fitted on
  training rows only, and the probability of label 1 is read from the
  position the label indexer gave to label "1".

Matrices and fitted models are stored. Every fit passes over the stored training
rows, never over the log, and later jobs load what is there: a matrix is built
again only when its input tables have changed, and a model can score new pairs
without being trained again.
"""

from __future__ import annotations

import logging
import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler, VectorIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketlens.functions.columns import count_when, ratio
from basketlens.operators import filters
from basketlens.plans import activity, features
from basketlens.sources import log_lines, sinks, storage, tables

log = logging.getLogger(__name__)

MAX_CATEGORIES = 5
LABEL_INDEX_COL = "indexed_label"
WEIGHT_COL = "class_weight"


def filled_features(matrix: DataFrame, corrected: bool = False) -> DataFrame:
    """The 22 features as doubles with NULL gender as 2 and other NULLs as 0."""
    fills = {
        c: F.coalesce(F.col(c).cast("double"), F.lit(2.0 if c == "gender" else 0.0))
        for c in features.feature_columns(corrected)
    }
    return matrix.withColumns(fills)


def assembled_features(matrix: DataFrame, corrected: bool = False) -> DataFrame:
    """Each matrix row's 22 filled features as one array, in matrix order."""
    cols = features.feature_columns(corrected)
    third = "label" if "label" in matrix.columns else "prob"
    filled = filled_features(matrix, corrected)
    return filled.select("user_id", "merchant_id", third, F.array(*[F.col(c) for c in cols]).alias("features"))


def feature_scaling(assembled: DataFrame, fitted_on: DataFrame | None = None) -> DataFrame:
    """Divides each array position by its sample standard deviation over all
    rows of ``fitted_on`` (``assembled`` itself by default), without centring;
    a position that is constant there becomes 0, as does every position when
    ``fitted_on`` has fewer than two rows."""
    places = range(len(features.feature_columns(False)))
    fitted_on = assembled if fitted_on is None else fitted_on
    deviations = fitted_on.agg(*[F.stddev_samp(F.col("features")[i]).alias(f"s{i}") for i in places]).first()
    scaled = [F.col("features")[i] / F.lit(deviations[i]) if deviations[i] else F.lit(0.0) for i in places]
    return assembled.select("user_id", "merchant_id", F.array(*scaled).alias("scaled_features"))


def feature_drift(train_matrix: DataFrame, test_matrix: DataFrame) -> DataFrame:
    """For each feature its mean in both matrices, and the greatest gap between
    the shares of their rows that lie at or below any one value (0: alike, 1:
    apart). Without rows in a matrix its mean and the gap are NULL.

    Rows are counted by value first, so the running sums pass over a feature's
    different values only.
    """
    names = features.feature_columns()
    cells = None
    for matrix, sides in ((train_matrix, (1, 0)), (test_matrix, (0, 1))):
        own = filled_features(matrix).select(*names).unpivot([], names, "feature", "value")
        own = own.select("feature", "value", *(F.lit(n).alias(side) for n, side in zip(sides, ("train", "test"))))
        cells = own if cells is None else cells.union(own)
    counts = cells.groupBy("feature", "value").agg(F.sum("train").alias("train"), F.sum("test").alias("test"))
    whole = Window.partitionBy("feature")
    upto = whole.orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    share = lambda side: ratio(F.sum(side).over(upto), F.sum(side).over(whole))
    mean = lambda side: ratio(F.sum(F.col("value") * F.col(side)), F.sum(side))
    found = counts.withColumn("gap", F.abs(share("train") - share("test"))).groupBy("feature").agg(
        mean("train").alias("mean_train"), mean("test").alias("mean_test"), F.max("gap").alias("drift")
    )
    every = train_matrix.sparkSession.createDataFrame([(name,) for name in names], "feature string")
    return every.join(found, "feature", "left")


def label_zero_share(train: DataFrame) -> float:
    """r: the share of label-0 rows among all training rows (one small
    aggregate; only its single row reaches the Spark driver)."""
    row = train.agg(count_when(F.col("label") == 0).alias("neg"), F.count("*").alias("n")).first()
    return float(row["neg"]) / float(row["n"]) if row["n"] else 0.0


def class_weights(train: DataFrame) -> DataFrame:
    """Per training row, r for label 1 and 1 - r otherwise."""
    r = label_zero_share(train)
    return train.withColumn(
        WEIGHT_COL, F.when(F.col("label") == 1, F.lit(r)).otherwise(F.lit(1.0 - r)).cast("double")
    )


def categorical_feature_index(matrix: DataFrame, corrected: bool = False) -> DataFrame:
    """Which features count as categorical (at most five distinct values)
    and the index each of their values gets: 0.0 first, then ascending.

    Computed with an unpivot and a distinct aggregation, which scale with the
    number of distinct values rather than with the rows of any one feature.
    """
    cols = features.feature_columns(corrected)
    long = filled_features(matrix, corrected).unpivot(
        ["user_id"], cols, "feature", "value"
    ).select("feature", "value")
    values = long.distinct()
    small = (
        values.groupBy("feature")
        .agg(F.count("*").alias("n_values"))
        .where(F.col("n_values") <= MAX_CATEGORIES)
    )
    kept = values.join(small, "feature", "left_semi")
    w = F.row_number().over(
        Window.partitionBy("feature").orderBy((F.col("value") != 0.0).asc(), F.col("value").asc())
    )
    return kept.select("feature", "value", (w - 1).cast("int").alias("category_index"))


def logistic(weighted: bool = True, max_iter: int = 50, reg_param: float = 0.02) -> LogisticRegression:
    """L2 logistic regression on the indexed features."""
    lr = LogisticRegression(
        featuresCol="indexed_features",
        labelCol=LABEL_INDEX_COL,
        maxIter=max_iter,
        regParam=reg_param,
    )
    if weighted:
        lr = lr.setWeightCol(WEIGHT_COL)
    return lr


def unweighted_logistic() -> LogisticRegression:
    """The lighter variant: no class weights, 10 iterations, regularisation 0.05."""
    return logistic(weighted=False, max_iter=10, reg_param=0.05)


def random_forest(num_trees: int = 200, seed: int = 42) -> RandomForestClassifier:
    """Class-weighted random forest on the indexed features."""
    return RandomForestClassifier(
        featuresCol="indexed_features",
        labelCol=LABEL_INDEX_COL,
        weightCol=WEIGHT_COL,
        numTrees=num_trees,
        seed=seed,
    )


def fit_pipeline(train_matrix: DataFrame, classifier, corrected: bool = False) -> PipelineModel:
    """Fits assembler, label indexer, categorical indexer, classifier and
    label decoder on the training rows. If all rows have one label, there is
    nothing to balance and the model always gives that label."""
    cols = features.feature_columns(corrected)
    train = class_weights(filled_features(train_matrix, corrected))
    if train_matrix.select("label").distinct().count() == 1:
        train = train.withColumn(WEIGHT_COL, F.lit(1.0))
    stages = [
        VectorAssembler(inputCols=cols, outputCol="features"),
        StringIndexer(inputCol="label", outputCol=LABEL_INDEX_COL),
        VectorIndexer(
            inputCol="features",
            outputCol="indexed_features",
            maxCategories=MAX_CATEGORIES,
            handleInvalid="keep",
        ),
        classifier,
    ]
    fitted = Pipeline(stages=stages).fit(train)
    labels = fitted.stages[1].labels
    decoder = IndexToString(inputCol="prediction", outputCol="predicted_label", labels=labels)
    return PipelineModel(stages=[*fitted.stages, decoder])


def positive_index(model: PipelineModel) -> int | None:
    """Where label "1" sits in the probability vector (None if never seen)."""
    labels = list(model.stages[1].labels)
    return labels.index("1") if "1" in labels else None


def predict(model: PipelineModel, matrix: DataFrame, corrected: bool = False, carry: tuple[str, ...] = ()) -> DataFrame:
    """user_id, merchant_id, the columns to ``carry`` along, and prob, the
    probability of label 1, as FLOAT."""
    scored = model.transform(filled_features(matrix, corrected))
    idx = positive_index(model)
    prob = vector_to_array("probability")[idx] if idx is not None else F.lit(0.0)
    return scored.select("user_id", "merchant_id", *carry, prob.cast("float").alias("prob"))


def prediction_counts(predictions: DataFrame, threshold: float = 0.5) -> DataFrame:
    """How many predictions are at or above the threshold and below it."""
    return predictions.agg(
        count_when(F.col("prob") >= threshold).alias("n_at_or_above"),
        count_when(F.col("prob") < threshold).alias("n_below"),
    )


def auc(predictions_with_label: DataFrame) -> float:
    """Area under the ROC curve of prob against label, computed by Spark."""
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="prob", labelCol="label", metricName="areaUnderROC"
    )
    return evaluator.evaluate(
        predictions_with_label.select(F.col("prob").cast("double"), F.col("label").cast("double"))
    )


# Jobs over an input folder -------------------------------------------------


#: The classifiers that can be trained, stored and compared, by name.
CLASSIFIERS = {"weighted_logistic": logistic, "logistic": unweighted_logistic, "forest": random_forest}


def trained_model(spark: SparkSession, data_dir: str, name: str = "weighted_logistic", corrected: bool = False) -> PipelineModel:
    """The model of :data:`CLASSIFIERS` for the present training tables: loaded if
    it is stored, else fitted on the stored training matrix and kept.

    A marker is written last, so a model whose writing was stopped is fitted again."""
    kind = f"{name}_corrected" if corrected else name
    version = features.inputs_version(spark, data_dir, "train")
    path = storage.job_path(spark, data_dir, "models", features.FEATURES_VERSION, kind, version)
    if not storage.is_complete(spark, f"{path}/finished"):
        matrix = features.stored_matrix(spark, data_dir, "train", corrected)
        fit_pipeline(matrix, CLASSIFIERS[name](), corrected).write().overwrite().save(f"{path}/model")
        spark.createDataFrame([(name,)], "model string").write.mode("overwrite").parquet(f"{path}/finished")
    return PipelineModel.load(f"{path}/model")


def _score_test_pairs(spark, data_dir, classifier, out_path, report_counts=False, corrected=False) -> DataFrame:
    """Scores the stored matrix of the test pairs and writes the predictions as CSV."""
    fitted = trained_model(spark, data_dir, classifier, corrected)
    test_m = features.stored_matrix(spark, data_dir, "test", corrected)
    predictions = storage.materialise(predict(fitted, test_m, corrected))
    name = f"{classifier}_corrected" if corrected else classifier
    path = out_path or storage.job_path(spark, data_dir, "predictions", name)
    sinks.write_csv(predictions, path)
    if report_counts:
        counts = prediction_counts(predictions)
        sinks.write_csv(counts, path + "_counts")
        row = counts.first()
        log.info("%s: %d pairs at or above 0.5, %d below", name, row[0], row[1])
    return predictions


def repeat_buyer_scoring(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Trains the weighted logistic model (50 iterations, regularisation
    0.02) on the training matrix and scores the test pairs; writes the
    predictions as CSV and the counts at or above / below 0.5."""
    return _score_test_pairs(spark, data_dir, "weighted_logistic", out_path, report_counts=True)


def repeat_buyer_scoring_corrected(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """As repeat_buyer_scoring, but trained and applied on the corrected
    matrices (bounded periods, purchase rate, distinct counts, no own-label
    leak), to compare quality with the default features."""
    return _score_test_pairs(spark, data_dir, "weighted_logistic", out_path, corrected=True)


def repeat_buyer_scoring_unweighted(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """As repeat_buyer_scoring with an unweighted logistic model, 10
    iterations and regularisation 0.05."""
    return _score_test_pairs(spark, data_dir, "logistic", out_path)


def repeat_buyer_scoring_forest(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """As repeat_buyer_scoring with a class-weighted forest of 200 trees."""
    return _score_test_pairs(spark, data_dir, "forest", out_path)


def model_weights(model: PipelineModel, corrected: bool = False) -> list[tuple[str, float]]:
    """A logistic model's weight for each feature as the model sees it (unscaled,
    categories as their index), and its ``intercept``, for the score whose
    logistic function is the probability of label 1. Without any label 1 in
    training the intercept is minus infinity, without any 0 infinity."""
    names = features.feature_columns(corrected)
    labels = list(model.stages[1].labels)
    if len(labels) < 2:
        return [*((name, 0.0) for name in names), ("intercept", math.inf if labels == ["1"] else -math.inf)]
    fitted = model.stages[3]
    # The fitted score is that of the label indexed as 1.
    sign = 1.0 if labels[1] == "1" else -1.0
    return [(n, sign * w) for n, w in zip([*names, "intercept"], [*fitted.coefficients.toArray().tolist(), fitted.intercept])]


def repeat_buyer_model_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """What drives repeat buying: the 22 weights and the intercept of the weighted
    logistic model, which is fitted on the stored training matrix and kept."""
    fitted = trained_model(spark, data_dir, "weighted_logistic")
    return spark.createDataFrame(model_weights(fitted), "term string, weight double")


FOLDS = 3


def compare_classifiers(matrix: DataFrame, train_pairs: DataFrame) -> dict[str, float | None]:
    """Each classifier's mean area under the ROC curve over users it did not learn
    from; None where no fold holds both labels.

    Users are dealt into folds by a hash, the same for all classifiers. The labels
    of the fold that is held out also reach a feature, ``old_customer``, and are
    taken out of it, for rows to learn from as well as rows to predict."""
    fold = F.pmod(F.xxhash64("user_id", F.lit(11)), F.lit(FOLDS))
    positives = filters.with_label(train_pairs, 1).groupBy("merchant_id", fold.alias("fold")).agg(F.count("*").alias("in_fold"))
    areas = {name: [] for name in CLASSIFIERS}
    for held in range(FOLDS):
        known = matrix.join(positives.where(F.col("fold") == held).drop("fold"), "merchant_id", "left")
        known = known.withColumn("old_customer", F.col("old_customer") - F.coalesce("in_fold", F.lit(0)))
        known = storage.materialise(known.select(*matrix.columns, (fold == held).alias("held_out")))
        fit_rows, test_rows = known.where("not held_out"), known.where("held_out")
        if test_rows.agg(F.count_distinct("label")).first()[0] < 2:
            continue
        for name, classifier in CLASSIFIERS.items():
            fitted = fit_pipeline(fit_rows, classifier())
            areas[name].append(auc(predict(fitted, test_rows, carry=("label",))))
    return {name: sum(found) / len(found) if found else None for name, found in areas.items()}


def repeat_buyer_model_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compares the classifiers on held-out labelled pairs, trains the best one
    (of equals, the first by name) on all of them and keeps it for scoring."""
    matrix = features.stored_matrix(spark, data_dir, "train")
    areas = compare_classifiers(matrix, tables.train_pairs(spark, data_dir))
    best = min(areas, key=lambda name: (-(areas[name] or 0.0), name))
    trained_model(spark, data_dir, best)
    return spark.createDataFrame([(name, area, name == best) for name, area in areas.items()], "model string, auc double, chosen boolean")


def repeat_buyer_prediction_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many test pairs the weighted logistic model scores at or above
    0.5 and below it: the quick sanity figure printed after each scoring."""
    predictions = repeat_buyer_scoring(spark, data_dir)
    return prediction_counts(predictions)


HOLDOUT_SHARE = 0.2


def held_out(user_id, share: float = HOLDOUT_SHARE, seed: int = 7):
    """Whether a user falls in the held-out fold: a hash of the user id
    mapped to [0, 1), so all pairs of a user land in the same fold."""
    bucket = (F.xxhash64(user_id, F.lit(seed)).bitwiseAND(F.lit(0x7FFFFFFF).cast("long"))).cast("double") / F.lit(
        float(2**31)
    )
    return bucket < F.lit(share)


def repeat_buyer_model_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holds out a fifth of the users' labelled pairs, trains the weighted
    logistic model on the rest and reports the held-out ranking quality."""
    log_df, info, pairs = (tables.read_table(spark, data_dir, name) for name in features.MATRIX_INPUTS["train"])
    # Features are built from the labels of the fit pairs alone.
    fit_pairs = pairs.where(~held_out(F.col("user_id")))
    fit_rows = storage.materialise(features.train_matrix(log_df, info, fit_pairs))
    test_rows = storage.materialise(features.test_matrix(log_df, info, pairs.where(held_out(F.col("user_id"))), fit_pairs))
    matrix = fit_rows.withColumn("held_out", F.lit(False)).union(test_rows.withColumn("held_out", F.lit(True)))
    model = fit_pipeline(fit_rows, logistic())
    scored = storage.materialise(predict(model, test_rows, carry=("label",)))
    area = auc(scored)
    pr = BinaryClassificationEvaluator(rawPredictionCol="prob", labelCol="label", metricName="areaUnderPR")
    area_pr = pr.evaluate(scored.select(F.col("prob").cast("double"), F.col("label").cast("double")))
    sizes = matrix.agg(
        count_when(~F.col("held_out")).alias("n_train"),
        count_when(F.col("held_out")).alias("n_held_out"),
        count_when(F.col("held_out") & (F.col("label") == 1)).alias("n_held_out_positive"),
    )
    return sizes.select(
        F.lit("weighted_logistic").alias("model"),
        "n_train",
        "n_held_out",
        "n_held_out_positive",
        F.lit(float(area)).alias("area_under_roc"),
        F.lit(float(area_pr)).alias("area_under_pr"),
    )


def score_new_buyer_pairs(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Scores every pair with a purchase on the sale day, not only the given
    test pairs, with the weighted logistic model; writes them as a table."""
    log_df, info, train = (tables.read_table(spark, data_dir, name) for name in features.MATRIX_INPUTS["train"])
    candidates = activity.new_buyer_pairs(log_df).select("user_id", "merchant_id")
    matrix = storage.materialise(features.test_matrix(log_df, info, candidates, train))
    path = table_path or storage.job_path(spark, data_dir, "predictions", "new_buyer_pairs")
    sinks.write_table(predict(trained_model(spark, data_dir), matrix), path)
    return spark.read.parquet(path)


def rescore_with_late_rows(spark: SparkSession, data_dir: str, late: DataFrame, out_dir: str) -> DataFrame:
    """The stored model's probability for each row of the stored scoring matrix,
    before and after ``late`` log rows are counted as well.

    Neither the model nor the first matrix sees late rows. The refreshed matrix and
    the new predictions (CSV) are kept in ``out_dir``."""
    fitted = trained_model(spark, data_dir)
    log_df, info, train, test = (tables.read_table(spark, data_dir, name) for name in features.MATRIX_INPUTS["test"])
    refreshed = features.test_matrix(log_df.unionByName(late.select(*log_df.columns)), info, test, train)
    sinks.write_table(refreshed, f"{out_dir}/matrix")
    matrix = spark.read.schema(refreshed.schema).parquet(f"{out_dir}/matrix")
    # A pair has a row for each profile of its user; profiles that are equal score alike.
    profile = ("age_range", "gender")
    after = predict(fitted, matrix, carry=profile).withColumnRenamed("prob", "prob_after")
    before = predict(fitted, features.stored_matrix(spark, data_dir, "test"), carry=profile).distinct().withColumnRenamed("prob", "prob_before")
    scored = storage.materialise(after.join(before, ["user_id", "merchant_id", *profile]).select("user_id", "merchant_id", "prob_before", "prob_after"))
    sinks.write_csv(scored.select("user_id", "merchant_id", F.col("prob_after").alias("prob")), f"{out_dir}/predictions")
    return scored


def repeat_buyer_rescoring(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Refreshes the repeat-buyer scores with the usable rows of late log files."""
    late = log_lines.usable_rows(log_lines.parse_lines(tables.log_lines(spark, data_dir)))
    return rescore_with_late_rows(spark, data_dir, late, out_dir or storage.job_path(spark, data_dir, "predictions", "rescoring"))


def class_weights_job(spark: SparkSession, data_dir: str) -> DataFrame:
    matrix = features.stored_matrix(spark, data_dir, "train")
    return class_weights(matrix).select("user_id", "merchant_id", "label", WEIGHT_COL)


def categorical_feature_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return categorical_feature_index(features.stored_matrix(spark, data_dir, "train"))


def assembled_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return assembled_features(features.stored_matrix(spark, data_dir, "train"))


def feature_scaling_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_scaling(assembled_features(features.stored_matrix(spark, data_dir, "train")))


def feature_scaling_test_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scoring matrix on the training matrix's scale: no row to score
    has a part in the standard deviations."""
    train_m, test_m = (features.stored_matrix(spark, data_dir, which) for which in ("train", "test"))
    return feature_scaling(assembled_features(test_m), fitted_on=assembled_features(train_m))


def feature_drift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_drift(*(features.stored_matrix(spark, data_dir, which) for which in ("train", "test")))


# Checking SQL (DuckDB) over views named after the input tables -------------


def _filled_sql_columns() -> list[str]:
    return [
        f"coalesce(CAST({c} AS DOUBLE), {2.0 if c == 'gender' else 0.0})"
        for c in features.feature_columns(False)
    ]


_TRAIN_MATRIX = features.REPEAT_BUYER_TRAIN_MATRIX_SQL

ASSEMBLED_FEATURES_SQL = f"""
WITH m AS ({_TRAIN_MATRIX})
SELECT user_id, merchant_id, label, [{", ".join(_filled_sql_columns())}] AS features FROM m
"""

CLASS_WEIGHTS_SQL = f"""
WITH m AS ({_TRAIN_MATRIX}),
     r AS (SELECT count(*) FILTER (WHERE label = 0) / count(*)::DOUBLE AS r FROM m)
SELECT user_id, merchant_id, label, CASE WHEN label = 1 THEN r.r ELSE 1 - r.r END AS class_weight
FROM m, r
"""

CATEGORICAL_FEATURE_INDEX_SQL = f"""
WITH m AS ({_TRAIN_MATRIX}),
     f AS (SELECT user_id, {", ".join(f"{e} AS {c}" for e, c in zip(_filled_sql_columns(), features.feature_columns(False)))} FROM m),
     long AS (UNPIVOT f ON {", ".join(features.feature_columns(False))} INTO NAME feature VALUE value),
     vals AS (SELECT DISTINCT feature, value FROM long),
     small AS (SELECT feature FROM vals GROUP BY feature HAVING count(*) <= 5)
SELECT feature, value,
       CAST(row_number() OVER (PARTITION BY feature ORDER BY value <> 0, value) - 1 AS INTEGER) AS category_index
FROM vals WHERE feature IN (SELECT feature FROM small)
"""

FEATURE_SCALING_SQL = f"""
WITH m AS ({_TRAIN_MATRIX}),
     f AS (SELECT row_number() OVER () AS rid, user_id, merchant_id,
                  [{", ".join(_filled_sql_columns())}] AS x FROM m),
     cells AS (SELECT rid, user_id, merchant_id, unnest(x) AS v, generate_subscripts(x, 1) AS pos FROM f),
     sd AS (SELECT pos, stddev_samp(v) AS s FROM cells GROUP BY pos)
SELECT user_id, merchant_id,
       list(CASE WHEN sd.s = 0 OR sd.s IS NULL THEN 0.0 ELSE v / sd.s END ORDER BY cells.pos) AS scaled_features
FROM cells JOIN sd USING (pos)
GROUP BY rid, user_id, merchant_id
"""

FEATURE_SCALING_TEST_MATRIX_SQL = f"""
WITH m AS ({_TRAIN_MATRIX}),
     t AS ({features.REPEAT_BUYER_TEST_MATRIX_SQL}),
     fitted AS (SELECT unnest([{", ".join(f"stddev_samp({e})" for e in _filled_sql_columns())}]) AS s,
                       unnest(range(1, {len(_filled_sql_columns()) + 1})) AS pos FROM m),
     f AS (SELECT row_number() OVER () AS rid, user_id, merchant_id,
                  [{", ".join(_filled_sql_columns())}] AS x FROM t),
     cells AS (SELECT rid, user_id, merchant_id, unnest(x) AS v, generate_subscripts(x, 1) AS pos FROM f)
SELECT user_id, merchant_id,
       list(CASE WHEN s = 0 OR s IS NULL THEN 0.0 ELSE v / s END ORDER BY cells.pos) AS scaled_features
FROM cells JOIN fitted USING (pos)
GROUP BY rid, user_id, merchant_id
"""

FEATURE_DRIFT_SQL = f"""
WITH m AS ({_TRAIN_MATRIX}),
     t AS ({features.REPEAT_BUYER_TEST_MATRIX_SQL}),
     a AS (SELECT unnest({features.feature_columns()}) AS feature, unnest([{", ".join(_filled_sql_columns())}]) AS x FROM m),
     b AS (SELECT unnest({features.feature_columns()}) AS feature, unnest([{", ".join(_filled_sql_columns())}]) AS x FROM t),
     at_most AS (SELECT feature, x, cume_dist() OVER (PARTITION BY feature ORDER BY x) AS share FROM a),
     at_most_b AS (SELECT feature, x, cume_dist() OVER (PARTITION BY feature ORDER BY x) AS share FROM b),
     places AS (SELECT feature, x FROM a UNION SELECT feature, x FROM b),
     gaps AS (SELECT p.feature, abs(coalesce(u.share, 0) - coalesce(v.share, 0)) AS gap FROM places p
              ASOF LEFT JOIN (SELECT DISTINCT * FROM at_most) u ON p.feature = u.feature AND p.x >= u.x
              ASOF LEFT JOIN (SELECT DISTINCT * FROM at_most_b) v ON p.feature = v.feature AND p.x >= v.x)
SELECT feature, (SELECT avg(x) FROM a WHERE a.feature = g.feature) AS mean_train,
       (SELECT avg(x) FROM b WHERE b.feature = g.feature) AS mean_test, max(gap) AS drift
FROM gaps g GROUP BY feature
"""
