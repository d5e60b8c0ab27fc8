"""Repeat-buyer features: per pair, per user and per merchant, and the
22-feature matrices the model trains on and scores.

Every feature uses the whole log, with no day filter. The features of a
grain are fused into as few aggregations as possible (Spark does not merge
separate grouped aggregates over the same scan), so the log is read once or
twice per grain instead of once per feature.
Distinct counts treat NULL as a value. Those per pair number a pair's sorted
values, so the log is shuffled once. Those per user and merchant run as Spark's
two-level distinct aggregation, which spreads a hot merchant over the shuffle by
its distinct values. No group is ever collected into a set.

Two variants exist. The default keeps the established definitions the
model has always been trained on, quirks included: the period counts have
no lower bounds, the user "dedication" columns all equal the purchase
count, and ``old_customer`` includes a training row's own label.
``corrected=True`` computes what the feature names describe instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.functions import codes
from basketlens.functions.columns import count_when, day_number, distinct_with_null, in_period, ratio, value_number
from basketlens.operators import filters
from basketlens.sources import sinks, storage, tables

PAIR_FEATURES = (
    "total_logs",
    "clicks",
    "shopping_carts",
    "purchase_times",
    "favourite_times",
    "unique_item_ids",
    "categories",
    "browse_days",
    "time2",
    "time3",
    "time4",
)
USER_FEATURES = ("logs_per_purchase", "dedicated_on_brand", "dedicated_on_seller", "dedicated_on_cat")
USER_FEATURES_CORRECTED = ("purchase_rate", "dedicated_on_brand", "dedicated_on_seller", "dedicated_on_cat")
MERCHANT_FEATURES = ("seller_size", "old_customer", "sell_item", "sell_cate", "sell_brand")
PROFILE_FEATURES = ("age_range", "gender")


def feature_columns(corrected: bool = False) -> list[str]:
    """The 22 feature names in matrix (and model vector) order."""
    user = USER_FEATURES_CORRECTED if corrected else USER_FEATURES
    return [*PROFILE_FEATURES, *PAIR_FEATURES, *user, *MERCHANT_FEATURES]


def _is(action: int):
    return F.col("action_type") == F.lit(action)


def pair_features(log: DataFrame, corrected: bool = False) -> DataFrame:
    """Behaviour counts per (user, merchant) over the whole log.

    Period counts use the day number (the day text read as a whole number).
    By default time2 counts days below 700 and time3 days below 1000,
    time2's included; corrected, they are 400-700 and 700-1000, exclusive.
    time4 counts days above 1000 in both.
    """
    # The day number is parsed once per row and shared by the period tests.
    day = F.col("_day")
    if corrected:
        time2 = in_period(day, after=400, before=700)
        time3 = in_period(day, after=700, before=1000)
    else:
        time2 = in_period(day, before=700)
        time3 = in_period(day, before=1000)
    time4 = in_period(day, after=1000)
    pair = ("user_id", "seller_id")
    counted = {f"_{c}": value_number(c, *pair) for c in ("item_id", "cat_id", "time_stamp")}
    return (
        log.withColumns(counted)
        .withColumn("_day", day_number(F.col("time_stamp")))
        .groupBy(*pair)
        .agg(
            F.count("*").alias("total_logs"),
            count_when(_is(codes.CLICK)).alias("clicks"),
            count_when(_is(codes.CART)).alias("shopping_carts"),
            count_when(_is(codes.PURCHASE)).alias("purchase_times"),
            count_when(_is(codes.FAVOURITE)).alias("favourite_times"),
            F.max("_item_id").cast("long").alias("unique_item_ids"),
            F.max("_cat_id").cast("long").alias("categories"),
            F.max("_time_stamp").cast("long").alias("browse_days"),
            count_when(time2).alias("time2"),
            count_when(time3).alias("time3"),
            count_when(time4).alias("time4"),
        )
        .withColumnRenamed("seller_id", "merchant_id")
    )


def user_features(log: DataFrame, corrected: bool = False) -> DataFrame:
    """Per-buyer habits over the whole log; users without a purchase are absent.

    By default: logs_per_purchase (all rows / purchases) and three
    dedication columns that all equal the purchase count. Corrected:
    purchase_rate (purchases / all rows) and the distinct brands (NULL
    counting as one), sellers and categories bought.

    Row and purchase totals come from one count-only aggregation; the
    corrected distinct counts run over purchase rows alone, so only those
    go through the distinct expansion.
    """
    buy = _is(codes.PURCHASE)
    totals = (
        log.groupBy("user_id")
        .agg(F.count("*").alias("n_rows"), count_when(buy).alias("n_buys"))
        .where(F.col("n_buys") > 0)
    )
    if not corrected:
        return totals.select(
            "user_id",
            ratio(F.col("n_rows"), F.col("n_buys")).alias("logs_per_purchase"),
            *[F.col("n_buys").alias(c) for c in ("dedicated_on_brand", "dedicated_on_seller", "dedicated_on_cat")],
        )
    bought = (
        filters.with_action(log, codes.PURCHASE)
        .groupBy("user_id")
        .agg(
            distinct_with_null(F.col("brand_id")).alias("dedicated_on_brand"),
            distinct_with_null(F.col("seller_id")).alias("dedicated_on_seller"),
            distinct_with_null(F.col("cat_id")).alias("dedicated_on_cat"),
        )
    )
    return totals.join(bought, "user_id").select(
        "user_id",
        ratio(F.col("n_buys"), F.col("n_rows")).alias("purchase_rate"),
        "dedicated_on_brand",
        "dedicated_on_seller",
        "dedicated_on_cat",
    )


def merchant_features(log: DataFrame, train_pairs: DataFrame, merchants: DataFrame | None = None) -> DataFrame:
    """Per merchant: purchases (seller_size), label-1 training pairs
    (old_customer), and the distinct items, categories and brands sold
    (a NULL brand counting as one). Merchants from either side appear; every
    missing count is 0.

    The sales figures aggregate purchase rows only; the full set of sellers
    comes from a one-column distinct over the log, which combines on the
    map side down to one row per seller and task. Given ``merchants`` (a
    merchant_id column), rows are produced for those merchants instead and
    that extra scan of the log is skipped.

    Sales of the same thing are summed up before the distinct counts repeat each
    row, so these grow with what a merchant offers, not with what it sells.
    """
    if merchants is not None:
        sellers = merchants.select("merchant_id").distinct()
    else:
        sellers = log.select(F.col("seller_id").alias("merchant_id")).distinct()
    sold = (
        filters.with_action(log, codes.PURCHASE)
        .groupBy(F.col("seller_id").alias("merchant_id"), "item_id", "cat_id", "brand_id")
        .agg(F.count("*").alias("n"))
    )
    sales = (
        sold.groupBy("merchant_id")
        .agg(
            F.sum("n").alias("seller_size"),
            distinct_with_null(F.col("item_id")).alias("sell_item"),
            distinct_with_null(F.col("cat_id")).alias("sell_cate"),
            distinct_with_null(F.col("brand_id")).alias("sell_brand"),
        )
    )
    repeat = (
        filters.with_label(train_pairs, 1)
        .groupBy("merchant_id")
        .agg(F.count("*").alias("old_customer"))
    )
    if merchants is None:
        sellers = sellers.unionByName(repeat.select("merchant_id")).distinct()
    both = sellers.join(sales, "merchant_id", "left").join(repeat, "merchant_id", "left")
    return both.select(
        "merchant_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in MERCHANT_FEATURES],
    )


def profile_features(info: DataFrame) -> DataFrame:
    """Age and gender codes with unknown age filled as 0 and unknown gender as 2."""
    filled = filters.fill_profile(info, age_range=codes.FEATURE_AGE_FILL, gender=codes.FEATURE_GENDER_FILL)
    return filled.select("user_id", "age_range", "gender")


def enrich_log_with_profile(log: DataFrame, info: DataFrame) -> DataFrame:
    """Every log row with its user's filled age and gender codes; one row
    per profile row of the user, NULL codes when the user has none."""
    return log.join(profile_features(info), "user_id", "left").select(
        "user_id", "item_id", "cat_id", "seller_id", "brand_id", "time_stamp", "action_type", "age_range", "gender"
    )


def _listed_log(pairs: DataFrame, log: DataFrame) -> DataFrame:
    """The log rows of the listed pairs, so that only those reach the aggregation.

    The few keys of each partition are hashed and the log passes by them. A merge
    join would sort the whole log first, as soon as the keys outgrow a broadcast.
    The keys are dealt, into more parts for a longer log, and the log follows them.
    Were the log itself dealt, Spark would look for the pairs before that and
    shuffle the rows twice."""
    keys = pairs.select("user_id", F.col("merchant_id").alias("seller_id"))
    keys = keys.repartition(tables.parts(log), "user_id", "seller_id").hint("shuffle_hash")
    return log.join(keys, ["user_id", "seller_id"], "left_semi")


def feature_matrix(
    pairs: DataFrame,
    log: DataFrame,
    info: DataFrame,
    train_pairs: DataFrame,
    corrected: bool = False,
) -> DataFrame:
    """Adds the 22 features to (user_id, merchant_id) pairs.

    One row per pair and profile row of its user (one row without a
    profile). Pair and merchant features are 0 where the log has nothing;
    user features stay NULL for users who never purchased. Columns the
    pairs carry besides the keys (label, prob, ...) come right after the
    keys. Corrected, a training row's own label is taken out of
    old_customer.

    Pair features are computed only for the listed pairs (see
    :func:`_listed_log`). User features count the rows of all users where the
    log is read, so that counts are shuffled and not rows; merchant features need
    every sale of the merchant and aggregate all purchase rows, for the listed
    merchants only. Four aggregations meet the pairs
    in four left joins; adaptive execution broadcasts whichever side turns
    out small at run time and splits skewed merchants otherwise.
    """
    carried = [c for c in pairs.columns if c not in ("user_id", "merchant_id")]
    matrix = (
        pairs.join(profile_features(info), "user_id", "left")
        .join(pair_features(_listed_log(pairs, log), corrected), ["user_id", "merchant_id"], "left")
        .join(user_features(log, corrected).repartition(tables.parts(log), "user_id"), "user_id", "left")
        .join(merchant_features(log, train_pairs, merchants=pairs), "merchant_id", "left")
    )
    zero_filled = {c: F.coalesce(F.col(c), F.lit(0)).cast("long") for c in (*PAIR_FEATURES, *MERCHANT_FEATURES)}
    matrix = matrix.withColumns(zero_filled)
    if corrected and "label" in pairs.columns:
        matrix = matrix.withColumn(
            "old_customer", (F.col("old_customer") - F.coalesce(F.col("label"), F.lit(0))).cast("long")
        )
    return matrix.select("user_id", "merchant_id", *carried, *feature_columns(corrected))


def train_matrix(log, info, train_pairs, corrected: bool = False) -> DataFrame:
    return feature_matrix(train_pairs, log, info, train_pairs, corrected)


def test_matrix(log, info, test_pairs, train_pairs, corrected: bool = False) -> DataFrame:
    return feature_matrix(test_pairs, log, info, train_pairs, corrected)


# Jobs over an input folder -------------------------------------------------


#: Tables that each matrix is built from.
MATRIX_INPUTS = {
    "train": ("user_log", "user_info", "train_pairs"),
    "test": ("user_log", "user_info", "train_pairs", "test_pairs"),
}

#: To be raised when a feature's definition changes, so that no matrix of the old kind is read.
FEATURES_VERSION = "v1"


def inputs_version(spark: SparkSession, data_dir: str, which: str) -> str:
    """A tag for the present content of the tables behind a matrix."""
    return storage.contents_version(spark, *(tables.table_path(data_dir, name) for name in MATRIX_INPUTS[which]))


def matrix_location(spark: SparkSession, data_dir: str, which: str, corrected: bool = False) -> str:
    """Where the ``train`` or ``test`` matrix of the present inputs is kept. Changed
    inputs have another place, so a finished matrix there is never outdated."""
    name = f"{which}_corrected" if corrected else which
    return storage.job_path(spark, data_dir, "matrices", FEATURES_VERSION, name, inputs_version(spark, data_dir, which))


def build_matrix(spark: SparkSession, data_dir: str, which: str, corrected: bool = False, path: str | None = None) -> DataFrame:
    """Builds a matrix from the log and writes it to ``path``, by default to
    where :func:`stored_matrix` reads it."""
    path = path or matrix_location(spark, data_dir, which, corrected)
    log = tables.user_log(spark, data_dir)
    info = tables.user_info(spark, data_dir)
    train = tables.train_pairs(spark, data_dir)
    if which == "train":
        matrix = train_matrix(log, info, train, corrected)
    else:
        matrix = test_matrix(log, info, tables.test_pairs(spark, data_dir), train, corrected)
    sinks.write_table(matrix, path)
    return spark.read.schema(matrix.schema).parquet(path)


def stored_matrix(spark: SparkSession, data_dir: str, which: str, corrected: bool = False) -> DataFrame:
    """The matrix as stored earlier. It is built first only if there is none for
    the present content of its input tables."""
    path = matrix_location(spark, data_dir, which, corrected)
    if storage.is_complete(spark, path):
        return spark.read.parquet(path)
    return build_matrix(spark, data_dir, which, corrected, path)


def repeat_buyer_train_matrix(spark: SparkSession, data_dir: str, matrix_path: str | None = None) -> DataFrame:
    """Builds the training matrix and writes it where the model jobs read it."""
    return build_matrix(spark, data_dir, "train", path=matrix_path)


def repeat_buyer_test_matrix(spark: SparkSession, data_dir: str, matrix_path: str | None = None) -> DataFrame:
    """Builds the scoring matrix and writes it where the model jobs read it."""
    return build_matrix(spark, data_dir, "test", path=matrix_path)


def repeat_buyer_train_matrix_corrected(
    spark: SparkSession, data_dir: str, matrix_path: str | None = None
) -> DataFrame:
    return build_matrix(spark, data_dir, "train", True, matrix_path)


def repeat_buyer_test_matrix_corrected(
    spark: SparkSession, data_dir: str, matrix_path: str | None = None
) -> DataFrame:
    return build_matrix(spark, data_dir, "test", True, matrix_path)


def _log_by_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    log = tables.user_log(spark, data_dir).select("user_id", "seller_id", "item_id", "cat_id", "time_stamp", "action_type")
    return tables.dealt(log, "user_id", "seller_id")


def pair_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return pair_features(_log_by_pair(spark, data_dir))


def pair_features_corrected_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return pair_features(_log_by_pair(spark, data_dir), corrected=True)


def user_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_features(tables.user_log(spark, data_dir))


def user_features_corrected_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_features(tables.user_log(spark, data_dir), corrected=True)


def merchant_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return merchant_features(tables.user_log(spark, data_dir), tables.train_pairs(spark, data_dir))


def enrich_log_with_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich_log_with_profile(tables.user_log(spark, data_dir), tables.user_info(spark, data_dir))


# Checking SQL (DuckDB) over views named after the input tables -------------
# Written unfused, one subquery per feature family, to check the fused plans.

_DAY = "CASE WHEN regexp_full_match(trim(time_stamp), '[+-]?[0-9]+') THEN TRY_CAST(trim(time_stamp) AS DOUBLE) END"


def _pair_features_sql(corrected: bool) -> str:
    t2 = f"({_DAY}) > 400 AND ({_DAY}) < 700" if corrected else f"({_DAY}) < 700"
    t3 = f"({_DAY}) > 700 AND ({_DAY}) < 1000" if corrected else f"({_DAY}) < 1000"
    return f"""
WITH counts AS (
  SELECT user_id, seller_id, count(*) AS total_logs,
         count(*) FILTER (WHERE action_type = 0) AS clicks,
         count(*) FILTER (WHERE action_type = 1) AS shopping_carts,
         count(*) FILTER (WHERE action_type = 2) AS purchase_times,
         count(*) FILTER (WHERE action_type = 3) AS favourite_times
  FROM user_log GROUP BY user_id, seller_id
), items AS (
  SELECT user_id, seller_id, count(*) AS unique_item_ids
  FROM (SELECT DISTINCT user_id, seller_id, item_id FROM user_log) GROUP BY user_id, seller_id
), cats AS (
  SELECT user_id, seller_id, count(*) AS categories
  FROM (SELECT DISTINCT user_id, seller_id, cat_id FROM user_log) GROUP BY user_id, seller_id
), days AS (
  SELECT user_id, seller_id, count(*) AS browse_days
  FROM (SELECT DISTINCT user_id, seller_id, time_stamp FROM user_log) GROUP BY user_id, seller_id
), periods AS (
  SELECT user_id, seller_id,
         count(*) FILTER (WHERE {t2}) AS time2,
         count(*) FILTER (WHERE {t3}) AS time3,
         count(*) FILTER (WHERE ({_DAY}) > 1000) AS time4
  FROM user_log GROUP BY user_id, seller_id
)
SELECT c.user_id, c.seller_id AS merchant_id, total_logs, clicks, shopping_carts, purchase_times,
       favourite_times, unique_item_ids, categories, browse_days, time2, time3, time4
FROM counts c
JOIN items USING (user_id, seller_id) JOIN cats USING (user_id, seller_id)
JOIN days USING (user_id, seller_id) JOIN periods USING (user_id, seller_id)
"""


PAIR_FEATURES_SQL = _pair_features_sql(False)
PAIR_FEATURES_CORRECTED_SQL = _pair_features_sql(True)

USER_FEATURES_SQL = """
WITH totals AS (SELECT user_id, count(*) AS n FROM user_log GROUP BY user_id),
     buys AS (SELECT user_id, count(*) AS b FROM user_log WHERE action_type = 2 GROUP BY user_id),
     per_brand AS (SELECT user_id, sum(c) AS s FROM (
        SELECT user_id, brand_id, count(*) AS c FROM user_log WHERE action_type = 2 GROUP BY user_id, brand_id)
        GROUP BY user_id),
     per_seller AS (SELECT user_id, sum(c) AS s FROM (
        SELECT user_id, seller_id, count(*) AS c FROM user_log WHERE action_type = 2 GROUP BY user_id, seller_id)
        GROUP BY user_id),
     per_cat AS (SELECT user_id, sum(c) AS s FROM (
        SELECT user_id, cat_id, count(*) AS c FROM user_log WHERE action_type = 2 GROUP BY user_id, cat_id)
        GROUP BY user_id)
SELECT b.user_id, t.n / b.b::DOUBLE AS logs_per_purchase,
       CAST(pb.s AS BIGINT) AS dedicated_on_brand, CAST(ps.s AS BIGINT) AS dedicated_on_seller,
       CAST(pc.s AS BIGINT) AS dedicated_on_cat
FROM buys b JOIN totals t USING (user_id) JOIN per_brand pb USING (user_id)
JOIN per_seller ps USING (user_id) JOIN per_cat pc USING (user_id)
"""

USER_FEATURES_CORRECTED_SQL = """
WITH totals AS (SELECT user_id, count(*) AS n FROM user_log GROUP BY user_id),
     buys AS (SELECT user_id, count(*) AS b FROM user_log WHERE action_type = 2 GROUP BY user_id),
     brands AS (SELECT user_id, count(*) AS d FROM (
        SELECT DISTINCT user_id, brand_id FROM user_log WHERE action_type = 2) GROUP BY user_id),
     sellers AS (SELECT user_id, count(DISTINCT seller_id) AS d FROM user_log WHERE action_type = 2 GROUP BY user_id),
     cats AS (SELECT user_id, count(DISTINCT cat_id) AS d FROM user_log WHERE action_type = 2 GROUP BY user_id)
SELECT b.user_id, b.b / t.n::DOUBLE AS purchase_rate, br.d AS dedicated_on_brand,
       s.d AS dedicated_on_seller, c.d AS dedicated_on_cat
FROM buys b JOIN totals t USING (user_id) JOIN brands br USING (user_id)
JOIN sellers s USING (user_id) JOIN cats c USING (user_id)
"""

MERCHANT_FEATURES_SQL = """
WITH merchants AS (
  SELECT seller_id AS merchant_id FROM user_log
  UNION SELECT merchant_id FROM train_pairs WHERE label = 1
), size AS (SELECT seller_id AS merchant_id, count(*) AS n FROM user_log WHERE action_type = 2 GROUP BY 1),
   old AS (SELECT merchant_id, count(*) AS n FROM train_pairs WHERE label = 1 GROUP BY 1),
   items AS (SELECT seller_id AS merchant_id, count(DISTINCT item_id) AS n FROM user_log WHERE action_type = 2 GROUP BY 1),
   cats AS (SELECT seller_id AS merchant_id, count(DISTINCT cat_id) AS n FROM user_log WHERE action_type = 2 GROUP BY 1),
   brands AS (SELECT merchant_id, count(*) AS n FROM (
     SELECT DISTINCT seller_id AS merchant_id, brand_id FROM user_log WHERE action_type = 2) GROUP BY 1)
SELECT m.merchant_id, coalesce(size.n, 0) AS seller_size, coalesce(old.n, 0) AS old_customer,
       coalesce(items.n, 0) AS sell_item, coalesce(cats.n, 0) AS sell_cate, coalesce(brands.n, 0) AS sell_brand
FROM merchants m
LEFT JOIN size USING (merchant_id) LEFT JOIN old USING (merchant_id) LEFT JOIN items USING (merchant_id)
LEFT JOIN cats USING (merchant_id) LEFT JOIN brands USING (merchant_id)
"""

ENRICH_LOG_WITH_PROFILE_SQL = """
SELECT l.user_id, l.item_id, l.cat_id, l.seller_id, l.brand_id, l.time_stamp, l.action_type,
       CASE WHEN i.user_id IS NULL THEN NULL ELSE coalesce(i.age_range, 0) END AS age_range,
       CASE WHEN i.user_id IS NULL THEN NULL ELSE coalesce(i.gender, 2) END AS gender
FROM user_log l LEFT JOIN user_info i ON l.user_id = i.user_id
"""


def _matrix_sql(pairs: str, third: str, corrected: bool) -> str:
    pair_sql = _pair_features_sql(corrected)
    user_sql = USER_FEATURES_CORRECTED_SQL if corrected else USER_FEATURES_SQL
    user_cols = USER_FEATURES_CORRECTED if corrected else USER_FEATURES
    own = " - p.label" if (corrected and third == "label") else ""
    pair_cols = ", ".join(f"coalesce(pf.{c}, 0) AS {c}" for c in PAIR_FEATURES)
    user_sel = ", ".join(f"uf.{c}" for c in user_cols)
    return f"""
WITH pf AS ({pair_sql}), uf AS ({user_sql}), mf AS ({MERCHANT_FEATURES_SQL})
SELECT p.user_id, p.merchant_id, p.{third},
       CASE WHEN i.user_id IS NULL THEN NULL ELSE coalesce(i.age_range, 0) END AS age_range,
       CASE WHEN i.user_id IS NULL THEN NULL ELSE coalesce(i.gender, 2) END AS gender,
       {pair_cols}, {user_sel},
       coalesce(mf.seller_size, 0) AS seller_size, coalesce(mf.old_customer, 0){own} AS old_customer,
       coalesce(mf.sell_item, 0) AS sell_item, coalesce(mf.sell_cate, 0) AS sell_cate,
       coalesce(mf.sell_brand, 0) AS sell_brand
FROM {pairs} p
LEFT JOIN user_info i ON i.user_id = p.user_id
LEFT JOIN pf ON pf.user_id = p.user_id AND pf.merchant_id = p.merchant_id
LEFT JOIN uf ON uf.user_id = p.user_id
LEFT JOIN mf ON mf.merchant_id = p.merchant_id
"""


REPEAT_BUYER_TRAIN_MATRIX_SQL = _matrix_sql("train_pairs", "label", False)
REPEAT_BUYER_TEST_MATRIX_SQL = _matrix_sql("test_pairs", "prob", False)
REPEAT_BUYER_TRAIN_MATRIX_CORRECTED_SQL = _matrix_sql("train_pairs", "label", True)
REPEAT_BUYER_TEST_MATRIX_CORRECTED_SQL = _matrix_sql("test_pairs", "prob", True)


# One feature at a time -------------------------------------------------------


def _single_feature_job(column: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        matrix = train_matrix(
            tables.user_log(spark, data_dir),
            tables.user_info(spark, data_dir),
            tables.train_pairs(spark, data_dir),
        )
        return matrix.select("user_id", "merchant_id", column)

    job.__name__ = f"feature_{column}"
    job.__qualname__ = job.__name__
    job.__doc__ = (
        f"The {column} feature of every training pair: one column of the training "
        "matrix; the optimizer drops the feature joins this column does not need."
    )
    return job


feature_age_range = _single_feature_job("age_range")
feature_gender = _single_feature_job("gender")
feature_total_logs = _single_feature_job("total_logs")
feature_clicks = _single_feature_job("clicks")
feature_shopping_carts = _single_feature_job("shopping_carts")
feature_purchase_times = _single_feature_job("purchase_times")
feature_favourite_times = _single_feature_job("favourite_times")
feature_unique_item_ids = _single_feature_job("unique_item_ids")
feature_categories = _single_feature_job("categories")
feature_browse_days = _single_feature_job("browse_days")
feature_time2 = _single_feature_job("time2")
feature_time3 = _single_feature_job("time3")
feature_time4 = _single_feature_job("time4")
feature_logs_per_purchase = _single_feature_job("logs_per_purchase")
feature_dedicated_on_brand = _single_feature_job("dedicated_on_brand")
feature_dedicated_on_seller = _single_feature_job("dedicated_on_seller")
feature_dedicated_on_cat = _single_feature_job("dedicated_on_cat")
feature_seller_size = _single_feature_job("seller_size")
feature_old_customer = _single_feature_job("old_customer")
feature_sell_item = _single_feature_job("sell_item")
feature_sell_cate = _single_feature_job("sell_cate")
feature_sell_brand = _single_feature_job("sell_brand")


def single_feature_sql(column: str) -> str:
    """Checking SQL (DuckDB) for one feature column of the training matrix."""
    return f"SELECT user_id, merchant_id, {column} FROM ({REPEAT_BUYER_TRAIN_MATRIX_SQL})"
