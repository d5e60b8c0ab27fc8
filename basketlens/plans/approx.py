"""Approximate answers for data too large for exact counting.

Each keeps memory per task bounded and states its error: heavy items via a
mergeable frequent-items summary, distinct counts via HyperLogLog sketches
(``hll_sketch_agg``), which are exact for small counts, quantiles via Greenwald-Khanna style
``percentile_approx``. All sketches combine partially on the map side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.functions import codes
from basketlens.operators import cohorts, filters, ranking, sketches
from basketlens.sources import tables

# Sketches of 2^14 registers: a standard error below 1%, so a 5% error is
# several standard deviations away.
SKETCH_SIZE = 14
# Rank accuracy asked of percentile_approx: a rank error of 1/10000.
QUANTILE_ACCURACY = 10000
ACTIVITY_PROBABILITIES = (0.5, 0.9, 0.99, 0.999)


def approx_hot_items(log: DataFrame, day: str = codes.SALE_DAY, k: int = 100, epsilon: float = 0.001) -> DataFrame:
    """The day's hot items from bounded memory: top k by estimated count.

    Estimates undercount by less than epsilon * N (N counted rows), so any
    item whose count beats the true k-th count by 2 epsilon N is listed.
    """
    rows = filters.with_actions(filters.on_day(log, day), codes.ENGAGEMENT_ACTIONS)
    estimates = sketches.heavy_hitters(rows, "item_id", epsilon).withColumnRenamed("estimate", "n_events")
    return ranking.top_k(estimates, "n_events", "item_id", k)


def approx_buyers_by_gender(log: DataFrame, info: DataFrame, day: str = codes.SALE_DAY) -> DataFrame:
    """Estimated distinct buyers on the day per gender (man, woman)."""
    spark = log.sparkSession
    buyers = filters.purchases_on_day(log, day).select("user_id")
    per_gender = buyers.join(cohorts.profile_genders(info), "user_id").groupBy("gender").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", SKETCH_SIZE)).alias("n_buyers")
    )
    return (
        codes.gender_frame(spark)
        .join(per_gender, "gender", "left")
        .coalesce(1)
        .sortWithinPartitions("gender_order")
        .select("gender_label", F.coalesce("n_buyers", F.lit(0)).cast("long").alias("n_buyers"))
    )


def approx_distinct_users_per_seller(log: DataFrame) -> DataFrame:
    """Estimated distinct users per seller over the whole log (at least 1)."""
    return log.groupBy("seller_id").agg(
        F.greatest(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", SKETCH_SIZE)), F.lit(1)).cast("long").alias("n_users")
    )


def approx_user_activity_quantiles(log: DataFrame, probabilities=ACTIVITY_PROBABILITIES) -> DataFrame:
    """Approximate quantiles of events per user, to size heavy users."""
    per_user = log.groupBy("user_id").agg(F.count("*").alias("n_events"))
    probs = F.array(*[F.lit(float(p)) for p in probabilities])
    q = per_user.agg(F.percentile_approx("n_events", probs, QUANTILE_ACCURACY).alias("q"))
    return q.select(F.explode(F.arrays_zip(probs.alias("probability"), F.col("q").alias("n_events"))).alias("z")).select(
        F.col("z.probability").cast("double").alias("probability"), F.col("z.n_events").cast("long").alias("n_events")
    )


# Jobs over an input folder -------------------------------------------------


def approx_hot_items_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_hot_items(tables.user_log(spark, data_dir))


def approx_buyers_by_gender_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_buyers_by_gender(tables.user_log(spark, data_dir), tables.user_info(spark, data_dir))


def approx_distinct_users_per_seller_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_users_per_seller(tables.user_log(spark, data_dir))


def approx_user_activity_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_user_activity_quantiles(tables.user_log(spark, data_dir))
