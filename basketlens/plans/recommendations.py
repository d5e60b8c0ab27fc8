"""Which sellers a user is likely to buy from on the promotion day.

A model learns from an earlier cut in time: what users had done before it, and
from whom they bought in the weeks after it. It then looks at everything before
the promotion day and ranks each user's candidates: the sellers they know and
those that sell most.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.functions import codes
from basketlens.functions.columns import count_when, day_number
from basketlens.operators import ranking
from basketlens.sources import storage, tables

#: Day numbers (MMDD): the day to recommend for, and the earlier cut to learn from.
PROMOTION, LEARNING_CUT = 1111, 1011

ACTIONS = {"clicks": codes.CLICK, "carts": codes.CART, "purchases": codes.PURCHASE, "favourites": codes.FAVOURITE}
TRAITS = ("known", *ACTIONS, "idle", "sales")


def _days(number: Column) -> Column:
    """Days since the start of the year, near enough to tell weeks from months."""
    return F.floor(number / 100) * 30 + number % 100


def candidates(events: DataFrame, cut: int, k: int) -> DataFrame:
    """Each user's possible sellers at the day ``cut``, with traits that are known
    by then: the user's own sellers and the k that sell most. ``events`` has the
    log's columns and ``day``, the day number."""
    before = events.where(F.col("day") < cut)
    actions = [count_when(F.col("action_type") == code).alias(name) for name, code in ACTIONS.items()]
    own = before.groupBy("user_id", "seller_id").agg(*actions, F.max("day").alias("last"))
    sellers = storage.materialise(own.groupBy("seller_id").agg(F.sum("purchases").alias("sales")))
    popular = ranking.top_k(sellers, "sales", "seller_id", k).select("seller_id")
    # At most k sellers are added to each user.
    added = own.select("user_id").distinct().join(F.broadcast(popular.agg(F.collect_list("seller_id").alias("top"))))
    added = added.select("user_id", F.explode("top").alias("seller_id")).join(own, ["user_id", "seller_id"], "left_anti")
    both = own.withColumn("known", F.lit(1.0)).unionByName(added.withColumn("known", F.lit(0.0)), allowMissingColumns=True)
    # Texts such as 1099 name no day of the calendar and may lie beyond the cut.
    idle = F.greatest(F.coalesce(_days(F.lit(cut)) - _days(F.col("last")), F.lit(365)), F.lit(0))
    scaled = [F.log1p(F.coalesce(F.col(name), F.lit(0)).cast("double")).alias(name) for name in (*ACTIONS, "sales")]
    return both.join(sellers, "seller_id").select("user_id", "seller_id", "known", *scaled, F.log1p(idle.cast("double")).alias("idle"))


def recommend_sellers(log: DataFrame, k: int = 10, promotion: int = PROMOTION, cut: int = LEARNING_CUT) -> DataFrame:
    """The k sellers that each user is likeliest to buy from on the promotion day.

    Only rows before that day count. Users get fewer sellers only if there are
    fewer in all. ``score`` is the learnt probability of a purchase; equal ones are
    ranked by sales and then by id. Where nothing can be learnt, because nobody
    bought between the cut and the promotion, known sellers go first."""
    events = log.withColumn("day", day_number(F.col("time_stamp"))).where(F.col("day") < promotion)
    bought = events.where((F.col("day") >= cut) & (F.col("action_type") == codes.PURCHASE)).select("user_id", "seller_id").distinct()
    seen = candidates(events, cut, k).join(bought.withColumn("label", F.lit(1.0)), ["user_id", "seller_id"], "left").fillna(0.0, ["label"])
    seen = storage.materialise(seen)
    now = candidates(events, promotion, k)
    if seen.select("label").distinct().count() == 2:
        learner = LogisticRegression(maxIter=50, regParam=1e-4)
        fitted = Pipeline(stages=[VectorAssembler(inputCols=list(TRAITS), outputCol="features"), learner]).fit(seen)
        scored = fitted.transform(now).withColumn("score", vector_to_array("probability")[1])
    else:
        scored = now.withColumn("score", F.col("known"))
    order = F.struct(F.col("score"), F.col("sales")).alias("order")
    ranked = ranking.top_k_per_group(scored.select("user_id", "seller_id", "score", order), ["user_id"], "order", "seller_id", k)
    return ranked.select("user_id", "rank", "seller_id", "score")


def seller_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    return recommend_sellers(tables.user_log(spark, data_dir))
