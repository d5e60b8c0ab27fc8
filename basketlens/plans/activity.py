"""Activity summaries: conversion per seller and item, activity per user,
the daily funnel, seller dashboards, new buyer pairs and repeat shares.

Where a summary needs several "distinct users" figures, the log is first
reduced to one row per (key, user) with per-user flags and counts; the
second aggregation then counts flags. That is two ordinary aggregations
with map-side partial combine, which absorbs hot sellers and crawler users,
instead of one multi-distinct aggregation that expands every row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.functions import codes
from basketlens.functions.columns import count_when, day_number, ratio, value_number
from basketlens.operators import filters
from basketlens.sources import storage, tables


def _is(action: int):
    return F.col("action_type") == F.lit(action)


def seller_conversion(log: DataFrame) -> DataFrame:
    """Per seller over the whole log: clicks, purchases, distinct clickers and
    buyers, and the share of clickers who also bought (NULL without clickers)."""
    per_user = log.groupBy("seller_id", "user_id").agg(
        count_when(_is(codes.CLICK)).alias("clicks"),
        count_when(_is(codes.PURCHASE)).alias("purchases"),
    )
    clicked = F.col("clicks") > 0
    bought = F.col("purchases") > 0
    return per_user.groupBy("seller_id").agg(
        F.sum("clicks").cast("long").alias("n_clicks"),
        F.sum("purchases").cast("long").alias("n_purchases"),
        count_when(clicked).alias("n_clickers"),
        count_when(bought).alias("n_buyers"),
        ratio(count_when(clicked & bought), F.nullif(count_when(clicked), F.lit(0))).alias(
            "clicker_conversion"
        ),
    )


def item_conversion(log: DataFrame, day: str = codes.SALE_DAY) -> DataFrame:
    """Per item on the day: events by action, distinct users with any row,
    and the share of them who bought it."""
    per_user = filters.on_day(log, day).groupBy("item_id", "user_id").agg(
        F.max("seller_id").alias("seller_id"),
        count_when(_is(codes.CLICK)).alias("clicks"),
        count_when(_is(codes.CART)).alias("carts"),
        count_when(_is(codes.PURCHASE)).alias("purchases"),
        count_when(_is(codes.FAVOURITE)).alias("favourites"),
    )
    return per_user.groupBy("item_id").agg(
        F.max("seller_id").alias("seller_id"),
        F.sum("clicks").cast("long").alias("n_clicks"),
        F.sum("carts").cast("long").alias("n_carts"),
        F.sum("purchases").cast("long").alias("n_purchases"),
        F.sum("favourites").cast("long").alias("n_favourites"),
        F.count("*").alias("n_users"),
        ratio(count_when(F.col("purchases") > 0), F.count("*")).alias("buy_share"),
    )


def user_activity_summary(log: DataFrame) -> DataFrame:
    """Per user over the whole log: events by action, active days (distinct
    non-NULL day texts), and distinct sellers and items touched."""
    touched = ("time_stamp", "seller_id", "item_id")
    numbered = log.withColumns({f"_{c}": value_number(c, "user_id") for c in touched})
    n_values = lambda c: F.coalesce(F.max(F.when(F.col(c).isNotNull(), F.col(f"_{c}"))), F.lit(0)).cast("long")
    return numbered.groupBy("user_id").agg(
        F.count("*").alias("n_events"),
        count_when(_is(codes.CLICK)).alias("n_clicks"),
        count_when(_is(codes.CART)).alias("n_carts"),
        count_when(_is(codes.PURCHASE)).alias("n_purchases"),
        count_when(_is(codes.FAVOURITE)).alias("n_favourites"),
        n_values("time_stamp").alias("n_days"),
        n_values("seller_id").alias("n_sellers"),
        n_values("item_id").alias("n_items"),
    )


def daily_action_counts(log: DataFrame) -> DataFrame:
    """Events and distinct users per (day text, action code), NULL being a
    group of its own in either column: the activity funnel by day."""
    return log.groupBy("time_stamp", "action_type").agg(
        F.count("*").alias("n_events"), F.count_distinct("user_id").alias("n_users")
    )


def seller_daily_engagement(log: DataFrame) -> DataFrame:
    """Per seller and day: engagement events, engaged users and buyers."""
    per_user = (
        filters.with_actions(log, codes.ENGAGEMENT_ACTIONS)
        .where(F.col("time_stamp").isNotNull())
        .groupBy("seller_id", "time_stamp", "user_id")
        .agg(F.count("*").alias("n"), count_when(_is(codes.PURCHASE)).alias("purchases"))
    )
    return per_user.groupBy("seller_id", "time_stamp").agg(
        F.sum("n").cast("long").alias("n_events"),
        F.count("*").alias("n_users"),
        count_when(F.col("purchases") > 0).alias("n_buyers"),
    )


def new_buyer_pairs(log: DataFrame, day: str = codes.SALE_DAY) -> DataFrame:
    """Every (user, merchant) pair with a purchase on the day and its number
    of purchase rows: the candidates for repeat-buyer scoring."""
    return (
        filters.purchases_on_day(log, day)
        .groupBy("user_id", "seller_id")
        .agg(F.count("*").alias("n_purchases"))
        .select("user_id", F.col("seller_id").alias("merchant_id"), "n_purchases")
    )


def repeat_share_by_merchant(pairs: DataFrame) -> DataFrame:
    """Per merchant in the labelled pairs: pairs, repeat buyers and their share."""
    return pairs.groupBy("merchant_id").agg(
        F.count("*").alias("n_pairs"),
        count_when(F.col("label") == 1).alias("n_repeat"),
        ratio(count_when(F.col("label") == 1), F.count("*")).alias("repeat_share"),
    )


def buyer_retention_by_month(log: DataFrame) -> DataFrame:
    """Of the users who first bought in a month, how many bought in that month and
    in each later one with any purchase. Months are read from the day number."""
    day = day_number(F.col("time_stamp"))
    month = F.when((day >= 100) & (day < 1300), F.floor(day / 100).cast("int"))
    bought = filters.with_action(log, codes.PURCHASE).select("user_id", month.alias("month")).where("month is not null").distinct()
    bought = bought.join(bought.groupBy("user_id").agg(F.min("month").alias("cohort_month")), "user_id")
    counts = storage.materialise(bought.groupBy("cohort_month", "month").agg(F.count("*").alias("n_buyers")))
    sizes = counts.where("month = cohort_month").select("cohort_month", F.col("n_buyers").alias("cohort_size"))
    # At most twelve months meet twelve cohorts, so that months without buyers get a row too.
    cells = sizes.join(counts.select("month").distinct(), F.col("month") >= F.col("cohort_month"))
    n_buyers = F.coalesce("n_buyers", F.lit(0)).cast("bigint")
    return cells.join(counts, ["cohort_month", "month"], "left").select(
        "cohort_month", "month", "cohort_size", n_buyers.alias("n_buyers"), (n_buyers / F.col("cohort_size")).alias("share")
    )


def promotion_purchase_lead(log: DataFrame) -> DataFrame:
    """How many calendar days before the sale day buyers first touched what they
    bought on it (0: never), and how many of these pairs of user and item had been
    saved to the cart or the favourites. One grouping of the log finds purchases
    and earlier contacts together."""
    text = F.when(F.col("time_stamp").rlike(r"\A[0-9]{4}\z"), F.concat(F.lit("2001"), "time_stamp"))
    lead = F.date_diff(F.lit("2001-11-11").cast("date"), F.try_to_timestamp(text, F.lit("yyyyMMdd")).cast("date"))
    earlier = F.col("lead") > 0
    pairs = log.withColumn("lead", lead).groupBy("user_id", "item_id").agg(
        F.bool_or((F.col("time_stamp") == codes.SALE_DAY) & (F.col("action_type") == codes.PURCHASE)).alias("bought"),
        F.coalesce(F.max(F.when(earlier, F.col("lead"))), F.lit(0)).alias("lead_days"),
        F.coalesce(F.bool_or(earlier & F.col("action_type").isin(codes.CART, codes.FAVOURITE)), F.lit(False)).alias("saved"),
    )
    return pairs.where("bought").groupBy("lead_days").agg(F.count("*").alias("n_pairs"), count_when(F.col("saved")).alias("n_saved"))


# Jobs over an input folder -------------------------------------------------


def seller_conversion_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return seller_conversion(tables.user_log(spark, data_dir))


def item_conversion_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return item_conversion(tables.user_log(spark, data_dir))


def user_activity_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    log = tables.user_log(spark, data_dir).select("user_id", "seller_id", "item_id", "time_stamp", "action_type")
    return user_activity_summary(tables.dealt(log, "user_id"))


def daily_action_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_action_counts(tables.user_log(spark, data_dir))


def seller_daily_engagement_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return seller_daily_engagement(tables.user_log(spark, data_dir))


def new_buyer_pairs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return new_buyer_pairs(tables.user_log(spark, data_dir))


def repeat_share_by_merchant_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return repeat_share_by_merchant(tables.train_pairs(spark, data_dir))


def buyer_retention_by_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return buyer_retention_by_month(tables.user_log(spark, data_dir))


def promotion_purchase_lead_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return promotion_purchase_lead(tables.user_log(spark, data_dir))


# Checking SQL (DuckDB) over views named after the input tables -------------

SELLER_CONVERSION_SQL = """
SELECT seller_id,
       count(*) FILTER (WHERE action_type = 0) AS n_clicks,
       count(*) FILTER (WHERE action_type = 2) AS n_purchases,
       count(DISTINCT user_id) FILTER (WHERE action_type = 0) AS n_clickers,
       count(DISTINCT user_id) FILTER (WHERE action_type = 2) AS n_buyers,
       (SELECT count(*) FROM (
          SELECT user_id FROM user_log x WHERE x.seller_id = l.seller_id AND x.action_type = 0
          INTERSECT
          SELECT user_id FROM user_log x WHERE x.seller_id = l.seller_id AND x.action_type = 2))
         / nullif(count(DISTINCT user_id) FILTER (WHERE action_type = 0), 0)::DOUBLE AS clicker_conversion
FROM user_log l GROUP BY seller_id
"""

ITEM_CONVERSION_SQL = """
SELECT item_id, max(seller_id) AS seller_id,
       count(*) FILTER (WHERE action_type = 0) AS n_clicks,
       count(*) FILTER (WHERE action_type = 1) AS n_carts,
       count(*) FILTER (WHERE action_type = 2) AS n_purchases,
       count(*) FILTER (WHERE action_type = 3) AS n_favourites,
       count(DISTINCT user_id) AS n_users,
       count(DISTINCT user_id) FILTER (WHERE action_type = 2) / count(DISTINCT user_id)::DOUBLE AS buy_share
FROM user_log WHERE time_stamp = '1111' GROUP BY item_id
"""

USER_ACTIVITY_SUMMARY_SQL = """
SELECT user_id, count(*) AS n_events,
       count(*) FILTER (WHERE action_type = 0) AS n_clicks,
       count(*) FILTER (WHERE action_type = 1) AS n_carts,
       count(*) FILTER (WHERE action_type = 2) AS n_purchases,
       count(*) FILTER (WHERE action_type = 3) AS n_favourites,
       count(DISTINCT time_stamp) AS n_days,
       count(DISTINCT seller_id) AS n_sellers,
       count(DISTINCT item_id) AS n_items
FROM user_log GROUP BY user_id
"""

DAILY_ACTION_COUNTS_SQL = """
SELECT time_stamp, action_type, count(*) AS n_events, count(DISTINCT user_id) AS n_users
FROM user_log GROUP BY time_stamp, action_type
"""

SELLER_DAILY_ENGAGEMENT_SQL = """
SELECT seller_id, time_stamp, count(*) AS n_events, count(DISTINCT user_id) AS n_users,
       count(DISTINCT user_id) FILTER (WHERE action_type = 2) AS n_buyers
FROM user_log WHERE action_type IN (1, 2, 3) AND time_stamp IS NOT NULL
GROUP BY seller_id, time_stamp
"""

NEW_BUYER_PAIRS_SQL = """
SELECT user_id, seller_id AS merchant_id, count(*) AS n_purchases
FROM user_log WHERE time_stamp = '1111' AND action_type = 2
GROUP BY user_id, seller_id
"""

REPEAT_SHARE_BY_MERCHANT_SQL = """
SELECT merchant_id, count(*) AS n_pairs, count(*) FILTER (WHERE label = 1) AS n_repeat,
       (count(*) FILTER (WHERE label = 1)) / count(*)::DOUBLE AS repeat_share
FROM train_pairs GROUP BY merchant_id
"""

BUYER_RETENTION_BY_MONTH_SQL = """
WITH m AS (SELECT DISTINCT user_id, CAST(floor(TRY_CAST(trim(time_stamp) AS DOUBLE) / 100) AS INTEGER) AS month
           FROM user_log WHERE action_type = 2 AND regexp_full_match(trim(time_stamp), '[+-]?[0-9]+')),
     b AS (SELECT *, min(month) OVER (PARTITION BY user_id) AS cohort_month FROM m WHERE month BETWEEN 1 AND 12),
     s AS (SELECT cohort_month, count(DISTINCT user_id) AS cohort_size FROM b GROUP BY cohort_month),
     n AS (SELECT cohort_month, month, count(*) AS n_buyers FROM b GROUP BY ALL)
SELECT cohort_month, month, cohort_size, coalesce(n_buyers, 0) AS n_buyers, coalesce(n_buyers, 0) / cohort_size::DOUBLE AS share
FROM s JOIN (SELECT DISTINCT month FROM b) ON month >= cohort_month LEFT JOIN n USING (cohort_month, month)
"""

PROMOTION_PURCHASE_LEAD_SQL = """
WITH bought AS (SELECT DISTINCT user_id, item_id FROM user_log WHERE time_stamp = '1111' AND action_type = 2),
     contact AS (SELECT user_id, item_id, action_type, date_diff('day', CAST(try_strptime('2001' || time_stamp, '%Y%m%d') AS DATE), DATE '2001-11-11') AS lead
                 FROM user_log WHERE regexp_full_match(time_stamp, '[0-9]{4}')),
     pair AS (SELECT b.user_id, b.item_id, coalesce(max(lead), 0) AS lead_days, coalesce(bool_or(action_type IN (1, 3)), false) AS saved
              FROM bought b LEFT JOIN contact c ON b.user_id = c.user_id AND b.item_id = c.item_id AND lead > 0 GROUP BY ALL)
SELECT CAST(lead_days AS INTEGER) AS lead_days, count(*) AS n_pairs, count(*) FILTER (WHERE saved) AS n_saved FROM pair GROUP BY lead_days
"""
