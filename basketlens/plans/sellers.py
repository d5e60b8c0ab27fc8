"""How sellers fare against a normal day, and against their rivals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.functions import codes
from basketlens.functions.columns import FOUR_DIGITS, count_when, day_number, ratio
from basketlens.operators import filters
from basketlens.sources import tables

#: First day of the week before the sale day; earlier days are normal ones.
WEEK_BEFORE = "1104"


def promotion_uplift(log: DataFrame) -> DataFrame:
    """Each seller's sales on the sale day against its average normal day, and its
    daily sales in the week before, when buyers may merely have held back.

    Only rows of a real calendar day count. A normal day on which a seller sold
    nothing counts as 0; a seller without normal sales has no uplift (NULL).
    """
    day = F.col("time_stamp")
    text = F.when(day.rlike(FOUR_DIGITS), F.concat(F.lit("2001"), day))
    dated = log.where(F.try_to_timestamp(text, F.lit("yyyyMMdd")).isNotNull())
    normal = day < WEEK_BEFORE
    n_days = dated.where(normal).agg(F.count_distinct(day)).scalar()
    sales = filters.with_action(dated, codes.PURCHASE).groupBy("seller_id").agg(
        count_when(day == codes.SALE_DAY).alias("n_promotion"),
        count_when(normal).alias("n_normal"),
        count_when((day >= WEEK_BEFORE) & (day < codes.SALE_DAY)).alias("n_week"),
    )
    daily = ratio(F.col("n_normal"), n_days)
    return sales.select("seller_id", "n_promotion", daily.alias("normal_daily"), (F.col("n_week") / 7).alias("week_before_daily")).withColumn(
        "uplift", ratio(F.col("n_promotion"), F.col("normal_daily"))
    )


def shoppers_lost_to_rivals(log: DataFrame) -> DataFrame:
    """Who wins the shoppers that saved a seller's items (cart or favourites), never
    bought from it in that category, and then bought there from a rival.

    One grouping of the log tells both, so only a user's savings and purchases of
    one category meet. ``n_lost`` also counts users lost to nobody.
    """
    day, action = day_number(F.col("time_stamp")), F.col("action_type")
    dealings = filters.with_actions(log).groupBy("user_id", "cat_id", "seller_id").agg(
        F.min(F.when(action != codes.PURCHASE, day)).alias("saved"),
        F.max(F.when(action == codes.PURCHASE, day)).alias("bought"),
        F.bool_or(action == codes.PURCHASE).alias("is_buyer"),
    )
    lost = dealings.where("saved is not null and not is_buyer").select("user_id", "cat_id", "seller_id", "saved")
    rivals = dealings.where("bought is not null").select("user_id", "cat_id", F.col("seller_id").alias("rival_id"), "bought")
    won = lost.join(rivals, ["user_id", "cat_id"]).where("bought >= saved").select("seller_id", "rival_id", "user_id").distinct()
    n_lost = lost.select("seller_id", "user_id").distinct().groupBy("seller_id").agg(F.count("*").alias("n_lost"))
    n_users = won.groupBy("seller_id", "rival_id").agg(F.count("*").alias("n_users"))
    return n_users.join(n_lost, "seller_id").select("seller_id", "rival_id", "n_users", "n_lost")


def promotion_uplift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return promotion_uplift(tables.user_log(spark, data_dir))


def shoppers_lost_to_rivals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return shoppers_lost_to_rivals(tables.user_log(spark, data_dir))


# Checking SQL (DuckDB) over views named after the input tables -------------

PROMOTION_UPLIFT_SQL = """
WITH d AS (SELECT * FROM user_log WHERE regexp_full_match(time_stamp, '[0-9]{4}') AND try_strptime('2001' || time_stamp, '%Y%m%d') IS NOT NULL),
     n AS (SELECT nullif(count(DISTINCT time_stamp), 0) AS n_days FROM d WHERE time_stamp < '1104'),
     s AS (SELECT seller_id, count(*) FILTER (WHERE time_stamp = '1111') AS n_promotion,
                  count(*) FILTER (WHERE time_stamp < '1104') / (SELECT n_days FROM n)::DOUBLE AS normal_daily,
                  count(*) FILTER (WHERE time_stamp BETWEEN '1104' AND '1110') / 7.0::DOUBLE AS week_before_daily
           FROM d WHERE action_type = 2 GROUP BY seller_id)
SELECT *, n_promotion / nullif(normal_daily, 0) AS uplift FROM s
"""

SHOPPERS_LOST_TO_RIVALS_SQL = """
WITH l AS (SELECT *, CASE WHEN regexp_full_match(trim(time_stamp), '[+-]?[0-9]+') THEN TRY_CAST(trim(time_stamp) AS DOUBLE) END AS day FROM user_log),
     lost AS (SELECT user_id, seller_id, cat_id, min(day) AS saved FROM l WHERE action_type IN (1, 3) AND day IS NOT NULL
              AND NOT EXISTS (SELECT 1 FROM user_log b WHERE b.action_type = 2 AND b.user_id = l.user_id AND b.seller_id = l.seller_id AND b.cat_id = l.cat_id)
              GROUP BY ALL),
     n AS (SELECT seller_id, count(DISTINCT user_id) AS n_lost FROM lost GROUP BY seller_id)
SELECT lost.seller_id, l.seller_id AS rival_id, count(DISTINCT l.user_id) AS n_users, any_value(n_lost) AS n_lost
FROM lost JOIN l ON l.user_id = lost.user_id AND l.cat_id = lost.cat_id AND l.action_type = 2 AND l.day >= saved AND l.seller_id <> lost.seller_id
JOIN n ON n.seller_id = lost.seller_id GROUP BY lost.seller_id, l.seller_id
"""
