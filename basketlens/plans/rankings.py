"""Top-k rankings of items, sellers, categories and brands.

Each ranking filters the log (the filters reach the Parquet scan), counts
per key with a partial (map-side) aggregate that absorbs hot keys, and keeps
the top k with ties broken by key ascending. Cohort restrictions are semi or
anti joins on user_id, so repeated profile rows never multiply events.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.functions import codes
from basketlens.operators import cohorts, filters, ranking
from basketlens.sources import sinks, storage, tables


def _day_engagement(log: DataFrame, day: str) -> DataFrame:
    return filters.with_actions(filters.on_day(log, day), codes.ENGAGEMENT_ACTIONS)


def hot_items(log: DataFrame, day: str = codes.SALE_DAY, k: int = 100) -> DataFrame:
    """Top items by cart, purchase and favourite events on the day.

    Counts events, not users; repeated rows each count. Columns: rank,
    item_id, n_events.
    """
    counts = _day_engagement(log, day).groupBy("item_id").agg(F.count("*").alias("n_events"))
    return ranking.top_k(counts, "n_events", "item_id", k)


def hot_items_non_click(log: DataFrame, day: str = codes.SALE_DAY, k: int = 100) -> DataFrame:
    """Top items by every non-click event on the day, unknown codes included."""
    rows = filters.non_click(filters.on_day(log, day))
    counts = rows.groupBy("item_id").agg(F.count("*").alias("n_events"))
    return ranking.top_k(counts, "n_events", "item_id", k)


def young_sellers(
    log: DataFrame,
    info: DataFrame,
    day: str = codes.SALE_DAY,
    ages: Iterable[int] = codes.YOUNG_AGES,
    k: int = 100,
) -> DataFrame:
    """Top sellers by the day's engagement events from young users.

    A user is young when one of their profile rows has a listed age and a
    known (non-NULL) gender; users without a profile never count.
    """
    young = cohorts.users_with_ages(info, ages, require_gender=True)
    rows = _day_engagement(log, day).join(young, "user_id", "left_semi")
    counts = rows.groupBy("seller_id").agg(F.count("*").alias("n_events"))
    return ranking.top_k(counts, "n_events", "seller_id", k)


def young_sellers_by_exclusion(
    log: DataFrame,
    info: DataFrame,
    day: str = codes.SALE_DAY,
    ages: Iterable[int] = codes.YOUNG_AGES,
    k: int = 100,
    age_fill: int = codes.EXCLUSION_AGE_FILL,
    gender_fill: int = codes.EXCLUSION_GENDER_FILL,
) -> DataFrame:
    """Top sellers by the day's non-click events after removing users whose
    filled profile is not young.

    Unknown ages are filled first (by default as 18-24), so this keeps users
    with blank ages and users without any profile; it counts at least as many
    events per seller as :func:`young_sellers`.
    """
    filled = filters.fill_profile(info, age_range=age_fill, gender=gender_fill)
    excluded = cohorts.users_outside_ages(filled, ages)
    rows = filters.non_click(filters.on_day(log, day)).join(excluded, "user_id", "left_anti")
    counts = rows.groupBy("seller_id").agg(F.count("*").alias("n_events"))
    return ranking.top_k(counts, "n_events", "seller_id", k)


def _top_with_users(rows: DataFrame, key: str, count_name: str, users_name: str, k: int) -> DataFrame:
    counts = rows.groupBy(key).agg(
        F.count("*").alias(count_name), F.count_distinct("user_id").alias(users_name)
    )
    return ranking.top_k(counts, count_name, key, k)


def hot_sellers(log: DataFrame, day: str = codes.SALE_DAY, k: int = 100) -> DataFrame:
    """Top sellers by the day's engagement events from all users, with the
    distinct users engaging."""
    return _top_with_users(_day_engagement(log, day), "seller_id", "n_events", "n_users", k)


def hot_categories(log: DataFrame, day: str = codes.SALE_DAY, k: int = 100) -> DataFrame:
    """Top categories by the day's engagement events, with distinct users."""
    return _top_with_users(_day_engagement(log, day), "cat_id", "n_events", "n_users", k)


def hot_brands(log: DataFrame, day: str = codes.SALE_DAY, k: int = 100) -> DataFrame:
    """Top brands by the day's purchases; items without a brand are left out."""
    rows = filters.purchases_on_day(log, day).where(F.col("brand_id").isNotNull())
    return _top_with_users(rows, "brand_id", "n_purchases", "n_buyers", k)


def hot_items_by_day(log: DataFrame, k: int = 100) -> DataFrame:
    """Top items by engagement for every day of the log.

    A day is the stored time_stamp text, exactly; NULL days are left out.
    The per-day cut runs partly before the shuffle, so the peak day ships at
    most k items per partition.
    """
    rows = filters.with_actions(log, codes.ENGAGEMENT_ACTIONS).where(F.col("time_stamp").isNotNull())
    counts = rows.groupBy("time_stamp", "item_id").agg(F.count("*").alias("n_events"))
    ranked = ranking.top_k_per_group(counts, ["time_stamp"], "n_events", "item_id", k)
    return ranked.select("time_stamp", "rank", "item_id", "n_events")


def hot_sellers_by_age_band(
    log: DataFrame, info: DataFrame, day: str = codes.SALE_DAY, k: int = 10
) -> DataFrame:
    """Top sellers per age band by the day's engagement events.

    A user counts in every band one of their profile rows falls into
    (no fill); repeated profile rows do not multiply events.
    """
    bands = cohorts.profile_bands(info)
    rows = _day_engagement(log, day).select("user_id", "seller_id").join(bands, "user_id")
    counts = rows.groupBy("band_order", "seller_id").agg(F.count("*").alias("n_events"))
    ranked = ranking.top_k_per_group(counts, ["band_order"], "n_events", "seller_id", k)
    return ranked.select(
        "band_order",
        codes.band_name(F.col("band_order")).alias("age_band"),
        "rank",
        "seller_id",
        "n_events",
    )


def hot_items_by_gender(
    log: DataFrame, info: DataFrame, day: str = codes.SALE_DAY, k: int = 10
) -> DataFrame:
    """Top items bought by men and by women on the day.

    A user whose profile rows disagree counts for both genders.
    """
    genders = cohorts.profile_genders(info)
    rows = filters.purchases_on_day(log, day).select("user_id", "item_id").join(genders, "user_id")
    counts = rows.groupBy("gender", "item_id").agg(F.count("*").alias("n_purchases"))
    ranked = ranking.top_k_per_group(counts, ["gender"], "n_purchases", "item_id", k)
    return ranked.select(
        codes.gender_label(F.col("gender")).alias("gender_label"), "rank", "item_id", "n_purchases"
    )


# Jobs over an input folder -------------------------------------------------


def hot_items_report(spark: SparkSession, data_dir: str, report_path: str | None = None) -> DataFrame:
    """Ranks the sale day's hot items and writes the ranked text report."""
    ranked = storage.materialise(hot_items(tables.user_log(spark, data_dir)))
    path = report_path or storage.job_path(spark, data_dir, "reports", "hot_items")
    sinks.write_rank_report(ranked, path, "item_id", "n_events")
    return ranked


def hot_items_non_click_report(
    spark: SparkSession, data_dir: str, report_path: str | None = None
) -> DataFrame:
    """Ranks items by non-click events and writes (id,count) lines."""
    ranked = storage.materialise(hot_items_non_click(tables.user_log(spark, data_dir)))
    path = report_path or storage.job_path(spark, data_dir, "reports", "hot_items_non_click")
    sinks.write_pair_lines(ranked, path, "item_id", "n_events")
    return ranked


def young_sellers_report(spark: SparkSession, data_dir: str, report_path: str | None = None) -> DataFrame:
    """Ranks sellers by young users' engagement and writes the ranked report."""
    ranked = storage.materialise(
        young_sellers(tables.user_log(spark, data_dir), tables.user_info(spark, data_dir))
    )
    path = report_path or storage.job_path(spark, data_dir, "reports", "young_sellers")
    sinks.write_rank_report(ranked, path, "seller_id", "n_events")
    return ranked


def young_sellers_by_exclusion_report(
    spark: SparkSession, data_dir: str, report_path: str | None = None
) -> DataFrame:
    """Ranks sellers after excluding non-young users and writes (id,count) lines."""
    ranked = storage.materialise(
        young_sellers_by_exclusion(tables.user_log(spark, data_dir), tables.user_info(spark, data_dir))
    )
    path = report_path or storage.job_path(spark, data_dir, "reports", "young_sellers_by_exclusion")
    sinks.write_pair_lines(ranked, path, "seller_id", "n_events")
    return ranked


def hot_sellers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return hot_sellers(tables.user_log(spark, data_dir))


def hot_categories_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return hot_categories(tables.user_log(spark, data_dir))


def hot_brands_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return hot_brands(tables.user_log(spark, data_dir))


def hot_items_by_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return hot_items_by_day(tables.user_log(spark, data_dir))


def hot_sellers_by_age_band_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return hot_sellers_by_age_band(tables.user_log(spark, data_dir), tables.user_info(spark, data_dir))


def hot_items_by_gender_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return hot_items_by_gender(tables.user_log(spark, data_dir), tables.user_info(spark, data_dir))


# Checking SQL (DuckDB) over views named after the input tables -------------

HOT_ITEMS_SQL = """
WITH counts AS (
  SELECT item_id, count(*) AS n_events FROM user_log
  WHERE time_stamp = '1111' AND action_type IN (1, 2, 3)
  GROUP BY item_id
)
SELECT CAST(row_number() OVER (ORDER BY n_events DESC, item_id) AS INTEGER) AS rank,
       item_id, n_events
FROM counts ORDER BY n_events DESC, item_id LIMIT 100
"""

HOT_ITEMS_NON_CLICK_SQL = """
WITH counts AS (
  SELECT item_id, count(*) AS n_events FROM user_log
  WHERE time_stamp = '1111' AND action_type <> 0
  GROUP BY item_id
)
SELECT CAST(row_number() OVER (ORDER BY n_events DESC, item_id) AS INTEGER) AS rank,
       item_id, n_events
FROM counts ORDER BY n_events DESC, item_id LIMIT 100
"""

YOUNG_SELLERS_SQL = """
WITH young AS (
  SELECT DISTINCT user_id FROM user_info
  WHERE age_range IN (1, 2, 3) AND gender IS NOT NULL
), counts AS (
  SELECT seller_id, count(*) AS n_events FROM user_log
  WHERE time_stamp = '1111' AND action_type IN (1, 2, 3)
    AND user_id IN (SELECT user_id FROM young)
  GROUP BY seller_id
)
SELECT CAST(row_number() OVER (ORDER BY n_events DESC, seller_id) AS INTEGER) AS rank,
       seller_id, n_events
FROM counts ORDER BY n_events DESC, seller_id LIMIT 100
"""

YOUNG_SELLERS_BY_EXCLUSION_SQL = """
WITH excluded AS (
  SELECT DISTINCT user_id FROM user_info
  WHERE coalesce(age_range, 2) NOT IN (1, 2, 3)
), counts AS (
  SELECT seller_id, count(*) AS n_events FROM user_log
  WHERE time_stamp = '1111' AND action_type <> 0
    AND user_id NOT IN (SELECT user_id FROM excluded)
  GROUP BY seller_id
)
SELECT CAST(row_number() OVER (ORDER BY n_events DESC, seller_id) AS INTEGER) AS rank,
       seller_id, n_events
FROM counts ORDER BY n_events DESC, seller_id LIMIT 100
"""

HOT_SELLERS_SQL = """
WITH counts AS (
  SELECT seller_id, count(*) AS n_events, count(DISTINCT user_id) AS n_users FROM user_log
  WHERE time_stamp = '1111' AND action_type IN (1, 2, 3)
  GROUP BY seller_id
)
SELECT CAST(row_number() OVER (ORDER BY n_events DESC, seller_id) AS INTEGER) AS rank,
       seller_id, n_events, n_users
FROM counts ORDER BY n_events DESC, seller_id LIMIT 100
"""

HOT_CATEGORIES_SQL = """
WITH counts AS (
  SELECT cat_id, count(*) AS n_events, count(DISTINCT user_id) AS n_users FROM user_log
  WHERE time_stamp = '1111' AND action_type IN (1, 2, 3)
  GROUP BY cat_id
)
SELECT CAST(row_number() OVER (ORDER BY n_events DESC, cat_id) AS INTEGER) AS rank,
       cat_id, n_events, n_users
FROM counts ORDER BY n_events DESC, cat_id LIMIT 100
"""

HOT_BRANDS_SQL = """
WITH counts AS (
  SELECT brand_id, count(*) AS n_purchases, count(DISTINCT user_id) AS n_buyers FROM user_log
  WHERE time_stamp = '1111' AND action_type = 2 AND brand_id IS NOT NULL
  GROUP BY brand_id
)
SELECT CAST(row_number() OVER (ORDER BY n_purchases DESC, brand_id) AS INTEGER) AS rank,
       brand_id, n_purchases, n_buyers
FROM counts ORDER BY n_purchases DESC, brand_id LIMIT 100
"""

HOT_ITEMS_BY_DAY_SQL = """
WITH counts AS (
  SELECT time_stamp, item_id, count(*) AS n_events FROM user_log
  WHERE action_type IN (1, 2, 3) AND time_stamp IS NOT NULL
  GROUP BY time_stamp, item_id
), ranked AS (
  SELECT time_stamp,
         CAST(row_number() OVER (PARTITION BY time_stamp ORDER BY n_events DESC, item_id) AS INTEGER) AS rank,
         item_id, n_events
  FROM counts
)
SELECT * FROM ranked WHERE rank <= 100
"""

HOT_SELLERS_BY_AGE_BAND_SQL = """
WITH bands AS (
  SELECT DISTINCT user_id,
         CASE WHEN age_range = 1 THEN 1 WHEN age_range = 2 THEN 2 WHEN age_range = 3 THEN 3
              WHEN age_range = 4 THEN 4 WHEN age_range = 5 THEN 5 WHEN age_range = 6 THEN 6
              WHEN age_range IN (7, 8) THEN 7 END AS band_order
  FROM user_info
), counts AS (
  SELECT b.band_order, l.seller_id, count(*) AS n_events
  FROM user_log l JOIN bands b ON l.user_id = b.user_id
  WHERE b.band_order IS NOT NULL AND l.time_stamp = '1111' AND l.action_type IN (1, 2, 3)
  GROUP BY b.band_order, l.seller_id
), ranked AS (
  SELECT CAST(band_order AS INTEGER) AS band_order,
         ['ageLess18', 'age18to24', 'age25to29', 'age30to34', 'age35to39', 'age40to49', 'ageMore50'][band_order] AS age_band,
         CAST(row_number() OVER (PARTITION BY band_order ORDER BY n_events DESC, seller_id) AS INTEGER) AS rank,
         seller_id, n_events
  FROM counts
)
SELECT * FROM ranked WHERE rank <= 10
"""

HOT_ITEMS_BY_GENDER_SQL = """
WITH genders AS (
  SELECT DISTINCT user_id, gender FROM user_info WHERE gender IN (0, 1)
), counts AS (
  SELECT g.gender, l.item_id, count(*) AS n_purchases
  FROM user_log l JOIN genders g ON l.user_id = g.user_id
  WHERE l.time_stamp = '1111' AND l.action_type = 2
  GROUP BY g.gender, l.item_id
), ranked AS (
  SELECT CASE WHEN gender = 1 THEN 'man' ELSE 'woman' END AS gender_label,
         CAST(row_number() OVER (PARTITION BY gender ORDER BY n_purchases DESC, item_id) AS INTEGER) AS rank,
         item_id, n_purchases
  FROM counts
)
SELECT * FROM ranked WHERE rank <= 10
"""
