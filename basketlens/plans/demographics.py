"""Who bought on the sale day: buyer counts by gender and age band.

Two families of report exist. The main reports count distinct buyers per
gender or band, with no fill of unknown codes. The exclusion reports count
profile rows per gender or band after filling unknown codes, minus users the
log shows acting without buying on the day; users with no events at all are
kept there. Fixed label tables (two genders, seven bands) are tiny constant
frames, so every label gets a row even when its count is 0; these few rows
are put in label order inside one partition, which needs no range shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.functions import codes
from basketlens.operators import cohorts, filters
from basketlens.sources import sinks, storage, tables


def day_buyers(log: DataFrame, day: str = codes.SALE_DAY) -> DataFrame:
    """One row per purchase event on the day, giving the buyer; repeated
    purchase rows stay repeated."""
    return filters.purchases_on_day(log, day).select("user_id")


def buyers_by_gender(log: DataFrame, info: DataFrame, day: str = codes.SALE_DAY) -> DataFrame:
    """Distinct buyers on the day who are men and who are women.

    A buyer whose profile rows disagree counts in both; unknown genders and
    buyers without a profile count in neither. Always two rows, man first.
    """
    spark = log.sparkSession
    buyers = cohorts.profile_genders(info).join(cohorts.day_buyer_ids(log, day), "user_id", "left_semi")
    counts = buyers.groupBy("gender").agg(F.count("*").alias("n_buyers"))
    return (
        codes.gender_frame(spark)
        .join(counts, "gender", "left")
        .coalesce(1)
        .sortWithinPartitions("gender_order")
        .select("gender_label", F.coalesce("n_buyers", F.lit(0)).cast("long").alias("n_buyers"))
    )


def buyers_by_age(log: DataFrame, info: DataFrame, day: str = codes.SALE_DAY) -> DataFrame:
    """Distinct buyers on the day per age band, always seven rows, youngest
    first. A buyer counts once in each band any of their profile rows has."""
    spark = log.sparkSession
    buyers = cohorts.profile_bands(info).join(cohorts.day_buyer_ids(log, day), "user_id", "left_semi")
    counts = buyers.groupBy("band_order").agg(F.count("*").alias("n_buyers"))
    return (
        codes.age_band_frame(spark)
        .join(counts, "band_order", "left")
        .coalesce(1)
        .sortWithinPartitions("band_order")
        .select("band_order", "age_band", F.coalesce("n_buyers", F.lit(0)).cast("long").alias("n_buyers"))
    )


def buyers_by_gender_and_age(log: DataFrame, info: DataFrame, day: str = codes.SALE_DAY) -> DataFrame:
    """Distinct buyers on the day per (gender, age band) cell, all 14 cells."""
    spark = log.sparkSession
    buyers = cohorts.profile_gender_bands(info).join(
        cohorts.day_buyer_ids(log, day), "user_id", "left_semi"
    )
    counts = buyers.groupBy("gender", "band_order").agg(F.count("*").alias("n_buyers"))
    return (
        codes.gender_band_frame(spark)
        .join(counts, ["gender", "band_order"], "left")
        .coalesce(1)
        .sortWithinPartitions("gender_order", "band_order")
        .select(
            "gender_label",
            "band_order",
            "age_band",
            F.coalesce("n_buyers", F.lit(0)).cast("long").alias("n_buyers"),
        )
    )


def gender_counts_per_day(day_users: DataFrame, info: DataFrame) -> DataFrame:
    """Distinct buyers per day and gender from distinct (time_stamp, user_id)
    buyer rows; every day gets both labels, 0 when nobody of that gender
    bought."""
    counts = (
        day_users.join(cohorts.profile_genders(info), "user_id")
        .groupBy("time_stamp", "gender")
        .agg(F.count("*").alias("n_buyers"))
    )
    labels = F.array(
        *[F.struct(F.lit(label).alias("gender_label"), F.lit(code).alias("gender")) for label, code in codes.GENDERS]
    )
    grid = (
        day_users.select("time_stamp")
        .distinct()
        .select("time_stamp", F.explode(labels).alias("g"))
        .select("time_stamp", "g.gender_label", "g.gender")
    )
    return grid.join(counts, ["time_stamp", "gender"], "left").select(
        "time_stamp", "gender_label", F.coalesce("n_buyers", F.lit(0)).cast("long").alias("n_buyers")
    )


def buyers_by_gender_per_day(log: DataFrame, info: DataFrame) -> DataFrame:
    """Distinct buyers who are men and women on every day with a purchase.

    A day is the stored time_stamp text, exactly; NULL days are left out.
    Each purchase day gets both labels, 0 when nobody of that gender bought.
    """
    purchases = filters.with_action(log, codes.PURCHASE).where(F.col("time_stamp").isNotNull())
    return gender_counts_per_day(purchases.select("time_stamp", "user_id").distinct(), info)


def age_band_engagement(log: DataFrame, info: DataFrame, day: str = codes.SALE_DAY) -> DataFrame:
    """The day's events and distinct users per age band and action code.

    Per-user counts are formed before the profile join, so the join moves
    one row per user and action instead of every event. All 28 cells appear.
    """
    spark = log.sparkSession
    rows = filters.with_actions(filters.on_day(log, day), codes.KNOWN_ACTIONS)
    per_user = rows.groupBy("user_id", "action_type").agg(F.count("*").alias("n"))
    cells = (
        per_user.join(cohorts.profile_bands(info), "user_id")
        .groupBy("band_order", "action_type")
        .agg(F.sum("n").alias("n_events"), F.count("*").alias("n_users"))
    )
    return (
        codes.band_action_frame(spark)
        .join(cells, ["band_order", "action_type"], "left")
        .coalesce(1)
        .sortWithinPartitions("band_order", "action_type")
        .select(
            "band_order",
            "age_band",
            "action_type",
            F.coalesce("n_events", F.lit(0)).cast("long").alias("n_events"),
            F.coalesce("n_users", F.lit(0)).cast("long").alias("n_users"),
        )
    )


def buyers_by_gender_by_exclusion(
    log: DataFrame,
    info: DataFrame,
    day: str = codes.SALE_DAY,
    gender_fill: int = codes.EXCLUSION_GENDER_FILL,
) -> DataFrame:
    """Profile rows per gender, minus users known to have acted without
    buying on the day.

    Unknown genders are filled first (by default as women). Repeated profile
    rows each count, and so do profiled users with no events. A label with
    no rows is absent.
    """
    spark = log.sparkSession
    filled = filters.fill_profile(info, gender=gender_fill)
    counted = cohorts.exclude_non_buyers(filled.select("user_id", "gender"), log, day)
    counts = counted.groupBy("gender").agg(F.count("*").alias("n_buyers"))
    return (
        codes.gender_frame(spark)
        .join(counts, "gender")
        .coalesce(1)
        .sortWithinPartitions("gender_order")
        .select("gender_label", F.col("n_buyers").cast("long").alias("n_buyers"))
    )


def buyers_by_age_by_exclusion(
    log: DataFrame,
    info: DataFrame,
    day: str = codes.SALE_DAY,
    age_fill: int = codes.EXCLUSION_AGE_FILL,
) -> DataFrame:
    """Profile rows per age band, minus users known to have acted without
    buying on the day; unknown ages are filled first (by default 18-24).
    Bands with no rows are absent."""
    spark = log.sparkSession
    filled = filters.fill_profile(info, age_range=age_fill)
    counted = cohorts.exclude_non_buyers(
        filled.select("user_id", codes.band_order(F.col("age_range")).alias("band_order")), log, day
    ).where(F.col("band_order").isNotNull())
    counts = counted.groupBy("band_order").agg(F.count("*").alias("n_buyers"))
    return (
        codes.age_band_frame(spark)
        .join(counts, "band_order")
        .coalesce(1)
        .sortWithinPartitions("band_order")
        .select("band_order", "age_band", F.col("n_buyers").cast("long").alias("n_buyers"))
    )


# Jobs over an input folder -------------------------------------------------


def day_buyers_table(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Keeps the day's buyers as a table; the log itself is not touched."""
    path = table_path or storage.job_path(spark, data_dir, "tables", "day_buyers")
    sinks.write_table(day_buyers(tables.user_log(spark, data_dir)), path)
    return spark.read.parquet(path)


def buyers_by_gender_report(spark: SparkSession, data_dir: str, report_path: str | None = None) -> DataFrame:
    """Counts the day's buyers by gender and writes {label}:{count} lines, man first."""
    counts = storage.materialise(
        buyers_by_gender(tables.user_log(spark, data_dir), tables.user_info(spark, data_dir))
    )
    path = report_path or storage.job_path(spark, data_dir, "reports", "buyers_by_gender")
    order = F.when(F.col("gender_label") == "man", 1).otherwise(2)
    sinks.write_labelled_counts(counts, path, "gender_label", "n_buyers", order)
    return counts


def buyers_by_gender_by_exclusion_report(
    spark: SparkSession, data_dir: str, report_path: str | None = None
) -> DataFrame:
    """Counts profile rows per gender by exclusion and writes each gender's
    bare count to its own output."""
    counts = storage.materialise(
        buyers_by_gender_by_exclusion(tables.user_log(spark, data_dir), tables.user_info(spark, data_dir))
    )
    path = report_path or storage.job_path(spark, data_dir, "reports", "buyers_by_gender_by_exclusion")
    sinks.write_split_counts(counts, path, "gender_label", "n_buyers")
    return counts


def buyers_by_age_report(spark: SparkSession, data_dir: str, report_path: str | None = None) -> DataFrame:
    """Counts the day's buyers per age band and writes the seven bare counts,
    youngest band first."""
    counts = storage.materialise(
        buyers_by_age(tables.user_log(spark, data_dir), tables.user_info(spark, data_dir))
    )
    path = report_path or storage.job_path(spark, data_dir, "reports", "buyers_by_age")
    sinks.write_count_lines(counts, path, "n_buyers", "band_order")
    return counts


def buyers_by_age_by_exclusion_report(
    spark: SparkSession, data_dir: str, report_path: str | None = None
) -> DataFrame:
    """Counts profile rows per age band by exclusion and writes the bare
    counts in band order."""
    counts = storage.materialise(
        buyers_by_age_by_exclusion(tables.user_log(spark, data_dir), tables.user_info(spark, data_dir))
    )
    path = report_path or storage.job_path(spark, data_dir, "reports", "buyers_by_age_by_exclusion")
    sinks.write_count_lines(counts, path, "n_buyers", "band_order")
    return counts


def buyers_by_gender_and_age_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return buyers_by_gender_and_age(tables.user_log(spark, data_dir), tables.user_info(spark, data_dir))


def buyers_by_gender_per_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return buyers_by_gender_per_day(tables.user_log(spark, data_dir), tables.user_info(spark, data_dir))


def age_band_engagement_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return age_band_engagement(tables.user_log(spark, data_dir), tables.user_info(spark, data_dir))


# Checking SQL (DuckDB) over views named after the input tables -------------

_BAND_CASE = """CASE WHEN age_range = 1 THEN 1 WHEN age_range = 2 THEN 2 WHEN age_range = 3 THEN 3
         WHEN age_range = 4 THEN 4 WHEN age_range = 5 THEN 5 WHEN age_range = 6 THEN 6
         WHEN age_range IN (7, 8) THEN 7 END"""

_BANDS = """(VALUES (1, 'ageLess18'), (2, 'age18to24'), (3, 'age25to29'), (4, 'age30to34'),
        (5, 'age35to39'), (6, 'age40to49'), (7, 'ageMore50')) AS b(band_order, age_band)"""

DAY_BUYERS_SQL = """
SELECT user_id FROM user_log WHERE time_stamp = '1111' AND action_type = 2
"""

BUYERS_BY_GENDER_SQL = """
WITH buyers AS (
  SELECT DISTINCT user_id FROM user_log WHERE time_stamp = '1111' AND action_type = 2
)
SELECT g.gender_label,
       (SELECT count(DISTINCT b.user_id) FROM buyers b JOIN user_info i ON b.user_id = i.user_id
        WHERE i.gender = g.gender) AS n_buyers
FROM (VALUES ('man', 1), ('woman', 0)) AS g(gender_label, gender)
"""

BUYERS_BY_AGE_SQL = f"""
WITH buyers AS (
  SELECT DISTINCT user_id FROM user_log WHERE time_stamp = '1111' AND action_type = 2
), banded AS (
  SELECT DISTINCT i.user_id, {_BAND_CASE} AS band_order
  FROM user_info i WHERE i.user_id IN (SELECT user_id FROM buyers)
)
SELECT CAST(b.band_order AS INTEGER) AS band_order, b.age_band,
       (SELECT count(*) FROM banded x WHERE x.band_order = b.band_order) AS n_buyers
FROM {_BANDS}
"""

BUYERS_BY_GENDER_AND_AGE_SQL = f"""
WITH buyers AS (
  SELECT DISTINCT user_id FROM user_log WHERE time_stamp = '1111' AND action_type = 2
), cells AS (
  SELECT DISTINCT i.user_id, i.gender, {_BAND_CASE} AS band_order
  FROM user_info i WHERE i.user_id IN (SELECT user_id FROM buyers)
)
SELECT g.gender_label, CAST(b.band_order AS INTEGER) AS band_order, b.age_band,
       (SELECT count(*) FROM cells c WHERE c.gender = g.gender AND c.band_order = b.band_order) AS n_buyers
FROM (VALUES ('man', 1), ('woman', 0)) AS g(gender_label, gender), {_BANDS}
"""

BUYERS_BY_GENDER_PER_DAY_SQL = """
WITH day_buyers AS (
  SELECT DISTINCT time_stamp, user_id FROM user_log
  WHERE action_type = 2 AND time_stamp IS NOT NULL
), days AS (SELECT DISTINCT time_stamp FROM day_buyers)
SELECT d.time_stamp, g.gender_label,
       (SELECT count(DISTINCT b.user_id) FROM day_buyers b JOIN user_info i ON b.user_id = i.user_id
        WHERE b.time_stamp = d.time_stamp AND i.gender = g.gender) AS n_buyers
FROM days d, (VALUES ('man', 1), ('woman', 0)) AS g(gender_label, gender)
"""

AGE_BAND_ENGAGEMENT_SQL = f"""
WITH bands AS (
  SELECT DISTINCT user_id, {_BAND_CASE} AS band_order FROM user_info
), rows AS (
  SELECT l.user_id, l.action_type, b.band_order
  FROM user_log l JOIN bands b ON l.user_id = b.user_id
  WHERE l.time_stamp = '1111' AND l.action_type IN (0, 1, 2, 3) AND b.band_order IS NOT NULL
)
SELECT CAST(b.band_order AS INTEGER) AS band_order, b.age_band, CAST(a.action_type AS INTEGER) AS action_type,
       (SELECT count(*) FROM rows r WHERE r.band_order = b.band_order AND r.action_type = a.action_type) AS n_events,
       (SELECT count(DISTINCT r.user_id) FROM rows r
        WHERE r.band_order = b.band_order AND r.action_type = a.action_type) AS n_users
FROM {_BANDS}, (VALUES (0), (1), (2), (3)) AS a(action_type)
"""

BUYERS_BY_GENDER_BY_EXCLUSION_SQL = """
WITH non_buyers AS (
  SELECT user_id FROM user_log GROUP BY user_id
  HAVING count(*) FILTER (WHERE time_stamp = '1111' AND action_type = 2) = 0
), counted AS (
  SELECT coalesce(gender, 0) AS gender FROM user_info
  WHERE user_id NOT IN (SELECT user_id FROM non_buyers)
)
SELECT CASE WHEN gender = 1 THEN 'man' ELSE 'woman' END AS gender_label, count(*) AS n_buyers
FROM counted WHERE gender IN (0, 1) GROUP BY gender
"""

BUYERS_BY_AGE_BY_EXCLUSION_SQL = f"""
WITH non_buyers AS (
  SELECT user_id FROM user_log GROUP BY user_id
  HAVING count(*) FILTER (WHERE time_stamp = '1111' AND action_type = 2) = 0
), counted AS (
  SELECT CASE WHEN coalesce(age_range, 2) = 1 THEN 1 WHEN coalesce(age_range, 2) = 2 THEN 2
              WHEN coalesce(age_range, 2) = 3 THEN 3 WHEN coalesce(age_range, 2) = 4 THEN 4
              WHEN coalesce(age_range, 2) = 5 THEN 5 WHEN coalesce(age_range, 2) = 6 THEN 6
              WHEN coalesce(age_range, 2) IN (7, 8) THEN 7 END AS band_order
  FROM user_info WHERE user_id NOT IN (SELECT user_id FROM non_buyers)
)
SELECT CAST(b.band_order AS INTEGER) AS band_order, b.age_band, count(*) AS n_buyers
FROM counted c JOIN {_BANDS} ON c.band_order = b.band_order
GROUP BY b.band_order, b.age_band
"""
