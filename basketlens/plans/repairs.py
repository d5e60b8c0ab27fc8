"""Jobs that put delivered tables in order before reports use them.

* the log with uniform day texts and with brands restored from the same item;
* one profile for each user;
* CSV deliveries loaded into typed tables, with a description of every column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketlens.functions import codes
from basketlens.functions.columns import parse_integer
from basketlens.sources import schemas, sinks, storage, tables


def calendar_day(time_stamp: Column) -> Column:
    """The day text as four digits, with a lost leading zero put back and spaces
    around it dropped; NULL if it names no day of a leap year."""
    text = F.trim(time_stamp)
    text = F.when(text.rlike(r"\A[0-9]{3}\z"), F.concat(F.lit("0"), text)).otherwise(text)
    date = F.try_to_timestamp(F.concat(F.lit("2000"), text), F.lit("yyyyMMdd"))
    return F.when(text.rlike(r"\A[0-9]{4}\z") & date.isNotNull(), text)


def repair_log(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The log's usable rows, repaired, and its rows without a real day, unchanged.

    A missing brand is restored if all brands given for the item agree, in usable
    rows or not. Only the few rows without a brand meet the brands of their items."""
    dated = log.withColumn("_day", calendar_day(F.col("time_stamp")))
    usable = dated.where("_day is not null").withColumn("time_stamp", F.col("_day")).drop("_day")
    missing = usable.where("brand_id is null").drop("brand_id")
    brands = log.where("brand_id is not null").join(missing.select("item_id").distinct(), "item_id", "left_semi")
    agreed = brands.groupBy("item_id").agg(F.min("brand_id").alias("brand_id"), F.max("brand_id").alias("_other")).where("brand_id = _other")
    restored = missing.join(agreed.drop("_other"), "item_id", "left").select(*log.columns)
    return usable.where("brand_id is not null").select(*log.columns).union(restored), dated.where("_day is null").drop("_day")


def one_profile_per_user(info: DataFrame) -> DataFrame:
    """One row for each user: the known age and gender that all the user's rows
    agree on, each by itself, else the codes for unknown."""

    def agreed(column: str, known: Column, unknown: int) -> Column:
        value = F.when(known, F.col(column))
        return F.when(F.min(value) == F.max(value), F.min(value)).otherwise(F.lit(unknown)).cast("int").alias(column)

    age, gender = F.col("age_range").between(1, 8), F.col("gender").isin(0, 1)
    return info.groupBy("user_id").agg(agreed("age_range", age, codes.FEATURE_AGE_FILL), agreed("gender", gender, codes.FEATURE_GENDER_FILL))


DESCRIPTION = "table_name string, column_name string, n_rows long, n_null long, n_distinct long, value_type string"


def describe_texts(rows: DataFrame, table_name: str) -> DataFrame:
    """One row for each column of a table of texts: its rows, NULLs and different
    values, and whether every value is a whole number. Columns are turned into rows
    first, so that each column's values are counted by many tasks."""
    cells = rows.unpivot([], [F.col(f"`{c}`") for c in rows.columns], "column_name", "value")
    whole = F.bool_and(F.col("value").rlike(r"\A-?[0-9]+\z"))
    found = cells.groupBy("column_name").agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.col("value").isNull()).alias("n_null"),
        F.count_distinct("value").alias("n_distinct"),
        F.when(whole.isNull(), "none").when(whole, "integer").otherwise("other").alias("value_type"),
    )
    names = rows.sparkSession.createDataFrame([(table_name, c) for c in rows.columns], "table_name string, column_name string")
    return names.join(found, "column_name", "left").fillna(0).fillna("none").select(*(part.split()[0] for part in DESCRIPTION.split(", ")))


def typed(rows: DataFrame, schema: T.StructType) -> DataFrame:
    """The columns of ``schema``, found by name among texts; what does not fit its type is NULL."""
    number = lambda f: parse_integer(F.col(f.name), f.dataType.simpleString()) if isinstance(f.dataType, T.IntegralType) else F.col(f.name).try_cast(f.dataType)
    return rows.select(*((F.col(f.name) if isinstance(f.dataType, T.StringType) else number(f)).alias(f.name) for f in schema))


def load_csv_files(spark: SparkSession, files_dir: str, names: list[str], target_dir: str) -> DataFrame:
    """Loads ``<files_dir>/<name>`` for each table name, CSV files with a header
    line, into typed tables under ``target_dir``, replacing earlier ones, and
    describes every column as it was delivered."""
    described = []
    for name in names:
        rows = tables.read_csv_header(spark, f"{files_dir}/{name}")
        sinks.write_table(typed(rows, schemas.TABLES[name]), f"{target_dir}/{name}.parquet")
        described.append(describe_texts(rows, name))
    out = spark.createDataFrame([], DESCRIPTION)
    for part in described:
        out = out.unionByName(part)
    return out


# Jobs over an input folder -------------------------------------------------


def repaired_log(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Stores the repaired log, and the rows without a real day beside it."""
    path = table_path or storage.job_path(spark, data_dir, "tables", "repaired_log")
    repaired, quarantined = repair_log(tables.user_log(spark, data_dir))
    sinks.write_table(repaired, path)
    sinks.write_table(quarantined, f"{path}_quarantine")
    return spark.read.schema(schemas.USER_LOG).parquet(path)


def one_profile_per_user_job(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Stores one profile for each user, for reports and features to join."""
    path = table_path or storage.job_path(spark, data_dir, "tables", "one_profile_per_user")
    sinks.write_table(one_profile_per_user(tables.user_info(spark, data_dir)), path)
    return spark.read.schema(schemas.USER_INFO).parquet(path)


# Checking SQL (DuckDB) over views named after the input tables -------------

REPAIRED_LOG_SQL = r"""
WITH t AS (SELECT *, trim(time_stamp, ' ') AS d FROM user_log),
     days AS (SELECT *, CASE WHEN regexp_full_match(d, '[0-9]{3}') THEN '0' || d ELSE d END AS fixed FROM t),
     brands AS (SELECT item_id AS item, min(brand_id) AS brand FROM user_log GROUP BY item_id HAVING min(brand_id) = max(brand_id))
SELECT user_id, item_id, cat_id, seller_id, coalesce(brand_id, brand) AS brand_id, fixed AS time_stamp, action_type
FROM days LEFT JOIN brands ON item = item_id
WHERE regexp_full_match(fixed, '[0-9]{4}') AND try_strptime('2000' || fixed, '%Y%m%d') IS NOT NULL
"""

ONE_PROFILE_PER_USER_SQL = """
SELECT user_id,
       CASE WHEN count(DISTINCT age_range) FILTER (WHERE age_range BETWEEN 1 AND 8) = 1
            THEN min(age_range) FILTER (WHERE age_range BETWEEN 1 AND 8) ELSE 0 END AS age_range,
       CASE WHEN count(DISTINCT gender) FILTER (WHERE gender IN (0, 1)) = 1
            THEN min(gender) FILTER (WHERE gender IN (0, 1)) ELSE 2 END AS gender
FROM user_info GROUP BY user_id
"""
