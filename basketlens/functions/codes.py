"""Coded values of the behaviour log and the user profile.

These are the codes the data is delivered with; the reports label and group
by them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# action_type codes: 0 click, 1 add to cart, 2 purchase, 3 favourite.
CLICK = 0
CART = 1
PURCHASE = 2
FAVOURITE = 3
KNOWN_ACTIONS = (CLICK, CART, PURCHASE, FAVOURITE)
# "Engagement" is every action stronger than a click.
ENGAGEMENT_ACTIONS = (CART, PURCHASE, FAVOURITE)

# The season's sales peak, as the MMDD text the log stores.
SALE_DAY = "1111"

# Report age bands, youngest first: (band_order, age_band, age_range codes).
# Codes 0 and NULL are unknown and fall in no band.
AGE_BANDS = (
    (1, "ageLess18", (1,)),
    (2, "age18to24", (2,)),
    (3, "age25to29", (3,)),
    (4, "age30to34", (4,)),
    (5, "age35to39", (5,)),
    (6, "age40to49", (6,)),
    (7, "ageMore50", (7, 8)),
)
# age_range codes counted as "young": under 18, 18-24 and 25-29.
YOUNG_AGES = (1, 2, 3)

# Report gender labels in report order, with their gender codes.
# Code 2 and NULL are unknown and get no label.
GENDERS = (("man", 1), ("woman", 0))

# Profile fills used by the repeat-buyer features: unknown age 0, unknown gender 2.
FEATURE_AGE_FILL = 0
FEATURE_GENDER_FILL = 2
# Profile fills used by the exclusion-style demographic reports.
EXCLUSION_AGE_FILL = 2
EXCLUSION_GENDER_FILL = 0


def band_order(age_range: Column) -> Column:
    """The report band (1-7) of an age_range code, NULL when it has none."""
    expr = None
    for order, _, ages in AGE_BANDS:
        cond = age_range.isin(*ages)
        expr = F.when(cond, F.lit(order)) if expr is None else expr.when(cond, F.lit(order))
    return expr.cast("int")


def band_name(order: Column) -> Column:
    """The band name of a band_order."""
    expr = None
    for o, name, _ in AGE_BANDS:
        cond = order == o
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def gender_label(gender: Column) -> Column:
    """'man' or 'woman' for a gender code, NULL for unknown codes."""
    expr = None
    for label, code in GENDERS:
        cond = gender == code
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def age_band_frame(spark: SparkSession) -> DataFrame:
    """The seven report bands as a tiny fixed table (band_order, age_band)."""
    schema = T.StructType(
        [T.StructField("band_order", T.IntegerType()), T.StructField("age_band", T.StringType())]
    )
    return spark.createDataFrame([(o, n) for o, n, _ in AGE_BANDS], schema)


def gender_frame(spark: SparkSession) -> DataFrame:
    """The two report genders as a tiny fixed table (gender_order, gender_label, gender)."""
    schema = T.StructType(
        [
            T.StructField("gender_order", T.IntegerType()),
            T.StructField("gender_label", T.StringType()),
            T.StructField("gender", T.IntegerType()),
        ]
    )
    return spark.createDataFrame(
        [(i + 1, label, code) for i, (label, code) in enumerate(GENDERS)], schema
    )


def band_action_frame(spark: SparkSession) -> DataFrame:
    """Every (band, action) cell of the engagement grid, 7 x 4 fixed rows."""
    schema = T.StructType(
        [
            T.StructField("band_order", T.IntegerType()),
            T.StructField("age_band", T.StringType()),
            T.StructField("action_type", T.IntegerType()),
        ]
    )
    rows = [(o, n, a) for o, n, _ in AGE_BANDS for a in KNOWN_ACTIONS]
    return spark.createDataFrame(rows, schema)


def gender_band_frame(spark: SparkSession) -> DataFrame:
    """Every (gender, band) cell of the cross-tabulation, 2 x 7 fixed rows."""
    schema = T.StructType(
        [
            T.StructField("gender_order", T.IntegerType()),
            T.StructField("gender_label", T.StringType()),
            T.StructField("gender", T.IntegerType()),
            T.StructField("band_order", T.IntegerType()),
            T.StructField("age_band", T.StringType()),
        ]
    )
    rows = [
        (i + 1, label, code, o, n)
        for i, (label, code) in enumerate(GENDERS)
        for o, n, _ in AGE_BANDS
    ]
    return spark.createDataFrame(rows, schema)
