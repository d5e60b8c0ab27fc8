"""Cohorts of users and the joins that restrict log rows to them.

A cohort is a one-column frame of user ids. Cohort joins are semi and anti
joins, so duplicate profile rows never multiply log events. None forces a
broadcast: cohorts grow with the user base, and adaptive execution switches
to a broadcast on its own when the runtime size is small, or splits a skewed
user (a crawler) when it is not.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.functions import codes
from basketlens.operators import filters


def users_with_ages(info: DataFrame, ages: Iterable[int], require_gender: bool = False) -> DataFrame:
    """Users with at least one profile row whose age code is listed.

    With ``require_gender`` a profile row with an unknown (NULL) gender does
    not qualify.
    """
    cond = F.col("age_range").isin(*list(ages))
    if require_gender:
        cond = cond & F.col("gender").isNotNull()
    return info.where(cond).select("user_id").distinct()


def users_outside_ages(info: DataFrame, ages: Iterable[int]) -> DataFrame:
    """Users with at least one profile row whose age code is known and not
    listed (a NULL age is not outside any list)."""
    return info.where(~F.col("age_range").isin(*list(ages))).select("user_id").distinct()


def day_buyer_ids(log: DataFrame, day: str = codes.SALE_DAY) -> DataFrame:
    """Distinct users with a purchase on the day.

    The distinct runs a map-side partial aggregate first, so repeated
    purchases of a heavy user collapse before the shuffle.
    """
    return filters.purchases_on_day(log, day).select("user_id").distinct()


def log_user_status(log: DataFrame, day: str = codes.SALE_DAY) -> DataFrame:
    """One row per log user: whether they bought on the day."""
    bought = (F.col("time_stamp") == F.lit(day)) & (F.col("action_type") == F.lit(codes.PURCHASE))
    return log.groupBy("user_id").agg(F.max(F.coalesce(bought, F.lit(False))).alias("bought"))


def known_non_buyers(log: DataFrame, day: str = codes.SALE_DAY) -> DataFrame:
    """Users present in the log on any day without a purchase on the day."""
    return log_user_status(log, day).where(~F.col("bought")).select("user_id")


def exclude_non_buyers(rows: DataFrame, log: DataFrame, day: str = codes.SALE_DAY) -> DataFrame:
    """Keeps rows whose user is not a known non-buyer.

    Users absent from the log survive: this is not a semi join with buyers.
    """
    return rows.join(known_non_buyers(log, day), "user_id", "left_anti")


def profile_genders(info: DataFrame) -> DataFrame:
    """Distinct (user_id, gender) for known genders; a user whose rows
    disagree appears under both."""
    codes_known = [code for _, code in codes.GENDERS]
    return info.where(F.col("gender").isin(*codes_known)).select("user_id", "gender").distinct()


def profile_bands(info: DataFrame) -> DataFrame:
    """Distinct (user_id, band_order) for profile rows whose age has a band."""
    return (
        info.select("user_id", codes.band_order(F.col("age_range")).alias("band_order"))
        .where(F.col("band_order").isNotNull())
        .distinct()
    )


def profile_gender_bands(info: DataFrame) -> DataFrame:
    """Distinct (user_id, gender, band_order) for rows with both known."""
    codes_known = [code for _, code in codes.GENDERS]
    return (
        info.select(
            "user_id", "gender", codes.band_order(F.col("age_range")).alias("band_order")
        )
        .where(F.col("gender").isin(*codes_known) & F.col("band_order").isNotNull())
        .distinct()
    )
