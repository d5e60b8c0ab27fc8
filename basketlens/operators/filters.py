"""Row filters over the log and the profiles.

All are plain predicates, so Catalyst pushes them into the Parquet scan.
The day is compared as stored text, uncast, which keeps it pushable and
keeps ' 1111' and '511' apart from '1111' and '0511'.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.functions import codes, columns


def on_day(log: DataFrame, day: str = codes.SALE_DAY) -> DataFrame:
    """Rows whose time_stamp equals the day text exactly."""
    return log.where(F.col("time_stamp") == F.lit(day))


def with_actions(log: DataFrame, actions: Iterable[int] = codes.ENGAGEMENT_ACTIONS) -> DataFrame:
    """Rows whose action code is one of the listed codes (NULL never is)."""
    return log.where(F.col("action_type").isin(*list(actions)))


def non_click(log: DataFrame) -> DataFrame:
    """Rows with any known or unknown action except a click; NULL drops."""
    return log.where(F.col("action_type") != F.lit(codes.CLICK))


def with_action(log: DataFrame, action: int) -> DataFrame:
    return log.where(F.col("action_type") == F.lit(action))


def purchases_on_day(log: DataFrame, day: str = codes.SALE_DAY) -> DataFrame:
    return with_action(on_day(log, day), codes.PURCHASE)


def in_period(log: DataFrame, after: int | None = None, before: int | None = None) -> DataFrame:
    """Rows whose day number (the day text read as a whole number) lies
    strictly between the bounds."""
    return log.where(columns.in_period(columns.day_number(F.col("time_stamp")), after, before))


def fill_profile(info: DataFrame, age_range: int | None = None, gender: int | None = None) -> DataFrame:
    """Replaces unknown (NULL) age and gender codes with the given fills."""
    fills = {}
    if age_range is not None:
        fills["age_range"] = F.coalesce(F.col("age_range"), F.lit(age_range)).cast("int")
    if gender is not None:
        fills["gender"] = F.coalesce(F.col("gender"), F.lit(gender)).cast("int")
    return info.withColumns(fills) if fills else info


def with_label(pairs: DataFrame, label: int) -> DataFrame:
    return pairs.where(F.col("label") == F.lit(label))
