"""Column-level helpers shared by the reports and features.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

# Text form of an integer: an optional minus sign and digits, nothing else
# (\A and \z anchor the whole text; $ would also accept a trailing line break).
_INTEGER_TEXT = r"\A-?[0-9]+\z"
# Text form of a whole day number: an optional sign and digits, nothing else.
_WHOLE_NUMBER_TEXT = r"\A[+-]?[0-9]+\z"
# Text form of a well-formed day: exactly four digits.
FOUR_DIGITS = r"\A[0-9]{4}\z"


def parse_integer(text: Column, type_name: str = "bigint") -> Column:
    """Reads an integer field: spaces around it are ignored; anything but an
    optional minus sign and digits, or a value that does not fit the type,
    gives NULL."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(_INTEGER_TEXT), trimmed.try_cast(type_name))


def day_number(time_stamp: Column) -> Column:
    """The MMDD day text read as a whole number, spaces around it ignored.

    NULL, empty or non-numeric text has no day number (NULL). The number is a
    DOUBLE, so that text of any length is read.
    """
    trimmed = F.trim(time_stamp)
    return F.when(trimmed.rlike(_WHOLE_NUMBER_TEXT), trimmed.try_cast("double"))


def in_period(day: Column, after: int | None = None, before: int | None = None) -> Column:
    """Whether a day number lies strictly between the bounds (either may be
    open). A row without a day number is in no period (the test is NULL,
    which filters and conditional counts treat as false)."""
    cond = None
    if after is not None:
        cond = day > F.lit(after)
    if before is not None:
        upper = day < F.lit(before)
        cond = upper if cond is None else cond & upper
    return day.isNotNull() if cond is None else cond


def ratio(numerator: Column, denominator: Column) -> Column:
    """Double division of two counts; NULL (not an error) when dividing by 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def count_when(condition: Column) -> Column:
    """Rows where the condition holds, as a BIGINT (0 for none)."""
    return F.count_if(condition).cast("long")


def distinct_with_null(value: Column, condition: Column | None = None) -> Column:
    """Exact distinct count in which NULL counts as one value.

    Wrapping the value in a struct keeps a NULL value countable, since the
    struct itself is never NULL. With a condition, only rows where it holds
    contribute. Spark plans several of these in one aggregation with an
    Expand and a two-level aggregate, so a hot group spreads over the
    shuffle by its distinct values instead of landing in one task.
    """
    wrapped = F.struct(value.alias("v"))
    if condition is not None:
        wrapped = F.when(condition, wrapped)
    return F.count_distinct(wrapped)


def value_number(value: str, *keys: str) -> Column:
    """Numbers the different values of a column within each group of ``keys``
    from 1, NULL last, so the greatest number is their count (NULL as one).

    Several of these over the same keys, and an aggregation by them, share one
    shuffle of plain rows. The rows are sorted there, which spills if need be,
    and none is repeated for each count. For keys with few rows each; where one key
    holds much of the table, :func:`distinct_with_null` spreads it.
    """
    return F.dense_rank().over(Window.partitionBy(*keys).orderBy(F.asc_nulls_last(value)))


def format_rank_line(rank: Column, key: Column, count: Column) -> Column:
    """A ranked report line: 排名{rank}:{id},共计{count}次 ("rank R: id, N times in total")."""
    return F.format_string("排名%d:%d,共计%d次", rank, key, count)


def format_pair_line(key: Column, count: Column) -> Column:
    """A pair-list line: ({id},{count})."""
    return F.format_string("(%d,%d)", key, count)
