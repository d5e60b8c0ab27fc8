"""Column helpers and code tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from basketlens.functions import codes, columns


def test_band_and_gender_codes(spark):
    df = spark.createDataFrame([(a,) for a in [None, 0, 1, 2, 3, 4, 5, 6, 7, 8, 9]], "a int")
    got = [
        (r.a, r.band, r.name)
        for r in df.select(
            "a",
            codes.band_order(F.col("a")).alias("band"),
            codes.band_name(codes.band_order(F.col("a"))).alias("name"),
        ).collect()
    ]
    assert got == [
        (None, None, None),
        (0, None, None),
        (1, 1, "ageLess18"),
        (2, 2, "age18to24"),
        (3, 3, "age25to29"),
        (4, 4, "age30to34"),
        (5, 5, "age35to39"),
        (6, 6, "age40to49"),
        (7, 7, "ageMore50"),
        (8, 7, "ageMore50"),
        (9, None, None),
    ]
    labels = [r[0] for r in df.select(codes.gender_label(F.col("a"))).collect()]
    assert labels[:4] == [None, "woman", "man", None]


def test_fixed_frames(spark):
    assert codes.age_band_frame(spark).count() == 7
    assert [tuple(r) for r in codes.gender_frame(spark).collect()] == [(1, "man", 1), (2, "woman", 0)]
    assert codes.band_action_frame(spark).count() == 28
    assert codes.gender_band_frame(spark).count() == 14


def test_ratio_and_counts(spark):
    df = spark.createDataFrame([(1, 0), (1, 2), (None, 2)], "a long, b long")
    assert [r[0] for r in df.select(columns.ratio(F.col("a"), F.col("b"))).collect()] == [None, 0.5, None]
    row = df.agg(
        columns.count_when(F.col("a") == 1).alias("ones"),
        columns.distinct_with_null(F.col("a")).alias("with_null"),
        F.count_distinct("a").alias("plain"),
        columns.distinct_with_null(F.col("a"), F.col("b") == 2).alias("when_two"),
    ).first()
    assert (row.ones, row.with_null, row.plain, row.when_two) == (2, 2, 1, 2)


def test_line_formats(spark):
    row = spark.range(1).select(
        columns.format_rank_line(F.lit(1), F.lit(191499).cast("long"), F.lit(2494).cast("long")).alias("rank"),
        columns.format_pair_line(F.lit(191499).cast("long"), F.lit(2494).cast("long")).alias("pair"),
    ).first()
    assert row.rank == "排名1:191499,共计2494次"
    assert row.pair == "(191499,2494)"


def test_day_texts_of_any_length_are_numbers(spark):
    rows = [("99999999999",), (" 511",), ("1" * 60,), ("-99999999999",), ("11x",), ("",), (None,)]
    day = columns.day_number(F.col("t"))
    got = [tuple(r) for r in spark.createDataFrame(rows, "t string").select(columns.in_period(day, after=1000), columns.in_period(day, before=1000)).collect()]
    assert got == [(True, False), (False, True), (True, False), (False, True), (None, None), (None, None), (None, None)]
