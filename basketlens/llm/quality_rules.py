"""Rejects texts by fixed rules and as outliers among their own kind.

What is normal differs by language and source. For each such group the
statistics' centre and covariance are estimated on the three quarters of its
texts that lie closest together (the minimum covariance determinant), so junk
does not shape them. Texts far from the centre by Mahalanobis distance are
rejected. A group's estimates are blended with those of its language, and these
with those of all texts, so a few texts are judged mostly by what is normal
around them. All of it is DataFrame and SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm import text_arrays as ta

BLANK = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[^#*$%&|<>]+"
#: Words in a window, and the rules' limits.
WINDOW, LEAST_WORDS, MOST_REPEATED = 8, 20, 0.3

GROUP = ("lang", "source")
#: Share of a group that shapes its estimate, and rounds of choosing that share anew.
CORE, ROUNDS = 0.75, 3
#: A language counts as so many texts in the estimates of its groups, and so do all texts in those of a language.
ABOVE = 20
#: Squared distance beyond which a text is rejected: one normal text in ten million has it.
FARTHEST = 35.0
#: The median squared distance of normal texts of three statistics.
MEDIAN = 2.366
#: Added to the variances, so statistics that are nearly always equal don't reject small changes.
LEAST_VARIANCE = (0.05, 0.003, 0.002)


def statistics(docs: DataFrame) -> DataFrame:
    """Adds word and line counts of each ``text`` to ``docs``; null has no words."""
    text = F.coalesce("text", F.lit(""))
    docs = docs.withColumn("_words", F.filter(F.split(text, BLANK), lambda w: w != ""))
    docs = docs.withColumn("_lines", F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")))
    n = F.size("_words")
    starts = F.when(n >= WINDOW, F.sequence(F.lit(1), n - WINDOW + 1)).otherwise(F.array().cast("array<int>"))
    docs = docs.withColumn("_windows", F.transform(starts, lambda i: F.xxhash64(F.slice("_words", i, WINDOW))))
    # Most texts repeat no window; the others sort theirs to bring equal ones together.
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    placed = F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    docs = docs.withColumn("_placed", F.when(repeats, placed))
    at = lambda i: F.get("_placed", i)["h"]
    again = F.filter("_placed", lambda x, i: (x["h"] == F.coalesce(at(i - 1), F.bitwise_not(x["h"]))) | (x["h"] == F.coalesce(at(i + 1), F.bitwise_not(x["h"]))))
    docs = docs.withColumn("_again", F.when(repeats, F.sort_array(F.transform(again, lambda x: x["i"]))))
    covered = F.transform("_again", lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get("_again", i + 1) - p, F.lit(WINDOW))))
    return docs.select(
        *(F.col(f"`{c}`") for c in docs.columns if not c.startswith("_")),
        n.cast("bigint").alias("n_words"),
        F.length(F.regexp_replace(text, BLANK, "")).cast("bigint").alias("word_chars"),
        F.length(F.regexp_replace(text, SYMBOLS, "")).cast("bigint").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint").alias("n_dup_lines"),
        F.coalesce(F.aggregate(covered, F.lit(0), lambda a, b: a + b), F.lit(0)).cast("bigint").alias("n_repeat_words"),
    )


def distance(x: list[Column], centre: list[Column], cov: dict[tuple[int, int], Column]) -> Column:
    """The squared Mahalanobis distance in three dimensions."""
    d = [a - b for a, b in zip(x, centre)]
    v = [[cov[min(i, j), max(i, j)] + (LEAST_VARIANCE[i] if i == j else 0) for j in range(3)] for i in range(3)]
    minor = lambda i, j: v[(i + 1) % 3][(j + 1) % 3] * v[(i + 2) % 3][(j + 2) % 3] - v[(i + 1) % 3][(j + 2) % 3] * v[(i + 2) % 3][(j + 1) % 3]
    determinant = sum((v[0][j] * minor(0, j) for j in range(1, 3)), v[0][0] * minor(0, 0))
    terms = [d[i] * d[j] * minor(i, j) for i in range(3) for j in range(3)]
    return sum(terms[1:], terms[0]) / determinant


def blended(rows: DataFrame, n: Column, **values: Column) -> DataFrame:
    """Aggregates of each group, weighted by its number of texts ``n`` against
    those of its language, and these against those of all rows."""
    found = rows.rollup("_lang", "_source").agg(n.alias("_n"), *(value.alias(name) for name, value in values.items())).checkpoint()

    def level(at: int, which: str, *by: str) -> DataFrame:
        return found.where(which).select(*by, *(F.col(c).alias(f"{c}_{at}") for c in ("_n", *values)))

    languages = F.broadcast(level(1, "_lang is not null and _source is null", "_lang"))
    levels = level(2, "_source is not null", "_lang", "_source").join(languages, "_lang").crossJoin(F.broadcast(level(0, "_lang is null")))

    def blend(name: str) -> Column:
        value = F.col(f"{name}_0")
        for at in (1, 2):
            own = F.col(f"_n_{at}")
            value = (own * F.coalesce(F.col(f"{name}_{at}"), value) + ABOVE * value) / (own + ABOVE)
        return value.alias(name)

    return levels.select("_lang", "_source", *map(blend, values))


def judge(rows: DataFrame) -> DataFrame:
    """Adds ``kept`` to rows with their statistics, a language and a source."""
    x = ["_x0", "_x1", "_x2"]
    n, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    values = [F.log1p(F.col("n_words")), F.log1p(F.col("word_chars") / n), F.sqrt(F.col("n_symbols") / chars)]
    own = rows.withColumns({name: value.cast("double") for name, value in zip(x, values)})
    own = own.withColumns({f"_{g}": F.coalesce(F.col(g).cast("string"), F.lit("")) for g in GROUP})
    by = [f"_{g}" for g in GROUP]
    pairs = [(i, j) for i in range(3) for j in range(i, 3)]

    def measured(core: Column) -> DataFrame:
        """Distances by the estimate on the rows where ``core`` holds."""
        inside = lambda c: F.when(core, F.col(c))
        sums = {f"_m{i}": F.avg(inside(c)) for i, c in enumerate(x)}
        sums |= {f"_c{i}{j}": F.covar_pop(inside(x[i]), inside(x[j])) for i, j in pairs}
        there = own.join(blended(near.where("not base_failed"), F.count_if(core), **sums), by, "left")
        return there.withColumn("_d", distance([F.col(c) for c in x], [F.col(f"_m{i}") for i in range(3)], {(i, j): F.col(f"_c{i}{j}") for i, j in pairs}))

    def quantile(share: float) -> DataFrame:
        """The distance (``_q``) that this share of a group keeps within. Blended
        as a logarithm, so one far text does not widen it."""
        found = blended(near.where("not base_failed"), F.count("*"), _q=F.log1p(F.percentile_approx("_d", share)))
        return found.withColumn("_q", F.expm1("_q"))

    # The first core lies around the medians; each next one around the last estimate.
    medians = blended(own.where("not base_failed"), F.count("*"), **{f"_p{i}": F.percentile_approx(c, 0.5) for i, c in enumerate(x)})
    spread = sum((((F.col(x[i]) - F.col(f"_p{i}")) ** 2 / LEAST_VARIANCE[i]) for i in range(1, 3)), (F.col("_x0") - F.col("_p0")) ** 2)
    near = own.join(medians, by, "left").withColumn("_d", spread)
    for _ in range(ROUNDS):
        near = near.join(quantile(CORE), by, "left")
        near = measured(F.col("_d") <= F.col("_q")).checkpoint()
    far = F.coalesce(F.col("_d") > FARTHEST * F.greatest(F.col("_q") / MEDIAN, F.lit(1.0)), F.lit(False))
    return near.join(quantile(0.5), by, "left").select(*rows.columns, (~F.col("base_failed") & ~far).alias("kept"))


def apply_rules(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` (``doc_id``, ``text``, ``lang``, ``source``) with its
    statistics, ``base_failed`` by the fixed rules, and ``kept``.

    A null text has no words and fails. Rows without language or source form
    groups of their own.
    """
    counted = statistics(docs.select("doc_id", "text", *GROUP)).drop("text")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > int(100 * MOST_REPEATED) * F.col("n_words"))
    return judge(counted.withColumn("base_failed", failed).checkpoint()).drop(*GROUP)


def quality_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics and verdict of every document."""
    return apply_rules(ta.read_documents(spark, data_dir, "doc_id", "text", *GROUP))
