"""What is bought together: items that share their buyers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketlens.functions import codes
from basketlens.operators import filters, ranking
from basketlens.sources import storage, tables

#: Items of one buyer that one task pairs with as many others of theirs.
BLOCK = 1000


def common_buyers(bought: DataFrame, block: int = BLOCK) -> DataFrame:
    """``item_a`` < ``item_b`` and ``n_common``, the users who bought both, from
    distinct (user_id, item_id).

    The pairs of a user grow with the square of their items. The items are
    therefore cut into blocks, and each two blocks meet under a key of their own:
    one very heavy buyer is shared by many tasks, and all others have one block."""
    by_user = Window.partitionBy("user_id")
    placed = bought.select(
        "user_id",
        "item_id",
        F.floor((F.row_number().over(by_user.orderBy("item_id")) - 1) / block).cast("int").alias("own"),
        F.floor((F.count("*").over(by_user) - 1) / block).cast("int").alias("last"),
    )
    # Blocks follow the item ids, so the smaller item is in the lower block.
    lower = placed.select("user_id", F.col("item_id").alias("item_a"), F.col("own").alias("low"), F.explode(F.sequence("own", "last")).alias("high"))
    upper = placed.select("user_id", F.col("item_id").alias("item_b"), F.explode(F.sequence(F.lit(0), "own")).alias("low"), F.col("own").alias("high"))
    pairs = lower.join(upper, ["user_id", "low", "high"]).where("item_a < item_b")
    return pairs.groupBy("item_a", "item_b").agg(F.count("*").alias("n_common"))


def items_also_bought(log: DataFrame, k: int = 10) -> DataFrame:
    """For each item, the k others that most of its buyers also bought.

    ``lift`` is how many times more common buyers there are than if buyers chose
    independently. Repeat purchases count once; items whose buyers bought nothing
    else are absent."""
    bought = storage.materialise(filters.with_action(log, codes.PURCHASE).select("user_id", "item_id").distinct())
    buyers = bought.groupBy("item_id").agg(F.count("*").alias("n_buyers"))
    everyone = bought.select("user_id").distinct().count()
    common = storage.materialise(common_buyers(bought))
    both_ways = common.select(F.col("item_a").alias("item_id"), F.col("item_b").alias("other_item_id"), "n_common").unionAll(
        common.select("item_b", "item_a", "n_common")
    )
    top = ranking.top_k_per_group(both_ways, ["item_id"], "n_common", "other_item_id", k)
    others = buyers.select(F.col("item_id").alias("other_item_id"), F.col("n_buyers").alias("n_other"))
    expected = F.col("n_buyers").cast("double") * F.col("n_other")
    return top.join(buyers, "item_id").join(others, "other_item_id").select(
        "item_id", "rank", "other_item_id", "n_common", (F.col("n_common").cast("double") * everyone / expected).alias("lift")
    )


def items_also_bought_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return items_also_bought(tables.user_log(spark, data_dir))


ITEMS_ALSO_BOUGHT_SQL = """
WITH bought AS (SELECT DISTINCT user_id, item_id FROM user_log WHERE action_type = 2),
     buyers AS (SELECT item_id, count(*) AS n FROM bought GROUP BY item_id),
     pairs AS (SELECT a.item_id, b.item_id AS other_item_id, count(*) AS n_common
               FROM bought a JOIN bought b ON a.user_id = b.user_id AND a.item_id <> b.item_id GROUP BY 1, 2),
     ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY item_id ORDER BY n_common DESC, other_item_id) AS INTEGER) AS rank FROM pairs)
SELECT r.item_id, rank, other_item_id, n_common,
       n_common::DOUBLE * (SELECT count(DISTINCT user_id) FROM bought) / (a.n::DOUBLE * b.n) AS lift
FROM ranked r JOIN buyers a ON a.item_id = r.item_id JOIN buyers b ON b.item_id = r.other_item_id
WHERE rank <= 10
"""
