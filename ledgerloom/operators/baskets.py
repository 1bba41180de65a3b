"""Products that customers buy in the same order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BASKET = ["store_id", "order_id"]
#: Products of a basket that one task pairs with as many others. Larger baskets are cut into blocks of this size.
BLOCK = 200


def bought_together(items: DataFrame, block: int = BLOCK) -> DataFrame:
    """Per store and pair of products in ``items`` (store_id, order_id, product_id; one row each): baskets that hold
    both, baskets that hold each, and their lift.

    A large basket is cut into blocks, and every pair of blocks is joined by itself, so neither a basket with
    thousands of products nor a product in every basket stays in one task.
    """
    sizes = items.groupBy(*BASKET).agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    placed = items.join(sizes, BASKET).withColumn("own", F.pmod(F.xxhash64("product_id"), F.col("blocks")).cast("int"))
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    left = placed.select(*BASKET, F.col("product_id").alias("product_a"), F.col("own").alias("block_a"), every.alias("block_b"))
    right = placed.select(*BASKET, F.col("product_id").alias("product_b"), every.alias("block_a"), F.col("own").alias("block_b"))
    pairs = left.join(right, [*BASKET, "block_a", "block_b"]).where("product_a < product_b")
    both = pairs.groupBy("store_id", "product_a", "product_b").agg(F.count("*").alias("baskets_both"))
    each = items.groupBy("store_id", "product_id").agg(F.count("*").alias("baskets"))
    stores = items.groupBy(*BASKET).agg(F.lit(1).alias("one")).groupBy("store_id").agg(F.count("*").alias("n"))
    for side in ("a", "b"):
        both = both.join(each.select("store_id", F.col("product_id").alias(f"product_{side}"), F.col("baskets").alias(f"baskets_{side}")), ["store_id", f"product_{side}"])
    lift = F.col("baskets_both") * F.col("n").cast("double") / (F.col("baskets_a").cast("double") * F.col("baskets_b"))
    return both.join(stores, "store_id").select("store_id", "product_a", "product_b", "baskets_both", "baskets_a", "baskets_b", lift.alias("lift"))
