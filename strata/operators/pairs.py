"""Co-occurrence counts of item pairs within baskets, balanced for very large baskets.

The answer holds every pair of different items that share a basket, so producing pairs is
unavoidable; what must not happen is one task producing all pairs of one huge basket. Each
basket's distinct items are hashed into ``ceil(n / block_size)`` blocks and pairs are produced per
pair of blocks ``(i, j)``, ``i <= j``, each cell in its own join partition. A basket of up to
``block_size`` items is a single cell, the plain self-join. Pairs are then counted with a
map-side-combined aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .joins import left_join


def cooccurring_pairs(df: DataFrame, basket: str, item: str, block_size: int = 256) -> DataFrame:
    """``(item_a, item_b, baskets)``: unordered pairs ``item_a < item_b`` and how many baskets hold both.

    Repeated items within one basket count once; NULL baskets and items should be removed first.
    """
    # Materialized once: the basket sizes, the join and the hot-key sample all read it.
    items = materialize(df.select(F.col(basket).alias("_b"), F.col(item).alias("_i")).distinct())
    sizes = items.groupBy(F.col("_b").alias("_bs")).agg(F.count(F.lit(1)).alias("_n"))
    blocks = F.greatest(F.lit(1), F.ceil(F.col("_n") / F.lit(block_size))).cast("int")
    # Materialized once: both sides of the block self-join read it.
    tagged = materialize(left_join(items, sizes, F.col("_b"), F.col("_bs"))
                         .withColumn("_nb", blocks)
                         .withColumn("_blk", F.pmod(F.xxhash64("_i"), F.col("_nb")).cast("int"))
                         .select("_b", "_i", "_nb", "_blk"))
    # Left copies: an item of block i meets blocks j >= i; right copies: an item of block j meets i <= j.
    left = tagged.select("_b", F.col("_i").alias("_x"), F.col("_blk").alias("_ci"),
                         F.explode(F.sequence(F.col("_blk"), F.col("_nb") - 1)).alias("_cj"))
    right = tagged.select(F.col("_b").alias("_b2"), F.col("_i").alias("_y"), F.col("_blk").alias("_cj2"),
                          F.explode(F.sequence(F.lit(0), F.col("_blk"))).alias("_ci2"))
    cond = ((F.col("_b") == F.col("_b2")) & (F.col("_ci") == F.col("_ci2")) & (F.col("_cj") == F.col("_cj2"))
            & ((F.col("_ci") < F.col("_cj")) | (F.col("_x") < F.col("_y"))))
    pairs = left.join(right, cond).select(F.least("_x", "_y").alias("item_a"), F.greatest("_x", "_y").alias("item_b"))
    return pairs.groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("baskets"))
