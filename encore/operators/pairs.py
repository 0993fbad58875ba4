"""Counting groups shared by pairs of items (co-occurrence).

The pairs are the result, so they are produced; what must not happen is one
task producing all pairs of a very large group. Items of a group are spread
over ``B`` blocks by hash, with ``B`` growing with the group's size, and the
self-join runs on (group, block of a, block of b): every pair meets exactly
once, and no join key holds more than about ``block_size``² pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pair_counts(df: DataFrame, group: str, item: str, block_size: int = 2000) -> DataFrame:
    """(item_a, item_b, groups): unordered pairs of different items with
    ``item_a < item_b``, counting the distinct groups holding both."""
    sets = df.select(group, item).where(F.col(item).isNotNull()).distinct()
    sizes = sets.groupBy(group).agg(
        F.greatest(F.lit(1), F.ceil(F.count(F.lit(1)) / F.lit(block_size))).cast("int").alias("_nb")
    )
    s = sets.join(sizes, group).withColumn("_b", F.pmod(F.xxhash64(item), F.col("_nb")).cast("int"))
    blocks = F.sequence(F.lit(0), F.col("_nb") - 1)
    left = s.select(group, F.col(item).alias("item_a"), F.col("_b").alias("_b1"), F.explode(blocks).alias("_b2"))
    right = s.select(group, F.col(item).alias("item_b"), F.explode(blocks).alias("_b1"), F.col("_b").alias("_b2"))
    pairs = left.join(right, [group, "_b1", "_b2"]).where(F.col("item_a") < F.col("item_b"))
    return pairs.groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("groups"))
