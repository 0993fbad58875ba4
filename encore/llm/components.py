"""Connected components of a graph held as a DataFrame of links.

Alternating star contraction: every node hands its larger neighbours, then its
smaller ones, to the smallest node it knows. Each step is an aggregation and a
join, so no node's neighbours ever meet in one row, and the links shrink to one
star per component within a number of rounds that grows with the logarithm of
the graph's size. Every round is written as a table: its small files are read
back together, so the rounds of a small graph take few tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.session import new_folder


def _hand_over(links: DataFrame, smaller: bool) -> DataFrame:
    """Links (u, v): connect u's neighbours v (above u, or below it) to the smallest of u and its neighbours."""
    if smaller:
        pairs = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    else:
        pairs = links.select(F.col("a").alias("u"), F.col("b").alias("v")).unionAll(
            links.select(F.col("b").alias("u"), F.col("a").alias("v"))
        )
    least = pairs.groupBy("u").agg(F.min("v").alias("m"))
    if smaller:
        handed = pairs.join(least, "u").select(F.explode(F.array("u", "v")).alias("a"), F.col("m").alias("b"))
    else:
        least = least.select("u", F.least("u", "m").alias("m"))
        handed = pairs.where("v > u").join(least, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    return handed.where("a <> b")


def _written(links: DataFrame) -> DataFrame:
    """The distinct ``links``, stored in the shared folder and read again."""
    spark = links.sparkSession
    folder = new_folder(spark, "links")
    links.distinct().write.parquet(folder)
    return spark.read.schema("a long, b long").parquet(folder)


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` that is linked to another one;
    ``component`` is the smallest node reachable. The first two columns of ``links``
    are 64-bit node ids; nulls, self-links and repeated links change nothing.
    """
    a, b = links.columns[:2]
    now = _written(links.select(F.col(a).cast("long").alias("a"), F.col(b).cast("long").alias("b")).where("a <> b"))
    before = None
    while True:
        state = now.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.hash("a", "b"))).first()
        if state == before or state[0] == 0:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
                now.select("b", "b").distinct()
            )
        before = state
        now = _written(_hand_over(_hand_over(now, smaller=False), smaller=True))
