"""A small, coarse record of which hashes occur, to keep rows without a partner out of a join's shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _bit(hashes: Column) -> Column:
    """Which of 64 bits stands for a 64-bit hash, next to its leading 20 bits."""
    return F.shiftrightunsigned(hashes, 38).bitwiseAND(F.lit(63)).cast("int")


def among(rows: DataFrame, hashes: Column, wanted: DataFrame, name: str) -> DataFrame:
    """``rows`` with the flag ``_among``: false only where ``wanted`` surely has no such hash as ``name``.

    A bit is kept for each value of the leading 26 bits, in at most 2**20 rows whatever the input:
    broadcast, they keep most rows that meet none of the hashes out of a shuffle."""
    one = F.call_function("shiftleft", F.lit(1).cast("long"), _bit(F.col(name)))
    bits = wanted.groupBy(F.shiftright(name, 44).alias("_lead")).agg(F.bit_or(one).alias("_bits"))
    met = rows.withColumn("_hash", hashes).withColumn("_lead", F.shiftright("_hash", 44)).join(F.broadcast(bits), "_lead", "left")
    found = F.coalesce(F.getbit("_bits", _bit(F.col("_hash"))) == 1, F.lit(False))
    return met.withColumn("_among", found).drop("_hash", "_lead", "_bits")
