"""Shards of nearly equal size by histogram sort.

All rows are ordered by a 63-bit key, and the shards are ranges of keys. Their
borders are found by counting: each round counts the exact bytes below every
candidate border by the next bits of the key and keeps the interval in which the
wanted size is reached, until a border is close enough. Only then do the rows
move, once. The key starts with a hash of the text, so equal texts stay together
as far as the sizes allow, and ends with a hash of the id, so that a text which
many rows share can still be split.
"""

from __future__ import annotations

import bisect
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.session import ensure_checkpoint_dir
from encore.sources.landed import read_table

_BITS = 63
_STEP = 9  # bits of the key that one round of counting resolves


def find_borders(sizes: DataFrame, targets: list[float], tolerance: float) -> tuple[list[int], list[int]]:
    """Keys that split rows (key, size) so that about ``targets`` bytes lie below each, off by
    at most ``tolerance`` where single rows are not larger; and how many rows lie below each."""
    borders, below = [0] * len(targets), [(0, 0)] * len(targets)  # (bytes, rows) below the border
    open_, known = set(range(len(targets))), 0
    while open_ and known < _BITS:
        known += _STEP
        parents = sorted({borders[i] >> (_BITS - known + _STEP) for i in open_})
        inside = F.shiftright("key", _BITS - known + _STEP).isin(parents) if known > _STEP else F.lit(True)
        counted = (
            sizes.where(inside).groupBy(F.shiftright("key", _BITS - known).alias("part"))
            .agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows")).orderBy("part").collect()
        )  # at most 2**_STEP rows for each border
        parts = [r["part"] for r in counted]
        for i in sorted(open_):
            parent = borders[i] >> (_BITS - known + _STEP)
            a, b = (bisect.bisect_left(parts, (parent + k) << _STEP) for k in (0, 1))
            bytes_ = list(accumulate((r["bytes"] for r in counted[a:b]), initial=below[i][0]))
            rows = list(accumulate((r["rows"] for r in counted[a:b]), initial=below[i][1]))
            k = max(0, bisect.bisect_right(bytes_, targets[i]) - 1)  # the last candidate not above the target
            near = min((j for j in (k, k + 1) if j < len(bytes_)), key=lambda j: abs(bytes_[j] - targets[i]))
            done = abs(bytes_[near] - targets[i]) <= tolerance or known == _BITS or a == b
            j = near if done else k
            last = a + j == b  # above all rows of the parent
            borders[i] = (parent + 1) << (_BITS - known + _STEP) if last else parts[a + j] << (_BITS - known)
            below[i] = bytes_[j], rows[j]
            if done:
                open_.discard(i)
    return borders, [rows for _, rows in below]


def shard_by_size(
    df: DataFrame, size: Column, group: Column, ident: Column, shards: int = 40, tolerance: float = 0.002,
    cell_bytes: int = 4 << 30,
) -> DataFrame:
    """``df`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (0, 1, ... within the shard).

    The shards' sums of ``size`` are equal up to ``tolerance`` of a shard or one row. Rows of
    equal ``group`` are kept together unless that would make sizes differ more. Every row is
    placed: null groups and ids count as values of their own, repeated rows one by one, and
    an empty table gives an empty result. Columns of ``df`` named shard or slot are
    replaced. Shards are sorted in cells of about ``cell_bytes``, so no task takes a whole one.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    high = F.shiftleft(F.shiftrightunsigned(F.xxhash64(group), 25), 24)
    key = high.bitwiseOR(F.shiftrightunsigned(F.xxhash64(ident, F.lit(1)), 40))
    keyed = df.drop("shard", "slot").withColumns({"_key": key, "_size": size.cast("long")})
    sizes = keyed.select(F.col("_key").alias("key"), F.col("_size").alias("size")).checkpoint()
    total = sizes.agg(F.sum("size")).first()[0] or 0
    cells = shards * max(1, round(total / shards / cell_bytes))
    targets = [total * i / cells for i in range(1, cells)]
    borders, below = find_borders(sizes, targets, tolerance * total / shards)
    borders, below = np.array([0, *borders]), np.array([0, *below])
    starts = below[:: cells // shards]

    @F.pandas_udf("int")
    def cell_of(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(borders, keys, "right") - 1)

    first = F.array([F.lit(int(n)) for n in np.repeat(starts, cells // shards) - below])
    place = F.row_number().over(Window.partitionBy("_cell").orderBy("_key", ident))
    return (
        keyed.withColumn("_cell", cell_of("_key"))
        .withColumn("slot", (place - 1 - F.get(first, F.col("_cell"))).cast("long"))
        .withColumn("shard", F.floor(F.col("_cell") / (cells // shards)).cast("int"))
        .drop("_key", "_size", "_cell")
    )


def sharded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's place in 40 shards of nearly equal bytes; a document takes the UTF-8
    bytes of its text and 16 more."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, source_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("same"), F.lit("bytes").alias("law"),
    )
    placed = shard_by_size(docs, F.col("size"), F.col("same"), F.col("doc_id"))
    return placed.select("doc_id", "size", "text_crc32", "law", "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
