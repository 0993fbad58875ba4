"""The previous row within a group, without one task per group.

A window partitioned by the group key alone sends a whole group to one
task; when one session or user holds a large share of all rows, that task
does a large share of the work. Here the order column is cut into chunks of
fixed width: a window over (group, chunk) finds each row's predecessor inside
its chunk, and only the last row of each chunk travels on to a second, much
smaller window over the chunks of a group, which hands it to the first row
of the next non-empty chunk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def previous_in_order(df: DataFrame, group: list[str], order: str, width: int,
                      values: list[str], ties: list[str] | tuple = (),
                      prefix: str = "prev_") -> DataFrame:
    """Add ``prefix + v`` for each ``v`` in ``values``: the value on the row just
    before this one within ``group``, ordered by ``order`` then ``ties``
    (NULL on a group's first row).

    ``order`` must be numeric; ``width`` is the chunk width in its units.
    """
    chunk = F.floor(F.col(order) / F.lit(width)).cast("bigint")
    d = df.withColumn("_chunk", chunk)
    in_chunk = Window.partitionBy(*group, "_chunk").orderBy(order, *ties)
    whole_chunk = Window.partitionBy(*group, "_chunk")
    d = d.withColumn("_rn", F.row_number().over(in_chunk)).withColumn("_n", F.count(F.lit(1)).over(whole_chunk))
    for v in values:
        d = d.withColumn(f"_lag_{v}", F.lag(v).over(in_chunk))

    last = d.where(F.col("_rn") == F.col("_n")).select(
        *group, "_chunk", *[F.col(v).alias(f"_last_{v}") for v in values]
    )
    by_chunk = Window.partitionBy(*group).orderBy("_chunk")
    carried = last.select(
        *[F.col(g).alias(f"_g_{g}") for g in group], F.col("_chunk").alias("_g_chunk"),
        *[F.lag(f"_last_{v}").over(by_chunk).alias(f"_carry_{v}") for v in values],
    )
    cond = [d[g].eqNullSafe(carried[f"_g_{g}"]) for g in group] + [d["_chunk"] == carried["_g_chunk"]]
    joined = d.join(carried, cond, "left")
    out = joined
    for v in values:
        out = out.withColumn(
            prefix + v,
            F.when(F.col("_rn") == 1, F.col(f"_carry_{v}")).otherwise(F.col(f"_lag_{v}")),
        )
    drop = ["_chunk", "_rn", "_n", "_g_chunk"] + [f"_g_{g}" for g in group]
    drop += [f"_lag_{v}" for v in values] + [f"_carry_{v}" for v in values]
    return out.drop(*drop)


def place_in_order(df: DataFrame, group: list[str], order: str, width: int, ties: list[str], name: str) -> DataFrame:
    """Add ``name``: the place of each row within ``group``, from 1, ordered by ``order`` then ``ties``.

    Rows are numbered within chunks of ``width`` units of the numeric column ``order``; how many rows a group's
    earlier chunks hold is added, so a large group spreads over many tasks.
    """
    d = df.withColumn("_chunk", F.floor(F.col(order) / F.lit(width)).cast("bigint"))
    sizes = d.groupBy(*group, "_chunk").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*group).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select(*group, "_chunk", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    placed = d.withColumn("_place", F.row_number().over(Window.partitionBy(*group, "_chunk").orderBy(order, *ties)))
    placed = placed.join(sizes, [*group, "_chunk"])
    return placed.withColumn(name, F.col("_before") + F.col("_place")).select(*df.columns, name)


def latest_as_of(left: DataFrame, right: DataFrame, key: str, order: str, width: int, value: str) -> DataFrame:
    """Add ``value`` to ``left``: the greatest ``value`` of ``right`` with the same ``key`` whose ``order`` isn't
    greater; NULL without one.

    ``value`` must rise with ``order``, such as a struct that begins with it. Both sides meet within chunks of
    ``width`` units of ``order``; from earlier chunks only the greatest value is carried on, so a key
    with most of the rows spreads over many tasks.
    """
    chunk = F.floor(F.col(order) / F.lit(width)).cast("bigint")
    left, right = left.drop(value).withColumn("_chunk", chunk), right.select(key, order, value).withColumn("_chunk", chunk)
    # Chunks of both sides, so that each one on the left finds what came before it.
    chunks = left.select(key, "_chunk").distinct().unionByName(right.select(key, "_chunk", value), allowMissingColumns=True)
    chunks = chunks.groupBy(key, "_chunk").agg(F.max(value).alias("_greatest"))
    before = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = chunks.select(key, "_chunk", F.max("_greatest").over(before).alias("_carried"))
    until = Window.partitionBy(key, "_chunk").orderBy(order)  # rows of equal order included
    both = left.withColumn("_left", F.lit(True)).unionByName(right, allowMissingColumns=True)
    met = both.withColumn("_met", F.max(value).over(until)).where("_left").join(carried, [key, "_chunk"], "left")
    return met.withColumn(value, F.coalesce("_met", "_carried")).drop("_chunk", "_left", "_met", "_carried")
