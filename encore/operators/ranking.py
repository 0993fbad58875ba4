"""Global row numbers without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
Here the rows are range-sorted across many partitions, each partition
numbers its own rows, and the per-partition row counts (one small row per
partition) become offsets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.session import ensure_checkpoint_dir


def global_row_number(df: DataFrame, order: list[Column], name: str = "row_number") -> DataFrame:
    """Add ``name``: 1, 2, ... in ``order`` across the whole DataFrame (ties broken by
    ``order`` only, so give a total order for deterministic numbers)."""
    ensure_checkpoint_dir(df.sparkSession)
    # The checkpoint fixes which partition each row sits in.
    sorted_df = df.orderBy(*order).withColumn("_pid", F.spark_partition_id()).checkpoint()
    local = sorted_df.withColumn("_local", F.row_number().over(Window.partitionBy("_pid").orderBy(*order)))
    counts = sorted_df.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset", F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).select("_pid", "_offset")
    # One row per partition: small by construction.
    return local.join(F.broadcast(offsets), "_pid").withColumn(
        name, (F.col("_offset") + F.col("_local")).cast("bigint")
    ).drop("_pid", "_local", "_offset")
