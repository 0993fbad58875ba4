"""Removing exact repeated rows without shuffling every column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _null_mask(cols: list[str]) -> Column:
    mask = F.lit(0).cast("bigint")
    for i, c in enumerate(cols):
        mask = mask + F.when(F.col(c).isNull(), F.lit(1 << (i % 62))).otherwise(F.lit(0)).cast("bigint")
    return mask


def distinct_wide_rows(df: DataFrame) -> DataFrame:
    """One copy of each distinct row, comparing all columns exactly.

    ``distinct()`` first collects the distinct rows of each input split, which hold many times the
    split's compressed size in memory. Here equal rows meet before any are collected, in tasks whose number
    grows with the input.
    """
    tasks = 8 * df.rdd.getNumPartitions()
    width = [tasks] if tasks > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) else []
    return df.repartition(*width, *df.columns).distinct()


def distinct_rows(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One copy of each distinct row of ``df``, projected to ``keep``.

    Two rows are the same when every column of ``df`` is equal (NULL equal to
    NULL). Projecting first would merge different rows, and shuffling every
    column is costly when some are long (user agents, titles). So the
    columns a caller keeps are compared exactly and the others through a
    96-bit fingerprint (two independent hashes plus a NULL mask, so that
    NULLs in different columns never look alike). Rows that agree exactly on
    the kept columns and on both hashes yet differ elsewhere would be taken
    for repeats; with the event's own time, session and position among the
    kept columns that does not happen in practice.
    """
    if keep is None or set(keep) >= set(df.columns):
        return df.distinct() if keep is None else df.distinct().select(*keep)
    rest = [c for c in df.columns if c not in keep]
    mask = _null_mask(rest)
    fp1 = F.xxhash64(*[F.col(c) for c in rest], mask)
    fp2 = F.hash(*[F.col(c) for c in rest], mask)
    return (
        df.select(*keep, fp1.alias("_fp1"), fp2.alias("_fp2"))
        .distinct()
        .drop("_fp1", "_fp2")
    )
