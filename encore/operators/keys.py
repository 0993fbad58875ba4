"""Key handling: NOT IN inserts, NOT NULL checks and surrogate ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def not_in_target(candidates: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Candidate rows whose ``key`` is ``NOT IN (SELECT key FROM target)``.

    SQL's NOT IN is not a plain anti join when NULLs are involved:

    * empty target: every candidate qualifies, NULL keys included;
    * target holding a NULL key: no candidate qualifies;
    * otherwise: candidates with a non-NULL key absent from the target.

    The two target counts are read first (one small aggregate); the rest is a
    ``left_anti`` join, which Spark runs as a sort-merge join or, when the
    target's key set proves small at run time, a broadcast.
    """
    stats = target.agg(F.count(F.lit(1)).alias("n"), F.count(F.col(key)).alias("nn")).first()
    n, nn = stats["n"], stats["nn"]
    if n == 0:
        return candidates
    if n != nn:
        return candidates.limit(0)
    keys = target.select(key).distinct()
    return candidates.where(F.col(key).isNotNull()).join(keys, key, "left_anti")


def require_not_null(df: DataFrame, columns: tuple[str, ...] | list[str], table: str) -> DataFrame:
    """Fail the job that evaluates ``df`` if any of ``columns`` is NULL.

    The check runs inside the write itself, so a failing insert commits
    nothing and costs no extra pass over the data.
    """
    out = df
    for c in columns:
        msg = f"NOT NULL constraint violated: {table}.{c} is NULL"
        out = out.withColumn(c, F.coalesce(F.col(c), F.raise_error(F.lit(msg)).cast(df.schema[c].dataType)))
    return out


def with_surrogate_ids(df: DataFrame, column: str, offset: int) -> DataFrame:
    """Add a unique bigint id ``offset + 1 + monotonically_increasing_id()``.

    Ids are unique but not dense. Apply this as the last step before the
    write so each committed task numbers its own rows.
    """
    return df.withColumn(column, F.lit(offset + 1).cast("bigint") + F.monotonically_increasing_id())
