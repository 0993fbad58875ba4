"""Long texts that few distinct values make up, carried through shuffles as short numbers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.sources.files import Scratch

MOST_BYTES = 16 << 20  # what every task may get a copy of


def number_texts(rows: DataFrame, columns: list[str], scratch: Scratch) -> DataFrame | None:
    """The distinct values of ``columns`` together with a number for each, stored in ``scratch``; None
    if they are too many to be sent to every task."""
    found = scratch.store(rows.select(*columns).distinct().withColumn("_number", F.monotonically_increasing_id().cast("string")))
    size = reduce(Column.__add__, [F.coalesce(F.octet_length(c), F.lit(0)) for c in columns], F.lit(64).cast("long"))
    return found if (found.agg(F.sum(size)).first()[0] or 0) <= MOST_BYTES else None


def pack(rows: DataFrame, texts: DataFrame, columns: list[str]) -> DataFrame:
    """``rows`` with the number of their texts in the first of ``columns`` and NULL in the others."""
    known = F.broadcast(texts.toDF(*[f"_{i}" for i in range(len(columns))], "_number"))
    same = [rows[c].eqNullSafe(known[f"_{i}"]) for i, c in enumerate(columns)]
    instead = {c: F.col("_number") if c == columns[0] else F.lit(None).cast("string") for c in columns}
    return rows.join(known, same, "left").select([instead[c].alias(c) if c in instead else rows[c] for c in rows.columns])


def unpack(rows: DataFrame, texts: DataFrame, columns: list[str]) -> DataFrame:
    """``rows`` as they were before ``pack``, but for the columns' names. Partitions stay as they are."""
    known = F.broadcast(texts.toDF(*[f"_{i}" for i in range(len(columns))], "_number"))
    back = {c: known[f"_{i}"] for i, c in enumerate(columns)}
    return rows.join(known, rows[columns[0]] == known["_number"], "left").select(
        [back[c].alias(c) if c in back else rows[c] for c in rows.columns]
    )
