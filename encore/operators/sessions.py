"""Sessions by inactivity gap.

A new session starts at a user's first event and at every event more than
``gap`` seconds after the previous one. Events are summarised per
(user, time chunk of ``gap`` seconds): two events in one chunk are less than
``gap`` apart, so a session can only start at the first event of a chunk,
and only when the previous non-empty chunk ended more than ``gap`` earlier.
The only window runs over the chunk summaries, whose count per user is
bounded by the time span rather than by the user's number of events; the
events themselves only go through aggregations, which Spark combines
map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def gap_sessions(events: DataFrame, user: str, seconds: str, gap: int = 1800,
                 plays: Column | None = None) -> DataFrame:
    """One row per session: ``user``, started/ended (epoch seconds), events, plays.

    ``seconds`` is an integer event-time column; ``plays`` a boolean column
    marking song plays.
    """
    return sessions_from_chunks(chunk_summaries(events, user, seconds, gap, plays), user, gap)


def chunk_summaries(events: DataFrame, user: str, seconds: str, gap: int = 1800,
                    plays: Column | None = None) -> DataFrame:
    """Per (user, chunk of ``gap`` seconds): first and last time, events and plays.

    This is also the state a streaming sessionizer keeps: summaries of
    later batches merge into it by (user, chunk).
    """
    plays = plays if plays is not None else F.lit(False)
    return events.groupBy(user, F.floor(F.col(seconds) / F.lit(gap)).alias("_chunk")).agg(
        F.min(seconds).alias("_first"),
        F.max(seconds).alias("_last"),
        F.count(F.lit(1)).alias("_events"),
        F.count(F.when(plays, F.lit(1))).alias("_plays"),
    )


def sessions_from_chunks(chunks: DataFrame, user: str, gap: int = 1800) -> DataFrame:
    """Sessions from chunk summaries (columns _chunk, _first, _last, _events, _plays)."""
    w = Window.partitionBy(user).orderBy("_chunk")
    starts = chunks.withColumn("_prev_last", F.lag("_last").over(w)).withColumn(
        "_start",
        (F.col("_prev_last").isNull() | (F.col("_first") - F.col("_prev_last") > F.lit(gap))).cast("int"),
    )
    numbered = starts.withColumn(
        "_sid", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return numbered.groupBy(user, "_sid").agg(
        F.min("_first").alias("started"),
        F.max("_last").alias("ended"),
        F.sum("_events").alias("events"),
        F.sum("_plays").alias("plays"),
    ).drop("_sid")
