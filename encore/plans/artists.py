"""Artists' audiences over time, and artists that are played together."""

from __future__ import annotations

from datetime import date

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.functions import timestamps as ts_fn
from encore.operators.star import NEXT_SONG
from encore.sources import landed
from encore.sources.warehouse import Warehouse

SUMMARIES = "daily_artist_listeners"


# ----- listeners of any range of days -----------------------------------------------
def daily_listeners(events: DataFrame, lg_k: int = 14) -> DataFrame:
    """(day, artist, users): a sketch of who played the artist on each day. Sketches can be merged, and a user who is
    in several counts once; with 2**14 registers their relative standard deviation is under 1%."""
    plays = events.where((F.col("page") == F.lit(NEXT_SONG)) & F.col("artist").isNotNull() & (F.col("userId") != F.lit("")))
    day = F.to_date(ts_fn.start_time("ts"))
    return plays.groupBy(day.alias("day"), "artist").agg(F.hll_sketch_agg("userId", lg_k).alias("users"))


def listeners_between(summaries: DataFrame, first: date, last: date) -> DataFrame:
    """(artist, listeners) for the days from ``first`` to ``last``."""
    return summaries.where(F.col("day").between(first, last)).groupBy("artist").agg(
        F.hll_sketch_estimate(F.hll_union_agg("users")).cast("double").alias("listeners")
    )


def rolling_listeners(summaries: DataFrame, days: int = 28) -> DataFrame:
    """(day, artist, listeners) over the ``days`` that end with each day, up to the last one known.

    A day without plays of the artist gets a row without a sketch, so that each sketch is moved once only.
    """
    last = summaries.agg(F.max("day").alias("last"))
    reach = F.explode(F.sequence(F.col("day"), F.least(F.date_add("day", days - 1), F.col("last"))))
    wanted = summaries.select("artist", "day").join(F.broadcast(last), F.lit(True)).select("artist", reach.alias("day")).distinct()
    number = F.unix_date("day")
    frame = Window.partitionBy("artist").orderBy(number).rangeBetween(1 - days, 0)
    filled = wanted.join(summaries, ["artist", "day"], "left")
    return filled.select("day", "artist", F.hll_sketch_estimate(F.hll_union_agg("users").over(frame)).cast("double").alias("listeners"))


def artist_monthly_listeners(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store each day's listeners by artist, then show each artist's listeners of the last 28 days, day by day."""
    wh = Warehouse(spark)
    wh.change_outputs({}, {SUMMARIES: daily_listeners(landed.listen_events(spark, source_dir))})
    return rolling_listeners(wh.output(SUMMARIES))


# ----- sets of artists ------------------------------------------------------------------
def frequent_artist_sets(plays: DataFrame, percent: float = 0.5, least: int = 3, min_size: int = 3) -> DataFrame:
    """(artists, size, sessions): sets of ``min_size`` or more artists that at least ``percent`` per cent of all
    sessions, and at least ``least`` sessions, hold together.

    Sets grow from their rarest artist over the sessions that hold it, so only frequent sets are ever extended.
    Sessions and artists that are NULL don't count.
    """
    sessions = plays.where("sessionId IS NOT NULL").groupBy("sessionId").agg(F.array_sort(F.collect_set("artist")).alias("items"))
    total = sessions.count()
    enough = max(least, -(-total * round(percent * 1000) // 100_000))
    if total < enough:
        return sessions.limit(0).select(F.col("items").alias("artists"), F.lit(0).alias("size"), F.lit(0).cast("bigint").alias("sessions"))
    found = FPGrowth(itemsCol="items", minSupport=(enough - 0.5) / total).fit(sessions).freqItemsets
    return found.where(F.size("items") >= min_size).select(
        F.array_sort("items").alias("artists"), F.size("items").alias("size"), F.col("freq").cast("bigint").alias("sessions")
    )


def artist_sets(spark: SparkSession, source_dir: str) -> DataFrame:
    """All groups of three or more artists that listeners of the mobile app often play in one session."""
    return frequent_artist_sets(landed.read_table(spark, source_dir, "app_plays").select("sessionId", "artist"))
