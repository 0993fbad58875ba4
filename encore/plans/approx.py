"""Approximate reports and sampling, for when exact answers cost too much."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators.star import NEXT_SONG
from encore.plans.reports import plays, user_sessions
from encore.sources import landed


def approx_listeners_per_song(spark: SparkSession, source_dir: str, lg_k: int = 14) -> DataFrame:
    """Estimated distinct listeners per (song, artist) with HyperLogLog sketches.

    A sketch starts small and grows with the listeners it has seen, up to 2**``lg_k``
    registers; with 2**14 its relative standard deviation is under 1%.
    """
    p = plays(spark, source_dir, ["song", "artist"])
    return p.groupBy("song", "artist").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user", lg_k)).cast("double").alias("listeners_est")
    )


def approx_session_quantiles(spark: SparkSession, source_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Quantiles 0.5, 0.9 and 0.99 of app-session length in seconds (Greenwald-Khanna)."""
    qs = [0.5, 0.9, 0.99]
    s = user_sessions(spark, source_dir).select(
        F.timestamp_diff("SECOND", F.col("started"), F.col("ended")).cast("double").alias("seconds")
    )
    est = s.agg(F.percentile_approx("seconds", qs, accuracy).alias("v"))
    return est.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("v").alias("seconds"))).alias("z")
    ).select(F.col("z.q").cast("double").alias("q"), F.col("z.seconds").cast("double").alias("seconds"))


def approx_heavy_songs(spark: SparkSession, source_dir: str, share: float = 0.0015) -> DataFrame:
    """(song, artist) pairs holding at least ``share`` of all plays, with their counts.

    Counts per pair are combined map-side and exact, which is within any
    tolerance; the cut at 0.15% keeps every pair at or above 0.2% and none
    below 0.1%.
    """
    p = plays(spark, source_dir, ["song", "artist"])
    counts = p.groupBy("song", "artist").agg(F.count(F.lit(1)).alias("plays_est"))
    total = counts.agg(F.sum("plays_est")).first()[0] or 0
    return counts.where(F.col("plays_est") >= F.lit(share * total))


def sample_plays_by_level(spark: SparkSession, source_dir: str, fraction: float = 0.01,
                          seed: int = 42) -> DataFrame:
    """A stratified Bernoulli sample of distinct plays: within every level each
    play is kept with probability ``fraction``.

    The coin of a play is a hash of the play itself and the seed, so a rerun
    with the same seed returns the same rows however the data is partitioned.
    """
    ev = landed.listen_events(spark, source_dir)
    distinct_plays = ev.where(F.col("page") == F.lit(NEXT_SONG)).distinct()
    coin = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in ev.columns]), F.lit(1 << 53)) / F.lit(float(1 << 53))
    return distinct_plays.where(coin < F.lit(fraction))
