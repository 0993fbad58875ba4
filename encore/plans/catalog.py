"""Catalog quality jobs: conflicting records, artist credits and tolerant matching."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.text import main_credit, normalize_text
from encore.operators.star import NEXT_SONG
from encore.sources import landed


def catalog_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Song ids recorded with more than one (artist_id, artist_name, title, duration, year)."""
    sr = landed.song_records(spark, source_dir)
    version = F.struct("artist_id", "artist_name", "title", "duration", "year")
    return (
        sr.groupBy("song_id").agg(
            F.count_distinct(version).alias("versions"), F.count(F.lit(1)).alias("records")
        ).where(F.col("versions") > 1)
    )


def artist_name_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per catalog artist: its distinct credits (sorted), their number and its distinct songs."""
    sr = landed.song_records(spark, source_dir).where(F.col("artist_id").isNotNull())
    names = F.array_sort(F.collect_set("artist_name"))
    return sr.groupBy("artist_id").agg(
        names.alias("names"), F.count_distinct("song_id").alias("songs")
    ).select("artist_id", "names", F.size("names").cast("int").alias("n_names"), "songs")


def _normalized_pairs(texts: DataFrame, cols: list[str]) -> DataFrame:
    """Distinct texts with their normalised forms: the Python step sees each
    distinct title/credit once, not once per play."""
    out = texts.select(*cols).distinct()
    for c in cols:
        out = out.withColumn(f"n_{c}", normalize_text(F.col(c)))
    return out


def fuzzy_song_match(spark: SparkSession, source_dir: str, tolerance: float = 1.0) -> DataFrame:
    """Match each play to a catalog record, tolerating case, spacing, Unicode
    form, guest credits and up to ``tolerance`` seconds of length drift.

    Candidates have equal normalised titles, an event artist equal to the
    normalised credit or its part before ' feat. ', and |length - duration|
    within the tolerance; the closest wins, then the smallest song_id, then
    the smallest artist_id. Plays without a candidate keep NULL ids.
    """
    keys = ["sessionId", "itemInSession", "ts", "song", "artist", "length"]
    ev = landed.listen_events(spark, source_dir).where(F.col("page") == F.lit(NEXT_SONG)).select(*keys)
    # Repeated rows get the same answer, so matching runs once per distinct play.
    distinct_plays = ev.distinct()
    ev_norm = _normalized_pairs(distinct_plays, ["song", "artist"])
    plays = distinct_plays.alias("p").join(
        ev_norm.alias("n"),
        F.col("p.song").eqNullSafe(F.col("n.song")) & F.col("p.artist").eqNullSafe(F.col("n.artist")),
        "left",
    ).select("p.*", "n.n_song", "n.n_artist")

    sr = landed.song_records(spark, source_dir).select("title", "artist_name", "duration", "song_id", "artist_id")
    sr_norm = _normalized_pairs(sr, ["title", "artist_name"])
    cat = sr.join(sr_norm, ["title", "artist_name"]).select(
        F.col("n_title"), F.col("n_artist_name"), "duration", "song_id", "artist_id"
    )
    credits = cat.select(
        "n_title", F.explode(F.array_distinct(F.array("n_artist_name", main_credit(F.col("n_artist_name"))))).alias("n_credit"),
        "duration", "song_id", "artist_id",
    )
    cand = plays.join(
        credits, (plays["n_song"] == credits["n_title"]) & (plays["n_artist"] == credits["n_credit"]), "inner"
    ).where(F.abs(F.col("length") - F.col("duration")) <= F.lit(tolerance))
    best = cand.groupBy(*keys).agg(
        F.min_by(
            F.struct("song_id", "artist_id"),
            F.struct(F.abs(F.col("length") - F.col("duration")), F.col("song_id"),
                     F.col("artist_id").isNull(), F.col("artist_id")),
        ).alias("b")
    )
    matched = ev.alias("e").join(
        best.alias("b2"), [F.col(f"e.{k}").eqNullSafe(F.col(f"b2.{k}")) for k in keys], "left"
    )
    return matched.select(
        F.col("e.sessionId").alias("session_id"), F.col("e.itemInSession").alias("item_in_session"),
        F.col("e.ts").alias("ts"), F.col("b2.b.song_id").alias("song_id"), F.col("b2.b.artist_id").alias("artist_id"),
    )
