"""Plays reported by the mobile app, loaded into the song-play fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions import timestamps as ts_fn
from encore.operators.ordering import latest_as_of
from encore.sources import landed
from encore.sources.warehouse import Warehouse

LOADED = "app_plays"


def catalog_keys(songs: DataFrame) -> DataFrame:
    """One (song_id, artist_id) for each title and artist credit: the smallest song, then its smallest known artist."""
    best = F.min(F.struct("song_id", F.col("artist_id").isNull().alias("unknown"), "artist_id"))
    keys = songs.groupBy(F.col("title").alias("song"), F.col("artist_name").alias("artist")).agg(best.alias("k"))
    return keys.select("song", "artist", "k.song_id", "k.artist_id")


def app_songplays(plays: DataFrame, events: DataFrame, songs: DataFrame) -> DataFrame:
    """The plays whose song the catalog has, with the listener's level and location as last logged at that moment."""
    known = plays.join(catalog_keys(songs), ["song", "artist"]).withColumn("user_id", F.col("userId").cast("int"))
    seen = events.where(F.col("userId") != F.lit("")).select(
        F.col("userId").cast("int").alias("user_id"), "ts", F.struct("ts", "sessionId", "itemInSession", "level", "location").alias("seen")
    )
    found = latest_as_of(known, seen, "user_id", "ts", 3_600_000, "seen")
    return found.select(
        "play_id", ts_fn.start_time("ts").alias("start_time"), "user_id", "seen.level", "song_id", "artist_id",
        F.col("sessionId").cast("int").alias("session_id"), "seen.location", ts_fn.start_time("seen.ts").alias("seen_at"),
    )


def load_app_plays(wh: Warehouse, plays: DataFrame, events: DataFrame, songs: DataFrame) -> DataFrame:
    """Append the plays to songplays, each once however often it is delivered; returns all that were loaded so far.

    The plays are stored under their play_id first. What a stop keeps from reaching songplays is appended by the next call.
    """
    loaded = wh.output(LOADED)
    if loaded is not None:
        plays = plays.join(loaded.select("play_id"), "play_id", "left_anti")
    wh.append_output(LOADED, app_songplays(plays, events, songs))
    waiting = []
    for commit, folder in reversed(wh.stored_appends(LOADED, "output").items()):
        if wh.has_step(f"{LOADED}:{commit}"):
            break  # so are all before it
        waiting.append((commit, folder))
    for commit, folder in reversed(waiting):
        rows = wh.spark.read.parquet(folder).withColumn("user_agent", F.lit(None).cast("string"))
        wh.append("songplays", rows, f"{LOADED}:{commit}")
    return wh.output(LOADED)


def etl_app_plays(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the app's plays into the song-play fact of a new warehouse."""
    read = lambda name: landed.read_table(spark, source_dir, name)
    return load_app_plays(Warehouse(spark), read("app_plays"), read("listen_events"), read("song_records"))


APP_SONGPLAYS = """
WITH keys AS (
    SELECT title, artist_name, song_id, artist_id FROM song_records
    QUALIFY row_number() OVER (PARTITION BY title, artist_name ORDER BY song_id, artist_id NULLS LAST) = 1
), seen AS (
    SELECT p.play_id, e.level, e.location, e.ts FROM app_plays p JOIN listen_events e
    ON e.userId <> '' AND CAST(nullif(e.userId, '') AS INT) = p.userId AND e.ts <= p.ts
    QUALIFY row_number() OVER (PARTITION BY p.play_id ORDER BY e.ts DESC, e.sessionId DESC, e.itemInSession DESC,
                               e.level DESC NULLS LAST, e.location DESC NULLS LAST) = 1
)
SELECT p.play_id, make_timestamp((p.ts // 1000) * 1000000) AS start_time, CAST(p.userId AS INT) AS user_id, s.level, k.song_id,
       k.artist_id, CAST(p.sessionId AS INT) AS session_id, s.location, make_timestamp((s.ts // 1000) * 1000000) AS seen_at
FROM app_plays p JOIN keys k ON k.title = p.song AND k.artist_name = p.artist LEFT JOIN seen s USING (play_id)
"""
