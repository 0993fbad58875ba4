"""The star schema builds as pure functions over the staging tables.

Each function states the row semantics of one table insert. They read
staging DataFrames and return rows in the target table's column order; the
writes (sorting, NOT NULL checks, ids, appends) live in
``encore.sources.warehouse``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions import timestamps as ts_fn

NEXT_SONG = "NextSong"


def song_plays(staged_events: DataFrame) -> DataFrame:
    """Staged events whose page is exactly 'NextSong' (case-sensitive; NULL never)."""
    return staged_events.where(F.col("page") == F.lit(NEXT_SONG))


def users_rows(staged_events: DataFrame, *further: str) -> DataFrame:
    """One users row per song-play event, no deduplication (a user with n plays gives n rows).
    ``further`` columns of the event follow."""
    return song_plays(staged_events).select(
        F.col("userId").alias("user_id"),
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
        "gender",
        "level",
        *further,
    )


def songs_rows(staged_songs: DataFrame) -> DataFrame:
    """Song columns of the catalog (duplicates kept; see ``distinct_rows``)."""
    return staged_songs.select("song_id", "title", "artist_id", "year", "duration")


def artists_rows(staged_songs: DataFrame) -> DataFrame:
    """Artist columns of the catalog, renamed to the artists table."""
    return staged_songs.select(
        "artist_id",
        F.col("artist_name").alias("name"),
        F.col("artist_location").alias("location"),
        F.col("artist_latitude").alias("lattitude"),
        F.col("artist_longitude").alias("longitude"),
    )


def time_rows(staged_events: DataFrame) -> DataFrame:
    """start_time and its calendar parts for every staged event (every page, repeats kept)."""
    st = staged_events.select(ts_fn.start_time(F.col("ts")).alias("start_time"))
    t = F.col("start_time")
    return st.select(
        t,
        ts_fn.hour(t).alias("hour"),
        ts_fn.day(t).alias("day"),
        ts_fn.iso_week(t).alias("week"),
        ts_fn.month_text(t).alias("month"),
        ts_fn.year(t).alias("year"),
        ts_fn.weekday(t).alias("weekday"),
    )


def match_condition(plays: DataFrame, songs: DataFrame):
    """Exact match of a play to a catalog record: title, artist credit and length.

    Case, spaces and Unicode form count; NULL never matches.
    """
    return (
        (plays["song"] == songs["title"])
        & (plays["artist"] == songs["artist_name"])
        & (plays["length"] == songs["duration"])
    )


def matched_plays(staged_events: DataFrame, staged_songs: DataFrame) -> DataFrame:
    """Every (song-play event, catalog record) pair that matches, repeats multiplied."""
    plays = song_plays(staged_events).alias("e")
    songs = staged_songs.select("song_id", "artist_id", "title", "artist_name", "duration", "year").alias("s")
    return plays.join(songs, match_condition(plays, songs), "inner")


def songplays_rows(staged_events: DataFrame, staged_songs: DataFrame) -> DataFrame:
    """The song-play fact without its surrogate id.

    ``song_id``/``artist_id`` come from the catalog, everything else from the
    event. Unmatched plays are dropped; the join strategy is left to Spark
    (broadcast when the catalog side proves small at run time, else a
    sort-merge join with adaptive skew splitting for popular songs).
    """
    m = matched_plays(staged_events, staged_songs)
    return m.select(
        ts_fn.start_time(F.col("e.ts")).alias("start_time"),
        F.col("e.userId").alias("user_id"),
        F.col("e.level").alias("level"),
        F.col("s.song_id").alias("song_id"),
        F.col("s.artist_id").alias("artist_id"),
        F.col("e.sessionId").alias("session_id"),
        F.col("e.location").alias("location"),
        F.col("e.userAgent").alias("user_agent"),
    )


def play_counts_by_song(staged_events: DataFrame, staged_songs: DataFrame) -> DataFrame:
    """(song_id, year, plays): matched pairs per catalog record, without
    materialising the pairs.

    Plays are first counted per match key, so a hot song becomes one row
    before the shuffle; the count per record is then multiplied in.
    """
    keys = ["song", "artist", "length"]
    per_key = (
        song_plays(staged_events)
        .where(F.col("song").isNotNull() & F.col("artist").isNotNull() & F.col("length").isNotNull())
        .groupBy(*keys).agg(F.count(F.lit(1)).alias("n_events"))
    )
    songs = staged_songs.select(
        F.col("title").alias("song"), F.col("artist_name").alias("artist"),
        F.col("duration").alias("length"), "song_id", "year",
    )
    return (
        per_key.join(songs, keys, "inner")
        .groupBy("song_id", "year").agg(F.sum("n_events").alias("plays"))
    )
