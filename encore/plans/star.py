"""Building the star tables: one job per table, each on an empty target."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions import timestamps as ts_fn
from encore.functions.casts import type_events, type_songs
from encore.operators import star
from encore.operators.keys import not_in_target
from encore.operators.presence import among
from encore.operators.repeated_text import number_texts, pack, unpack
from encore.plans.staging import staged_events, staged_songs
from encore.schemas import STAGING_SONGS
from encore.session import new_folder
from encore.sources import landed
from encore.sources.files import Scratch
from encore.sources.warehouse import PLAY_TEXTS, Warehouse


# ----- insert statements against a warehouse ---------------------------------
def insert_users(wh: Warehouse, events: DataFrame, step: str | None = None) -> None:
    """Users rows of every song play whose user_id is NOT IN the users table."""
    rows = not_in_target(star.users_rows(events, "ts"), wh.table("users"), "user_id")
    # A listener with very many plays is spread over several files by play time.
    wh.append("users", rows, step, spread="ts")


def insert_songs(wh: Warehouse, songs: DataFrame, step: str | None = None) -> None:
    """Distinct song rows whose song_id is NOT IN the songs table."""
    rows = not_in_target(star.songs_rows(songs), wh.table("songs"), "song_id").distinct()
    wh.append("songs", rows, step)


def insert_artists(wh: Warehouse, songs: DataFrame, step: str | None = None) -> None:
    """Distinct artist rows whose artist_id is NOT IN the artists table."""
    rows = not_in_target(star.artists_rows(songs), wh.table("artists"), "artist_id").distinct()
    wh.append("artists", rows, step)


def insert_time(wh: Warehouse, events: DataFrame, step: str | None = None) -> None:
    """Calendar parts of every staged event's time (no filter, no deduplication)."""
    wh.append("time", star.time_rows(events), step)


def insert_songplays(wh: Warehouse, events: DataFrame, songs: DataFrame, step: str | None = None) -> None:
    """Every matching (play event, catalog record) pair, with a new songplay_id.

    Locations and user agents are most of a play's bytes but few in number, so the match with
    the catalog and the sort by time move their numbers instead. Most plays of records that the
    catalog lacks are left out before."""
    if step and wh.has_step(step):
        return
    scratch, columns = Scratch(events.sparkSession), ["location", "userAgent"]
    records = songs.select(F.xxhash64("title", "artist_name", "duration").alias("record"))
    length = F.col("length").cast(songs.schema["duration"].dataType)
    plays = among(star.song_plays(events), F.xxhash64("song", "artist", length), records, "record").where("_among").drop("_among")
    texts = number_texts(plays, columns, scratch)
    if texts:
        rows = star.songplays_rows(pack(plays, texts, columns), songs)
        wh.append("songplays", rows, step, restore=lambda rows: unpack(rows, texts, PLAY_TEXTS))
    else:
        wh.append("songplays", star.songplays_rows(plays, songs), step)
    scratch.remove()


def insert_unique(wh: Warehouse, table: str, rows: DataFrame, key: str, step: str | None = None) -> None:
    """Append one row per key the table lacks (NULL keys dropped, plain anti join)."""
    fresh = rows.where(F.col(key).isNotNull()).join(wh.table(table).select(key).distinct(), key, "left_anti")
    wh.append(table, fresh, step)


# ----- jobs ------------------------------------------------------------------
def dim_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Users dimension on an empty table: one row per song-play event (fails on a NULL user_id)."""
    wh = Warehouse(spark)
    insert_users(wh, staged_events(spark, source_dir))
    return wh.table("users")


def dim_songs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Songs dimension on an empty table: distinct song rows of the typed catalog."""
    wh = Warehouse(spark)
    insert_songs(wh, staged_songs(spark, source_dir))
    return wh.table("songs")


def dim_artists(spark: SparkSession, source_dir: str) -> DataFrame:
    """Artists dimension on an empty table: distinct artist rows, NULL ids kept."""
    wh = Warehouse(spark)
    insert_artists(wh, staged_songs(spark, source_dir))
    return wh.table("artists")


def dim_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Time dimension: calendar parts of every logged event's time."""
    wh = Warehouse(spark)
    insert_time(wh, staged_events(spark, source_dir))
    return wh.table("time")


def fact_songplays(spark: SparkSession, source_dir: str) -> DataFrame:
    """Song-play fact: each play matched to catalog records by title, credit and rounded length.

    Written with a unique songplay_id; returned without it, since ids depend
    on partitioning.
    """
    wh = Warehouse(spark)
    insert_songplays(wh, staged_events(spark, source_dir), staged_songs(spark, source_dir))
    return wh.table("songplays").drop("songplay_id")


def fact_songplays_scale5(spark: SparkSession, source_dir: str) -> DataFrame:
    """Song-play fact matching lengths rounded to five decimals instead of whole seconds."""
    ev = type_events(landed.listen_events(spark, source_dir), length_type="decimal(18,5)")
    songs = type_songs(landed.song_records(spark, source_dir), duration_type="decimal(18,5)")
    wh = Warehouse(spark)
    insert_songplays(wh, ev, songs)
    return wh.table("songplays").drop("songplay_id")


def unmatched_plays(spark: SparkSession, source_dir: str) -> DataFrame:
    """Song-play events with no catalog partner under the fact's match (repeats kept)."""
    plays = star.song_plays(staged_events(spark, source_dir))
    songs = staged_songs(spark, source_dir).select(
        F.col("title").alias("song"), F.col("artist_name").alias("artist"), F.col("duration").alias("length")
    ).distinct()
    keyed = plays.where(F.col("song").isNotNull() & F.col("artist").isNotNull() & F.col("length").isNotNull())
    matched_keys_missing = keyed.join(songs, ["song", "artist", "length"], "left_anti")
    no_key = plays.where(F.col("song").isNull() | F.col("artist").isNull() | F.col("length").isNull())
    rows = matched_keys_missing.unionByName(no_key)
    return rows.select(
        ts_fn.start_time(F.col("ts")).alias("start_time"),
        F.col("userId").alias("user_id"),
        F.col("sessionId").alias("session_id"),
        F.col("itemInSession").alias("item_in_session"),
        "song", "artist", "length",
    )


def not_null_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count NULL keys of the users, songs and time candidates; write only the clean tables."""
    events, songs = staged_events(spark, source_dir), staged_songs(spark, source_dir)
    candidates = {
        "users": (star.users_rows(events), "user_id"),
        "songs": (star.songs_rows(songs).distinct(), "song_id"),
        "time": (star.time_rows(events), "start_time"),
    }
    wh = Warehouse(spark)
    results = []
    for table, (rows, key) in candidates.items():
        stats = rows.agg(
            F.count(F.lit(1)).alias("n"), F.count(F.when(F.col(key).isNull(), F.lit(1))).alias("nulls")
        ).first()
        written = stats["nulls"] == 0
        if written:
            wh.append(table, rows)
        results.append((table, int(stats["n"]), int(stats["nulls"]), written))
    return spark.createDataFrame(
        results, "table_name string, candidate_rows bigint, null_key_rows bigint, written boolean"
    )


def surrogate_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append the fact twice to one songplays table and report id uniqueness."""
    wh = Warehouse(spark)
    events, songs = staged_events(spark, source_dir), staged_songs(spark, source_dir)
    insert_songplays(wh, events, songs)
    insert_songplays(wh, events, songs)
    return wh.table("songplays").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("songplay_id").alias("distinct_ids"),
        F.count(F.when(F.col("songplay_id").isNull(), F.lit(1))).alias("null_ids"),
    )


def insert_new_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Newly delivered catalog songs whose song_id the songs table lacks (NOT IN semantics),
    appended to songs; returns the appended rows."""
    from encore.plans.staging import loaded_song_files
    from encore.sources import raw_json

    wh = Warehouse(spark)
    insert_songs(wh, staged_songs(spark, source_dir))
    before = wh.table("songs")
    candidates = raw_json.valid_rows(loaded_song_files(spark, source_dir), STAGING_SONGS.names)
    rows = not_in_target(star.songs_rows(candidates), before, "song_id").distinct()
    # Materialise the result before appending: re-evaluating the anti join
    # after the append would see the new rows in the target.
    out = wh.root + "/_results/insert_new_keys"
    rows.write.parquet(out)
    result = spark.read.parquet(out)
    wh.append("songs", result)
    return result


def write_bucketed(spark: SparkSession, source_dir: str, buckets: int = 8) -> DataFrame:
    """Write songs bucketed by artist_id (sorted by song_id in each bucket); report,
    per artist_id, its rows and the number of buckets holding them."""
    wh = Warehouse(spark, buckets=buckets)
    insert_songs(wh, staged_songs(spark, source_dir))
    files = wh.table("songs").select(
        "artist_id",
        F.regexp_extract(F.col("_metadata.file_name"), r"_(\d{5})(\.c\d+)?\.[a-z0-9.]*parquet$", 1)
        .cast("int").alias("bucket"),
    )
    return files.groupBy("artist_id").agg(
        F.count(F.lit(1)).alias("songs"), F.count_distinct("bucket").cast("int").alias("buckets")
    )


def write_partitioned_songplays(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the fact in year=/month= folders of start_time; report rows per folder."""
    wh = Warehouse(spark)
    rows = star.songplays_rows(staged_events(spark, source_dir), staged_songs(spark, source_dir))
    path = f"{wh.root}/songplays_by_month"
    # prepare() range-partitions on start_time, so each task holds a contiguous
    # time range and writes into one or two month folders; the explicit sort
    # satisfies the writer's ordering on the folder columns without a re-sort.
    laid_out = (
        wh.prepare("songplays", rows)
        .withColumn("year", F.year("start_time"))
        .withColumn("month", F.month("start_time"))
        .sortWithinPartitions("year", "month", "start_time")
    )
    laid_out.write.partitionBy("year", "month").parquet(path)
    return spark.read.parquet(path).groupBy("year", "month").agg(F.count(F.lit(1)).alias("rows"))


# ----- one row per key --------------------------------------------------------
def latest_user_rows(events: DataFrame) -> DataFrame:
    """One users row per non-NULL userId from the user's latest song play.

    Latest means greatest ts, then sessionId, then itemInSession; on a full
    tie a 'paid' row wins over 'free'. An aggregate (``max_by``) picks it,
    so a user with very many events is combined map-side, not sent to one task.
    """
    plays = star.song_plays(events).where(F.col("userId").isNotNull())
    order = F.struct(
        F.col("ts").cast("bigint"), "sessionId", "itemInSession",
        F.when(F.col("level") == F.lit("paid"), 1).otherwise(0),
    )
    attrs = F.struct(
        F.col("firstName").alias("first_name"), F.col("lastName").alias("last_name"), "gender", "level"
    )
    return plays.groupBy(F.col("userId").alias("user_id")).agg(F.max_by(attrs, order).alias("a")).select(
        "user_id", "a.first_name", "a.last_name", "a.gender", "a.level"
    )


def unique_song_rows(songs: DataFrame) -> DataFrame:
    """One songs row per non-NULL song_id: greatest year, then greatest duration,
    then smallest title, then smallest artist_id (NULL last)."""
    rows = star.songs_rows(songs).distinct().where(F.col("song_id").isNotNull())
    pick = F.struct(
        (-F.col("year")).alias("k1"), (-F.col("duration")).alias("k2"), F.col("title").alias("k3"),
        F.col("artist_id").isNull().alias("k4"), F.col("artist_id").alias("k5"),
    )
    attrs = F.struct("title", "artist_id", "year", "duration")
    return rows.groupBy("song_id").agg(F.min_by(attrs, pick).alias("a")).select(
        "song_id", "a.title", "a.artist_id", "a.year", "a.duration"
    )


def unique_artist_rows(songs: DataFrame) -> DataFrame:
    """One artists row per non-NULL artist_id: the shortest name in characters,
    then the smallest name, location, lattitude, longitude (NULL last)."""
    rows = star.artists_rows(songs).distinct().where(F.col("artist_id").isNotNull())
    keys = []
    for i, c in enumerate(["name", "location", "lattitude", "longitude"]):
        if c == "name":
            keys += [F.col("name").isNull().alias("n0"), F.length("name").alias("n1")]
        keys += [F.col(c).isNull().alias(f"k{i}a"), F.col(c).alias(f"k{i}b")]
    attrs = F.struct("name", "location", "lattitude", "longitude")
    return rows.groupBy("artist_id").agg(F.min_by(attrs, F.struct(*keys)).alias("a")).select(
        "artist_id", "a.name", "a.location", "a.lattitude", "a.longitude"
    )


def dim_users_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Users dimension with one row per user, from the user's latest song play."""
    return latest_user_rows(staged_events(spark, source_dir))


def dim_songs_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Songs dimension with one row per song_id, conflicts settled by a fixed order."""
    return unique_song_rows(staged_songs(spark, source_dir))


def dim_artists_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Artists dimension with one row per artist_id, preferring the shortest credit."""
    return unique_artist_rows(staged_songs(spark, source_dir))


def dim_time_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Time dimension with one row per distinct instant."""
    return star.time_rows(staged_events(spark, source_dir)).distinct()


def songplays_wide(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the fact joined with its dimensions as one wide table, and return that table.

    Each dimension has one row per key, so no play is multiplied; a play whose key is NULL or
    missing there stays, with NULLs. Hour and weekday follow from start_time without a join.
    """
    events, songs = staged_events(spark, source_dir), staged_songs(spark, source_dir)
    wh = Warehouse(spark)
    insert_songplays(wh, events, songs)
    wide = (
        wh.table("songplays")
        .join(latest_user_rows(events).drop("level"), "user_id", "left")
        .join(unique_song_rows(songs).drop("artist_id"), "song_id", "left")
        .join(unique_artist_rows(songs).select("artist_id", F.col("name").alias("artist_name")), "artist_id", "left")
        .select(
            "start_time", ts_fn.hour("start_time").alias("hour"), ts_fn.weekday("start_time").alias("weekday"),
            "user_id", "first_name", "last_name", "gender", "level", "session_id", "location",
            "song_id", "title", "year", "duration", "artist_id", "artist_name",
        )
    )
    path = new_folder(spark, "songplays-wide")
    wide.write.parquet(path)
    return spark.read.parquet(path)
