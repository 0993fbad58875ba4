"""Listening reports over the activity log and the song-play fact.

Most reports count *plays*: distinct log rows (a record delivered twice
counts once) whose page is exactly 'NextSong'. The play time is
1970-01-01 plus floor(ts/1000) seconds, in UTC without zone, and the user is
``userId`` with '' meaning no user.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.functions import timestamps as ts_fn
from encore.operators.dedupe import distinct_rows, distinct_wide_rows
from encore.operators.ordering import previous_in_order
from encore.operators.pairs import pair_counts
from encore.operators.sessions import gap_sessions
from encore.operators.star import NEXT_SONG, play_counts_by_song
from encore.plans.staging import staged_events, staged_songs
from encore.sources import landed

# Chunk widths for ordered lookups: positions within a session, and milliseconds.
ITEM_CHUNK = 100_000
TS_CHUNK_MS = 60_000


def plays(spark: SparkSession, source_dir: str, keep: list[str]) -> DataFrame:
    """Distinct song plays, projected to ``keep`` plus ``t`` (play time) and ``user``."""
    ev = landed.listen_events(spark, source_dir).where(F.col("page") == F.lit(NEXT_SONG))
    need = sorted(set(keep) | {"ts", "userId"})
    return distinct_rows(ev, need).select(
        *keep,
        ts_fn.start_time(F.col("ts")).alias("t"),
        F.nullif(F.col("userId"), F.lit("")).alias("user"),
    )


def distinct_events(spark: SparkSession, source_dir: str, keep: list[str]) -> DataFrame:
    """Distinct log rows of any page, projected to ``keep``."""
    return distinct_rows(landed.listen_events(spark, source_dir), keep)


def exact_sum(c: str) -> Column:
    """Sum of a double column computed exactly in decimal and returned as a
    double, so the result does not depend on the order rows are added in
    (lengths carry at most a few decimals)."""
    return F.sum(F.col(c).cast("decimal(24,10)")).cast("double")


def _listeners(user: Column | str = "user") -> Column:
    return F.count_distinct(F.col(user) if isinstance(user, str) else user)


def _ranked(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    """The first ``n`` rows by ``order`` with rank 1..n (top-k then a window over k rows)."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_songs(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 catalog songs with the most rows in the song-play fact."""
    per_song = play_counts_by_song(staged_events(spark, source_dir), staged_songs(spark, source_dir))
    counts = per_song.groupBy("song_id").agg(F.sum("plays").cast("bigint").alias("plays"))
    ranked = _ranked(counts, [F.col("plays").desc(), F.col("song_id").asc()], 20)
    return ranked.select("rank", "song_id", "plays")


def top_artists(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 artist credits with most plays, with their distinct listeners."""
    p = plays(spark, source_dir, ["artist"]).where(F.col("artist").isNotNull())
    counts = p.groupBy("artist").agg(F.count(F.lit(1)).alias("plays"), _listeners().alias("listeners"))
    ranked = _ranked(counts, [F.col("plays").desc(), F.col("artist").asc()], 20)
    return ranked.select("rank", "artist", "plays", "listeners")


def daily_song_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per UTC day, the 10 (song, artist) pairs with most plays."""
    p = plays(spark, source_dir, ["song", "artist"])
    daily = p.groupBy(F.to_date("t").alias("day"), "song", "artist").agg(F.count(F.lit(1)).alias("plays"))
    w = Window.partitionBy("day").orderBy(
        F.col("plays").desc(), F.col("song").asc_nulls_last(), F.col("artist").asc_nulls_last()
    )
    # rank <= 10 lets Spark keep only the top rows per day before the shuffle.
    return (
        daily.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= 10)
        .select("day", "rank", "song", "artist", "plays")
    )


def plays_by_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    """Plays and distinct listeners per UTC hour of day."""
    p = plays(spark, source_dir, [])
    return p.groupBy(F.hour("t").alias("hour")).agg(
        F.count(F.lit(1)).alias("plays"), _listeners().alias("listeners")
    )


def plays_by_weekday(spark: SparkSession, source_dir: str) -> DataFrame:
    """Plays per day of week (0 = Sunday) and subscription level."""
    p = plays(spark, source_dir, ["level"])
    return p.groupBy(ts_fn.weekday("t").alias("weekday"), "level").agg(F.count(F.lit(1)).alias("plays"))


def daily_active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per UTC day: users with any event and users with a song play."""
    ev = landed.listen_events(spark, source_dir).where(F.col("userId") != F.lit(""))
    return ev.groupBy(F.to_date(ts_fn.start_time("ts")).alias("day")).agg(
        F.count_distinct("userId").alias("active_users"),
        F.count_distinct(F.when(F.col("page") == F.lit(NEXT_SONG), F.col("userId"))).alias("listeners"),
    )


def monthly_active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct users per calendar month and level (a user may count under both levels)."""
    ev = landed.listen_events(spark, source_dir).where(F.col("userId") != F.lit(""))
    t = ts_fn.start_time("ts")
    return ev.groupBy(F.year(t).alias("year"), F.month(t).alias("month"), "level").agg(
        F.count_distinct("userId").alias("users")
    )


def plays_by_level(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per UTC day and level: plays, listeners and listening hours."""
    p = plays(spark, source_dir, ["level", "length"])
    return p.groupBy(F.to_date("t").alias("day"), "level").agg(
        F.count(F.lit(1)).alias("plays"),
        _listeners().alias("listeners"),
        (exact_sum("length") / F.lit(3600.0)).alias("hours"),
    )


def listening_time_per_user(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per user: plays, listening seconds and first and last play time."""
    p = plays(spark, source_dir, ["length"]).where(F.col("user").isNotNull())
    return p.groupBy(F.col("user").cast("int").alias("user_id")).agg(
        F.count(F.lit(1)).alias("plays"),
        exact_sum("length").alias("seconds"),
        F.min("t").alias("first_play"),
        F.max("t").alias("last_play"),
    )


def user_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per app session: owner, first and last event time, events, plays and seconds played."""
    ev = distinct_events(spark, source_dir, ["sessionId", "userId", "ts", "page", "length"])
    is_play = F.col("page") == F.lit(NEXT_SONG)
    t = ts_fn.start_time("ts")
    return ev.groupBy(F.col("sessionId").cast("bigint").alias("session_id")).agg(
        F.min(F.nullif(F.col("userId"), F.lit(""))).cast("int").alias("user_id"),
        F.min(t).alias("started"),
        F.max(t).alias("ended"),
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(is_play, F.lit(1))).alias("plays"),
        F.sum(F.when(is_play, F.col("length").cast("decimal(24,10)"))).cast("double").alias("seconds"),
    )


def session_gap_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sessions by 30 minutes of inactivity per user, regardless of app session numbers."""
    ev = distinct_events(spark, source_dir, ["userId", "ts", "page"]).where(F.col("userId") != F.lit(""))
    ev = ev.select(F.col("userId").cast("int").alias("user_id"), ts_fn.epoch_seconds("ts").alias("sec"),
                   (F.col("page") == F.lit(NEXT_SONG)).alias("is_play"))
    s = gap_sessions(ev, "user_id", "sec", 1800, plays=F.col("is_play"))
    return s.select(
        "user_id",
        ts_fn.seconds_to_ntz("started").alias("started"),
        ts_fn.seconds_to_ntz("ended").alias("ended"),
        F.col("events").cast("bigint").alias("events"),
        F.col("plays").cast("bigint").alias("plays"),
    )


def upgrade_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Users who viewed 'Upgrade', then submitted an upgrade, then had a paid event."""
    ev = landed.listen_events(spark, source_dir).where(F.col("userId") != F.lit("")).select(
        "userId", "ts", "page", "level"
    )
    per_user = ev.groupBy("userId").agg(
        F.min(F.when(F.col("page") == F.lit("Upgrade"), F.col("ts"))).alias("first_upgrade"),
        F.max(F.when(F.col("level") == F.lit("paid"), F.col("ts"))).alias("last_paid"),
    ).where(F.col("first_upgrade").isNotNull())
    submits = ev.where(F.col("page") == F.lit("Submit Upgrade")).select("userId", F.col("ts").alias("sub_ts"))
    first_submit = (
        submits.join(per_user, "userId")
        .where(F.col("sub_ts") > F.col("first_upgrade"))
        .groupBy("userId", "last_paid").agg(F.min("sub_ts").alias("first_submit"))
    )
    steps = per_user.agg(F.count(F.lit(1)).alias("n")).select(F.lit(1).alias("step"), F.lit("Upgrade").alias("name"), "n")
    steps = steps.unionByName(first_submit.agg(F.count(F.lit(1)).alias("n")).select(
        F.lit(2).alias("step"), F.lit("Submit Upgrade").alias("name"), "n"))
    steps = steps.unionByName(first_submit.where(F.col("last_paid") > F.col("first_submit")).agg(
        F.count(F.lit(1)).alias("n")).select(F.lit(3).alias("step"), F.lit("paid").alias("name"), "n"))
    return steps.select(F.col("step").cast("int"), "name", F.col("n").cast("bigint").alias("users"))


def retention_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct users per (first-seen ISO week, weeks since) with an event that week."""
    ev = landed.listen_events(spark, source_dir).where(F.col("userId") != F.lit(""))
    weeks = ev.select("userId", ts_fn.week_monday(ts_fn.start_time("ts")).alias("week")).distinct()
    cohort = weeks.groupBy("userId").agg(F.min("week").alias("cohort_week"))
    return (
        weeks.join(cohort, "userId")
        .groupBy("cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset"))
        .agg(F.count(F.lit(1)).alias("users"))
    )


def platform_of(agent: Column) -> Column:
    """Device platform read from a browser agent: the first rule that applies, case-sensitive."""
    return (
        F.when(agent.contains("iPhone") | agent.contains("iPad"), F.lit("iOS"))
        .when(agent.contains("Android"), F.lit("Android"))
        .when(agent.contains("Windows"), F.lit("Windows"))
        .when(agent.contains("Macintosh"), F.lit("Mac"))
        .when(agent.contains("Linux"), F.lit("Linux"))
        .otherwise(F.lit("Other"))
    )


def agent_platforms(spark: SparkSession, source_dir: str) -> DataFrame:
    """Plays and listeners per device platform."""
    p = plays(spark, source_dir, ["userAgent"])
    return p.groupBy(platform_of(F.col("userAgent")).alias("platform")).agg(
        F.count(F.lit(1)).alias("plays"), _listeners().alias("listeners")
    )


def session_play_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each play with the song and artist of the play before it in its app session."""
    p = plays(spark, source_dir, ["sessionId", "itemInSession", "song", "artist"])
    return previous_in_order(
        p, ["sessionId"], "itemInSession", ITEM_CHUNK, ["song", "artist", "itemInSession"],
        ties=["t", "song", "artist"],
    )


def repeat_plays(spark: SparkSession, source_dir: str) -> DataFrame:
    """Back-to-back replays of the same (song, artist) within a session."""
    pp = session_play_pairs(spark, source_dir)
    rep = pp.where((F.col("song") == F.col("prev_song")) & (F.col("artist") == F.col("prev_artist")))
    return rep.groupBy("song", "artist").agg(F.count(F.lit(1)).alias("replays"))


def song_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often one (song, artist) directly follows another within a session."""
    pp = session_play_pairs(spark, source_dir)
    has_prev = F.col("prev_itemInSession").isNotNull()
    return (
        pp.where(has_prev).groupBy(
            F.col("prev_song").alias("from_song"), F.col("prev_artist").alias("from_artist"),
            F.col("song").alias("to_song"), F.col("artist").alias("to_artist"),
        ).agg(F.count(F.lit(1)).alias("transitions"))
    )


def artist_cooccurrence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of different artists played in the same session, with the number of such sessions."""
    p = plays(spark, source_dir, ["sessionId", "artist"])
    pc = pair_counts(p, "sessionId", "artist")
    return pc.select(F.col("item_a").alias("artist_a"), F.col("item_b").alias("artist_b"),
                     F.col("groups").alias("sessions"))


def plays_by_decade(spark: SparkSession, source_dir: str) -> DataFrame:
    """Matched (play, catalog record) pairs per release decade of the record (NULL for unknown)."""
    per = play_counts_by_song(staged_events(spark, source_dir), staged_songs(spark, source_dir))
    decade = F.when(F.col("year").isNotNull() & (F.col("year") != 0), F.col("year") - F.pmod("year", F.lit(10)))
    return per.groupBy(decade.cast("int").alias("decade")).agg(
        F.sum("plays").cast("bigint").alias("plays"), F.count_distinct("song_id").alias("songs")
    )


def artist_geo_cells(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct catalog artists per 10-degree latitude/longitude cell."""
    sr = landed.song_records(spark, source_dir).where(
        F.col("artist_id").isNotNull() & F.col("artist_latitude").isNotNull() & F.col("artist_longitude").isNotNull()
    )
    return sr.groupBy(
        (F.floor(F.col("artist_latitude") / 10) * 10).cast("int").alias("cell_lat"),
        (F.floor(F.col("artist_longitude") / 10) * 10).cast("int").alias("cell_lon"),
    ).agg(F.count_distinct("artist_id").alias("artists"))


def states_of(location: Column) -> Column:
    """State codes of a location: the text after the last ', ' split on '-' (distinct)."""
    tail = F.substring_index(location, ", ", -1)
    return F.when(location.contains(", "), F.array_distinct(F.split(tail, "-", -1)))


def plays_by_location(spark: SparkSession, source_dir: str) -> DataFrame:
    """Plays and listeners per state code of the user's location."""
    p = plays(spark, source_dir, ["location"])
    return p.select(F.explode(states_of(F.col("location"))).alias("state"), "user").groupBy("state").agg(
        F.count(F.lit(1)).alias("plays"), _listeners().alias("listeners")
    )


def clean_plays(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the distinct song plays once, with play time, user and play date,
    in day= folders sorted by time, and return the written table.

    Every play report starts from this set; writing it once spares each of
    them the deduplicating shuffle over the whole log, and the day folders
    let time-range readers skip the rest.
    """
    from encore.session import new_folder

    ev = distinct_wide_rows(landed.listen_events(spark, source_dir).where(F.col("page") == F.lit(NEXT_SONG)))
    out = ev.withColumn("t", ts_fn.start_time("ts")).withColumn(
        "user", F.nullif(F.col("userId"), F.lit(""))
    ).withColumn("day", F.to_date("t"))
    path = new_folder(spark, "clean-plays")
    # Range partitioning on time keeps each day's rows in a few tasks and files.
    (out.repartitionByRange("t").sortWithinPartitions("day", "t")
     .write.partitionBy("day").parquet(path))
    return spark.read.parquet(path)
