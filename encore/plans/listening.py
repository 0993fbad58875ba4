"""What listeners do while music plays: ratings traced to their song, and several sessions at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.functions import timestamps as ts_fn
from encore.operators.ordering import latest_as_of
from encore.operators.star import NEXT_SONG
from encore.plans.reports import ITEM_CHUNK, distinct_events, plays

FEEDBACK = {"Thumbs Up": "thumbs_up", "Thumbs Down": "thumbs_down", "Add to Playlist": "playlist_adds"}
HOUR = 3600

# The SQL statements (DuckDB dialect) give the same results over the landed tables.
SONG_FEEDBACK = """
WITH e AS (SELECT DISTINCT * FROM listen_events),
p AS (SELECT sessionId, itemInSession, song, artist FROM e WHERE page = 'NextSong'),
k AS (SELECT * FROM p WHERE sessionId IS NOT NULL AND itemInSession IS NOT NULL QUALIFY
      row_number() OVER (PARTITION BY sessionId, itemInSession ORDER BY song NULLS LAST, artist NULLS LAST) = 1),
f AS (SELECT e.page, k.song, k.artist FROM e ASOF JOIN k
      ON e.sessionId = k.sessionId AND e.itemInSession > k.itemInSession
      WHERE e.page IN ('Thumbs Up', 'Thumbs Down', 'Add to Playlist')),
a AS (SELECT 'NextSong' AS page, song, artist FROM p UNION ALL SELECT * FROM f)
SELECT song, artist, count(*) FILTER (page = 'NextSong') AS plays, count(*) FILTER (page = 'Thumbs Up') AS thumbs_up,
       count(*) FILTER (page = 'Thumbs Down') AS thumbs_down, count(*) FILTER (page = 'Add to Playlist') AS playlist_adds
FROM a GROUP BY song, artist
"""

CONCURRENT_LISTENING = """
WITH p AS (SELECT DISTINCT * FROM listen_events WHERE page = 'NextSong' AND userId <> ''),
q AS (SELECT CAST(userId AS INTEGER) AS user_id, sessionId, CAST(floor(ts / 1000) AS BIGINT) AS s,
             CAST(CAST(length AS DECIMAL(18,0)) AS BIGINT) AS n FROM p),
t AS (SELECT DISTINCT user_id, sessionId, unnest(range(s, s + n)) AS second FROM q WHERE n > 0),
c AS (SELECT user_id, second, count(*) AS sessions FROM t GROUP BY user_id, second HAVING count(*) > 1)
SELECT user_id, count(*) AS seconds, CAST(max(sessions) AS INTEGER) AS peak,
       make_timestamp(arg_min(second, (-sessions, second)) * 1000000) AS peak_at
FROM c GROUP BY user_id
"""


def song_feedback(spark: SparkSession, source_dir: str) -> DataFrame:
    """Plays, thumbs and playlist additions of each played (song, artist).

    An event is about the last play before it in its session; of several plays at that place, the
    one whose song and artist come first in text order, missing ones last. Events without an
    earlier play, a session or a place count for no song."""
    columns = ["sessionId", "itemInSession", "page", "song", "artist", "ts"]
    events = distinct_events(spark, source_dir, columns).where(F.col("page").isin(NEXT_SONG, *FEEDBACK))
    played = events.where(F.col("page") == NEXT_SONG)
    first = F.min(F.struct(F.isnull("song"), "song", F.isnull("artist"), "artist"))
    at_place = played.where("sessionId IS NOT NULL").groupBy("sessionId", "itemInSession").agg(first.alias("first"))
    at_place = at_place.select(
        "sessionId", "itemInSession", F.struct("itemInSession", "first.song", "first.artist").alias("play")
    )
    rated = events.where((F.col("page") != NEXT_SONG) & F.col("sessionId").isNotNull() & F.col("itemInSession").isNotNull())
    rated = rated.select("sessionId", (F.col("itemInSession") - 1).alias("itemInSession"), "page")
    rated = latest_as_of(rated, at_place.where("itemInSession IS NOT NULL"), "sessionId", "itemInSession", ITEM_CHUNK, "play")
    rated = rated.where("play IS NOT NULL").select("page", "play.song", "play.artist")
    counts = {NEXT_SONG: "plays"} | FEEDBACK
    return played.select("page", "song", "artist").unionAll(rated).groupBy("song", "artist").agg(
        *[F.count(F.when(F.col("page") == page, 1)).alias(name) for page, name in counts.items()]
    )


def concurrent_listening(spark: SparkSession, source_dir: str) -> DataFrame:
    """Users who play music in several sessions at once: for how many seconds, in how many sessions
    at most, and when first in that many.

    A play covers whole seconds from its start. Plays are cut at full hours, so every hour of a
    user is counted by itself and the heaviest user spreads over many tasks."""
    seconds = F.col("length").cast("decimal(18,0)").cast("bigint")
    played = plays(spark, source_dir, ["sessionId", "length", "ts"]).where("user IS NOT NULL")
    played = played.select(
        F.col("user").cast("int").alias("user_id"), "sessionId", ts_fn.epoch_seconds("ts").alias("start"), seconds.alias("n")
    ).where("n > 0").withColumn("end", F.col("start") + F.col("n"))
    hours = F.sequence(F.floor(F.col("start") / HOUR), F.floor((F.col("end") - 1) / HOUR))
    cut = played.withColumn("hour", F.explode(hours)).select(
        "user_id", "hour", "sessionId", F.greatest("start", F.col("hour") * HOUR).alias("start"),
        F.least("end", (F.col("hour") + 1) * HOUR).alias("end"),
    )
    # What earlier plays of the session cover already is left out, so a session counts once a second.
    before = Window.partitionBy("user_id", "hour", "sessionId").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    own = cut.withColumn("start", F.greatest("start", F.max("end").over(before))).where("start < end")
    changes = own.select("user_id", "hour", F.explode(F.array(
        F.struct(F.col("start").alias("at"), F.lit(1).alias("change")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("change"))
    )).alias("c")).groupBy("user_id", "hour", "c.at").agg(F.sum("c.change").alias("change"))
    in_order = Window.partitionBy("user_id", "hour").orderBy("at")
    playing = changes.select(
        "user_id", "at", F.sum("change").over(in_order).alias("sessions"), F.lead("at").over(in_order).alias("until")
    ).where("sessions > 1")
    peak = F.max(F.struct("sessions", (-F.col("at")).alias("before")))
    return playing.groupBy("user_id").agg(F.sum(F.col("until") - F.col("at")).alias("seconds"), peak.alias("peak")).select(
        "user_id", "seconds", F.col("peak.sessions").cast("int").alias("peak"),
        ts_fn.seconds_to_ntz(-F.col("peak.before")).alias("peak_at"),
    )
