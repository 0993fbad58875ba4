"""Streaming builds and reports over the activity log.

Every query writes through ``foreachBatch`` with a checkpoint, and each
micro-batch is one committed step of the warehouse, named by its batch id. A
batch replayed after a restart is skipped when it is committed and written anew
when it is not; so a restart neither loses nor repeats output rows, whatever
the tables held before.

Stateful reports keep their state in Spark's state store (aggregations by
key, no watermark where no event may be dropped) and emit changed keys in
``update`` mode to an append-only changelog; the report reads the latest
value of each key from the changelog.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions import timestamps as ts_fn
from encore.functions.casts import type_events
from encore.operators import star
from encore.operators.dedupe import _null_mask
from encore.operators.sessions import sessions_from_chunks
from encore.plans.staging import load_log_lines_into, staged_songs
from encore.schemas import STAGING_EVENTS
from encore.sources import raw_json
from encore.sources.warehouse import Warehouse


def stream_log(spark: SparkSession, source_dir: str, files_per_batch: int | None = None,
               pattern: str = "listen_events*.parquet") -> DataFrame:
    """The landed activity log read as a stream: every Parquet file in ``source_dir`` whose
    name matches ``pattern``, or in a folder of such a name, is new events, picked up once."""
    dataset = f"{source_dir.rstrip('/')}/{pattern}"
    reader = spark.readStream.schema(spark.read.parquet(dataset).schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(dataset)


def table_sink(wh: Warehouse, name: str, table: str) -> Callable[[DataFrame, int], None]:
    """A foreachBatch function that appends each batch of the stream ``name`` to ``table`` once."""
    return lambda batch, batch_id: wh.append(table, batch, f"{name}:{batch_id}")


def _run(stream_df: DataFrame, wh: Warehouse, name: str, mode: str, sink) -> None:
    q = (
        stream_df.writeStream.outputMode(mode)
        .option("checkpointLocation", f"{wh.root}/_checkpoints/{name}")
        .foreachBatch(sink)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def _changelog_sink(wh: Warehouse, name: str) -> Callable[[DataFrame, int], None]:
    """A foreachBatch function that appends each batch to the output ``name`` once, with its batch_id."""
    return lambda batch, batch_id: wh.append_output(
        name, batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")), f"{name}:{batch_id}")


def latest(changelog: DataFrame, keys: list[str]) -> DataFrame:
    """The last emitted value of every key of an update-mode changelog."""
    values = [c for c in changelog.columns if c not in keys and c != "batch_id"]
    return changelog.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("v")).select(
        *keys, *[F.col(f"v.{c}").alias(c) for c in values]
    )


# ----- song-play fact ---------------------------------------------------------
def stream_songplays(spark: SparkSession, source_dir: str, wh: Warehouse | None = None,
                     files_per_batch: int | None = None) -> Warehouse:
    """Append the song-play fact continuously: streamed log joined to the static catalog."""
    wh = wh or Warehouse(spark)
    songs = staged_songs(spark, source_dir)
    rows = star.songplays_rows(type_events(stream_log(spark, source_dir, files_per_batch)), songs)
    _run(rows, wh, "songplays_stream", "append", table_sink(wh, "songplays_stream", "songplays"))
    return wh


def stream_songplays_append(spark: SparkSession, source_dir: str) -> DataFrame:
    """The song-play fact built from the log read as a stream (ids dropped)."""
    return stream_songplays(spark, source_dir).table("songplays").drop("songplay_id")


# ----- hourly plays -----------------------------------------------------------
def stream_hourly_plays(spark: SparkSession, source_dir: str) -> DataFrame:
    """Plays and distinct listeners per event-time hour, every row counted however late."""
    wh = Warehouse(spark)
    ev = stream_log(spark, source_dir).where(F.col("page") == F.lit(star.NEXT_SONG))
    per_user = ev.groupBy(
        F.floor(ts_fn.epoch_seconds("ts") / 3600).alias("hour_no"),
        F.nullif(F.col("userId"), F.lit("")).alias("user"),
    ).agg(F.count(F.lit(1)).alias("plays"))
    _run(per_user, wh, "hourly_plays", "update", _changelog_sink(wh, "hourly_plays"))
    state = latest(wh.output("hourly_plays"), ["hour_no", "user"])
    return state.groupBy("hour_no").agg(
        F.sum("plays").cast("bigint").alias("plays"), F.count("user").alias("listeners")
    ).select(ts_fn.seconds_to_ntz(F.col("hour_no") * 3600).alias("window_start"), "plays", "listeners")


def watermarked_hourly_plays(events: DataFrame, delay: str) -> DataFrame:
    """Streaming hourly play counts that ignore plays arriving more than
    ``delay`` behind the latest event time seen so far."""
    plays = events.where(F.col("page") == F.lit(star.NEXT_SONG)) if "page" in events.columns else events
    plays = plays.withColumn("event_time", F.timestamp_seconds(ts_fn.epoch_seconds("ts")))
    return plays.withWatermark("event_time", delay).groupBy(F.window("event_time", "1 hour")).agg(
        F.count(F.lit(1)).alias("plays")
    ).select(
        # Window starts are instants; emit them as UTC wall-clock time.
        ts_fn.seconds_to_ntz(F.unix_seconds(F.col("window.start"))).alias("window_start"), "plays"
    )


def stream_late_watermark(spark: SparkSession, source_dir: str, delay: str = "48 hours",
                          files_per_batch: int | None = 1, pattern: str = "app_plays*.parquet") -> DataFrame:
    """Hourly counts of the plays that the mobile app delivers, without those that arrive later
    than ``delay`` behind the latest play so far. Every delivery is one file, taken as a
    micro-batch of its own in the order of arrival; hours still open at the end are included."""
    wh = Warehouse(spark)
    hourly = watermarked_hourly_plays(stream_log(spark, source_dir, files_per_batch, pattern), delay)
    # Update mode also gives the hours that are still open when the log ends.
    _run(hourly, wh, "late_watermark", "update", _changelog_sink(wh, "late_watermark"))
    return latest(wh.output("late_watermark"), ["window_start"])


# ----- sessions -----------------------------------------------------------------
def stream_user_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """30-minute-gap sessions per user kept up to date over the streamed log.

    State: distinct-row keys (for exact repeats) and per (user, 30-minute
    chunk) summaries. Late rows update their chunk; sessions are derived
    from the latest chunk summaries, so no row is dropped for lateness.
    """
    wh = Warehouse(spark)
    ev = stream_log(spark, source_dir).where(F.col("userId") != F.lit(""))
    keep = ["userId", "ts", "page"]
    rest = [c for c in ev.columns if c not in keep]
    mask = _null_mask(rest)
    ev = ev.withColumn("_fp1", F.xxhash64(*rest, mask)).withColumn("_fp2", F.hash(*rest, mask))
    distinct = ev.dropDuplicates(keep + ["_fp1", "_fp2"])
    sec = ts_fn.epoch_seconds("ts")
    chunks = distinct.groupBy(F.col("userId").cast("int").alias("user_id"), F.floor(sec / 1800).alias("_chunk")).agg(
        F.min(sec).alias("_first"), F.max(sec).alias("_last"), F.count(F.lit(1)).alias("_events"),
        F.count(F.when(F.col("page") == F.lit(star.NEXT_SONG), F.lit(1))).alias("_plays"),
    )
    _run(chunks, wh, "user_sessions", "update", _changelog_sink(wh, "user_sessions"))
    s = sessions_from_chunks(latest(wh.output("user_sessions"), ["user_id", "_chunk"]), "user_id", 1800)
    return s.select(
        "user_id", ts_fn.seconds_to_ntz("started").alias("started"), ts_fn.seconds_to_ntz("ended").alias("ended"),
        F.col("events").cast("bigint").alias("events"), F.col("plays").cast("bigint").alias("plays"),
    )


# ----- raw log files landing in a folder ---------------------------------------
def stream_log_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of raw log files landing under ``folder`` as (file_path, block, body), each file once.

    The file path is taken relative to ``folder``. ``block`` is where the part of the file
    starts that one task reads, so large files are read by many tasks.
    """
    root = folder.rstrip("/")
    base = root.rsplit("/", 1)[-1]
    lines = spark.readStream.option("lineSep", "\n").option("recursiveFileLookup", "true").text(root)
    return lines.select(
        F.regexp_replace(F.col("_metadata.file_path"), "^.*?/" + _regex_literal(base) + "/", "").alias("file_path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.regexp_replace("value", "\r$", "").alias("body"),
    )


def _regex_literal(text: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in text)


def ingest_log_folder(spark: SparkSession, folder: str, mapping: DataFrame,
                      wh: Warehouse | None = None) -> Warehouse:
    """Load every log file landing in ``folder`` into staging_events exactly once
    (valid lines through the JSON path mapping; invalid ones quarantined)."""
    wh = wh or Warehouse(spark)
    paths = raw_json.mapping_paths(mapping, expected=len(STAGING_EVENTS.columns))
    mapping_rows = spark.createDataFrame([(i + 1, p) for i, p in enumerate(paths)], "position bigint, json_path string")

    def write(batch: DataFrame, batch_id: int) -> None:
        lines = batch.withColumn("position", F.monotonically_increasing_id())
        load_log_lines_into(wh, lines, mapping_rows, f"log_folder:{batch_id}")

    _run(stream_log_folder(spark, folder), wh, "log_folder", "append", write)
    return wh
