"""Staging jobs: typing the landed log, loading raw JSON, validating and auditing it."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions import timestamps as ts_fn
from encore.functions.casts import type_events, type_songs
from encore.functions.json_text import OK
from encore.operators.dedupe import distinct_wide_rows
from encore.operators.star import song_plays
from encore.schemas import BY_NAME, STAGING_SONGS
from encore.sources import landed
from encore.sources import raw_json
from encore.sources.warehouse import Warehouse


def staged_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """listen_events typed into staging_events, every row kept."""
    return type_events(landed.listen_events(spark, source_dir))


def staged_songs(spark: SparkSession, source_dir: str) -> DataFrame:
    """song_records typed into staging_songs, every row kept."""
    return type_songs(landed.song_records(spark, source_dir))


def loaded_log_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw log line through the JSON path mapping, with reason/bad_column."""
    return raw_json.load_log_lines(landed.log_lines(spark, source_dir), landed.log_jsonpaths(spark, source_dir))


def loaded_song_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw catalog file by key name, with reason/bad_column."""
    return raw_json.load_song_files(landed.song_files(spark, source_dir))


def quarantine(wh: Warehouse, name: str, rejects: DataFrame, step: str | None = None) -> DataFrame:
    """Append rejected records of the table ``name`` to its quarantine; return all that it holds."""
    wh.append_output(f"quarantine_{name}", rejects, step and f"{step}:rejects")
    return wh.output(f"quarantine_{name}")


def stage_typed_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type the landed activity log into staging_events and append it there."""
    wh = Warehouse(spark)
    wh.append("staging_events", staged_events(spark, source_dir))
    return wh.table("staging_events")


def filter_plays(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged events that are song plays (page exactly 'NextSong'), repeats kept."""
    return song_plays(staged_events(spark, source_dir))


def load_json_paths(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 18 mapped values of each raw log line as text, by mapping position."""
    lines = landed.log_lines(spark, source_dir)
    paths = raw_json.mapping_paths(landed.log_jsonpaths(spark, source_dir))
    texts = raw_json.extract_paths(lines, paths)
    return texts.where(F.col("json_status") == F.lit(OK)).select(
        "file_path", "line_no", *[f"v{i + 1}" for i in range(len(paths))]
    )


def load_json_auto(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalog files' values as text by key name (one row per file holding one JSON object)."""
    files = landed.song_files(spark, source_dir)
    names = STAGING_SONGS.names
    texts = raw_json.extract_paths(files, [f"$['{n}']" for n in names])
    return texts.where(F.col("json_status") == F.lit(OK)).select(
        "path", *[F.col(f"v{i + 1}").alias(n) for i, n in enumerate(names)]
    )


def append_loaded(wh: Warehouse, table: str, loaded: DataFrame, rejected: Callable[[DataFrame], DataFrame],
                  step: str | None = None) -> None:
    """Append the valid records of ``loaded`` to ``table`` and quarantine the others, as
    ``rejected`` describes them. The parsed records are kept meanwhile, not parsed twice."""
    loaded = loaded.persist()
    try:
        quarantine(wh, table, rejected(loaded), step)
        wh.append(table, raw_json.valid_rows(loaded, BY_NAME[table].names), step)
    finally:
        loaded.unpersist()


def load_staging_events_into(wh: Warehouse, spark: SparkSession, source_dir: str,
                             step: str | None = None) -> None:
    """Append valid raw log lines to staging_events; quarantine the rest."""
    append_loaded(wh, "staging_events", loaded_log_lines(spark, source_dir),
                  lambda loaded: raw_json.rejects(loaded, ["file_path", "line_no"]), step)


def load_staging_songs_into(wh: Warehouse, spark: SparkSession, source_dir: str,
                            step: str | None = None) -> None:
    """Append valid raw catalog files to staging_songs; quarantine the rest."""
    append_loaded(wh, "staging_songs", loaded_song_files(spark, source_dir),
                  lambda loaded: raw_json.rejects(loaded, ["path"]), step)


def load_log_lines_into(wh: Warehouse, lines: DataFrame, mapping: DataFrame, step: str | None = None) -> None:
    """Append the valid ones of the ``lines`` of whole files (file_path, block, position, body) to
    staging_events; quarantine the rest with file, line number and reason."""
    def rejected(loaded: DataFrame) -> DataFrame:
        return landed.number_lines(raw_json.rejects(loaded, ["file_path", "block", "position"]), loaded)

    append_loaded(wh, "staging_events", raw_json.load_log_lines(lines, mapping), rejected, step)


def load_log_folder_into(wh: Warehouse, folder: str, mapping: DataFrame, step: str | None = None) -> None:
    """Load all log files under ``folder`` into staging_events."""
    load_log_lines_into(wh, landed.read_json_line_files(wh.spark, folder), mapping, step)


def load_song_folder_into(wh: Warehouse, folder: str, step: str | None = None) -> None:
    """Append the valid catalog files under ``folder`` to staging_songs; quarantine the rest."""
    files = landed.read_json_whole_files(wh.spark, folder)
    append_loaded(wh, "staging_songs", raw_json.load_song_files(files),
                  lambda loaded: raw_json.rejects(loaded, ["path"]), step)


def load_staging_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load raw log lines through the JSON path mapping into staging_events."""
    wh = Warehouse(spark)
    load_staging_events_into(wh, spark, source_dir)
    return wh.table("staging_events")


def load_staging_songs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load raw catalog JSON files by key name into staging_songs."""
    wh = Warehouse(spark)
    load_staging_songs_into(wh, spark, source_dir)
    return wh.table("staging_songs")


def validate_log_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw log line that cannot be loaded, with reason and first failing column."""
    wh = Warehouse(spark)
    rej = raw_json.rejects(loaded_log_lines(spark, source_dir), ["file_path", "line_no"])
    return quarantine(wh, "staging_events", rej)


def validate_song_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw catalog file that cannot be loaded, with reason and first failing column."""
    wh = Warehouse(spark)
    rej = raw_json.rejects(loaded_song_files(spark, source_dir), ["path"])
    return quarantine(wh, "staging_songs", rej)


def log_file_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per log file: lines read, loaded and rejected, and the event-time range of loaded lines."""
    loaded = loaded_log_lines(spark, source_dir)
    valid = F.col("reason").isNull()
    st = F.when(valid & F.col("ts").isNotNull(), ts_fn.start_time(F.col("ts")))
    return loaded.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(valid, F.lit(1))).alias("valid_lines"),
        F.count(F.when(~valid, F.lit(1))).alias("invalid_lines"),
        F.min(st).alias("min_start_time"),
        F.max(st).alias("max_start_time"),
    )


def schema_drift_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top-level keys carried by raw log objects, and whether the mapping names them."""
    from encore.functions.json_text import parse_path

    mapping = landed.log_jsonpaths(spark, source_dir)
    paths = raw_json.mapping_paths(mapping)
    mapped_keys = sorted({parse_path(p)[0] for p in paths})
    texts = raw_json.extract_paths(landed.log_lines(spark, source_dir), paths[:1], with_keys=True)
    seen = (
        texts.where(F.col("json_status") == F.lit(OK))
        .select(F.explode(F.array_distinct("keys")).alias("key"))
        .groupBy("key").agg(F.count(F.lit(1)).alias("lines"))
    )
    named = spark.createDataFrame([(k,) for k in mapped_keys], "key string")
    return (
        seen.join(named.withColumn("mapped", F.lit(True)), "key", "full_outer")
        .select("key", F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
                F.coalesce("mapped", F.lit(False)).alias("mapped"))
    )


def late_log_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log lines delivered in a file dated after the event's own UTC day."""
    texts = raw_json.extract_paths(landed.log_lines(spark, source_dir), ["$['ts']"])
    ts = F.col("v1").try_cast("bigint")
    file_date = F.try_to_date(F.regexp_extract("file_path", r"(\d{4}-\d{2}-\d{2})", 1), "yyyy-MM-dd")
    out = texts.where((F.col("json_status") == F.lit(OK)) & ts.isNotNull()).select(
        "file_path", "line_no",
        file_date.alias("file_date"),
        F.to_date(ts_fn.start_time(ts)).alias("event_date"),
    )
    return (
        out.where(F.col("event_date") < F.col("file_date"))
        .withColumn("days_late", F.datediff("file_date", "event_date"))
    )


def dedupe_log_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """The landed log with exact repeated records removed (one copy of each)."""
    return distinct_wide_rows(landed.listen_events(spark, source_dir))


def timestamp_from_epoch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct epoch-millisecond ts and its whole-second timestamp_ntz."""
    ts = landed.listen_events(spark, source_dir).select("ts").distinct()
    return ts.select("ts", ts_fn.start_time(F.col("ts")).alias("start_time"))


def timestamp_from_digits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct ts read as packed YYYYMMDDHHMISS digits (NULL where not a date-time)."""
    ts = landed.listen_events(spark, source_dir).select("ts").distinct()
    return ts.select("ts", ts_fn.digits_to_start_time(F.col("ts")).alias("start_time"))
