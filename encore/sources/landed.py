"""Landed input tables: one Parquet dataset per table under a source folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read the landed table ``name`` (``<source_dir>/<name>.parquet``)."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def listen_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """The activity log, one row per logged app event, typed as its JSON gives it."""
    return read_table(spark, source_dir, "listen_events")


def song_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalog records already landed, one per catalog JSON record."""
    return read_table(spark, source_dir, "song_records")


def log_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw activity-log lines: file_path, line_no, body (one JSON object per line)."""
    return read_table(spark, source_dir, "log_lines")


def song_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw catalog files: path, body (one JSON object per file)."""
    return read_table(spark, source_dir, "song_files")


def log_jsonpaths(spark: SparkSession, source_dir: str) -> DataFrame:
    """The JSON path mapping for the log: position, json_path."""
    return read_table(spark, source_dir, "log_jsonpaths")


def read_json_line_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every file at any depth under ``folder`` as lines (file_path, block, position, body).

    Without recursive lookup Spark silently reads nothing from nested folders.
    ``block`` is where the part of the file starts that one task reads, ``position``
    rises by one from line to line within it; ``number_lines`` turns both into line numbers.
    """
    return (
        spark.read.option("recursiveFileLookup", "true").text(folder)
        .selectExpr("_metadata.file_path AS file_path", "_metadata.file_block_start AS block",
                    "monotonically_increasing_id() AS position", "value AS body")
    )


def number_lines(some: DataFrame, lines: DataFrame) -> DataFrame:
    """``some`` of the ``lines`` of whole files with their 1-based ``line_no`` in the file, in
    place of block and position. Only counts per block are gathered, so large files stay split."""
    blocks = lines.groupBy("file_path", "block").agg(F.min("position").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("file_path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select("file_path", "block", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"))
    numbered = some.join(starts, ["file_path", "block"])
    rest = [c for c in some.columns if c not in ("file_path", "block", "position")]
    return numbered.select("file_path", (F.col("position") + F.col("shift") + 1).alias("line_no"), *rest)


def read_jsonpaths_file(spark: SparkSession, path: str) -> DataFrame:
    """A mapping file ``{"jsonpaths": [...]}`` as (position, json_path)."""
    paths = spark.read.schema("jsonpaths array<string>").json(path, multiLine=True)
    return paths.select(F.posexplode("jsonpaths").alias("at", "json_path")).selectExpr("at + 1L AS position", "json_path")


def read_json_whole_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every file at any depth under ``folder`` as one (path, body) row per file,
    so that pretty-printed JSON spread over several lines stays one record."""
    return (
        spark.read.option("recursiveFileLookup", "true").text(folder, wholetext=True)
        .selectExpr("_metadata.file_path AS path", "value AS body")
    )
