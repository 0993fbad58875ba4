"""Path-mapped and by-name JSON loading into the staging schemas.

* Log lines are loaded through a JSON path mapping: the path at position n
  fills staging column n. The mapping is a small table read at run time (its
  size is checked), not a list in code.
* Catalog files are loaded by key name: each key fills the same-named column.

Both return every input record with a ``reason`` (NULL for a loadable record,
else 'empty', 'malformed', 'not_object' or 'bad_value') and ``bad_column`` so
that callers can append the good rows and quarantine the rest from one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.casts import events_from_text, songs_from_text
from encore.functions.json_text import OK, json_values
from encore.schemas import STAGING_EVENTS, STAGING_SONGS

# A path mapping is configuration, read to the driver to build expressions.
MAX_MAPPING_ROWS = 1000


def mapping_paths(mapping: DataFrame, expected: int | None = None) -> list[str]:
    """The json_path values ordered by position, checked to be 1..n without gaps."""
    rows = mapping.select("position", "json_path").limit(MAX_MAPPING_ROWS + 1).collect()
    if len(rows) > MAX_MAPPING_ROWS:
        raise ValueError("JSON path mapping is too large to be a column mapping")
    rows = sorted(rows, key=lambda r: r["position"])
    positions = [r["position"] for r in rows]
    if positions != list(range(1, len(rows) + 1)):
        raise ValueError(f"JSON path mapping positions must be 1..n, got {positions}")
    if expected is not None and len(rows) != expected:
        raise ValueError(f"JSON path mapping has {len(rows)} entries, the table has {expected} columns")
    return [r["json_path"] for r in rows]


def extract_paths(lines: DataFrame, paths: list[str], body: str = "body",
                  with_keys: bool = False) -> DataFrame:
    """Add ``json_status`` and ``v1..vN`` (text of each mapped value) to ``lines``."""
    parsed = json_values(F.col(body), paths, with_keys=with_keys).alias("_j")
    keep = [c for c in lines.columns if c != body]
    extra = ["_j.keys"] if with_keys else []
    return lines.select(*keep, parsed).select(
        *keep, F.col("_j.status").alias("json_status"), *[f"_j.v{i + 1}" for i in range(len(paths))], *extra
    )


def _with_reason(typed: DataFrame) -> DataFrame:
    reason = (
        F.when(F.col("json_status") != F.lit(OK), F.col("json_status"))
        .when(F.col("bad_column").isNotNull(), F.lit("bad_value"))
    )
    return typed.withColumn("reason", reason).drop("json_status")


def load_log_lines(lines: DataFrame, mapping: DataFrame) -> DataFrame:
    """Every raw log line typed into staging_events columns, plus reason/bad_column.

    ``lines`` carries ``file_path``, ``line_no`` and ``body``. Quoted numbers are
    accepted for numeric columns; '' and JSON null give NULL for them.
    """
    paths = mapping_paths(mapping, expected=len(STAGING_EVENTS.columns))
    texts = extract_paths(lines, paths)
    typed = events_from_text(texts, [f"v{i + 1}" for i in range(len(paths))])
    return _with_reason(typed)


def load_song_files(files: DataFrame) -> DataFrame:
    """Every raw catalog file typed into staging_songs columns, plus reason/bad_column.

    Keys match column names exactly; missing keys give NULL, extra keys are ignored.
    """
    paths = [f"$['{name}']" for name in STAGING_SONGS.names]
    texts = extract_paths(files, paths)
    typed = songs_from_text(texts, [f"v{i + 1}" for i in range(len(paths))])
    return _with_reason(typed)


def valid_rows(loaded: DataFrame, columns: list[str]) -> DataFrame:
    return loaded.where(F.col("reason").isNull()).select(*columns)


def rejects(loaded: DataFrame, key_cols: list[str]) -> DataFrame:
    """Quarantine rows: key columns, reason and the first failing column."""
    return loaded.where(F.col("reason").isNotNull()).select(
        *key_cols, "reason", F.col("bad_column").alias("column")
    )
