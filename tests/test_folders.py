"""Reading raw JSON from nested folders, and failing on a missing table."""

from __future__ import annotations

import json
import os
import tempfile

import pytest

from encore.schemas import STAGING_EVENTS, STAGING_SONGS
from encore.sources import landed, raw_json
from encore.sources.warehouse import Warehouse
from oracle import rows_of


def test_nested_song_files_load_like_the_table(spark, sf0001):
    files = spark.read.parquet(f"{sf0001}/song_files.parquet").collect()
    root = tempfile.mkdtemp(prefix="encore-songs-")
    for i, r in enumerate(files):
        path = os.path.join(root, r["path"])
        os.makedirs(os.path.dirname(path), exist_ok=True)
        body = r["body"]
        if i % 3 == 0:
            try:
                body = json.dumps(json.loads(body, parse_float=str), indent=2)  # spread over several lines
            except ValueError:
                pass
        with open(path, "w", encoding="utf-8") as f:
            f.write(body)
    from_folder = raw_json.load_song_files(landed.read_json_whole_files(spark, root))
    from_table = raw_json.load_song_files(landed.song_files(spark, sf0001))
    a = sorted(map(str, rows_of(raw_json.valid_rows(from_folder, STAGING_SONGS.names))))
    b = sorted(map(str, rows_of(raw_json.valid_rows(from_table, STAGING_SONGS.names))))
    assert len(a) == len(files) - from_table.where("reason IS NOT NULL").count()
    # Pretty-printing quotes the number texts of re-dumped files, which cast the same.
    assert a == b


def test_nested_log_files_are_all_read(spark, sf0001):
    lines = spark.read.parquet(f"{sf0001}/log_lines.parquet").collect()
    root = tempfile.mkdtemp(prefix="encore-logs-")
    by_file = {}
    for r in sorted(lines, key=lambda r: (r["file_path"], r["line_no"])):
        by_file.setdefault(r["file_path"], []).append(r["body"])
    for rel, bodies in by_file.items():
        path = os.path.join(root, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as f:
            f.write("\n".join(bodies) + "\n")
    read = landed.read_json_line_files(spark, root)
    assert read.count() == len(lines)
    mapping = landed.log_jsonpaths(spark, sf0001)
    valid = raw_json.valid_rows(raw_json.load_log_lines(read.withColumn("line_no", read["body"].isNull().cast("bigint")), mapping),
                                STAGING_EVENTS.names)
    expected = raw_json.valid_rows(raw_json.load_log_lines(landed.log_lines(spark, sf0001), mapping), STAGING_EVENTS.names)
    assert sorted(map(str, rows_of(valid))) == sorted(map(str, rows_of(expected)))


def test_count_report_fails_on_a_missing_table(spark):
    wh = Warehouse(spark)
    spark.sql(f"DROP TABLE {wh.name('songs')}")
    with pytest.raises(Exception, match="songs"):
        wh.counts().collect()
