"""Lasting warehouses: separate commands, raw folders, and the wide play table."""

from __future__ import annotations

import json
import os
import tempfile
from collections import Counter

import pytest

from encore.plans import commands, star
from encore.schemas import BY_NAME, STAGING_EVENTS
from encore.sources.warehouse import Warehouse


def test_commands_share_only_the_location(spark, odd):
    got = {(r["step"], r["table_name"]): r["rows"] for r in commands.warehouse_commands(spark, odd).collect()}
    times = {"staging_events": 2, "staging_songs": 2, "users": 1, "songs": 1, "artists": 1, "time": 3, "songplays": 5}
    assert len(got) == 28
    for table, factor in times.items():
        assert got[1, table] == got[4, table] == 0 < got[2, table]
        assert got[3, table] == factor * got[2, table]


def test_count_and_load_need_a_warehouse(spark, odd):
    nowhere = tempfile.mkdtemp(prefix="encore-nowhere-")
    with pytest.raises(FileNotFoundError):
        commands.count_warehouse(spark, nowhere)
    with pytest.raises(FileNotFoundError):
        commands.load_warehouse(spark, nowhere, odd)
    assert os.listdir(nowhere) == []


def test_count_fails_on_missing_files(spark):
    location = tempfile.mkdtemp(prefix="encore-moved-")
    wh = Warehouse(spark, location)
    wh.append("songs", spark.createDataFrame([("SO1", "Low Tide", "AR1", 0, None)], BY_NAME["songs"].schema))
    assert {r["table_name"]: r["rows"] for r in commands.count_warehouse(spark, location).collect()}["songs"] == 1
    os.rename(wh.location("songs"), f"{location}/songs-elsewhere")
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        commands.count_warehouse(spark, location).collect()


def _event(**values):
    """A made-up log record for this test: one listener, one song."""
    event = dict.fromkeys(STAGING_EVENTS.names)
    event |= {"page": "NextSong", "userId": "7", "sessionId": 3, "itemInSession": 0, "level": "free",
              "artist": "Quiet Harbour", "song": "Low Tide", "length": 200.4, "ts": 1796000000000}
    return json.dumps(event | values)


def test_raw_folders_of_any_depth(spark):
    root = tempfile.mkdtemp(prefix="encore-raw-")
    logs = {"logs/a.json": [_event(), "", _event(page="Home"), '{"page": '],
            "logs/2026/12/b.json": [_event(itemInSession=i) for i in range(20)] + [_event(sessionId="x")] + [_event()] * 3}
    # Made-up catalog records; the second file is cut off.
    song = {"num_songs": 1, "artist_id": "AR1", "artist_name": "Quiet Harbour", "song_id": "SO1", "title": "Low Tide",
            "duration": 199.9, "year": 0}
    files = {path: "\n".join(lines) + "\n" for path, lines in logs.items()}
    files |= {"songs/X/Y/one.json": json.dumps(song, indent=1), "songs/two.json": '{"num_songs": 1',
              "paths.json": json.dumps({"jsonpaths": [f"$['{c}']" for c in STAGING_EVENTS.names]}, indent=1)}
    for path, body in files.items():
        os.makedirs(os.path.dirname(f"{root}/{path}"), exist_ok=True)
        with open(f"{root}/{path}", "w", encoding="utf-8") as f:
            f.write(body)

    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")  # several tasks read each log file
    try:
        commands.reset_warehouse(spark, f"{root}/warehouse")
        counts = commands.load_warehouse_folders(
            spark, f"{root}/warehouse", f"{root}/logs", f"{root}/songs", f"{root}/paths.json")
        counts = {r["table_name"]: r["rows"] for r in counts.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert counts == {"staging_events": 25, "staging_songs": 1, "users": 24, "songs": 1, "artists": 1, "time": 25,
                      "songplays": 24}
    wh = Warehouse(spark, f"{root}/warehouse", create=False)
    bad = {(os.path.basename(r["file_path"]), r["line_no"], r["reason"]) for r in
           wh.output("quarantine_staging_events").collect()}
    assert bad == {("a.json", 2, "empty"), ("a.json", 4, "malformed"), ("b.json", 21, "bad_value")}
    assert [os.path.basename(r["path"]) for r in wh.output("quarantine_staging_songs").collect()] == ["two.json"]


def test_wide_plays_keep_every_play_once(spark, odd):
    wide = [r.asDict() for r in star.songplays_wide(spark, odd).collect()]
    fact = [r.asDict() for r in star.fact_songplays(spark, odd).drop("user_agent").collect()]
    assert Counter(tuple(r[c] for c in fact[0]) for r in wide) == Counter(tuple(r.values()) for r in fact)
    users = {r["user_id"]: r for r in star.dim_users_latest(spark, odd).collect()}
    songs = {r["song_id"]: r for r in star.dim_songs_unique(spark, odd).collect()}
    artists = {r["artist_id"]: r for r in star.dim_artists_unique(spark, odd).collect()}
    times = {r["start_time"]: r for r in star.dim_time_unique(spark, odd).collect()}
    names = {"artist_name": "name"}
    for row in wide:
        for dimension, key, columns in (
            (users, "user_id", ("first_name", "last_name", "gender")), (songs, "song_id", ("title", "year", "duration")),
            (artists, "artist_id", ("artist_name",)), (times, "start_time", ("hour", "weekday")),
        ):
            found = dimension.get(row[key])
            assert [row[c] for c in columns] == [found and found[names.get(c, c)] for c in columns]
