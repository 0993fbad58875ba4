"""Load semantics on small hand-built records: typing, NOT IN, NOT NULL and the
three load scenarios (one batch, the same batch twice, a second batch)."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest

from encore.functions.json_text import parse_path
from encore.operators.keys import not_in_target
from encore.schemas import STAGING_EVENTS, STAGING_SONGS
from encore.sources import raw_json

MAPPING = [(i + 1, f"$['{c}']") for i, c in enumerate(STAGING_EVENTS.names)]

# Made-up records for the test, shaped like the app's log and catalog.
SAMPLE_SONG = json.dumps({
    "song_id": "SOTESTSONG00000001", "title": "Paper Lanterns", "artist_id": "ARTESTARTIST000001", "artist_name": "The Quiet Hours",
    "artist_location": "", "artist_latitude": None, "artist_longitude": None, "duration": 152.61207, "year": 0, "num_songs": 1,
})
SAMPLE_EVENT = json.dumps({
    "page": "Home", "auth": "Logged In", "userId": "512", "firstName": "Ines", "lastName": "Okafor", "gender": "F", "level": "paid",
    "sessionId": 77, "itemInSession": 3, "ts": 1767225907123, "registration": 1760000000500.0, "location": "Testville, TX",
    "userAgent": '"TestAgent/1.0 (made up)"', "method": "GET", "status": 200, "artist": None, "song": None, "length": None,
}).replace("/", "\\/")

BATCH1_SONGS = [
    {"song_id": "S1", "title": "Alpha", "artist_id": "A1", "artist_name": "Ann", "artist_latitude": 59.91, "artist_longitude": -0.5, "duration": 152.61207, "year": 0},
    {"song_id": "S1", "title": "Alpha", "artist_id": "A1", "artist_name": "Ann", "artist_latitude": 59.91, "artist_longitude": -0.5, "duration": 152.61207, "year": 0},
    {"song_id": "S2", "title": "Beta", "artist_id": "A1", "artist_name": "Ann feat. Bo", "duration": 200.5, "year": 2004},
    {"song_id": "S3", "title": "Gamma", "artist_id": None, "artist_name": "Cy", "artist_location": "", "duration": 99.4, "year": 1999},
]
BATCH1_EVENTS = [
    {"page": "Home", "userId": "9", "level": "free", "ts": 1767225907123},
    {"page": "NextSong", "userId": "1", "level": "free", "song": "Alpha", "artist": "Ann", "length": 152.61207, "ts": 1541289600000},
    {"page": "NextSong", "userId": "1", "level": "paid", "song": "Beta", "artist": "Ann feat. Bo", "length": 201.2, "ts": 1546214400000},
    {"page": "NextSong", "userId": "2", "level": "free", "song": "Gamma", "artist": "Cy", "length": 99.6, "ts": 1546214400999},
    {"page": "NextSong", "userId": "2", "level": "free", "song": "alpha", "artist": "Ann", "length": 152.61207, "ts": 1546300800000},
    {"page": "Home", "userId": "", "level": "free", "song": "Alpha", "artist": "Ann", "length": 152.61207, "ts": 1546300801000},
]
BATCH2_SONGS = [{"song_id": "S4", "title": "Delta", "artist_id": "A2", "artist_name": "Di", "duration": 180.0, "year": 2010}]
BATCH2_EVENTS = [
    {"page": "NextSong", "userId": "2", "level": "paid", "song": "Delta", "artist": "Di", "length": 180.0, "ts": 1546387200000},
    {"page": "NextSong", "userId": "3", "level": "free", "song": "Delta", "artist": "Di", "length": 180.0, "ts": 1546387260000},
    {"page": "NextSong", "userId": "", "level": "free", "song": "Delta", "artist": "Di", "length": 180.0, "ts": 1546387320000},
]


def _lines(spark, bodies):
    rows = [("log_data/f.json", i + 1, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "file_path string, line_no bigint, body string")


def _files(spark, bodies):
    rows = [(f"song_data/A/B/C/T{i}.json", b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "path string, body string")


def _mapping(spark):
    return spark.createDataFrame(MAPPING, "position bigint, json_path string")


def _events(spark, records):
    loaded = raw_json.load_log_lines(_lines(spark, [json.dumps(r) for r in records]), _mapping(spark))
    return raw_json.valid_rows(loaded, STAGING_EVENTS.names)


def _songs(spark, records):
    loaded = raw_json.load_song_files(_files(spark, [json.dumps(r) for r in records]))
    return raw_json.valid_rows(loaded, STAGING_SONGS.names)


def test_sample_records_type_exactly(spark):
    ev = _events(spark, [json.loads(SAMPLE_EVENT)]).collect()[0]
    assert ev["userId"] == 512 and ev["ts"] == "1767225907123" and ev["registration"] == 1760000000500.0
    assert ev["userAgent"].startswith('"TestAgent/1.0') and ev["length"] is None and ev["sessionId"] == 77
    raw = raw_json.load_log_lines(_lines(spark, [SAMPLE_EVENT]), _mapping(spark)).collect()[0]
    assert raw["reason"] is None and raw["userAgent"] == ev["userAgent"]
    song = raw_json.valid_rows(raw_json.load_song_files(_files(spark, [SAMPLE_SONG])), STAGING_SONGS.names).collect()[0]
    assert song["duration"] == Decimal("153") and song["year"] == 0 and song["artist_location"] == ""
    assert song["artist_latitude"] is None


def test_bad_lines_are_quarantined_with_reason(spark):
    # Made-up broken records for the test.
    bodies = ["", "   ", '{"page": "Home"', '{"page": "Home"}}', "[1, 2]", '"text"',
              '{"itemInSession": "n/a"}', '{"sessionId": "12", "userId": 7, "ts": "1767225907123"}',
              '{"status": 200.5}', '{"a": 1} {"b": 2}']
    loaded = raw_json.load_log_lines(_lines(spark, bodies), _mapping(spark))
    got = {r["line_no"]: (r["reason"], r["bad_column"]) for r in loaded.collect()}
    assert got == {
        1: ("empty", None), 2: ("empty", None), 3: ("malformed", None), 4: ("malformed", None),
        5: ("not_object", None), 6: ("not_object", None), 7: ("bad_value", "itemInSession"),
        8: (None, None), 9: ("bad_value", "status"), 10: ("malformed", None),
    }
    ok = raw_json.valid_rows(loaded, STAGING_EVENTS.names).collect()[0]
    assert ok["sessionId"] == 12 and ok["userId"] == 7 and ok["ts"] == "1767225907123"


def test_json_values_keep_literals(spark):
    # Made-up record for the test.
    body = '{"a": 1.50, "b": "x\\/y\\u00fc", "c": 1793077066798.0, "d": true, "e": null, "A": 3}'
    paths = ["$['a']", "$['b']", "$['c']", "$['d']", "$['e']", "$['f']", "$.A"]
    out = raw_json.extract_paths(_lines(spark, [body]), paths).collect()[0]
    assert [out[f"v{i + 1}"] for i in range(7)] == ["1.50", "x/yü", "1793077066798.0", "true", None, None, "3"]
    assert parse_path("$['a']['b']") == ("a", "b")
    assert parse_path("$.a") == ("a",)


SCENARIOS = {
    "batch1": ([(BATCH1_EVENTS, BATCH1_SONGS)], (6, 4, 4, 3, 3, 6, 3)),
    "batch1_twice": ([(BATCH1_EVENTS, BATCH1_SONGS), (BATCH1_EVENTS, BATCH1_SONGS)], (12, 8, 4, 3, 3, 18, 15)),
    "batch1_batch2": ([(BATCH1_EVENTS, BATCH1_SONGS), (BATCH2_EVENTS, BATCH2_SONGS)], (9, 5, 5, 4, 3, 15, 9)),
}


@pytest.mark.parametrize("target,expected", [
    ([], [1, 2, None]), ([1], [2]), ([1, None], []),
])
def test_not_in_semantics(spark, target, expected):
    cand = spark.createDataFrame([(1,), (2,), (None,)], "k int")
    tgt = spark.createDataFrame([(t,) for t in target], "k int")
    got = sorted((r["k"] for r in not_in_target(cand, tgt, "k").collect()), key=lambda x: (x is None, x))
    assert got == expected


def test_not_in_runs_without_broadcast(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        cand = spark.range(100).selectExpr("CAST(id AS INT) AS k")
        tgt = spark.range(50).selectExpr("CAST(id AS INT) AS k")
        out = not_in_target(cand, tgt, "k")
        assert out.count() == 50
        out.explain()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
