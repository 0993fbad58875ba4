"""Column expressions on edge values."""

from __future__ import annotations

import datetime as dt

from encore.functions.text import normalize_one
from encore.functions.timestamps import epoch_seconds, start_time


def test_epoch_seconds_is_floor_division(spark):
    vals = [1541105830796, -1, -1000, -1001, 0, 999, 9007199254740993, 9223372036854775807]
    df = spark.createDataFrame([(v,) for v in vals], "ts bigint")
    got = {r["ts"]: r["s"] for r in df.select("ts", epoch_seconds("ts").alias("s")).collect()}
    assert got == {v: v // 1000 for v in vals}


def test_start_time_from_digit_string(spark):
    df = spark.createDataFrame([("1541105830796",)], "ts string")
    assert df.select(start_time("ts").alias("t")).first()["t"] == dt.datetime(2018, 11, 1, 20, 57, 10)


def test_normalize_text():
    # Decomposed 'é' (e + combining accent), tabs and a trailing space.
    assert normalize_one("Cafe\\u0301\\t  Noir ".encode().decode("unicode_escape")) == "café noir"
    assert normalize_one(None) is None


def test_packed_digits_of_a_negative_number_are_null(spark):
    from encore.functions.timestamps import digits_to_start_time

    rows = spark.createDataFrame([(-5,), (20261116093015,)], "ts long").select(digits_to_start_time("ts").alias("t")).collect()
    assert rows[0]["t"] is None and str(rows[1]["t"]) == "2026-11-16 09:30:15"


def test_lone_surrogate_does_not_fail_a_load(spark):
    from encore.functions.json_text import json_values

    # A deliberately broken escape, made up for this test.
    rows = spark.createDataFrame([('{"a": "x\\ud83d y", "b": "\\ud83d\\ude00"}',)], "body string")
    found = rows.select(json_values(rows["body"], ["$['a']", "$['b']"]).alias("v")).first()["v"]
    assert (found["status"], found["v1"], found["v2"]) == ("ok", "x\ufffd y", "\U0001f600")
