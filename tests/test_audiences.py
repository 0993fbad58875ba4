"""Audience reports, artist sets, app plays and the refreshed hourly report against plain computations."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from encore.plans import app_plays, artists, hourly_report
from encore.sources import landed
from encore.sources.warehouse import Warehouse
from oracle import assert_same

EPOCH = dt.datetime(1970, 1, 1)


def test_listeners_of_any_range_of_days(spark, sf001):
    found = artists.artist_monthly_listeners(spark, sf001).collect()
    heard, events = defaultdict(set), landed.listen_events(spark, sf001)
    for r in events.where("page = 'NextSong' AND artist IS NOT NULL AND userId <> ''").select("ts", "artist", "userId").collect():
        heard[r["artist"]].add(((EPOCH + dt.timedelta(milliseconds=r["ts"])).date(), r["userId"]))
    last = max(d for some in heard.values() for d, _ in some)
    expected = defaultdict(set)
    for artist, some in heard.items():
        for day, user in some:
            for k in range(min(28, (last - day).days + 1)):
                expected[day + dt.timedelta(days=k), artist].add(user)
    assert len(found) == len(expected)
    assert all(abs(r["listeners"] - len(expected[r["day"], r["artist"]])) <= 0.05 * len(expected[r["day"], r["artist"]]) for r in found)

    first, until = last - dt.timedelta(days=17), last - dt.timedelta(days=6)
    ranged = artists.listeners_between(artists.daily_listeners(events), first, until).collect()
    users = {a: {u for d, u in some if first <= d <= until} for a, some in heard.items()}
    assert {r["artist"] for r in ranged} == {a for a, u in users.items() if u}
    assert all(abs(r["listeners"] - len(users[r["artist"]])) <= 0.05 * len(users[r["artist"]]) for r in ranged)


def test_artist_sets_equal_all_combinations(spark):
    rng = random.Random(4)
    rows, sessions = [], defaultdict(set)
    for s in range(300):
        for artist in rng.sample("ABCDEFGHé漢", rng.randint(1, 7)):
            rows += [(s, artist)] * rng.randint(1, 2)
            sessions[s].add(artist)
    counts = Counter(c for some in sessions.values() for n in range(3, len(some) + 1) for c in combinations(sorted(some), n))
    found = artists.frequent_artist_sets(spark.createDataFrame([*rows, (None, "A"), (1, None)], "sessionId long, artist string"), percent=4)
    assert {(tuple(r["artists"]), r["size"], r["sessions"]) for r in found.collect()} == {(c, len(c), n) for c, n in counts.items() if n >= 12}
    assert artists.frequent_artist_sets(spark.createDataFrame([], "sessionId long, artist string")).count() == 0


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_app_plays_know_the_listener_at_that_moment(spark, folder, request):
    source = request.getfixturevalue(folder)
    assert_same(app_plays.etl_app_plays(spark, source), source, app_plays.APP_SONGPLAYS)


def test_app_plays_are_loaded_once(spark, sf0001, monkeypatch):
    def fail(*_):
        raise OSError("storage not reachable")  # made up for the test

    plays, events, songs = (landed.read_table(spark, sf0001, n) for n in ("app_plays", "listen_events", "song_records"))
    wh = Warehouse(spark)
    app_plays.load_app_plays(wh, plays.where("play_id % 3 = 0"), events, songs)
    with monkeypatch.context() as broken:
        broken.setattr(wh, "append", fail)
        with pytest.raises(OSError):
            app_plays.load_app_plays(wh, plays.where("play_id % 3 = 1"), events, songs)
    found = app_plays.load_app_plays(wh, plays, events, songs)
    facts = wh.table("songplays")
    assert facts.count() == facts.select("songplay_id").distinct().count() == found.count() == found.select("play_id").distinct().count() > 0


def test_each_delivery_gives_a_full_recount(spark):
    """Made-up events in three deliveries: repeats across them, late ones, and one delivery twice."""
    rng = random.Random(3)
    names = "page string, ts string, userId int, song string"
    event = lambda: (rng.choice(["NextSong", "NextSong", "Home"]), rng.choice([str(rng.randrange(0, 8 * 3_600_000, 600_000)), None]), rng.choice([1, 2, 3, None]), "x")
    parts = [[event() for _ in range(60)] for _ in range(3)]
    parts[1] += parts[0][:20]
    days = [dt.date(2026, 12, 7 * k) for k in (1, 2, 3)]
    wh, seen, expected = Warehouse(spark), set(), set()
    for day, part in zip(days, parts):
        before, seen = seen, seen | {e for e in part if e[0] == "NextSong" and e[1]}
        hour = lambda e: int(e[1]) // 3_600_000
        for h in {hour(e) for e in seen - before}:
            now = [e for e in seen if hour(e) == h]
            expected.add((day, EPOCH + dt.timedelta(hours=h), len(now), len({e[2] for e in now} - {None})))
        hourly_report.apply_delivery(wh, day, spark.createDataFrame(part, names))
    hourly_report.apply_delivery(wh, days[1], spark.createDataFrame(parts[1], names))
    rows = [tuple(r) for r in wh.output(hourly_report.CHANGES).collect()]
    assert len(rows) == len(expected) and set(rows) == expected
    assert sum(r["plays"] for r in hourly_report.current_report(wh).collect()) == len(seen)
