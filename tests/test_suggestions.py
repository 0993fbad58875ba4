"""Next-song guesses and recommendations: their laws, and held-out quality against popularity."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from encore.plans import suggestions
from encore.plans.models import hit_rate, popular_unplayed


@pytest.fixture(scope="module")
def plays(spark, sf001):
    return spark.read.parquet(f"{sf001}/app_plays.parquet")


def test_guesses_rest_on_earlier_plays_and_beat_popular_songs(plays):
    training, held_out = (p.checkpoint() for p in suggestions.split_sessions(plays))
    found = suggestions.next_songs(training, held_out).checkpoint()
    rows = defaultdict(list)
    for r in found.orderBy("rank").collect():
        rows[r["play_id"]].append((r["song"], r["artist"]))
    sessions = defaultdict(list)
    for r in held_out.collect():
        sessions[r["sessionId"]].append((r["itemInSession"], r["play_id"]))
    assert set(rows) == {p for s in sessions.values() for _, p in sorted(s)[1:]}
    assert all(len(set(guesses)) == 5 for guesses in rows.values())
    model, popular = suggestions.next_song_shares(found, training, held_out)
    assert model >= 2.5 * popular > 0

    # Other songs from the fourth play on leave the guesses for the first four plays as they are.
    early = {p for s in sessions.values() for _, p in sorted(s)[1:4]}
    late = {p for s in sessions.values() for _, p in sorted(s)[3:]}
    other = held_out.withColumn("song", F.when(F.col("play_id").isin(*late), F.lit("another song")).otherwise(F.col("song")))
    changed = defaultdict(list)
    for r in suggestions.next_songs(training, other).orderBy("rank").collect():
        changed[r["play_id"]].append((r["song"], r["artist"]))
    assert all(changed[p] == rows[p] for p in early)


def test_recommendations_are_unplayed_and_beat_popular_songs(plays):
    history, held_out = (p.checkpoint() for p in suggestions.split_plays(plays))
    of_user = defaultdict(list)
    for r in plays.collect():
        of_user[r["userId"]].append((r["ts"], r["play_id"], r["song"], r["artist"]))
    played = {u: {x[2:] for x in sorted(p)[: -(-4 * len(p) // 5)]} for u, p in of_user.items()}
    assert history.count() == sum(-(-4 * len(p) // 5) for p in of_user.values())
    found = suggestions.factorised_unplayed(history).checkpoint()
    rows = defaultdict(list)
    for r in found.orderBy("rank").collect():
        rows[r["user_id"]].append(r)
    assert set(rows) == set(of_user)
    for user, some in rows.items():
        songs = {(r["song"], r["artist"]) for r in some}
        assert len(songs) == 10 and not songs & played[user]
        assert [r["rank"] for r in some] == list(range(1, 11))
        assert all(a["score"] >= b["score"] for a, b in zip(some, some[1:]))
    users = [x.withColumnRenamed("userId", "user") for x in (history, held_out)]
    assert hit_rate(found, users[1]) >= 1.3 * hit_rate(popular_unplayed(users[0]), users[1]) > 0


def test_no_plays(plays):
    none = plays.limit(0)
    assert suggestions.factorised_unplayed(none).count() == 0 == suggestions.next_songs(none, none).count()
    assert [p.count() for p in suggestions.split_sessions(none)] == [0, 0]


def test_votes_are_spread_before_they_are_added_up(plays):
    training, held_out = suggestions.split_sessions(plays)
    plan = suggestions.next_songs(training, held_out)._jdf.queryExecution().optimizedPlan().toString()
    votes = plan[plan.index("sum(vote"):]
    assert votes.split("\n")[1].strip(" :+-").startswith("RepartitionByExpression [play_id")
