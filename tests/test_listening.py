"""Ratings by song and concurrent sessions, against SQL that looks at every event and second."""

from __future__ import annotations

import pytest

from encore.plans import listening
from encore.session import new_folder
from oracle import assert_same

CASES = [
    (listening.song_feedback, listening.SONG_FEEDBACK),
    (listening.concurrent_listening, listening.CONCURRENT_LISTENING),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, odd, job, sql):
    assert_same(job(spark, sf001), sf001, sql)
    assert_same(job(spark, odd), odd, sql)


def test_sessions_that_touch_do_not_overlap(spark, sf0001):
    """Made-up plays: user 1's second session starts as the first ends, user 2 has three at once across an hour."""
    rows = [("1", 1, 0, 100.4), ("1", 2, 100, 50.0), ("2", 3, 3500, 200.0), ("2", 3, 3550, 200.0), ("2", 4, 3590, 20.0),
            ("2", 5, 3605, 10.0), ("2", 6, 3605, 0.0), ("", 7, 0, 50.0), ("", 8, 0, 50.0)]
    plays = spark.createDataFrame([(u, s, t * 1000 + 999, n) for u, s, t, n in rows], "userId string, sessionId long, ts long, length double")
    events = spark.read.parquet(f"{sf0001}/listen_events.parquet").limit(0)
    folder = new_folder(spark, "listening-test")
    events.unionByName(plays.selectExpr("*", "'NextSong' AS page"), allowMissingColumns=True).write.parquet(f"{folder}/listen_events.parquet")
    found = listening.concurrent_listening(spark, folder).collect()
    assert [(r["user_id"], r["seconds"], r["peak"], r["peak_at"].minute * 60 + r["peak_at"].second) for r in found] == [(2, 25, 3, 5)]
