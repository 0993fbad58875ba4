"""Plan properties and invariants: filters reach the scan, no row-at-a-time
Python, no single-partition window over events, and results that do not
depend on the session time zone or the number of shuffle partitions."""

from __future__ import annotations

import pytest

from encore.operators import star
from encore.plans import reports, staging
from oracle import rows_of


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_play_filter_and_columns_reach_the_scan(spark, sf001):
    df = star.songplays_rows(staging.staged_events(spark, sf001), staging.staged_songs(spark, sf001))
    plan = _plan(df)
    assert "EqualTo(page,NextSong)" in plan
    assert "registration" not in plan.split("ReadSchema:")[1].split("\n")[0]


@pytest.mark.parametrize("job", [reports.session_gap_sessions, reports.song_transitions,
                                 reports.daily_song_rank, reports.artist_cooccurrence])
def test_no_row_python_and_no_single_partition_window(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "BatchEvalPython" not in plan
    # A window without partition keys needs an exchange into a single partition.
    assert "SinglePartition" not in plan


@pytest.mark.parametrize("job", [reports.plays_by_hour, reports.daily_active_users, reports.session_gap_sessions,
                                 reports.retention_cohorts])
def test_results_do_not_depend_on_session_zone(spark, sf0001, job):
    base = sorted(map(str, rows_of(job(spark, sf0001))))
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        other = sorted(map(str, rows_of(job(spark, sf0001))))
    finally:
        spark.conf.unset("spark.sql.session.timeZone")
    assert base == other


@pytest.mark.parametrize("job", [reports.song_transitions, reports.session_gap_sessions, reports.top_artists])
def test_results_do_not_depend_on_partitioning(spark, sf0001, job):
    base = sorted(map(str, rows_of(job(spark, sf0001))))
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        other = sorted(map(str, rows_of(job(spark, sf0001))))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert base == other
