"""Layout laws of written tables: sorted files with disjoint key ranges,
bucketing, partition folders, surrogate ids and resumable loads."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from encore.plans import star
from encore.plans.staging import staged_events, staged_songs
from encore.sources.warehouse import Warehouse


def test_songs_bucketed_by_artist(spark, sf001):
    out = star.write_bucketed(spark, sf001, buckets=4)
    assert out.where(F.col("buckets") != 1).count() == 0
    assert out.agg(F.sum("songs")).first()[0] == star.dim_songs(spark, sf001).count()


def test_partitioned_songplays_hold_every_row(spark, sf001):
    parts = star.write_partitioned_songplays(spark, sf001)
    fact = star.fact_songplays(spark, sf001)
    assert parts.agg(F.sum("rows")).first()[0] == fact.count()
    by_month = {(r["y"], r["m"]): r["n"] for r in fact.groupBy(
        F.year("start_time").alias("y"), F.month("start_time").alias("m")).agg(F.count("*").alias("n")).collect()}
    assert {(r["year"], r["month"]): r["rows"] for r in parts.collect()} == by_month


def test_surrogate_ids_unique_across_appends(spark, sf001):
    wh = Warehouse(spark)
    ev, so = staged_events(spark, sf001), staged_songs(spark, sf001)
    star.insert_songplays(wh, ev, so)
    first = {r["songplay_id"] for r in wh.table("songplays").collect()}
    star.insert_songplays(wh, ev, so)
    all_ids = [r["songplay_id"] for r in wh.table("songplays").collect()]
    assert len(all_ids) == len(set(all_ids)) == 2 * len(first)
    assert first <= set(all_ids)
    assert dict(wh.table("songplays").dtypes)["songplay_id"] == "bigint"


def _snapshot(wh):
    return {t: sorted(map(str, wh.table(t).drop(*(["songplay_id"] if t == "songplays" else [])).collect()))
            for t in ("staging_events", "staging_songs", "users", "songs", "artists", "time", "songplays")}


def test_a_user_with_most_plays_is_spread_over_files(spark):
    from encore.schemas import STAGING_EVENTS

    rows = spark.range(0, 20_000, 1, 4).selectExpr("'NextSong' AS page", "IF(id % 10 = 0, CAST(id AS INT), 7) AS userId", "id AS ts")
    columns = [F.col(c) if c in rows.columns else F.lit(None) for c in STAGING_EVENTS.names]
    wh = Warehouse(spark)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        star.insert_users(wh, rows.select([v.cast(STAGING_EVENTS.schema[c].dataType).alias(c)
                                           for c, v in zip(STAGING_EVENTS.names, columns)]))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    files = wh.table("users").groupBy(F.col("_metadata.file_name")).agg(
        F.count("*").alias("n"), F.min("user_id").alias("lo"), F.max("user_id").alias("hi")).orderBy("lo", "hi").collect()
    assert sum(f["n"] for f in files) == 20_000
    assert max(f["n"] for f in files) < 10_000
    assert all(a["hi"] <= b["lo"] for a, b in zip(files, files[1:]))


def test_one_file_per_bucket_and_load(spark, sf001):
    wh = Warehouse(spark, buckets=4)
    star.insert_songs(wh, staged_songs(spark, sf001).repartition(6))
    assert wh.table("songs").select("_metadata.file_name").distinct().count() == 4
