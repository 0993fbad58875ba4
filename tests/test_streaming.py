"""Streaming jobs: final results equal the batch jobs, whatever the batching,
and a restart from the checkpoint neither loses nor repeats rows."""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import functions as F

from encore.plans import reports, star, staging
from encore.streaming import jobs
from encore.sources.warehouse import Warehouse
from oracle import rows_of


def _split_log(spark, source_dir, parts):
    """A folder holding the activity log split into ``parts`` files (plus the catalog)."""
    folder = tempfile.mkdtemp(prefix="encore-stream-src-")
    ev = spark.read.parquet(f"{source_dir}/listen_events.parquet")
    for i in range(parts):
        chunk = ev.where(F.pmod(F.xxhash64(*ev.columns), F.lit(parts)) == i)
        tmp = os.path.join(folder, f"_part{i}")
        chunk.coalesce(1).write.parquet(tmp)
        part_file = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
        shutil.copy(os.path.join(tmp, part_file), os.path.join(folder, f"listen_events_{i:03d}.parquet"))
    shutil.copy(f"{source_dir}/song_records.parquet", os.path.join(folder, "song_records.parquet"))
    return folder


def test_stream_fact_equals_batch_across_restart(spark, sf0001):
    folder = _split_log(spark, sf0001, 4)
    wh = Warehouse(spark)
    # First run takes two files per batch; a restart picks up the rest.
    jobs.stream_songplays(spark, folder, wh=wh, files_per_batch=2)
    jobs.stream_songplays(spark, folder, wh=Warehouse(spark, wh.root), files_per_batch=1)
    got = sorted(map(str, rows_of(wh.table("songplays").drop("songplay_id"))))
    want = sorted(map(str, rows_of(star.fact_songplays(spark, sf0001))))
    assert got == want
    ids = [r["songplay_id"] for r in wh.table("songplays").collect()]
    assert len(ids) == len(set(ids))


def test_replayed_batch_is_not_written_twice(spark, sf0001):
    wh = Warehouse(spark)
    sink = jobs.table_sink(wh, "t", "time")
    from encore.operators.star import time_rows

    batch = time_rows(staging.staged_events(spark, sf0001))
    sink(batch, 0)
    sink(batch, 0)  # replay after a restart
    sink(batch, 1)
    assert wh.count("time") == 2 * batch.count()


def test_stream_appends_to_a_table_that_holds_rows(spark, sf0001):
    wh = Warehouse(spark)
    star.insert_songplays(wh, staging.staged_events(spark, sf0001), staging.staged_songs(spark, sf0001))
    before = wh.count("songplays")
    jobs.stream_songplays(spark, sf0001, wh=wh)
    assert before > 0 and wh.count("songplays") == 2 * before


def test_streams_read_a_log_of_many_part_files(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="encore-parts-")
    spark.read.parquet(f"{sf0001}/listen_events.parquet").repartition(5).write.parquet(f"{folder}/listen_events.parquet")
    got = sorted(map(str, rows_of(jobs.stream_hourly_plays(spark, folder))))
    assert got == sorted(map(str, rows_of(jobs.stream_hourly_plays(spark, sf0001))))
    plays = spark.read.parquet(f"{sf0001}/listen_events.parquet").where("page = 'NextSong'").count()
    whole = jobs.stream_late_watermark(spark, folder, "1 hour", None, "listen_events*.parquet")
    assert whole.agg(F.sum("plays")).first()[0] == plays


def test_stream_sessions_equal_batch(spark, sf0001):
    folder = _split_log(spark, sf0001, 3)
    got = sorted(map(str, rows_of(jobs.stream_user_sessions(spark, folder))))
    want = sorted(map(str, rows_of(reports.session_gap_sessions(spark, sf0001))))
    assert got == want


def test_stream_log_folder_equals_batch_load(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="encore-landing-") + "/incoming"
    lines = spark.read.parquet(f"{sf0001}/log_lines.parquet")
    (lines.repartition("file_path").sortWithinPartitions("file_path", "line_no")
     .select("file_path", "body").write.partitionBy("file_path").text(folder))
    mapping = spark.read.parquet(f"{sf0001}/log_jsonpaths.parquet")
    wh = jobs.ingest_log_folder(spark, folder, mapping)
    again = jobs.ingest_log_folder(spark, folder, mapping, wh=Warehouse(spark, wh.root))
    got = sorted(map(str, rows_of(again.table("staging_events"))))
    want = sorted(map(str, rows_of(staging.load_staging_events(spark, sf0001))))
    assert got == want


def test_watermark_drops_late_plays(spark, sf0001):
    import datetime as dt

    ev = spark.read.parquet(f"{sf0001}/listen_events.parquet").where("page = 'NextSong'")
    lo, hi = ev.agg(F.min("ts"), F.max("ts")).first()
    cut = lo + (hi - lo) // 2
    folder = tempfile.mkdtemp(prefix="encore-late-")
    # Arrival order: the first half, the second half, then first-half plays again (late).
    parts = [ev.where(F.col("ts") < cut), ev.where(F.col("ts") >= cut), ev.where(F.col("ts") < cut)]
    for i, part in enumerate(parts):
        tmp = os.path.join(folder, f"_p{i}")
        part.coalesce(1).write.parquet(tmp)
        f = [x for x in os.listdir(tmp) if x.endswith(".parquet")][0]
        target = os.path.join(folder, f"listen_events_{i:03d}.parquet")
        shutil.copy(os.path.join(tmp, f), target)
        # The file source takes files in modification-time order.
        os.utime(target, (1_000_000 + 100 * i, 1_000_000 + 100 * i))
    got = {r["window_start"]: r["plays"] for r in jobs.stream_late_watermark(spark, folder, "1 hour", pattern="listen_events*.parquet").collect()}
    # Spark drops a late row when its hour window ends at or before the
    # watermark in force when its batch starts: here the first half's latest
    # second minus one hour.
    sec = F.floor(F.col("ts") / 1000)
    first_max = ev.where(F.col("ts") < cut).agg(F.max(sec)).first()[0]
    window_end = sec - F.pmod(sec, F.lit(3600)) + 3600
    late_kept = ev.where((F.col("ts") < cut) & (window_end > first_max - 3600))
    counted = ev.unionByName(late_kept)
    hours = {r["h"]: r["n"] for r in counted.groupBy((F.col("ts") - F.pmod("ts", F.lit(3_600_000))).alias("h")).agg(
        F.count("*").alias("n")).collect()}
    epoch = dt.datetime(1970, 1, 1)
    expected = {epoch + dt.timedelta(milliseconds=h): n for h, n in hours.items()}
    bad = {w: (got[w], expected[w]) for w in got if got[w] != expected[w]}
    assert got.keys() == expected.keys() and not bad, sorted(bad.items())[:5]
    assert sum(got.values()) < 2 * sum(expected.values())


def test_failed_batch_is_retried_without_loss_or_repeats(spark, sf0001):
    folder = _split_log(spark, sf0001, 3)
    wh = Warehouse(spark)
    original = Warehouse.append
    calls = {"n": 0}

    def failing_append(self, table, rows, *further):
        calls["n"] += 1
        if calls["n"] == 2:
            raise RuntimeError("executor lost while writing")  # made up for the test
        return original(self, table, rows, *further)

    Warehouse.append = failing_append
    try:
        try:
            jobs.stream_songplays(spark, folder, wh=wh, files_per_batch=1)
        except Exception:
            pass
    finally:
        Warehouse.append = original
    # Restart from the same checkpoint and warehouse.
    jobs.stream_songplays(spark, folder, wh=Warehouse(spark, wh.root), files_per_batch=1)
    got = sorted(map(str, rows_of(wh.table("songplays").drop("songplay_id"))))
    want = sorted(map(str, rows_of(star.fact_songplays(spark, sf0001))))
    assert got == want


def test_a_large_log_file_is_read_in_parts(spark, sf0001):
    """Lines keep their numbers in the file wherever it is split. The log is made up for the test."""
    folder = tempfile.mkdtemp(prefix="encore-landing-") + "/incoming"
    os.makedirs(folder)
    good = '{"artist": null, "page": "Home", "ts": 1, "userId": "7"}'
    bad = {1: "", 2500: "{", 5000: "[]"}
    with open(f"{folder}/day.json", "w", newline="") as f:
        f.writelines(bad.get(n, good) + ("\r\n" if n % 2 else "\n") for n in range(1, 5001))
    mapping = spark.read.parquet(f"{sf0001}/log_jsonpaths.parquet")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        assert jobs.stream_log_folder(spark, folder).columns == ["file_path", "block", "body"]
        wh = jobs.ingest_log_folder(spark, folder, mapping)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert wh.count("staging_events") == 4997
    found = wh.output("quarantine_staging_events").select("file_path", "line_no", "reason").collect()
    assert sorted(map(tuple, found)) == [("day.json", 1, "empty"), ("day.json", 2500, "malformed"), ("day.json", 5000, "not_object")]
