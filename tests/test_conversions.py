"""Followed upgrade views and key checks: results of any batching, restarts and repeated rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from encore.plans.key_checks import check_keys
from encore.session import new_folder
from encore.sources.warehouse import Warehouse
from encore.streaming import conversions
from oracle import assert_same


def test_views_equal_sql_in_one_batch(spark, sf001, odd):
    assert_same(conversions.stream_upgrade_conversions(spark, sf001), sf001, conversions.UPGRADE_CONVERSIONS)
    assert_same(conversions.stream_upgrade_conversions(spark, odd), odd, conversions.UPGRADE_CONVERSIONS)


def test_views_survive_portions_restarts_and_repeats(spark, sf001):
    log = spark.read.parquet(f"{sf001}/listen_events.parquet").where("page IN ('Upgrade', 'Submit Upgrade')").persist()
    cuts = [0, *log.approxQuantile("ts", [0.2, 0.5, 0.8], 0), 1 << 62]
    folder, root = new_folder(spark, "views-test"), None
    for i, (start, end) in enumerate(zip(cuts, cuts[1:])):
        # Each portion also repeats a part of all that came before, and the events at its own border.
        part = log.where(F.col("ts").between(int(start), int(end))).unionAll(log.where((F.col("ts") < int(start)) & (F.col("ts") % 3 == 0)))
        part.coalesce(1).write.mode("append").parquet(f"{folder}/listen_events.parquet")
        wh = Warehouse(spark, root)  # opened anew, as after a restart
        found = conversions.stream_upgrade_conversions(spark, folder, wh)
        root = wh.root
        if i == 1:
            assert wh.output(conversions.WAITING).count() < found.count()
            conversions.follow_views(wh, part, 1)  # a replayed batch
    assert_same(found, sf001, conversions.UPGRADE_CONVERSIONS)


def test_keys_that_are_missing_null_or_repeated(spark):
    facts = spark.createDataFrame([("a",), ("a",), ("b",), ("A",), (None,)], "song_id string")
    songs = spark.createDataFrame([("a",), ("a",), ("a",), ("c",), ("c",), ("d",), (None,), (None,)], "song_id string")
    found = check_keys(facts, {"songs": (songs, "song_id"), "none": (songs.limit(0), "song_id")}).collect()
    assert [tuple(r) for r in found] == [("songs", "song_id", 5, 1, 2, 2), ("none", "song_id", 5, 1, 4, 0)]
    assert tuple(check_keys(facts.limit(0), {"songs": (songs, "song_id")}).first()) == ("songs", "song_id", 0, 0, 0, 2)
