"""An hourly play report that deliveries of log files keep up to date."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions import timestamps as ts_fn
from encore.operators.star import NEXT_SONG
from encore.schemas import STAGING_EVENTS
from encore.sources import landed, raw_json
from encore.sources.warehouse import Warehouse

PLAYS, CHANGES = "hourly_report_plays", "hourly_report"


def apply_delivery(wh: Warehouse, delivery: date, events: DataFrame) -> None:
    """Add a delivery of typed events to the stored report.

    Only the hours it has plays of are looked at, late ones included. Events equal in all columns are one, also
    across deliveries, so a repeated delivery changes nothing. The report and the plays it rests on change together.
    """
    ts = F.expr("try_cast(ts AS BIGINT)")
    plays = events.where((F.col("page") == F.lit(NEXT_SONG)) & ts.isNotNull()).distinct()
    plays = plays.withColumn("hour", F.floor(ts / 3_600_000)).persist()
    try:
        known = wh.output(PLAYS)
        if known is None:
            known = plays.limit(0)
        bounds = plays.agg(F.min("hour"), F.max("hour")).first()  # lets the scan skip other hours' files
        known = known.where(F.col("hour").between(*bounds)) if bounds[0] is not None else known.limit(0)
        known = known.join(plays.select("hour").distinct(), "hour", "left_semi").select(plays.columns)
        new = plays.subtract(known)
        hours = known.withColumn("new", F.lit(0)).unionAll(new.withColumn("new", F.lit(1))).groupBy("hour").agg(
            F.count(F.lit(1)).alias("plays"), F.count_distinct("userId").alias("listeners"), F.sum("new").alias("new")
        )
        changed = hours.where("new > 0").select(
            F.lit(delivery).alias("delivery"), ts_fn.seconds_to_ntz(F.col("hour") * 3600).alias("hour_start"), "plays", "listeners"
        )
        wh.change_outputs({PLAYS: new.repartitionByRange("hour"), CHANGES: changed})
    finally:
        plays.unpersist()


def current_report(wh: Warehouse) -> DataFrame:
    """(hour_start, plays, listeners) as of the last delivery."""
    latest = F.max_by(F.struct("plays", "listeners"), "plays").alias("r")  # plays only ever grow
    return wh.output(CHANGES).groupBy("hour_start").agg(latest).select("hour_start", "r.*")


def hourly_plays_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply the raw log files week by week, and show what each week changed in the hourly report."""
    wh = Warehouse(spark)
    lines, mapping = landed.log_lines(spark, source_dir), landed.log_jsonpaths(spark, source_dir)
    day = F.try_to_date(F.regexp_extract("file_path", r"(\d{4}-\d{2}-\d{2})[^/]*$", 1), "yyyy-MM-dd")
    lines = lines.withColumn("week", F.to_date(F.date_trunc("week", day)))
    for (week,) in lines.select("week").distinct().where("week IS NOT NULL").orderBy("week").collect():
        events = raw_json.load_log_lines(lines.where(F.col("week") == F.lit(week)), mapping)
        apply_delivery(wh, week, raw_json.valid_rows(events, STAGING_EVENTS.names))
    report = wh.output(CHANGES)
    return report if report is not None else spark.createDataFrame([], "delivery date, hour_start timestamp_ntz, plays bigint, listeners bigint")
