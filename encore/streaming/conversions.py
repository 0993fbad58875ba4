"""Which views of the upgrade page lead to an upgrade, followed over the streamed log.

Views wait in a stored table until their user submits an upgrade or a week has passed, then
move to the results. A micro-batch changes results, waiting views and the time reached all
together, as one named step; so a batch replayed after a restart changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions import timestamps as ts_fn
from encore.operators.dedupe import _null_mask
from encore.operators.ordering import latest_as_of
from encore.sources.warehouse import Warehouse
from encore.streaming.jobs import _run, stream_log

DECIDED, WAITING, REACHED = "upgrade_views_decided", "upgrade_views_waiting", "upgrade_views_reached"
DAY_MS = 86_400_000
WEEK_MS = 7 * DAY_MS

# The same result in SQL (DuckDB dialect) over the landed log.
UPGRADE_CONVERSIONS = """
WITH e AS (SELECT DISTINCT * FROM listen_events WHERE userId <> ''),
v AS (SELECT *, (SELECT min(s.ts) FROM e s WHERE s.page = 'Submit Upgrade' AND s.userId = e.userId
                 AND s.ts > e.ts AND s.ts <= e.ts + 604800000) AS submitted FROM e WHERE page = 'Upgrade')
SELECT CAST(userId AS INTEGER) AS user_id, sessionId AS session_id, itemInSession AS item_in_session,
       make_timestamp(CAST(floor(ts / 1000) AS BIGINT) * 1000000) AS viewed_at,
       make_timestamp(CAST(floor(submitted / 1000) AS BIGINT) * 1000000) AS submitted_at
FROM v
"""


def follow_views(wh: Warehouse, batch: DataFrame, batch_id: int) -> None:
    """Take in the next events of the log, which come by ascending time.

    What lies before the time reached can only repeat an earlier event and is left out. Events at that very
    time may be new; a view among them is still waiting, where its repeat meets it."""
    step = f"upgrade_views:{batch_id}"
    if wh.has_step(step):
        return
    before = wh.output(REACHED)
    before = before.first()["ts"] if before is not None else None
    last = batch.agg(F.max("ts")).first()[0]
    if last is None:
        return
    reached = last if before is None else max(last, before)

    events = batch.where((F.col("userId") != F.lit("")) & F.col("page").isin("Upgrade", "Submit Upgrade") & F.col("ts").isNotNull())
    if before is not None:
        events = events.where(F.col("ts") >= before)
    user = F.col("userId").cast("int").alias("user_id")
    rest = [c for c in batch.columns if c not in ("userId", "sessionId", "itemInSession", "ts", "page")]
    views = events.where(F.col("page") == "Upgrade").select(
        user, F.col("sessionId").alias("session_id"), F.col("itemInSession").alias("item_in_session"), "ts",
        F.xxhash64(*rest, _null_mask(rest)).alias("row_hash"), F.hash(*rest, _null_mask(rest)).alias("row_hash2"),
    )
    waiting = wh.output(WAITING)
    views = (views if waiting is None else views.unionByName(waiting)).distinct()
    # The next submission is the latest one when time runs backwards.
    submits = events.where(F.col("page") == "Submit Upgrade").select(user, (-F.col("ts")).alias("back"), (-F.col("ts")).alias("next"))
    found = latest_as_of(views.withColumn("back", -F.col("ts") - 1), submits, "user_id", "back", DAY_MS, "next").drop("back")
    submitted = F.when(-F.col("next") <= F.col("ts") + WEEK_MS, -F.col("next"))
    found = found.withColumn("submitted", submitted).drop("next").persist()
    decided = F.col("submitted").isNotNull() | (F.col("ts") + WEEK_MS < reached)
    try:
        wh.change_outputs(
            {DECIDED: found.where(decided).drop("row_hash", "row_hash2")},
            {WAITING: found.where(~decided).select(views.columns), REACHED: wh.spark.createDataFrame([(reached,)], "ts long")},
            step=step,
        )
    finally:
        found.unpersist()


def followed_views(wh: Warehouse) -> DataFrame:
    """One row for each view so far, answered or not."""
    decided, waiting = wh.output(DECIDED), wh.output(WAITING)
    if decided is None:
        views = wh.spark.createDataFrame([], "user_id int, session_id long, item_in_session long, ts long, submitted long")
    else:
        views = decided.unionByName(waiting.drop("row_hash", "row_hash2"), allowMissingColumns=True)
    return views.select(
        "user_id", "session_id", "item_in_session", ts_fn.start_time("ts").alias("viewed_at"),
        ts_fn.start_time("submitted").alias("submitted_at"),
    )


def stream_upgrade_conversions(spark: SparkSession, source_dir: str, wh: Warehouse | None = None,
                               files_per_batch: int | None = None) -> DataFrame:
    """Each view of the upgrade page, with the time of its user's first upgrade in the week after, if any.
    With an earlier run's warehouse, only files that are new since then are read."""
    wh = wh or Warehouse(spark)
    log = stream_log(spark, source_dir, files_per_batch)
    _run(log, wh, "upgrade_views", "append", lambda batch, batch_id: follow_views(wh, batch, batch_id))
    return followed_views(wh)
