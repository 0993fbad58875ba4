"""Whether every song play finds its user, song, artist and time in the loaded warehouse."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.plans.loads import etl_incremental_into

KEYS = {"users": "user_id", "songs": "song_id", "artists": "artist_id", "time": "start_time"}


def check_keys(facts: DataFrame, dimensions: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """For each dimension (table, key): rows of ``facts``, those without the key, those whose key the table
    lacks, and how many keys the table repeats. Both sides are counted by key before they meet."""

    def check(name: str, table: DataFrame, key: str) -> DataFrame:
        used = facts.groupBy(key).agg(F.count(F.lit(1)).alias("used"))
        held = table.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("held"))
        used_where = {
            "fact_rows": F.lit(True), "null_rows": F.col(key).isNull(), "orphan_rows": F.col(key).isNotNull() & F.col("held").isNull(),
        }
        return used.join(held, key, "full").agg(
            *[F.coalesce(F.sum(F.when(rows, F.col("used"))), F.lit(0)).alias(c) for c, rows in used_where.items()],
            F.count(F.when(F.col("held") > 1, 1)).alias("repeated_keys"),
        ).select(F.lit(name).alias("table_name"), F.lit(key).alias("key_column"), "*")

    return reduce(DataFrame.unionAll, [check(name, table, key) for name, (table, key) in dimensions.items()])


def star_key_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check the keys of the song plays after a full load and a second batch on top of it."""
    wh = etl_incremental_into(spark, source_dir)
    return check_keys(wh.table("songplays"), {name: (wh.table(name), key) for name, key in KEYS.items()})
