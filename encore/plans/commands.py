"""Reset, load and count one lasting warehouse.

The commands share nothing but the warehouse's location, so each can run in a
session of its own. All return (table_name, rows) for the seven tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.plans.loads import full_load, load_raw_folders
from encore.session import new_folder
from encore.sources.landed import read_jsonpaths_file
from encore.sources.warehouse import Warehouse, stored_counts


def reset_warehouse(spark: SparkSession, location: str) -> DataFrame:
    """Drop all seven tables and create them empty; creates the warehouse where there is none."""
    wh = Warehouse(spark, location)
    if not wh.created:
        wh.reset()
    return stored_counts(spark, location)


def load_warehouse(spark: SparkSession, location: str, source_dir: str) -> DataFrame:
    """Append the landed log and catalog to staging and build the other tables from all of it."""
    full_load(spark, source_dir, Warehouse(spark, location, create=False))
    return stored_counts(spark, location)


def load_warehouse_folders(spark: SparkSession, location: str, log_folder: str, song_folder: str,
                           jsonpaths_file: str) -> DataFrame:
    """As load_warehouse, from folders of raw JSON files and the log's JSON path mapping file."""
    wh = Warehouse(spark, location, create=False)
    load_raw_folders(wh, log_folder, song_folder, read_jsonpaths_file(spark, jsonpaths_file))
    return stored_counts(spark, location)


def count_warehouse(spark: SparkSession, location: str) -> DataFrame:
    """Count the stored rows; changes nothing and fails where a table is missing."""
    return stored_counts(spark, location)


def warehouse_commands(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reset, load, load again and reset a new warehouse, and count its tables after each step:
    a second load doubles staging, but adds no key that users, songs or artists have."""
    location = new_folder(spark, "warehouse")
    steps = []
    for number, command in enumerate(("reset", "load", "load", "reset"), start=1):
        if command == "reset":
            reset_warehouse(spark, location)
        else:
            load_warehouse(spark, location, source_dir)
        # Published files never change, so each count still holds when it runs after later steps.
        counts = count_warehouse(spark, location)
        steps.append(counts.select(F.lit(number).alias("step"), F.lit(command).alias("command"), "table_name", "rows"))
    out = steps[0]
    for step in steps[1:]:
        out = out.unionByName(step)
    return out
