"""Run one job from the command line.

    spark-submit --py-files encore.zip encore/__main__.py etl_full s3a://bucket/landed
    python -m encore top_songs /data/landed --show 20
    python -m encore daily_song_rank /data/landed --output /data/reports/daily_song_rank
    python -m encore reset_warehouse /data/warehouse
    python -m encore load_warehouse /data/warehouse /data/landed
    python -m encore load_warehouse_folders /data/warehouse /raw/logs /raw/songs /raw/log_jsonpaths.json
    python -m encore count_warehouse /data/warehouse
    python -m encore merge_warehouse_files /data/warehouse
    python -m encore erase_cancelled_from_warehouse /data/warehouse

The job is looked up by name in the ``encore.plans`` and ``encore.streaming``
modules. Most read the landed tables under one source folder; the warehouse commands
take the warehouse's location first. ``--output`` writes the result as Parquet,
otherwise the first rows are shown.
"""

from __future__ import annotations

import argparse
import importlib
import sys

from pyspark.sql import SparkSession

from encore.session import recommended_settings

MODULES = (
    "encore.plans.commands",
    "encore.plans.staging", "encore.plans.star", "encore.plans.loads", "encore.plans.reports",
    "encore.plans.catalog", "encore.plans.users", "encore.plans.approx", "encore.plans.models",
    "encore.plans.upkeep", "encore.plans.suggestions", "encore.plans.artists", "encore.plans.app_plays",
    "encore.plans.hourly_report", "encore.streaming.jobs",
)


def find_job(name: str):
    for module_name in MODULES:
        fn = getattr(importlib.import_module(module_name), name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"no job named {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="encore", description=__doc__.split("\n")[0])
    parser.add_argument("job")
    parser.add_argument("paths", nargs="+", help="the folders that the job takes, in its order")
    parser.add_argument("--shared-folder", help="spark.checkpoint.dir: a folder that every executor can reach")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--shuffle-partitions", type=int, default=None)
    args = parser.parse_args(argv)

    builder = SparkSession.builder.appName(f"encore-{args.job}")
    for key, value in recommended_settings(args.shuffle_partitions).items():
        builder = builder.config(key, value)
    if args.shared_folder:
        builder = builder.config("spark.checkpoint.dir", args.shared_folder)
    spark = builder.getOrCreate()
    result = find_job(args.job)(spark, *args.paths)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main(sys.argv[1:])
