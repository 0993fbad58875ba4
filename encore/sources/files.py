"""Files of a warehouse, in whatever store Spark's paths name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.session import new_folder

# Folders that this process has written: the only ones it may remove again.
_written: set[str] = set()


def _open(spark: SparkSession, path: str):
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), target


def exists(spark: SparkSession, path: str) -> bool:
    system, target = _open(spark, path)
    return system.exists(target)


def size(spark: SparkSession, folder: str) -> int:
    """Bytes of all files under ``folder``."""
    system, target = _open(spark, folder)
    return system.getContentSummary(target).getLength()


def sizes(spark: SparkSession, folder: str) -> dict[str, int]:
    """The data files in ``folder`` and their bytes."""
    system, target = _open(spark, folder)
    found = system.listStatus(target)
    return {f.getPath().toString(): f.getLen() for f in found if not f.getPath().getName().startswith(("_", "."))}


def written(folder: str) -> None:
    """Note that this process has written ``folder``."""
    _written.add(folder)


def remove(spark: SparkSession, folder: str) -> bool:
    """Remove ``folder`` if this process has written it; say whether it is gone."""
    if folder in _written:
        system, target = _open(spark, folder)
        system.delete(target, True)
        _written.discard(folder)
        return True
    return not exists(spark, folder)


class Scratch:
    """Tables that a job stores between its steps, under the shared folder until ``remove``.

    They are compressed, unlike checkpoints, and what was shuffled for one goes as soon as it is stored."""

    CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

    def __init__(self, spark: SparkSession):
        self.spark, self.folder, self.tables = spark, new_folder(spark, "scratch"), 0

    def store(self, rows: DataFrame) -> DataFrame:
        """``rows`` as a stored table."""
        self.tables += 1
        path = f"{self.folder}/{self.tables}"
        written(self.folder)
        before = self.spark.conf.get(self.CLEANUP, "false")
        self.spark.conf.set(self.CLEANUP, "true")
        try:
            rows.write.parquet(path)
        finally:
            self.spark.conf.set(self.CLEANUP, before)
        return self.spark.read.schema(rows.schema).parquet(path)

    def remove(self) -> None:
        """Remove all tables stored here."""
        remove(self.spark, self.folder)
