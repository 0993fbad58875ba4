"""Session helpers: where jobs may write, and the settings jobs rely on."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder jobs write their tables and checkpoints to.

    It is the session's checkpoint folder (``spark.checkpoint.dir``), which a
    cluster points at shared storage. Jobs never fall back to a machine-local
    temporary folder: on a cluster the executors would not see it.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def new_folder(spark: SparkSession, prefix: str) -> str:
    """A fresh, unique path under the shared root (not created yet)."""
    return f"{shared_root(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``checkpoint()`` at the shared root if the session has none yet."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_root(spark) + "/rdd-checkpoints")


def bound_batches(spark: SparkSession) -> None:
    """Hand Python a few megabytes of rows at a time, unless the session says how many: 10,000 long
    texts at once fill an executor's memory. It holds for the session from now on, as Spark
    reads it when a result is written."""
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    spark.conf.set(key, spark.conf.get(key, str(4 << 20)))


# Settings the jobs are designed around. Adaptive execution re-plans joins
# from measured sizes (a side is broadcast only when it proves small), splits
# skewed join partitions and sizes shuffle partitions from the data.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.optimizer.windowGroupLimitThreshold": "1000",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "10000",
}


def recommended_settings(shuffle_partitions: int | None = None) -> dict[str, str]:
    """The settings above; ``shuffle_partitions`` is the initial shuffle width
    (adaptive execution coalesces it), e.g. a few per core."""
    out = dict(RECOMMENDED_SETTINGS)
    if shuffle_partitions:
        out["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    return out
