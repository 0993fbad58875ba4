"""The warehouse: seven Parquet tables written with their layout and checks.

Tables are external Parquet tables registered in the session catalog under a
database of their own, with data in a *generation* folder under the
warehouse root. A reset starts a new generation folder instead of deleting
files, so earlier loads are never removed by this library.

Each append writes a new partition (``commit_id``) of its table, and one entry
in the durable log ``<root>/_log`` publishes it. Readers see published
partitions only, so what an interrupted append leaves behind never counts, and
a step that the log names is never written again. Nothing is inferred from row
counts: appends to a table that already holds rows keep all of both.

Layout on write:

* sort keys: rows are range-partitioned and sorted on the key, so every
  written file is sorted and files overlap at most in their end values;
* ``songs`` is bucketed by ``artist_id`` and sorted by ``song_id``, one file per
  bucket and append, so all songs of an artist share one bucket;
* ``songplays`` gets a unique bigint ``songplay_id`` on every append, from a range that the log
  reserves for it, so no stored id is read;
* NOT NULL keys are checked inside the write, failing the insert.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.operators.keys import require_not_null, with_surrogate_ids
from encore.operators.repeated_text import number_texts, pack, unpack
from encore.schemas import ALL_TABLES, BY_NAME, COUNT_ORDER, SONGPLAYS, TableSpec
from encore.session import new_folder
from encore.sources import files

LOG_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("generation", T.StringType()),
    T.StructField("step", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("commit_id", T.StringType()),
    T.StructField("at", T.DoubleType()),
    T.StructField("last_id", T.LongType()),  # the highest songplay_id reserved so far
])


# Long texts of the fact, of which there are few: they stay out of its shuffles.
PLAY_TEXTS = ["location", "user_agent"]

# The partition column that names the append a row came with.
COMMIT = "commit_id"


def log_folder(spark: SparkSession, root: str) -> tuple[str, int]:
    """The folder of the current log and its number. Each summary starts a folder with the next
    number, so the last one is found by a few lookups, however many there are."""
    def there(n: int) -> bool:
        return files.exists(spark, f"{root}/_log-{n}/_SUCCESS")

    n, step = 0, 1
    while there(n + step):
        n, step = n + step, step * 2
    while step > 1:
        step //= 2
        n += step if there(n + step) else 0
    return (f"{root}/_log-{n}" if n else f"{root}/_log"), n


def read_log(spark: SparkSession, root: str) -> list[dict]:
    """Entries of the warehouse at ``root`` that are in force, in order; none where there is no warehouse."""
    try:
        rows = set(spark.read.schema(LOG_SCHEMA).json(log_folder(spark, root)[0]).collect())
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    return sorted((r.asDict() for r in rows), key=lambda r: r["seq"])


def commits(log: list[dict], generation: str, kind: str, table: str) -> list[str]:
    """The appends to ``table`` in a generation that nothing has replaced."""
    mine = [e for e in log if e["table_name"] == table and e["generation"] == generation]
    replaced = {e["commit_id"] for e in mine if e["kind"] == "replaced"}
    return [e["commit_id"] for e in mine if e["kind"] == kind and e["commit_id"] not in replaced]


def stored_counts(spark: SparkSession, root: str) -> DataFrame:
    """(table_name, rows) of the seven tables of the warehouse at ``root``, read from its
    published files alone: nothing is created, registered or changed. Fails where there is
    no warehouse or a table's files are missing."""
    root = root.rstrip("/")
    log = read_log(spark, root)
    if not log:
        raise FileNotFoundError(f"no warehouse at {root}")
    generation = [e["generation"] for e in log if e["kind"] == "reset"][-1]
    out = None
    for table in COUNT_ORDER:
        folders = [f"{root}/{generation}/{table}/{COMMIT}={c}" for c in commits(log, generation, "table", table)]
        schema = BY_NAME[table].schema
        rows = spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)
        count = rows.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(table).alias("table_name"), "rows")
        out = out.unionByName(count) if out else count
    return out


class Warehouse:
    """The seven tables of one warehouse root.

    ``Warehouse(spark)`` opens a new, empty warehouse under the session's
    shared folder; ``Warehouse(spark, root)`` reopens one, re-registering its
    current tables (the step log says which generation is current). Where
    ``root`` holds none yet, one is created, or with ``create=False`` this fails.
    """

    def __init__(self, spark: SparkSession, root: str | None = None, buckets: int = 8, create: bool = True):
        self.spark = spark
        fresh = root is None
        self.root = (root or new_folder(spark, "warehouse")).rstrip("/")
        self.buckets = buckets
        # A new folder has no log and its database no tables yet.
        self._entries = [] if fresh else read_log(spark, self.root)
        self._fresh = fresh
        self._summed_up = not fresh
        self.created = not self._entries
        if self.created and not create:
            raise FileNotFoundError(f"no warehouse at {self.root}")
        self.database = "encore_" + uuid.uuid5(uuid.NAMESPACE_URL, self.root).hex[:16]
        # The database folder lives in the shared root too, not in the session's
        # default warehouse folder (a working directory on a local run).
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION '{self.root}/_database'")
        resets = [r for r in self.log() if r["kind"] == "reset"]
        if resets:
            self.generation = resets[-1]["generation"]
            self._register_all(replace=True)
        else:
            self.generation = None
            self.reset()

    # ----- step log -------------------------------------------------------
    def log(self) -> list[dict]:
        """Log entries in force, in order: read once when the warehouse is
        opened, then kept up to date by this object's own changes."""
        return list(self._entries)

    def _publish(self, entries: list[dict]) -> None:
        """Write log entries that come into effect together, as one file."""
        common = {"seq": time.time_ns(), "generation": self.generation, "at": time.time()}
        rows = [dict.fromkeys(LOG_SCHEMA.names) | common | e for e in entries]
        (self.spark.createDataFrame([tuple(r.values()) for r in rows], LOG_SCHEMA).coalesce(1)
         .write.mode("append").json(log_folder(self.spark, self.root)[0]))
        self._entries += rows

    def _append_log(self, kind: str, step: str | None = None, table: str | None = None,
                    commit_id: str | None = None, last_id: int | None = None) -> None:
        self._publish([{"kind": kind, "step": step, "table_name": table, "commit_id": commit_id, "last_id": last_id}])

    def _commits(self, kind: str, table: str) -> list[str]:
        return commits(self._entries, self.generation, kind, table)

    def committed_steps(self) -> set[str]:
        """Names of the steps committed since the last reset, but for those that a summary has archived."""
        return {e["step"] for e in self._entries if e["step"] and e["generation"] == self.generation}

    def has_step(self, step: str) -> bool:
        """Whether the step has been committed since the last reset."""
        if step in self.committed_steps():
            return True
        folder, n = log_folder(self.spark, self.root) if self._summed_up else ("", 0)
        if not n:
            return False
        archive = self.spark.read.parquet(f"{folder}/_steps")
        return not archive.where((F.col("step") == step) & (F.col("generation") == self.generation)).isEmpty()

    def sum_up_log(self) -> None:
        """Start a new log with what is in force. Step names go to an archive that is only searched
        when a step is asked for that the log lacks."""
        self.remove_replaced()
        folder, n = log_folder(self.spark, self.root)
        steps = self.spark.createDataFrame(sorted((self.generation, s) for s in self.committed_steps()), "generation string, step string")
        if n:
            steps = steps.unionAll(self.spark.read.parquet(f"{folder}/_steps").where(F.col("generation") == self.generation))
        live = {c for e in self._entries if e["table_name"] for kind in ("table", "output") for c in self._commits(kind, e["table_name"])}
        left = {e["commit_id"] for e in self._entries if e["kind"] == "replaced" and not self._gone(e)}
        last = [e for e in self._entries if e["kind"] == "reset"][-1] | {"last_id": self._last_id()}
        kept = [last] + [e | {"step": None} for e in self._entries if e["commit_id"] in live | left]
        to = f"{self.root}/_log-{n + 1}"
        steps.coalesce(1).sortWithinPartitions("step").write.mode("overwrite").parquet(f"{to}/_steps")
        self.spark.createDataFrame([tuple(e[c] for c in LOG_SCHEMA.names) for e in kept], LOG_SCHEMA).coalesce(1).write.mode("append").json(to)
        self._entries, self._summed_up = kept, True

    # ----- tables ---------------------------------------------------------
    def name(self, table: str) -> str:
        return f"{self.database}.`{table}`"

    def location(self, table: str) -> str:
        return f"{self.root}/{self.generation}/{table}"

    def _buckets_of(self, spec: TableSpec) -> str:
        if not spec.bucket_key:
            return ""
        sort = f" SORTED BY ({spec.sort_key})" if spec.sort_key else ""
        return f" CLUSTERED BY ({spec.bucket_key}){sort} INTO {self.buckets} BUCKETS"

    def _register(self, spec: TableSpec, replace: bool = False) -> None:
        if replace:
            # External table: dropping the definition leaves the files in place.
            self.spark.sql(f"DROP TABLE IF EXISTS {self.name(spec.name)}")
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name(spec.name)} ({spec.ddl()}, {COMMIT} STRING) USING parquet"
            f" PARTITIONED BY ({COMMIT}){self._buckets_of(spec)} LOCATION '{self.location(spec.name)}'"
        )
        published = " ".join(f"PARTITION ({COMMIT}='{c}')" for c in self._commits("table", spec.name))
        if published:
            self.spark.sql(f"ALTER TABLE {self.name(spec.name)} ADD IF NOT EXISTS {published}")

    def _register_all(self, replace: bool = False) -> None:
        for spec in ALL_TABLES:
            self._register(spec, replace=replace and not self._fresh)
        self._fresh = False

    def reset(self) -> None:
        """Drop and recreate all seven tables, empty, in a new generation folder."""
        self.generation = "g" + uuid.uuid4().hex[:12]
        self._register_all(replace=True)
        self._append_log("reset")

    def table(self, table: str, appends: bool = False) -> DataFrame:
        """Read a table; a missing table raises.

        The file listing is refreshed first: streaming writes go through the
        stream's own session, which leaves this session's listing stale.
        """
        self.spark.catalog.refreshTable(self.name(table))
        rows = self.spark.table(self.name(table))
        return rows if appends else rows.drop(COMMIT)

    def count(self, table: str) -> int:
        return self.table(table).count()

    # ----- writes ---------------------------------------------------------
    def prepare(self, table: str, rows: DataFrame, spread: str | None = None,
                restore: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
        """Rows cast to the table's columns, checked and laid out for the write. ``restore``
        gives them values that were left out of the shuffle by sort key.

        ``spread`` names a further column of ``rows`` that splits a sort key with very
        many rows over several files; it is not written.
        """
        spec = BY_NAME[table]
        cols = [c for c in spec.names if c != "songplay_id"] if spec is SONGPLAYS else spec.names
        typed = rows.select([F.col(c).cast(spec.schema[c].dataType).alias(c) for c in cols]
                            + ([F.col(spread).alias("_spread")] if spread else []))
        if spec.not_null:
            typed = require_not_null(typed, spec.not_null, spec.name)
        if spec.sort_key and not spec.bucket_key:
            key = F.col(spec.sort_key).asc_nulls_first()
            typed = typed.repartitionByRange(*[key, "_spread"] if spread else [key])
            typed = (restore(typed) if restore else typed).sortWithinPartitions(key)
        if spec.bucket_key:
            typed = typed.repartition(self.buckets, spec.bucket_key)
        if spec is SONGPLAYS:
            typed = with_surrogate_ids(typed, "songplay_id", self._last_id())
        return typed.select(*spec.names)

    def _last_id(self) -> int:
        """The highest songplay_id that any append so far can have given out."""
        known = [e["last_id"] for e in self._entries if e["generation"] == self.generation and e["last_id"] is not None]
        if known:
            return max(known)
        if not self._commits("table", "songplays"):
            return 0
        return int(self.table("songplays").agg(F.max("songplay_id")).first()[0] or 0)  # a log without such ranges

    def _reserved(self, spark: SparkSession) -> int:
        """The end of the next append's range: 2**33 ids for each partition that it can have."""
        widths = [spark.conf.get("spark.sql.shuffle.partitions"), spark.conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum", None)]
        return self._last_id() + (max(int(w) for w in widths if w) << 33)

    def append(self, table: str, rows: DataFrame, step: str | None = None, spread: str | None = None,
               restore: Callable[[DataFrame], DataFrame] | None = None) -> None:
        """Append ``rows`` to ``table``, all or nothing; a ``step`` committed before is skipped.

        Range partitioning on a sort key first samples its input, which runs
        the whole upstream plan. For the fact that is a large join, so its rows are kept
        (memory, spilling to disk) for the write; other inputs are cheaper to read again.
        """
        if step and self.has_step(step):
            return
        kept = BY_NAME[table] is SONGPLAYS
        source = rows.persist(StorageLevel.MEMORY_AND_DISK) if kept else rows
        commit = uuid.uuid4().hex
        partition = f"PARTITION ({COMMIT}='{commit}')"
        last_id = self._reserved(rows.sparkSession) if kept else None
        try:
            # A streaming batch belongs to its stream's session, which shares this one's tables.
            rows.sparkSession.sql(f"INSERT INTO {self.name(table)} {partition} SELECT * FROM {{rows}}",
                                  rows=self.prepare(table, source, spread, restore))
            files.written(self._folder("table", table, commit))
            try:
                self._append_log("table", step, table, commit, last_id)
            except Exception:
                # Unpublish: only the definition goes, the files of an external table stay.
                self.spark.sql(f"ALTER TABLE {self.name(table)} DROP IF EXISTS {partition}")
                raise
        finally:
            if kept:
                source.unpersist()

    # ----- replacing stored rows -------------------------------------------
    def _folder(self, kind: str, name: str, commit: str) -> str:
        if kind == "table":
            return f"{self.location(name)}/{COMMIT}={commit}"
        return f"{self.root}/{self.generation}/_outputs/{name}/{commit}"

    def appends(self, table: str) -> DataFrame:
        """The table with the column ``commit_id``, which names the append that a row came with."""
        return self.table(table, appends=True)

    def stored_appends(self, name: str, kind: str = "table") -> dict[str, str]:
        """The folder of each append that a table, or an output by kind "output", consists of, in order."""
        return {c: self._folder(kind, name, c) for c in self._commits(kind, name)}

    def _store(self, spec: TableSpec, rows: DataFrame, parts: int | None) -> str:
        """Write complete rows in the table's layout, unpublished, as ``parts`` files if given."""
        commit = uuid.uuid4().hex
        folder, unpublished = self._folder("table", spec.name, commit), f"{self.database}.`_{commit}`"
        rows = rows.select(*spec.names)
        width = [parts] if parts else []
        scratch = files.Scratch(self.spark)
        texts = number_texts(rows, PLAY_TEXTS, scratch) if spec is SONGPLAYS else None
        if spec.bucket_key:
            rows = rows.repartition(self.buckets, spec.bucket_key)
        elif spec.sort_key:
            # Rows of one key may lie in several files; a hash of the whole row tells them apart.
            key = F.col(spec.sort_key).asc_nulls_first()
            rows = pack(rows, texts, PLAY_TEXTS) if texts else rows
            rows = rows.repartitionByRange(*width, key, F.xxhash64(*spec.names))
            rows = (unpack(rows, texts, PLAY_TEXTS) if texts else rows).sortWithinPartitions(key)
        elif parts:
            rows = rows.repartition(parts)
        self.spark.sql(f"CREATE TABLE {unpublished} ({spec.ddl()}) USING parquet{self._buckets_of(spec)} LOCATION '{folder}'")
        try:
            files.written(folder)
            self.spark.sql(f"INSERT INTO {unpublished} SELECT * FROM {{rows}}", rows=rows)
        finally:
            self.spark.sql(f"DROP TABLE {unpublished}")  # the definition alone; its files stay
            scratch.remove()
        return commit

    def replace(self, changes: dict[str, tuple[list[str], DataFrame]], parts: int | None = None) -> None:
        """Put other rows in the place of whole appends: ``changes`` has, for each table, the appends that
        go and the rows (all columns) that come. All tables change together or none does."""
        stored = {table: self._store(BY_NAME[table], rows, parts) for table, (_, rows) in changes.items()}
        last_id = self._last_id()
        self._publish([
            *({"kind": "table", "table_name": t, "commit_id": c, "last_id": last_id if t == SONGPLAYS.name else None} for t, c in stored.items()),
            *({"kind": "replaced", "table_name": t, "commit_id": c} for t, (gone, _) in changes.items() for c in gone),
        ])
        for table, (gone, _) in changes.items():
            drop = ", ".join(f"PARTITION ({COMMIT}='{c}')" for c in gone)
            self.spark.sql(f"ALTER TABLE {self.name(table)} ADD IF NOT EXISTS PARTITION ({COMMIT}='{stored[table]}')")
            if drop:
                self.spark.sql(f"ALTER TABLE {self.name(table)} DROP IF EXISTS {drop}")
        self.remove_replaced()

    def _gone(self, entry: dict) -> bool:
        return all(files.remove(self.spark, self._folder(kind, entry["table_name"], entry["commit_id"])) for kind in ("table", "output"))

    def remove_replaced(self) -> list[str]:
        """Remove the files of replaced appends, also those that an interrupted change has left. Folders
        that another process wrote are not touched but returned, for the warehouse's owner to remove."""
        replaced = [e for e in self._entries if e["kind"] == "replaced" and e["generation"] == self.generation]
        left = [e for e in replaced if not self._gone(e)]
        found = [self._folder(kind, e["table_name"], e["commit_id"]) for e in left for kind in ("table", "output")]
        return [f for f in found if files.exists(self.spark, f)]

    # ----- other outputs --------------------------------------------------
    def append_output(self, name: str, rows: DataFrame, step: str | None = None) -> None:
        """Append to an output of any columns (rejected records, changelogs), all or
        nothing; a ``step`` committed before is skipped."""
        if not (step and self.has_step(step)):
            self.change_outputs({name: rows}, step=step)

    def change_outputs(self, appended: dict[str, DataFrame], replaced: dict[str, DataFrame] | None = None,
                       step: str | None = None) -> None:
        """Append to some outputs and give others new content, all together or not at all. New
        content may be computed from the old."""
        entries, replaced = [], replaced or {}
        for name, rows in [*appended.items(), *replaced.items()]:
            commit = uuid.uuid4().hex
            folder = self._folder("output", name, commit)
            files.written(folder)
            rows.write.parquet(folder)
            entries.append({"kind": "output", "step": step, "table_name": name, "commit_id": commit})
        entries += [{"kind": "replaced", "table_name": name, "commit_id": c} for name in replaced for c in self._commits("output", name)]
        self._publish(entries)
        if replaced:
            self.remove_replaced()

    def output(self, name: str) -> DataFrame | None:
        """All committed rows of an output; None before its first append."""
        folders = [self._folder("output", name, c) for c in self._commits("output", name)]
        return self.spark.read.parquet(*folders) if folders else None

    # ----- reports --------------------------------------------------------
    def counts(self, tables: tuple[str, ...] = COUNT_ORDER) -> DataFrame:
        """(table_name, rows) for each table; a missing table fails."""
        parts = [
            self.table(t).agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
            .select(F.lit(t).alias("table_name"), "rows")
            for t in tables
        ]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def describe(self) -> str:
        return json.dumps({"root": self.root, "generation": self.generation, "database": self.database})
