"""Token sequences in a fixed pseudo-random order, as fixed-stride binary shards.

A keyed Feistel network permutes the numbers of all sequences: it is a bijection
on a power of four, and a number that lands outside the sequences is permuted
again until it lands inside (cycle-walking). Every sequence thus knows its place
in the training order without a sort, and a shard holds one range of places.

A record is 16 bytes of origin (the document that its first token comes from and
that token's position there, little-endian 64-bit), the ids (unsigned 16-bit), and
8 zero bytes. All records have the same length, so place p lies in shard
``p // per_shard`` at byte ``p % per_shard * stride``: training reads shards from
front to back and resumes at any place with one seek.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.tokens import vocabulary_path, word_tokenizer
from encore.llm.words import mix, text_slices
from encore.session import new_folder
from encore.sources.landed import read_table

_END = 8  # zero bytes after each record
_NO_DOCUMENT = -1


def permute(numbers: np.ndarray, count: int, key: int, rounds: int = 6) -> np.ndarray:
    """The places of ``numbers`` in a keyed permutation of 0 to ``count`` - 1."""
    half = np.uint64(max(1, -(-(count - 1).bit_length() // 2)))
    low = (np.uint64(1) << half) - np.uint64(1)
    keys = mix(np.arange(1, rounds + 1, dtype=np.uint64) + np.uint64(key % (1 << 64)))
    out = numbers.astype(np.uint64)
    outside = np.arange(len(out))
    while len(outside):
        x = out[outside]
        left, right = x >> half, x & low
        for k in keys:
            left, right = right, left ^ (mix(right + k) & low)
        out[outside] = x = left << half | right
        outside = outside[x >= count]
    return out.astype(np.int64)


def stride(length: int) -> int:
    """Bytes from one record to the next."""
    return 16 + 2 * length + _END


def _streams(docs: DataFrame, vocabulary: str, length: int, end_id: int, use, schema: str) -> DataFrame:
    """Join the documents of each partition into one stream of ids and hand ``use`` the
    task's number and an iterator of blocks (origins, positions, ids) of whole sequences."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_tokenizer(vocabulary).encode

        def blocks() -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
            rest = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint16)]
            for batch in batches:
                owners = batch.column(0).fill_null(_NO_DOCUMENT).to_numpy(zero_copy_only=False)
                for a, b in text_slices(batch.column(1), 2 << 20):
                    ids, firsts = encode(batch.column(1).slice(a, b - a))
                    sizes = np.diff(firsts) + 1
                    ends = np.cumsum(sizes)
                    # The documents in which whole sequences begin, found by token position.
                    ids = np.concatenate([rest[2], np.insert(ids, firsts[1:], end_id)])
                    shift = len(rest[2])
                    heads = np.arange(0, len(ids), length)
                    doc = np.searchsorted(ends + shift, heads, "right")
                    fresh = heads >= shift
                    owner = np.where(fresh, owners[a:b][np.minimum(doc, b - a - 1)], rest[0][:1] if shift else 0)
                    place = np.where(fresh, heads - shift - (ends - sizes)[np.minimum(doc, b - a - 1)], rest[1][:1] if shift else 0)
                    whole = len(ids) // length
                    if whole:
                        yield owner[:whole], place[:whole], ids[: whole * length].reshape(whole, length)
                    rest = [owner[whole:], place[whole:], ids[whole * length :]]
            if len(rest[2]):
                padded = np.full((1, length), end_id, np.uint16)
                padded[0, : len(rest[2])] = rest[2]
                yield rest[0][:1], rest[1][:1], padded

        yield from use(TaskContext.get().partitionId(), blocks())

    return docs.mapInArrow(run, schema)


def write_training_order(
    docs: DataFrame, folder: str, doc_id: str = "doc_id", text: str = "text", vocabulary: str | None = None,
    length: int = 1024, per_shard: int = 8192, key: int = 1, end_id: int = 0,
) -> int:
    """Write all documents as token sequences in the order that ``key`` fixes, and return
    how many sequences there are.

    Each text's ids are followed by ``end_id`` (null and empty texts have only that one);
    the documents of an input partition follow one another and are cut every ``length``
    ids, the last sequence of a partition being filled up with ``end_id``. The shards lie in
    ``folder``/shard=N. Repeated rows are written as often as they come; documents without an
    id have the origin -1. An empty table gives no shards. The vocabulary must fit 16 bits.

    ``docs`` is read twice, to count and to write, which costs less than keeping the ids of
    the whole corpus; its partitions must be the same both times, as those of stored
    tables are. A partition that changed fails the job.
    """
    vocabulary = vocabulary or vocabulary_path()
    docs = docs.select(F.col(doc_id).cast("long"), F.col(text))

    def count(task: int, blocks) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_pydict({"task": [task], "sequences": [sum(len(ids) for _, _, ids in blocks)]})

    rows = _streams(docs, vocabulary, length, end_id, count, "task long, sequences long").collect()  # a row per task
    first, total = {}, 0
    for task, sequences in sorted((r["task"], r["sequences"]) for r in rows):
        first[task] = total, total + sequences
        total += sequences

    def place(task: int, blocks) -> Iterator[pa.RecordBatch]:
        number, last = first[task]
        for owner, start, ids in blocks:
            slots = permute(np.arange(number, number + len(ids)), total, key)
            number += len(ids)
            record = np.concatenate(
                [np.stack([owner, start], 1).astype("<i8").view(np.uint8), np.ascontiguousarray(ids, "<u2").view(np.uint8)], 1
            )
            bounds = np.arange(len(ids) + 1, dtype=np.int32) * record.shape[1]
            binary = pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(bounds), pa.py_buffer(record)])
            yield pa.RecordBatch.from_arrays([pa.array(slots), binary], names=["slot", "record"])
        if number != last:
            raise RuntimeError("the documents of a partition changed between counting and writing")

    placed = _streams(docs, vocabulary, length, end_id, place, "slot long, record binary")
    shard = F.floor(F.col("slot") / per_shard).cast("int")
    (
        placed.withColumn("shard", shard)
        .repartitionById(max(1, -(-total // per_shard)), F.col("shard"))
        .sortWithinPartitions("shard", "slot")
        # A text file takes the bytes as they are, on any file system Spark can write to.
        .select("shard", F.col("record").cast("string").alias("value"))
        .write.partitionBy("shard").text(folder, lineSep="\0" * _END)
    )
    return total


def read_training_order(spark: SparkSession, folder: str, length: int = 1024, per_shard: int = 8192) -> DataFrame:
    """The records of a folder written above: slot, shard, record (place in the shard),
    doc_id and start (where the first token comes from; null without a document id) and ids
    (little-endian unsigned 16-bit)."""
    size = stride(length)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                records = np.frombuffer(content.as_buffer(), np.uint8).reshape(-1, size)
                for a in range(0, len(records), 1024):
                    some = records[a : a + 1024]
                    origin = np.ascontiguousarray(some[:, :16]).view("<i8")
                    record = np.arange(a, a + len(some))
                    ids = np.ascontiguousarray(some[:, 16:-_END])
                    bounds = np.arange(len(some) + 1, dtype=np.int32) * ids.shape[1]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(record + shard * per_shard), pa.array(np.full(len(some), shard)), pa.array(record),
                            pa.array(origin[:, 0], mask=origin[:, 0] == _NO_DOCUMENT), pa.array(origin[:, 1]),
                            pa.Array.from_buffers(pa.binary(), len(some), [None, pa.py_buffer(bounds), pa.py_buffer(ids)]),
                        ],
                        names=["slot", "shard", "record", "doc_id", "start", "ids"],
                    )

    files = spark.read.format("binaryFile").load(folder)
    return files.select(F.col("shard").cast("long"), "content").mapInArrow(
        cut, "slot long, shard long, record long, doc_id long, start long, ids binary"
    )


def training_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all documents in training order under the shared folder and list the records
    as they were written, with a checksum of each one's ids."""
    folder = new_folder(spark, "training-order")
    docs = read_table(spark, source_dir, "documents")
    if write_training_order(docs, folder) == 0:
        return spark.createDataFrame([], "slot long, shard long, record long, doc_id long, start long, ids_crc32 long")
    return read_training_order(spark, folder).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
