"""Cost-balanced packing of documents into training sequences.

Attention makes a long document dearer than several short ones of the same
total length. Each document's cost is estimated as linear plus quadratic in its
tokens, and documents go, dearest first, to the sequence of lowest cost that
has token capacity left. A document that outgrows that capacity is cut there
and goes on in the next such sequence, so only the last sequence of a block
can hold padding worth mentioning.

Every task packs the documents it scans, in blocks of bounded size, so nothing
is shuffled and memory does not grow with the input.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.tokens import vocabulary_path, word_tokenizer
from encore.llm.words import text_slices
from encore.sources.landed import read_table


def balance(lengths: np.ndarray, capacity: int, quadratic: float) -> list[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, sequence, offset) of documents with ``lengths``
    tokens. A stretch as long as a sequence has one of its own."""
    pieces, sequence = [], 0
    for doc in np.flatnonzero(lengths >= capacity).tolist():
        for start in range(0, int(lengths[doc]) - capacity + 1, capacity):
            pieces.append((doc, start, capacity, sequence, 0))
            sequence += 1
    rest = lengths % capacity
    # Cost, sequence, tokens used: the heap's top is the cheapest sequence with room.
    room = [(0.0, sequence + i, 0) for i in range(-(-int(rest.sum()) // capacity))]
    for doc in np.argsort(-rest, kind="stable")[: int((rest > 0).sum())].tolist():
        start, left = int(lengths[doc] - rest[doc]), int(rest[doc])
        while left:
            cost, to, used = room[0]
            length = min(left, capacity - used)
            pieces.append((doc, start, length, to, used))
            start, left, used = start + length, left - length, used + length
            if used < capacity:
                heapq.heapreplace(room, (cost + length + quadratic * length * length, to, used))
            else:
                heapq.heappop(room)
    return pieces


def pack_documents(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", vocabulary: str | None = None,
    capacity: int = 1024, end_id: int = 0, quadratic: float = 1 / 1024, block: int = 1 << 22,
) -> DataFrame:
    """The pieces of all documents, packed into sequences of at most ``capacity`` tokens:
    doc_id, start (tokens of the document before the piece), length, doc_tokens,
    sequence_id, offset (tokens of the sequence before the piece) and ids (the piece's
    token ids as little-endian unsigned 32-bit integers).

    A document's tokens are those of its text by the ``vocabulary`` file, then
    ``end_id``; a null or empty text has only that one. Repeated rows and rows without
    an id are packed like any other; other columns of ``docs`` are ignored. A token costs
    1 and a piece of n tokens another ``quadratic`` * n * n. A task packs about ``block``
    tokens at once. The rows of a partition must come in the same order when it is read
    again, as those of stored tables do: sequence ids derive from it.
    """
    vocabulary = vocabulary or vocabulary_path()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_tokenizer(vocabulary).encode
        next_id = TaskContext.get().partitionId() << 36
        names: list[pa.Array] = []
        held: list[np.ndarray] = []
        sizes: list[np.ndarray] = []
        total = 0

        def flush() -> Iterator[pa.RecordBatch]:
            nonlocal next_id
            docs_ids, ids, lengths = pa.concat_arrays(names), np.concatenate(held), np.concatenate(sizes)
            firsts = np.concatenate([[0], np.cumsum(lengths)])
            pieces = np.array(balance(lengths, capacity, quadratic), np.int64)
            for some in np.array_split(pieces, -(-len(pieces) // 4096)):
                doc, start, length, sequence, offset = some.T
                bounds = np.concatenate([[0], np.cumsum(length)])
                own = ids[np.repeat(firsts[doc] + start - bounds[:-1], length) + np.arange(bounds[-1])]
                binary = pa.Array.from_buffers(
                    pa.binary(), len(some), [None, pa.py_buffer((bounds * 4).astype(np.int32)), pa.py_buffer(own.astype("<u4"))]
                )
                columns = [docs_ids.take(pa.array(doc)), start, length, lengths[doc], sequence + next_id, offset, binary]
                yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names=fields)
            next_id += int(pieces[:, 3].max()) + 1

        fields = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
        for batch in batches:
            for a, b in text_slices(batch.column(1)):
                ids, firsts = encode(batch.column(1).slice(a, b - a))
                held.append(np.insert(ids, firsts[1:], end_id))
                sizes.append(np.diff(firsts) + 1)
                names.append(batch.column(0).slice(a, b - a))
                total += len(held[-1])
                if total >= block:
                    yield from flush()
                    names, held, sizes, total = [], [], [], 0
        if total:
            yield from flush()

    schema = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
    return docs.select(F.col(doc_id).cast("long"), F.col(text)).mapInArrow(pack, schema)


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 1024 tokens, with a checksum of its ids."""
    pieces = pack_documents(read_table(spark, source_dir, "documents"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
