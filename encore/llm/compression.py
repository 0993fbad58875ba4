"""Log-probability of texts by prediction by partial matching, beside a word-frequency baseline.

A byte is predicted from the bytes before it. A context that has been followed by the
byte gives its probability; otherwise the context escapes, with a probability that
grows with the number of different bytes seen after it, to the next shorter one, in which
the bytes already ruled out no longer count.

No context is left out, so the model grows with the training texts and is never held as a
whole. Contexts of up to two bytes, whose number has a bound, go to every task; the longer ones
are dealt out by their nearest three bytes. Every block of documents asks for its distinct
contexts with the byte that follows, and for its distinct words, whose counts make the baseline;
the answers meet the block's texts again, which sums them up for each document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.words import _LOWER, text_bytes, text_slices, word_hashes
from encore.session import new_folder
from encore.sources.landed import read_table

_ORDER = 5  # bytes of the longest context
_SHARED = 2  # bytes of the longest context that every task holds
_FLUSH = 1 << 24
_BLOCK = 16 << 20  # bytes of text that ask together
_END_WORD = np.uint64(0)
_PARTS = 1024  # for bytes with their contexts (from 0) and for words (from _PARTS); 2 * _PARTS are texts


def _framed(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, begin): lower-cased texts, each behind _ORDER zeros and closed by one."""
    data, offsets = text_bytes(texts)
    sizes = np.diff(offsets)
    begin = np.concatenate([[0], np.cumsum(sizes + _ORDER + 1)])
    framed = np.zeros(begin[-1], np.uint8)
    framed[np.arange(len(data)) + np.repeat(begin[:-1] + _ORDER - offsets[:-1], sizes)] = _LOWER[data]
    return framed, begin


def _codes(texts: pa.Array) -> np.ndarray:
    """Every byte with the _ORDER bytes before it, as one number; the byte itself is the lowest."""
    framed, begin = _framed(texts)
    codes = framed[_ORDER:].astype(np.uint64)
    for k in range(1, _ORDER + 1):
        codes |= framed[_ORDER - k : -k].astype(np.uint64) << np.uint64(8 * k)
    keep = np.ones(len(framed), bool)
    keep[(begin[:-1, None] + np.arange(_ORDER)).ravel()] = False
    return codes[keep[_ORDER:]]


def _mask(order: int) -> np.uint64:
    """The bits of a code that hold the byte and the ``order`` bytes before it."""
    return np.uint64((1 << 8 * (order + 1)) - 1)


def _edges(ordered: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    return np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])[: len(ordered)])


def _summed(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order with their numbers, or with the sums of ``counts``."""
    if counts is None:
        keys = np.sort(keys)
        first = _edges(keys)
        return keys[first], np.diff(np.append(first, len(keys)))
    by = np.argsort(keys, kind="stable")
    keys = keys[by]
    first = _edges(keys)
    return keys[first], np.add.reduceat(counts[by], first) if len(first) else counts


def _among(some: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(places, found): where the ``wanted`` values stand in the sorted ``some``, if they do."""
    at = np.minimum(np.searchsorted(some, wanted), len(some) - 1)
    return at, some[at] == wanted


class ByteContexts:
    """How likely bytes are after contexts of up to ``order`` bytes, from counts of codes.

    With ``shorter``, only longer contexts are built, and ``codes`` must hold all codes with
    the same bytes as theirs in the longest context of ``shorter``.
    """

    def __init__(self, codes: np.ndarray, counts: np.ndarray, order: int, shorter: ByteContexts | None = None):
        # For each length: codes, their chances, contexts, and what a byte not seen there is multiplied by.
        self.levels = list(shorter.levels) if shorter else []
        for k in range(len(self.levels), order + 1) if len(codes) else ():
            grams, n = _summed(codes & _mask(k), counts)
            first = _edges(grams >> np.uint64(8))
            kinds, total = np.diff(np.append(first, len(grams))), np.add.reduceat(n, first)
            before = np.full(len(grams), 1 / 256)
            if k:
                before = self.levels[-1][1][np.searchsorted(self.levels[-1][0], grams & _mask(k - 1))]
            # Half of every first occurrence counts as an escape. Some byte is always left for
            # it, as UTF-8 does not use them all.
            escape = 0.5 * kinds / total / (1 - np.add.reduceat(before, first))
            self.levels.append((grams, (n - 0.5) / np.repeat(total, kinds), grams[first] >> np.uint64(8), escape))

    def logs(self, codes: np.ndarray) -> np.ndarray:
        """log10 probability of each code's byte after its context."""
        chance, left = np.ones(len(codes)), np.arange(len(codes))
        for k, (grams, chances, contexts, escape) in reversed(list(enumerate(self.levels))):
            own = codes[left] & _mask(k)
            at, seen = _among(grams, own)
            chance[left[seen]] *= chances[at[seen]]
            left, own = left[~seen], own[~seen]
            at, known = _among(contexts, own >> np.uint64(8))
            chance[left[known]] *= escape[at[known]]
        chance[left] /= 256
        return np.log10(chance)


def _byte_parts(codes: np.ndarray) -> np.ndarray:
    """The part of each code, the same for all with equal three bytes before the last."""
    near = codes >> np.uint64(8) & _mask(_SHARED)
    return (near * np.uint64(0x9E3779B1) >> np.uint64(20)).astype(np.int32) % _PARTS


def _word_parts(words: np.ndarray) -> np.ndarray:
    return (words % np.uint64(_PARTS)).astype(np.int32) + _PARTS


def _words(texts: pa.Array) -> np.ndarray:
    """The words of all texts and an end for each."""
    return np.concatenate([word_hashes(texts)[0], np.full(len(texts), _END_WORD)])


def count_training(docs: DataFrame) -> DataFrame:
    """(part, key, n): how often each byte with its context (parts under _PARTS) and each word (by its
    hash) occurs in the only column of ``docs``; a text's end is the word 0."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict = {_byte_parts: [], _word_parts: []}

        def flush(parts: Callable) -> pa.RecordBatch:
            keys, counts = _summed(*(np.concatenate(some) for some in zip(*held[parts])))
            held[parts] = []
            return pa.RecordBatch.from_arrays([pa.array(parts(keys)), pa.array(keys.view(np.int64)), pa.array(counts)], ["part", "key", "n"])

        for batch in batches:
            for a, b in text_slices(batch.column(0)):
                texts = batch.column(0).slice(a, b - a)
                held[_byte_parts].append(_summed(_codes(texts)))
                held[_word_parts].append(_summed(_words(texts)))
                for parts, some in held.items():
                    if sum(len(keys) for keys, _ in some) > _FLUSH:
                        yield flush(parts)
        for parts, some in held.items():
            if some:
                yield flush(parts)

    return docs.mapInArrow(count, "part int, key long, n long").groupBy("part", "key").agg(F.sum("n").alias("n"))


def _packed(values: np.ndarray, first: np.ndarray) -> pa.Array:
    """The bytes of 8-byte ``values`` in runs that begin at ``first``."""
    bounds = (np.append(first, len(values)) * 8).astype(np.int64)
    return pa.Array.from_buffers(pa.large_binary(), len(first), [None, pa.py_buffer(bounds), pa.py_buffer(np.ascontiguousarray(values))]).cast(pa.binary())


def _asked(docs: DataFrame) -> DataFrame:
    """(part, block, items): for every block of ``docs`` (id, text) its distinct codes and words by part,
    and in one row the documents themselves."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        held: list = []

        def flush() -> Iterator[pa.RecordBatch]:
            nonlocal block
            for k, parts in enumerate((_byte_parts, _word_parts)):
                keys = _summed(np.concatenate([own[k] for own in held]))[0]
                part = parts(keys)
                by = np.argsort(part, kind="stable")
                first = _edges(part[by])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(part[by][first]), pa.array(np.full(len(first), block)), _packed(keys[by], first)], ["part", "block", "items"]
                )
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, held[0][2].schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                for own in held:
                    out.write_batch(own[2])
            # Texts have parts of their own, so that they spread over the tasks.
            place = 2 * _PARTS + hash((block >> 32, block & 0xFFFFFFFF)) % _PARTS
            yield pa.RecordBatch.from_arrays(
                [pa.array([place], pa.int32()), pa.array([block]), pa.array([sink.getvalue().to_pybytes()], pa.binary())], ["part", "block", "items"]
            )
            block += 1

        size = 0
        for batch in batches:
            for a, b in text_slices(batch.column(1)):
                own = batch.slice(a, b - a)
                codes = _codes(own.column(1))
                held.append((_summed(codes)[0], _summed(_words(own.column(1)))[0], own))
                size += len(codes)
                if size > _BLOCK:
                    yield from flush()
                    held, size = [], 0
        if held:
            yield from flush()

    return docs.mapInArrow(ask, "part int, block long, items binary")


def _answered(asked: DataFrame, counts: DataFrame, shared: Broadcast) -> DataFrame:
    """``asked`` with ``answers``: the log10 probability of every code and the count of every word."""

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, held, find = -1, [], None
        for batch in batches:
            parts = batch.column(0).to_numpy()
            first = _edges(parts)
            for a, b in zip(first.tolist(), [*first[1:].tolist(), len(parts)]):
                own = batch.slice(a, b - a)
                if parts[a] != part:
                    part, held, find = parts[a], [], None
                counted = own.column(1).null_count  # a part's counts come before its questions
                held.append([own.column(k).slice(0, counted).to_numpy(zero_copy_only=False).astype(np.int64) for k in (3, 4)])
                own = own.slice(counted)
                if not len(own):
                    continue
                answers = pa.nulls(len(own), pa.binary())
                if part < 2 * _PARTS:
                    find = find or _finder(part, held, shared.value)
                    items = own.column(2).to_pylist()
                    sizes = np.array([len(x) for x in items]) // 8
                    answers = _packed(find(np.frombuffer(b"".join(items), np.uint64)), np.cumsum(sizes) - sizes)
                yield pa.RecordBatch.from_arrays([*own.columns[:3], answers], ["part", "block", "items", "answers"])

    rows = asked.select("part", "block", "items", F.lit(None).cast("long").alias("key"), F.lit(None).cast("long").alias("n"))
    rows = rows.unionAll(counts.select("part", F.lit(None).cast("long"), F.lit(None).cast("binary"), "key", "n"))
    rows = rows.repartition("part").sortWithinPartitions("part", F.asc_nulls_first("block"))
    return rows.mapInArrow(answer, "part int, block long, items binary, answers binary")


def _finder(part: int, held: list, shared: ByteContexts) -> Callable[[np.ndarray], np.ndarray]:
    """What answers the questions of a part, from its keys and their counts."""
    keys, n = (np.concatenate(some) for some in zip(*held))
    keys = keys.view(np.uint64)
    if part < _PARTS:
        return ByteContexts(keys, n, _ORDER, shared).logs
    by = np.argsort(keys)
    keys, n = np.append(keys[by], ~np.uint64(0)), np.append(n[by], 0)

    def count(words: np.ndarray) -> np.ndarray:
        at, found = _among(keys, words)
        return np.where(found, n[at], 0).astype(np.float64)

    return count


def score_texts(docs: DataFrame, training: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score) for every row of ``docs``.

    ``score`` is the log10 probability of the whole text, A-Z lower-cased, and its end by byte
    contexts; ``base_score`` that of its words and one end mark, each by its frequency
    plus one in the rows where ``training`` holds. ``n_known`` counts the tokens that occur
    there, ``train_tokens`` all tokens there. Null texts count as empty ones. Repeated rows, and
    rows without an id, each get their row. Other columns are ignored.
    """
    spark = docs.sparkSession
    folder = new_folder(spark, "token-counts")
    count_training(docs.where(training).select(text)).write.parquet(folder)
    counts = spark.read.parquet(folder)
    words = counts.where(F.col("part") >= _PARTS)
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    whole = np.log10(total + distinct + 1)
    near = counts.where(F.col("part") < _PARTS).groupBy(F.col("key").bitwiseAND(int(_mask(_SHARED))).alias("code")).agg(F.sum("n").alias("n"))
    codes, n = (column.to_numpy() for column in near.toArrow().columns)
    shared = spark.sparkContext.broadcast(ByteContexts(codes.astype(np.uint64), n, _SHARED))

    def add(group: pa.Table) -> pa.Table:
        kinds = group["part"].to_numpy() // _PARTS

        def known(kind: int) -> tuple[np.ndarray, np.ndarray]:
            own = group.filter(pa.array(kinds == kind))
            keys, values = (np.frombuffer(b"".join(own[name].to_pylist()), t) for name, t in (("items", np.uint64), ("answers", np.float64)))
            by = np.argsort(keys)
            return keys[by], values[by]

        (codes, logs), (words, n) = known(0), known(1)
        end = n[0]  # the end is the least word, and every text has one
        found = []
        for batch in pa.ipc.open_stream(group.filter(pa.array(kinds == 2))["items"][0].as_buffer()):
            for a in range(0, len(batch), 1 << 16):
                ids, texts = batch.slice(a, 1 << 16).columns
                # A code has 48 bits: with the document below it, one sort brings equal ones together.
                own = np.sort(_codes(texts) << np.uint64(16) | np.repeat(np.arange(len(texts), dtype=np.uint64), np.diff(text_bytes(texts)[1]) + 1))
                first = _edges(own >> np.uint64(16))
                log = np.repeat(logs[np.searchsorted(codes, own[first] >> np.uint64(16))], np.diff(np.append(first, len(own))))
                score = np.bincount((own & np.uint64(0xFFFF)).astype(np.int64), log, len(texts))
                hashes, firsts = word_hashes(texts)
                seen, sizes = n[np.searchsorted(words, hashes)], np.diff(firsts)
                doc = np.repeat(np.arange(len(texts)), sizes)
                base = np.bincount(doc, np.log10(seen + 1), len(texts)) + np.log10(end + 1) - (sizes + 1) * whole
                count = np.bincount(doc, seen > 0, len(texts)).astype(np.int64) + int(end > 0)
                found.append(pa.table([ids, pa.array(sizes + 1), pa.array(count), pa.array(base), pa.array(score)], ["doc_id", "n_tokens", "n_known", "base_score", "score"]))
        return pa.concat_tables(found)

    answered = _answered(_asked(docs.select(F.col(doc_id).cast("long"), F.col(text))), counts, shared)
    result = answered.groupBy("block").applyInArrow(add, "doc_id long, n_tokens long, n_known long, base_score double, score double")
    return result.select("doc_id", "n_tokens", "n_known", F.lit(int(total)).cast("long").alias("train_tokens"), "base_score", "score")


def document_log_probability(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's log10 probability by a model that never saw a seventh of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    scored = score_texts(read_table(spark, source_dir, "documents"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
