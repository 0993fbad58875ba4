"""Training documents that contain benchmark items, as they are or edited.

Passages are found by seeds, word n-grams that a document shares with an item. Every
n-gram of an item is one, however common. Around a seed, the document's words are aligned
with the item's by Smith-Waterman, which tolerates replaced, missing and added words, and
the score is held against that of a perfect copy. Where too few of the item's words stand
to reach the score in any order, no alignment is needed. Items are handled in blocks of
bounded size against all documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.words import ngram_hashes, text_slices, word_hashes
from encore.sources.landed import read_table

_MATCH, _OTHER, _GAP = 2, -1, -1  # scores of an equal word, a replaced word and a gap


def align(item: np.ndarray, words: np.ndarray) -> tuple[int, int]:
    """The best local alignment's score, and where it ends in ``words`` (exclusive)."""
    gaps = np.arange(len(words) + 1) * _GAP
    row = np.zeros(len(words) + 1, np.int64)
    best, end = 0, 0
    for word in item:
        step = np.maximum(row + _GAP, 0)
        step[1:] = np.maximum(step[1:], row[:-1] + np.where(words == word, _MATCH, _OTHER))
        row = np.maximum.accumulate(step - gaps) + gaps  # gaps of any length from the left
        at = int(row.argmax())
        if row[at] > best:
            best, end = int(row[at]), at
    return best, end


def _item_blocks(items: DataFrame, size: int) -> Iterator[list[tuple[int, str]]]:
    """The items in blocks of about ``size`` characters."""
    block, held = [], 0
    for row in items.toLocalIterator():
        block.append((row[0], row[1]))
        held += len(row[1])
        if held >= size:
            yield block
            block, held = [], 0
    if block:
        yield block


def find_benchmark_passages(
    docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id",
    item_text: str = "text", seed_words: int = 4, min_score: float = 0.5, block_chars: int = 8 << 20,
) -> DataFrame:
    """(doc_id, item_id, score, last_word) for every document that holds a passage like an item.

    ``score`` is that of the best alignment as a share of a perfect copy's, ``min_score`` or more;
    ``last_word`` is the number of the passage's last word in the document, from 0. An item
    is looked up by all its n-grams of ``seed_words`` words. Items without text or with fewer than
    2 * ``seed_words`` words are too short to tell from chance and match nothing, as do null and empty documents. Repeated documents or items give repeated
    rows; an empty table on either side gives none. Other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    items = items.select(F.col(item_id).cast("long"), F.col(item_text)).where(F.col(item_text).isNotNull())
    schema = "doc_id long, item_id long, score double, last_word long"
    found = spark.createDataFrame([], schema)
    for block in _item_blocks(items, block_chars):
        words, firsts = word_hashes(pa.array([t for _, t in block], pa.large_string()))
        entries = [(i, words[a:b]) for (i, _), a, b in zip(block, firsts[:-1], firsts[1:]) if b - a >= 2 * seed_words]
        if entries:
            found = found.unionAll(_passages(docs, entries, seed_words, min_score, schema))
    return found


def _passages(
    docs: DataFrame, entries: list[tuple[int, np.ndarray]], n: int, min_score: float, schema: str,
) -> DataFrame:
    """The passages like one block of items, given as (id, word hashes)."""
    grams = [np.unique(ngram_hashes(words, n)) for _, words in entries]
    pairs = np.stack([np.concatenate(grams), np.repeat(np.arange(len(grams), dtype=np.uint64), [len(own) for own in grams])])
    pairs = pairs[:, np.argsort(pairs[0], kind="stable")]
    seeds, first = np.unique(pairs[0], return_index=True)
    owners, first = pairs[1].astype(np.int64), np.append(first, pairs.shape[1])

    def among(found: np.ndarray, some: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(positions in ``found`` of values among sorted ``some``, their places there)."""
        at = np.minimum(np.searchsorted(some, found), len(some) - 1)
        hits = np.flatnonzero(some[at] == found)
        return hits, at[hits]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in text_slices(batch.column(1)):
                words, firsts = word_hashes(batch.column(1).slice(a, b - a))
                at, seed = among(ngram_hashes(words, n), seeds)
                doc = np.searchsorted(firsts, at, "right") - 1
                inside = at + n <= firsts[doc + 1]  # an n-gram must not run into the next text
                rows: dict[tuple[int, int], tuple[float, int]] = {}
                until: dict[tuple[int, int], int] = {}
                for d, p, s in zip(doc[inside].tolist(), at[inside].tolist(), seed[inside].tolist()):
                    for k in owners[first[s] : first[s + 1]].tolist():
                        if until.get((d, k), -1) > p:
                            continue  # this stretch has been aligned
                        item = entries[k][1]
                        # Up to an item's length ahead no seed is looked at again, so the stretch reaches as far past that.
                        lo, hi = max(firsts[d], p - 2 * len(item)), min(firsts[d + 1], p + 3 * len(item))
                        until[d, k] = p + len(item)
                        if np.isin(item, words[lo:hi]).sum() < min_score * len(item):
                            continue  # equal words alone add to a score
                        score, end = align(item, words[lo:hi])
                        score /= _MATCH * len(item)
                        if score >= min_score and score > rows.get((d, k), (0.0, 0))[0]:
                            rows[d, k] = score, int(lo + end - 1 - firsts[d])
                ids = batch.column(0).slice(a, b - a)
                yield pa.RecordBatch.from_arrays(
                    [
                        ids.take(pa.array([d for d, _ in rows], pa.int64())), pa.array([entries[k][0] for _, k in rows], pa.int64()),
                        pa.array([s for s, _ in rows.values()], pa.float64()), pa.array([w for _, w in rows.values()], pa.int64()),
                    ],
                    names=["doc_id", "item_id", "score", "last_word"],
                )

    return docs.mapInArrow(search, schema)


def benchmark_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document that holds a passage like an item of the benchmark, and the item."""
    return find_benchmark_passages(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))
