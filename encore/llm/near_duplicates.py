"""Near-duplicate documents: a grouped join on pieces of their word shingle sets.

Two documents link when the Jaccard similarity of their shingle sets reaches a
threshold. Such sets differ in few elements, so when all possible elements are dealt
into somewhat more ranges than that, both sets have the same elements in one of the
ranges. The elements in a range are the key that documents meet by: unrelated texts share
many single shingles but hardly ever all those of a range, however large the corpus.
Very common elements are left out of the ranges. A set with too few others also
probes with its prefix, the rarest few elements in one global order, of which
similar sets share one.

Documents with the same keys and size form one group, so thousands of copies probe the
join as one. Groups that share a key are drawn together by links between neighbours
(never as pairs), and the members of what hangs together are
verified exactly, in blocks of bounded size, by a set comparison that a parity
signature spares most pairs. Blocks report a spanning forest of the links they
find, so the output grows with the documents and not with their pairs.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.components import connected_components
from encore.llm.words import mix, ngram_hashes, shingle_sets, text_slices, word_hashes
from encore.session import ensure_checkpoint_dir
from encore.sources.landed import read_table

_CELLS = 1 << 16  # counters in one block of a frequency table
_HOT = 4096  # the count from which an element is taken to be very common


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
    return pa.ListArray.from_arrays(ends, pa.array(np.concatenate(arrays)))


def _count_blocks(cells: np.ndarray) -> Iterator[tuple[int, bytes]]:
    """(block, counts) of the counters that ``cells`` names, each block deflated."""
    cells, counts = np.unique(cells, return_counts=True)
    blocks = cells // _CELLS
    for first in np.flatnonzero(np.diff(blocks, prepend=-1)):
        last = np.searchsorted(blocks, blocks[first], "right")
        dense = np.zeros(_CELLS, np.uint32)
        dense[cells[first:last] % _CELLS] = counts[first:last]
        yield int(blocks[first]), zlib.compress(dense.tobytes(), 1)


def hash_counts(df: DataFrame, hashes: Callable[[pa.Array], Iterator[np.ndarray]], bits: int) -> np.ndarray:
    """How often the 64-bit ``hashes`` of the only column of ``df`` occur, as 2**bits 16-bit
    counters, each shared by many values. Its size is fixed, whatever the data. Where it only
    orders or preselects, a shared counter costs time and no result.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def flush() -> pa.RecordBatch:
            rows = list(_count_blocks(np.concatenate(held)))
            return pa.RecordBatch.from_pydict(
                {"block": pa.array([r[0] for r in rows], pa.int32()), "counts": pa.array([r[1] for r in rows], pa.binary())}
            )

        for batch in batches:
            for found in hashes(batch.column(0)):
                held.append((found >> np.uint64(64 - bits)).astype(np.int32))
                size += len(found)
                if size > 1 << 24:
                    yield flush()
                    held, size = [], 0
        if size:
            yield flush()

    def add(group: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros(_CELLS, np.uint64)
        for counts in group["counts"]:
            total += np.frombuffer(zlib.decompress(counts), np.uint32)
        total = np.minimum(total, 2**32 - 1).astype(np.uint32)
        return pd.DataFrame({"block": [group["block"].iloc[0]], "counts": [zlib.compress(total.tobytes(), 1)]})

    parts = df.mapInArrow(count, "block int, counts binary")
    # Two levels, so that no task gets a row from every input partition.
    parts = parts.withColumn("part", F.floor(F.spark_partition_id() / 256)).groupBy("block", "part")
    sums = parts.applyInPandas(add, "block int, counts binary").groupBy("block").applyInPandas(add, "block int, counts binary")
    table = np.zeros(1 << bits, np.uint16)
    for row in sums.collect():
        counts = np.frombuffer(zlib.decompress(row["counts"]), np.uint32)
        table[row["block"] * _CELLS : (row["block"] + 1) * _CELLS] = np.minimum(counts, 65535)
    return table


def _chain(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Link neighbours with the same element in sorted rows (element, size, grp), except where the
    next size is too large for any set before it to be similar to one after it."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = np.zeros((3, 0), np.int64)
        for batch in batches:
            rows = np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])
            element, size, grp = np.concatenate([last, rows], 1)
            same = (element[1:] == element[:-1]) & (grp[1:] != grp[:-1]) & (100 * size[:-1] >= percent * size[1:])
            links = np.unique(np.stack([grp[:-1][same], grp[1:][same]], 1), axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], names=["grp", "least"])
            last = np.array([element[-1:], size[-1:], grp[-1:]])

    return link


def may_be_in(ids: DataFrame) -> Callable[..., Column]:
    """A condition that holds for the 64-bit ids in the only column of ``ids``, and for few others as long as
    those are fewer than 2**24. A table of fixed size takes the place of a join, which would shuffle all rows."""

    def nodes(column: pa.Array) -> Iterator[np.ndarray]:
        yield mix(column.to_numpy().view(np.uint64))

    table = ids.sparkSession.sparkContext.broadcast(np.packbits(hash_counts(ids, nodes, 24) > 0))

    @F.pandas_udf("boolean")
    def found(column: pd.Series) -> pd.Series:
        cells = (mix(column.fillna(0).to_numpy(np.int64).view(np.uint64)) >> np.uint64(40)).astype(np.int64)
        return pd.Series(table.value[cells >> 3] >> (7 - (cells & 7)) & 1 > 0)

    return found


class RangeKeys:
    """Keys that sets of 64-bit hashes meet by if their similarity is ``percent`` or more.

    Sizes are dealt into levels, so that a set is similar only to sets of its own level and the two
    next to it. The smaller of two sets names the level at which they meet."""

    def __init__(self, percent: int):
        self.percent = percent
        self.first_sizes = [1]  # of each level

    def level(self, size: int) -> int:
        while self.first_sizes[-1] <= size:
            self.first_sizes.append(self.first_sizes[-1] * 100 // self.percent + 1)
        return bisect_right(self.first_sizes, size) - 1

    def __call__(self, elements: np.ndarray, size: int) -> tuple[np.ndarray, bool]:
        """(keys, whether they suffice) for a set of ``size`` elements, of which the sorted
        ``elements`` count. Two similar sets share a key if the keys of either suffice, or are equal."""
        own, found, suffice = self.level(size), [np.zeros(0, np.uint64)], True
        for level in range(max(0, own - 1), own + 1):
            most = (self.first_sizes[level + 1] - 1) * (100 - self.percent) // self.percent  # elements in one set only
            if not most:
                continue  # only equal sets are similar
            spare = 2 + most // 12
            ranges = most + 1 + spare
            # At least ``spare`` + 1 ranges hold the same in both sets; they are not all empty.
            at = ((elements >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)
            starts = np.flatnonzero(np.diff(at, prepend=np.uint64(ranges)))
            suffice &= ranges - len(starts) <= spare
            if len(starts):
                found.append(mix(np.add.reduceat(elements, starts) + np.uint64(level)))
        return np.concatenate(found), suffice


def _parity(sets: list[np.ndarray], bits: int) -> np.ndarray:
    """A bit vector per set: bit i is the parity of how many elements fall on i. Two
    vectors differ in at most as many bits as the sets differ in elements."""
    out = np.zeros((len(sets), bits // 64), np.uint64)
    for i, s in enumerate(sets):
        odd = np.flatnonzero(np.bincount((s % np.uint64(bits)).astype(np.int64), minlength=bits) & 1)
        np.bitwise_or.at(out[i], odd >> 6, np.uint64(1) << (odd & 63).astype(np.uint64))
    return out


def _find(parent: list[int], i: int) -> int:
    while parent[i] != i:
        parent[i] = parent[parent[i]]
        i = parent[i]
    return i


def similar_forest(sets: list[np.ndarray], percent: int, left: np.ndarray, right: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect the same sets as all pairs (one of ``left``, one of ``right``)
    with 100 * |A & B| >= percent * |A | B| do. Pairs already connected are not compared."""
    sizes = np.array([len(s) for s in sets])
    marks = _parity(sets, 1 << int(np.clip(np.ceil(np.log2(2 * max(1, np.median(sizes)))), 7, 14)))
    # |A xor B| <= (100 - percent) / (100 + percent) * (|A| + |B|) exactly when they link.
    share = (100 - percent) / (100 + percent)
    parent, links = list(range(len(sets))), []
    order = right[np.argsort(sizes[right], kind="stable")]
    found = []
    for i in left.tolist():
        lo = np.searchsorted(sizes[order], sizes[i] * percent / 100 - 1e-6)
        hi = np.searchsorted(sizes[order], sizes[i] * 100 / percent + 1e-6, "right")
        near = order[lo:hi]
        apart = np.bitwise_count(marks[near] ^ marks[i]).sum(1, dtype=np.int64)
        keep = (near != i) & (apart <= share * (sizes[near] + sizes[i]) + 1e-6)
        found.append(np.stack([apart[keep], np.full(keep.sum(), i), near[keep]]))
        if len(found) == 256 or i == left[-1]:
            # The closest pairs first: they connect a group of copies within few comparisons.
            pairs = np.concatenate(found, 1)
            for _, a, b in pairs[:, np.argsort(pairs[0], kind="stable")].T.tolist():
                ra, rb = _find(parent, a), _find(parent, b)
                if ra == rb:
                    continue
                shared = len(np.intersect1d(sets[a], sets[b], assume_unique=True))
                if 100 * shared >= percent * (len(sets[a]) + len(sets[b]) - shared):
                    parent[max(ra, rb)] = min(ra, rb)
                    links.append((a, b))
            found = []
    return links


def near_duplicate_groups(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", n: int = 5, percent: int = 80,
    table_bits: int = 24, block: int = 2000,
) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs``.

    ``n_shingles`` is the number of distinct n-word shingles (a shorter text has its
    whole word sequence as one), ``component_id`` the smallest id reachable over links
    between documents whose sets have a Jaccard similarity of ``percent`` or more.
    Texts that are null, empty or blank have 0 shingles and link with nothing. Repeated
    rows each get their row. A row without an id gets no component and links nothing.
    Other columns of ``docs`` are ignored. ``block`` bounds how many documents one task
    compares with as many others.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))

    def all_shingles(texts: pa.Array) -> Iterator[np.ndarray]:
        for a, b in text_slices(texts):
            yield ngram_hashes(word_hashes(texts.slice(a, b - a))[0], n)

    common = spark.sparkContext.broadcast(hash_counts(docs.select("text"), all_shingles, table_bits))

    range_keys = RangeKeys(percent)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shift = np.uint64(64 - table_bits)
        for batch in batches:
            texts = batch.column(1)
            for a, b in text_slices(texts):
                size, whole, keys, hot = [], [], [], []
                for s in shingle_sets(texts.slice(a, b - a), n):
                    size.append(len(s))
                    digest = [int(s.sum(dtype=np.uint64)), int(mix(s + np.uint64(1)).sum(dtype=np.uint64))]
                    whole.append(np.array(digest, np.uint64).tobytes())
                    seen = common.value[(s >> shift).astype(np.int64)]
                    found, suffice = range_keys(s[seen < _HOT], len(s))
                    rare = np.zeros(0, np.int64)
                    if not suffice:
                        rare = np.argsort(seen, kind="stable")[: len(s) - -(-percent * len(s) // 100) + 1]
                    keys.append(np.concatenate([found, np.sort(s[rare[seen[rare] < _HOT]])]).view(np.int64))
                    hot.append(np.sort(s[rare[seen[rare] >= _HOT]]).view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(a, b - a), pa.array(size, pa.int64()), pa.array(whole, pa.binary()),
                        _lists(keys), _lists(hot),
                    ],
                    ["doc_id", "n_shingles", "whole", "keys", "hot"],
                )

    described = docs.mapInArrow(
        describe, "doc_id long, n_shingles long, whole binary, keys array<long>, hot array<long>"
    ).checkpoint()
    sets = described.where("n_shingles > 0 AND doc_id IS NOT NULL")
    # Equal sets stand behind their smallest id; equal keys and sizes form a group. Small sets
    # without keys are similar only to equal ones.
    keys_hash = F.when((F.size("keys") > 0) | (F.size("hot") > 0), F.xxhash64("keys", "hot")).otherwise(F.xxhash64("whole"))
    classes = sets.groupBy("whole", "n_shingles").agg(F.min("doc_id").alias("first"), F.min(keys_hash).alias("keys_hash"))
    groups = classes.groupBy("keys_hash", "n_shingles").agg(F.min("first").alias("grp"))
    ids = groups.select(F.col("grp").alias("doc_id")).distinct()
    # Few groups share most keys: one sort brings those together, row by row. An element
    # that very many may share is aggregated first, which no single task has to hold.
    group = F.col("doc_id").alias("grp")
    elements = sets.where(may_be_in(ids)("doc_id")).select(F.explode("keys").alias("element"), F.col("n_shingles").alias("size"), group)
    elements = elements.repartition("element").sortWithinPartitions("element", "size", "grp")
    drawn = elements.mapInArrow(_chain(percent), "grp long, least long")
    # Sizes that can go together lie in one class or in neighbouring ones.
    size_class = F.floor(F.log("n_shingles") / F.log(F.lit(100 / percent)) + 1e-9)
    hot = sets.where(F.size("hot") > 0).join(ids, "doc_id", "left_semi").select("hot", F.explode(F.array(size_class, size_class + 1)).alias("class"), group)
    hot = hot.select(F.explode("hot").alias("element"), "class", "grp")
    shared = hot.groupBy("element", "class").agg(F.min("grp").alias("least"), F.max("grp").alias("most")).where("least < most")
    drawn = drawn.unionAll(hot.join(shared, ["element", "class"]).where("grp <> least").select("grp", "least"))
    members = classes.join(groups, ["keys_hash", "n_shingles"]).where("first <> grp").select("first", "grp")
    together = connected_components(drawn.unionAll(members.toDF("grp", "least")))

    # Most documents resemble no other: their texts stay out of the shuffle.
    links = verified_links(docs.where(may_be_in(together.select("node"))("doc_id")), together, n, percent, block)
    linked = connected_components(links)
    parts = classes.join(linked, classes["first"] == linked["node"], "left").select(
        "whole", "n_shingles", F.coalesce("component", "first").alias("component_id")
    )
    return described.join(parts, ["whole", "n_shingles"], "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")
    )


def verified_links(docs: DataFrame, together: DataFrame, n: int, percent: int, block: int) -> DataFrame:
    """(a, b): links between documents (node) of the same ``component`` of ``together``
    that connect all whose sets are similar enough. A component over ``block`` documents
    is compared block against block."""
    counts = together.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks"))
    placed = together.join(counts, "component").withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    placed = placed.select("node", "component", "own", other).select(
        "node", "component", "own", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y")
    )

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates("node").sort_values("node", ignore_index=True)
        x, y = int(group["x"].iloc[0]), int(group["y"].iloc[0])
        found = shingle_sets(pa.array(group["text"], pa.large_string()), n)
        left, right = (np.flatnonzero(group["own"] == k) for k in (x, y))
        links = similar_forest(found, percent, left, right) if len(left) and len(right) else []
        ids = group["node"].to_numpy()
        return pd.DataFrame({"a": [ids[i] for i, _ in links], "b": [ids[j] for _, j in links]}, dtype="int64")

    return (
        docs.join(placed, docs["doc_id"] == placed["node"])
        .select("node", "component", "own", "x", "y", "text")
        .groupBy("component", "x", "y")
        .applyInPandas(compare, "a long, b long")
    )


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its group of near-duplicates: 4-word shingles, similarity 0.85."""
    return near_duplicate_groups(read_table(spark, source_dir, "documents"), n=4, percent=85)
