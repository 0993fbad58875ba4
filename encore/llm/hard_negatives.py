"""Hard negatives for contrastive training, found by inner product with a cover tree.

A further component gives all candidates the same length, so that a large inner product means
a small distance. A tree of centres covers them, each level with about half the radius of the
one above, and the true radius of every node is measured over all candidates below it. An
anchor's inner products with everything under a node then lie within (centre . anchor) +- radius *
|anchor|, and each level above a leaf narrows that range further.

Anchors near each other are held in blocks of bounded size while candidates stream past them leaf
by leaf, the most promising leaves for the block first. A leaf is passed over for every anchor whose search its
range misses; all others are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.session import ensure_checkpoint_dir
from encore.sources.landed import read_table

_TILE = 1 << 21  # inner products held at once
_FOUND = "anchor long, found array<struct<search: int, below: double, id: long>>"


def _distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((points**2).sum(1)[:, None] - 2 * points @ centres.T + (centres**2).sum(1), 0))


class CoverTree:
    """Centres in levels over a sample; a node is split by ever farther centres until they cover
    its points within half its radius, level by level while there are fewer than ``most_leaves`` leaves."""

    def __init__(self, points: np.ndarray, longest: float, most_leaves: int):
        self.longest = longest
        points = self._augmented(points)
        self.centres, self.parent, self.children = [points.mean(0)], [-1], {}
        level, leaves = {0: np.arange(len(points))}, 1
        while level:
            below = {}
            for node, mine in level.items():
                far = _distances(points[mine], self.centres[node][None])[:, 0]
                goal, chosen, near = far.max() / 2, [int(mine[far.argmax()])], far
                near = _distances(points[mine], points[chosen])[:, 0]
                while near.max() > goal and leaves + len(chosen) <= most_leaves:
                    chosen.append(int(mine[near.argmax()]))
                    near = np.minimum(near, _distances(points[mine], points[chosen[-1:]])[:, 0])
                if len(chosen) < 2:
                    continue
                leaves += len(chosen) - 1
                of = _distances(points[mine], points[chosen]).argmin(1)
                self.children[node] = np.arange(len(chosen)) + len(self.centres)
                below |= {int(child): mine[of == k] for k, child in enumerate(self.children[node])}
                self.centres += [points[c] for c in chosen]
                self.parent += [node] * len(chosen)
            level = below
        self.centres = np.array(self.centres)
        self.radii = np.zeros(len(self.centres))

    def _augmented(self, points: np.ndarray) -> np.ndarray:
        return np.column_stack([points, np.sqrt(np.maximum(self.longest**2 - (points**2).sum(1), 0))])

    def path(self, node: int) -> list[int]:
        """The nodes from ``node`` up to the root."""
        found = [node]
        while self.parent[found[-1]] >= 0:
            found.append(self.parent[found[-1]])
        return found

    def leaves_of(self, points: np.ndarray) -> tuple[np.ndarray, dict[int, float]]:
        """The leaf of each candidate, going on to the nearest centre at every level, and the
        greatest distance to each node on the way."""
        points, leaf, reach, open_nodes = self._augmented(points), np.zeros(len(points), np.int64), {}, [0]
        while open_nodes:
            node = open_nodes.pop()
            mine = np.flatnonzero(leaf == node)
            if not len(mine):
                continue
            reach[node] = float(_distances(points[mine], self.centres[node][None]).max())
            if node in self.children:
                below = self.children[node]
                leaf[mine] = below[_distances(points[mine], self.centres[below]).argmin(1)]
                open_nodes += below.tolist()
        return leaf, reach

    def ranges(self, anchors: np.ndarray, leaf: int) -> tuple[np.ndarray, np.ndarray]:
        """Bounds of each anchor's inner products with all candidates in ``leaf``, with room for rounding."""
        nodes = self.path(leaf)
        length = np.linalg.norm(anchors, axis=1)[:, None]
        middle = anchors @ self.centres[nodes, :-1].T
        around = length * (self.radii[nodes] + 1e-6 * (1 + self.longest))
        return (middle - around).max(1), (middle + around).min(1)


class _Searches:
    """The best ``count`` candidates of every search of a block of anchors, as they stream past.
    Search j of an anchor wants inner products from low[:, j] to high[:, j]."""

    def __init__(self, tree: CoverTree, ids, labels, points, low, high, same: bool, count: int):
        self.tree, self.ids, self.labels, self.points = tree, ids, labels, points
        self.low, self.high, self.same, self.count = low, high, same, count
        self.enough = np.full(low.shape, -np.inf)  # what a further candidate must reach
        self.best = [np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64)]  # search, inner product, id
        self.new: list[tuple] = []
        self.waiting = 0

    def meet(self, leaf: int, ids: np.ndarray, labels: np.ndarray, points: np.ndarray) -> None:
        least, most = self.tree.ranges(self.points, leaf)
        wanted = (most[:, None] >= np.maximum(self.low, self.enough)) & (least[:, None] <= self.high)
        active = np.flatnonzero(wanted.any(1))
        step = max(1, _TILE // len(ids))
        for some in (active[i : i + step] for i in range(0, len(active), step)):
            product = self.points[some] @ points.T
            partner = (self.labels[some][:, None] == labels) == self.same
            partner &= self.ids[some][:, None] != ids
            for j in np.flatnonzero(wanted[some].any(0)):
                floor = np.maximum(self.low[some, j], self.enough[some, j])[:, None]
                fits = np.where(partner & (product >= floor) & (product <= self.high[some, j][:, None]), product, -np.inf)
                if len(ids) > self.count:
                    fits[fits < np.partition(fits, -self.count, 1)[:, -self.count][:, None]] = -np.inf
                row, column = np.nonzero(fits > -np.inf)
                self.new.append((some[row] * self.low.shape[1] + j, product[row, column], ids[column]))
                self.waiting += len(row)
            if self.waiting > max(1 << 16, len(self.best[0])):
                self.settle()

    def settle(self) -> None:
        search, product, ids = (np.concatenate(c) for c in zip(self.best, *self.new))
        order = np.lexsort((ids, -product, search))
        search = search[order]
        place = np.arange(len(search)) - np.searchsorted(search, search)
        kept = place < self.count
        search, order, full = search[kept], order[kept], place[kept] == self.count - 1
        self.best = [search, product[order], ids[order]]
        self.enough.ravel()[search[full]] = self.best[1][full]
        self.new, self.waiting = [], 0

    def found(self) -> pa.RecordBatch:
        """One row for each anchor that found anything."""
        self.settle()
        search, product, ids = self.best
        anchor, which = np.divmod(search, self.low.shape[1])
        owner, first = np.unique(anchor, return_index=True)
        entries = pa.StructArray.from_arrays([pa.array(which, pa.int32()), pa.array(-product), pa.array(ids)], ["search", "below", "id"])
        lists = pa.ListArray.from_arrays(pa.array([*first, len(anchor)], pa.int32()), entries)
        return pa.RecordBatch.from_arrays([pa.array(self.ids[owner]), lists], names=["anchor", "found"])


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _search(tree: CoverTree, anchors: DataFrame, candidates: DataFrame, same: bool, count: int, block: int, parts: int) -> DataFrame:
    """The best ``count`` partners for every search of ``anchors`` (id, label, v, low, high), by anchor.
    Every anchor meets each of the ``parts`` of the candidates in a task of its own."""
    spark = anchors.sparkSession

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf = tree.leaves_of(_matrix(batch.column(2)))[0]
            yield pa.RecordBatch.from_arrays([pa.array(leaf, pa.int32()), *batch.columns], names=["leaf", *batch.schema.names])

    row = "leaf int, id long, label long, v array<double>"
    seekers = anchors.mapInArrow(place, f"{row}, low array<double>, high array<double>")
    held = dict(seekers.groupBy("leaf").count().collect())  # at most one row for each leaf
    # Neighbouring leaves share a block; one with many anchors has several.
    leaves = sorted(held, key=lambda leaf: tree.path(leaf)[::-1])
    starts = dict(zip(leaves, np.cumsum([0, *[held[leaf] for leaf in leaves]]).tolist()))
    blocks = {leaf: (starts[leaf] // block, -(-held[leaf] // block)) for leaf in leaves}
    total = max((first + n for first, n in blocks.values()), default=0)
    turns = np.zeros((total, len(tree.centres)), np.int64)
    for b in range(total):
        near = tree.centres[[leaf for leaf, (first, n) in blocks.items() if first <= b < first + n]].mean(0)[None]
        turns[b, _distances(near, tree.centres)[0].argsort()] = np.arange(len(tree.centres))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Every candidate once for each block of anchors."""
        for batch in place(batches):
            leaf = batch.column(0).to_numpy()
            for b in range(total):
                columns = [pa.array(np.full(len(leaf), b), pa.int32()), pa.array(turns[b, leaf]), *batch.columns]
                yield pa.RecordBatch.from_arrays(columns, names=["block", "turn", *batch.schema.names])

    places = spark.createDataFrame([(leaf, first, n) for leaf, (first, n) in blocks.items()], "leaf int, first int, n int")
    seekers = seekers.join(F.broadcast(places), "leaf").select(
        (F.col("first") + F.pmod(F.xxhash64("id"), "n")).cast("int").alias("block"), F.lit(-1).cast("long").alias("turn"), "leaf", "id", "label", "v",
        "low", "high", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"),
    )
    dealt = candidates.mapInArrow(deal, f"block int, turn long, {row}")
    none = F.lit(None).cast("array<double>")
    dealt = dealt.select("*", none.alias("low"), none.alias("high"), F.pmod(F.xxhash64("id", F.lit(1)), F.lit(parts)).cast("int").alias("part"))

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, held, searches = None, [], None
        for batch in batches:
            key = np.stack([batch.column(i).to_numpy() for i in (8, 0, 1, 2)])  # part, block, turn, leaf
            key[3, key[2] < 0] = -1  # anchors of a block lie in several leaves
            cuts = np.flatnonzero((key[:, 1:] != key[:, :-1]).any(0)) + 1
            for a, b in zip([0, *cuts], [*cuts, batch.num_rows]):
                some, (part, to, turn, leaf) = batch.slice(a, b - a), key[:, a].tolist()
                if (part, to) != now:
                    if searches:
                        yield searches.found()
                    now, held, searches = (part, to), [], None
                if turn < 0:
                    held.append(some)
                    continue
                if held and not searches:
                    own = pa.Table.from_batches(held).combine_chunks()
                    ids, labels = (own.column(i).to_numpy() for i in (3, 4))
                    points, low, high = (_matrix(own.column(i).combine_chunks()) for i in (5, 6, 7))
                    searches = _Searches(tree, ids, labels, points, low, high, same, count)
                if searches:
                    searches.meet(leaf, some.column(3).to_numpy(), some.column(4).to_numpy(), _matrix(some.column(5)))
        if searches:
            yield searches.found()

    both = seekers.select("block", "turn", "leaf", "id", "label", "v", "low", "high", "part").unionByName(dealt)
    order = ["part", "block", "turn", "leaf"]
    found = both.repartition("part", "block").sortWithinPartitions(*order).mapInArrow(stream, _FOUND)
    return found.groupBy("anchor").agg(F.sort_array(F.flatten(F.collect_list("found"))).alias("found"))


def _finite(vector: str) -> Column:
    return F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def mine_hard_negatives(
    vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label", is_anchor: str = "is_anchor",
    positives: int = 5, negatives: int = 10, low_percent: int = 30, high_percent: int = 90,
    sample_rows: int = 20_000, most_leaves: int = 256, block: int = 20_000, parts: int = 32,
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score): for each row marked
    ``is_anchor`` and each of its positives, the best negatives that aren't too close.

    Scores are inner products with the anchor; higher ones come first, ties by smaller id. Positives are
    the anchor's first ``positives`` other rows of its label. Negatives are the first ``negatives`` rows of other
    labels that score from ``low_percent`` to ``high_percent`` per cent of the positive; fewer where there are fewer.
    ``rank`` starts at 1. The result is exact as far as double precision is: wholly for integer components whose
    scores stay below 2**46.

    Rows without an id or label, and vectors that are null, hold null or non-finite components or have another
    length than most, take no part. Ids are taken to be unique: a repeated row is a candidate each
    time, but an anchor once. Other columns are ignored; an empty table gives no rows. The
    tree is shaped by at most ``sample_rows`` vectors and holds all.
    """
    rows = vectors.select(
        F.col(vec_id).cast("long").alias("id"), F.col(label).cast("long").alias("label"), F.col(vector).cast("array<double>").alias("v"),
        F.coalesce(F.col(is_anchor), F.lit(False)).alias("anchor"),
    )
    ensure_checkpoint_dir(vectors.sparkSession)
    rows = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & (F.size("v") > 0) & _finite("v"))
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x))
    width = rows.groupBy(F.size("v").alias("n")).agg(F.count(F.lit(1)).alias("rows"), F.max(length).alias("longest"))
    width = width.orderBy(F.desc("rows"), "n").first()
    result = "anchor_id long, positive_id long, rank int, negative_id long, positive_score double, negative_score double"
    if width is None:
        return rows.sparkSession.createDataFrame([], result)
    rows = rows.where(F.size("v") == width["n"])
    sample = rows.orderBy(F.xxhash64("id")).limit(sample_rows).select("v").toArrow().column(0).combine_chunks()
    tree = CoverTree(_matrix(sample), width["longest"], most_leaves)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            reach = tree.leaves_of(_matrix(batch.column(0)))[1]
            yield pa.RecordBatch.from_arrays([pa.array(list(reach), pa.int32()), pa.array(list(reach.values()), pa.float64())], names=["node", "radius"])

    radii = rows.select("v").mapInArrow(measure, "node int, radius double").groupBy("node").agg(F.max("radius"))
    for node, radius in radii.collect():  # one row for each node
        tree.radii[node] = radius

    candidates = rows.select("id", "label", "v")
    anchors = rows.where("anchor").groupBy("id").agg(F.min(F.struct("label", "v")).alias("a")).select("id", "a.label", "a.v")
    anything = [F.array(F.lit(x)).alias(name) for name, x in (("low", float("-inf")), ("high", float("inf")))]
    near = _search(tree, anchors.select("*", *anything), candidates, True, positives, block, parts)
    near = near.select("anchor", F.slice("found", 1, positives).alias("positives")).checkpoint()

    def share(percent: int):
        scores = F.transform("positives", lambda p: -p["below"] * percent / 100)
        # Searches are as many for every anchor; those beyond its positives want nothing.
        return F.slice(F.concat(scores, F.array_repeat(F.lit(float("nan")), positives)), 1, positives)

    seekers = anchors.join(near, F.col("id") == F.col("anchor")).select("id", "label", "v", share(low_percent).alias("low"), share(high_percent).alias("high"))
    far = _search(tree, seekers, candidates, False, negatives, block, parts)
    pairs = near.select("anchor", F.posexplode("positives").alias("search", "positive")).join(far, "anchor")
    mine = F.slice(F.filter("found", lambda f: f["search"] == F.col("search")), 1, negatives)
    return pairs.select("anchor", "positive", F.posexplode(mine).alias("at", "negative")).select(
        F.col("anchor").alias("anchor_id"), F.col("positive.id").alias("positive_id"), (F.col("at") + 1).alias("rank"),
        F.col("negative.id").alias("negative_id"), (-F.col("positive.below")).alias("positive_score"), (-F.col("negative.below")).alias("negative_score"),
    )


def embedding_hard_negatives(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hard negatives for every hundredth vector, on components in steps of 1/256. Labels of every seventh
    vector are moved on by one, so that some near neighbours count as negatives."""
    vectors = read_table(spark, source_dir, "embeddings").select(
        "vec_id", F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label")).alias("label"),
        F.when(_finite("embedding"), F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))).alias("embedding"),
        (F.col("vec_id") % 100 == 0).alias("is_anchor"),
    )
    found = mine_hard_negatives(vectors)
    return found.withColumns({c: F.col(c).cast("long") for c in ("positive_score", "negative_score")})
