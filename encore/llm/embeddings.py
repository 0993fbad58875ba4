"""Near-duplicate vectors by an inverted multi-index.

Each half of a vector has a codebook of its own, and a pair of codewords is a cell of
a grid far finer than either codebook. A vector lies in one cell and looks for its
neighbours in the nearest ones, in the order of the summed distances of the two halves,
until the target recall is reached. How far that is follows from the threshold: a
bounded sample is moved to exactly the threshold's angle in random directions, and
the cells where it lands tell how many must be visited. Every vector met there is
compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.components import connected_components
from encore.session import ensure_checkpoint_dir
from encore.sources.landed import read_table


def _codebook(points: np.ndarray, size: int, rng: np.random.Generator, rounds: int = 10) -> np.ndarray:
    """``size`` codewords of the points by k-means."""
    words = points[rng.choice(len(points), min(size, len(points)), replace=False)]
    for _ in range(rounds):
        nearest = _distances(points, words).argmin(1)
        sums = np.zeros_like(words)
        np.add.at(sums, nearest, points)
        counts = np.bincount(nearest, minlength=len(words))[:, None]
        words = np.where(counts > 0, sums / np.maximum(counts, 1), words)
    return words


def _distances(points: np.ndarray, words: np.ndarray) -> np.ndarray:
    return (points**2).sum(1)[:, None] - 2 * points @ words.T + (words**2).sum(1)


def nearest_cells(points: np.ndarray, books: tuple[np.ndarray, np.ndarray], count: int) -> np.ndarray:
    """The ``count`` nearest cells of each point, nearest first. The k-th pair in that order has
    ranks (i, j) with (i + 1) * (j + 1) <= k + 1, so only those pairs are looked at."""
    half = books[0].shape[1]
    near = []
    for part, words in ((points[:, :half], books[0]), (points[:, half:], books[1])):
        far = _distances(part, words)
        order = far.argsort(1)[:, :count]
        near.append((order, np.take_along_axis(far, order, 1)))
    (first, far1), (second, far2) = near
    i, j = np.array([(i, j) for i in range(first.shape[1]) for j in range(second.shape[1]) if (i + 1) * (j + 1) <= count]).T
    best = (far1[:, i] + far2[:, j]).argsort(1, kind="stable")[:, :count]
    return first[:, i][np.arange(len(points))[:, None], best] * len(books[1]) + second[:, j][np.arange(len(points))[:, None], best]


def fit_index(sample: np.ndarray, rows: int, cosine: float, recall: float, per_cell: int) -> tuple[tuple[np.ndarray, np.ndarray], int]:
    """(codebooks, cells to visit) for ``rows`` unit vectors like those of ``sample``."""
    rng = np.random.default_rng(11)
    half = sample.shape[1] // 2
    size = int(np.clip(round((rows / per_cell) ** 0.5), 1, 4096))
    books = _codebook(sample[:, :half], size, rng), _codebook(sample[:, half:], size, rng)
    at = sample[rng.choice(len(sample), min(2000, len(sample)), replace=False)]
    away = rng.normal(size=at.shape)
    away -= (away * at).sum(1)[:, None] * at
    away /= np.maximum(np.linalg.norm(away, axis=1), 1e-12)[:, None]
    moved = cosine * at + (1 - cosine**2) ** 0.5 * away
    most = len(books[0]) * len(books[1])
    target, visit = nearest_cells(moved, books, 1), 1
    while True:
        met = (nearest_cells(at, books, visit) == target).cumsum(1).mean(0) >= recall
        if met.any() or visit >= most:
            return books, int(met.argmax()) + 1 if met.any() else most
        visit *= 2


def similar_vectors(
    vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", cosine: float = 0.95,
    recall: float = 0.99, sample_rows: int = 20_000, per_cell: int = 50, block: int = 2000,
) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors``.

    Vectors with a cosine of ``cosine`` or more, in double precision, are linked. ``n_links``
    counts the other rows linked to a row, ``component_id`` is the smallest id reachable over
    links and ``kept`` says whether that is the row itself. ``recall`` is the share of links at the
    threshold itself that the index finds; closer ones are found more often, and equal
    vectors always. Vectors that are null, empty or zero, hold null or non-finite components or
    have another length than most link with nothing. A row without an id links with
    nothing and has no component. Ids are taken to be unique but for repeated rows, which
    count once in n_links. Other columns are ignored; an empty table gives no rows.

    The codebooks are fitted on at most ``sample_rows`` vectors; the index holds all. One task
    compares at most ``block`` vectors with as many others.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("v"))
    usable = F.col("vec_id").isNotNull() & F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = usable & F.exists("v", lambda x: x != 0)
    good = rows.where(usable).distinct()
    width = good.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    alone = rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    if width is None:
        return alone.withColumn("kept", F.col("vec_id").isNotNull())
    # Equal vectors are one entry that stands for all of them.
    good = good.where(F.size("v") == width["n"]).withColumn("same", F.xxhash64("v"))
    entries = good.groupBy("same").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"))
    entries = entries.join(good.select("vec_id", "v"), F.col("id") == F.col("vec_id")).select("id", "copies", "v").checkpoint()
    total = entries.count()
    sample = entries.orderBy(F.xxhash64("id")).limit(sample_rows).select("v").toPandas()["v"]
    sample = np.stack(sample.to_list())
    books, visit = fit_index(sample / np.linalg.norm(sample, axis=1)[:, None], total, cosine, recall, per_cell)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, batch.num_rows, 1000):
                some = batch.slice(a, 1000)
                points = some.column(2).flatten().to_numpy().reshape(some.num_rows, -1)
                cells = nearest_cells(points / np.linalg.norm(points, axis=1)[:, None], books, visit)
                again = pa.array(np.repeat(np.arange(len(cells)), cells.shape[1]))
                home = np.repeat(cells[:, 0], cells.shape[1]) == cells.ravel()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(cells.ravel()), pa.array(home), *some.take(again).columns], names=["cell", "home", "id", "copies", "v"]
                )

    placed = entries.mapInArrow(place, "cell long, home boolean, id long, copies long, v array<double>")
    # A crowded cell is compared in blocks: its residents against its visitors.
    crowd = placed.groupBy("cell").agg(
        F.ceil(F.count_if("home") / block).cast("int").alias("x"), F.ceil(F.count(F.lit(1)) / block).cast("int").alias("y")
    ).where("x > 0").checkpoint()
    spread = placed.join(crowd, "cell")
    part = F.xxhash64("id", F.lit(5))
    visitors = spread.withColumns({"a": F.explode(F.sequence(F.lit(0), F.col("x") - 1)), "b": F.pmod(part, "y").cast("int")})
    residents = spread.where("home").withColumns({"a": F.pmod(part, "x").cast("int"), "b": F.explode(F.sequence(F.lit(0), F.col("y") - 1))})
    both = visitors.withColumn("home", F.lit(False)).unionByName(residents)

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        """Links counted once, from the smaller id's visit; each row also names one vector
        through which it hangs together with the others it is linked to here."""
        points = np.stack(group["v"].to_list())
        points /= np.linalg.norm(points, axis=1)[:, None]
        ids, copies, home = (group[c].to_numpy() for c in ("id", "copies", "home"))
        left, right = np.flatnonzero(~home), np.flatnonzero(home)
        linked = (points[left] @ points[right].T >= cosine) & (ids[left][:, None] < ids[right])
        counts = pd.DataFrame(
            {
                "id": np.concatenate([ids[left], ids[right]]),
                "n": np.concatenate([linked @ copies[right], copies[left] @ linked]),
            }
        )
        # Spread the smallest id over the links until nothing changes.
        label = ids[left].copy()
        none = np.iinfo(np.int64).max
        while len(right) and len(left):
            over = np.where(linked, label[:, None], none).min(0)
            new = np.minimum(label, np.where(linked, over, none).min(1))
            if (new == label).all():
                break
            label = new
        over = np.where(linked, label[:, None], none).min(0) if len(left) else np.full(len(right), none)
        counts["to"] = np.concatenate([label, np.minimum(over, ids[right])])
        return counts[counts["n"] > 0].astype("int64")

    found = both.groupBy("cell", "a", "b").applyInPandas(compare, "id long, n long, to long").checkpoint()
    groups = connected_components(found.select("id", "to"))
    linked = found.groupBy("id").agg(F.sum("n").alias("n"))
    result = entries.drop("v").join(linked, "id", "left").join(groups, F.col("id") == F.col("node"), "left").select(
        F.col("id").alias("first"), (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"),
    )
    firsts = good.groupBy("same").agg(F.min("vec_id").alias("first"))
    of_row = good.select("vec_id", "same").join(firsts, "same").join(result, "first").select("vec_id", "n_links", "component_id")
    of_row = of_row.groupBy("vec_id").agg(F.max("n_links").alias("n_links"), F.min("component_id").alias("component_id"))
    return (
        rows.select("vec_id").join(of_row, "vec_id", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))
    )


def near_duplicate_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every vector with its links at a cosine of 0.95 or more."""
    return similar_vectors(read_table(spark, source_dir, "embeddings"))
