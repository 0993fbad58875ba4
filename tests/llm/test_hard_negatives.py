"""Hard negatives against a comparison of every anchor with every row."""

from __future__ import annotations

import numpy as np
import pytest

from encore.llm.hard_negatives import embedding_hard_negatives, mine_hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, is_anchor boolean, anchor string"


def _expected(rows: list[tuple]) -> set[tuple]:
    ids, labels = np.array([r[0] for r in rows]), np.array([r[2] for r in rows])
    points, out = np.array([r[1] for r in rows]), set()
    for i, row in enumerate(rows):
        if not row[3]:
            continue
        score = (points @ points[i]).astype(int)
        order = np.lexsort((ids, -score))
        for p in [j for j in order if labels[j] == labels[i] and j != i][:5]:
            fits = [j for j in order if labels[j] != labels[i] and 30 * score[p] <= 100 * score[j] <= 90 * score[p]]
            out |= {(ids[i], ids[p], k + 1, ids[n], score[p], score[n]) for k, n in enumerate(fits[:10])}
    return out


@pytest.mark.parametrize("options", [{}, {"block": 7, "parts": 3, "most_leaves": 12, "sample_rows": 100}])
def test_equals_all_pairs(spark, options):
    rng = np.random.default_rng(6)
    middle = rng.normal(size=(6, 8)) * 40
    points = np.floor(middle[rng.integers(0, 6, 400)] + rng.normal(size=(400, 8)) * 15)
    points[50:90] = points[50]  # ties
    rows = [(int(i), p.tolist(), int(rng.integers(0, 4)), bool(i % 10 == 0), "x") for i, p in enumerate(points)]
    odd = [(900, None, 1, True, ""), (901, [1.0] * 8, None, True, ""), (902, [float("nan")] * 8, 1, True, ""), (903, [2.0], 1, True, ""), (904, [None] * 8, 1, None, "")]
    lonely = [(905, [3.0] * 8, 77, True, "")]
    found = mine_hard_negatives(spark.createDataFrame(rows + odd + lonely, SCHEMA).repartition(5), **options).collect()
    assert {tuple(map(int, r)) for r in found} == _expected(rows + lonely) and len(found) > 500


def test_empty_table(spark):
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA)).count() == 0


def test_stored_vectors(spark, sf001):
    found = embedding_hard_negatives(spark, sf001).collect()
    rows = spark.read.parquet(f"{sf001}/embeddings.parquet").collect()
    moved = [(r["vec_id"], np.floor(np.array(r["embedding"], float) * 256), (r["label"] + (r["vec_id"] % 7 == 0)) % 10, r["vec_id"] % 100 == 0) for r in rows]
    assert {tuple(r) for r in found} == _expected(moved) and found
