"""Vector links and graph components against plain computations."""

from __future__ import annotations

import numpy as np

from encore.llm.components import connected_components
from encore.llm.embeddings import similar_vectors


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (7, 7), (None, 3)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert found == {i: 0 for i in range(61)} | {100: 100, 101: 100}


def test_links_equal_all_pairs(spark):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(60, 16))
    points = np.concatenate([base, base[:30] + rng.normal(size=(30, 16)) * 0.1, base[:5], base[:5]])
    rows = [(i, v.tolist()) for i, v in enumerate(points)]
    rows += [(200, None), (201, [0.0] * 16), (202, [float("nan")] * 16), (203, [])]
    found = similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), block=7).toPandas().set_index("vec_id").sort_index()
    unit = points / np.linalg.norm(points, axis=1)[:, None]
    linked = (unit @ unit.T >= 0.95).sum(1) - 1
    assert len(found) == len(rows) and found["n_links"][: len(points)].sum() >= 0.9 * linked.sum()
    assert (found["n_links"].loc[: len(points) - 1].to_numpy() <= linked).all()
    assert found.loc[[200, 201, 202, 203], "n_links"].tolist() == [0] * 4 and found.loc[[0, 200], "kept"].all()
