"""Neighbour search over vectors of unequal length, several blocks and repeated ids."""

import numpy as np
from pyspark.sql import functions as F

from shoplake.llm import neighbours

SCHEMA = "vec_id long, embedding array<double>, score string, block string"


def searched(spark, vectors, extra=()):
    rows = [(k, v.tolist(), "clash", None) for k, v in enumerate(vectors)] + list(extra)
    found = {}
    for r in neighbours.nearest(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    return found


def recall(vectors, found):
    shares = []
    for query in range(0, len(vectors), 20):
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        best = set(np.argsort(-scores, kind="stable")[:20].tolist())
        shares.append(len(best & {v for v, _ in found[query]}) / 20)
    return np.mean(shares)


def test_recall_on_vectors_of_unequal_length(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(4000, 24)) + 2 * rng.normal(size=(8, 24))[rng.integers(0, 8, 4000)]
    vectors *= np.exp(0.5 * rng.normal(size=4000))[:, None] / np.linalg.norm(vectors, axis=1, keepdims=True)
    assert recall(vectors, searched(spark, vectors)) >= 0.9


def test_many_blocks_give_each_query_its_neighbours_once(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_VECTORS", 150)
    vectors = np.random.default_rng(4).normal(size=(2000, 16))
    found = searched(spark, vectors, [(20, vectors[20].tolist(), None, None), (None, vectors[0].tolist(), None, None)])
    assert recall(vectors, found) >= 0.9
    for query, best in found.items():
        assert len({v for v, _ in best}) == len(best) == 20 and query not in {v for v, _ in best}
        assert np.allclose([s for _, s in best], [vectors[v] @ vectors[query] for v, _ in best], rtol=1e-12)


def test_fewer_candidates_than_neighbours(spark):
    found = searched(spark, np.array([[1.0, 0.0], [0.5, 0.5], [2.0, 0.0]]))
    assert found == {0: [(2, 2.0), (1, 0.5)]}
