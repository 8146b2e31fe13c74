"""Exact search against a comparison of all vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerspan.llm import corpus, nearest


def _expected(rows, asks, k):
    """Sorted (query_id, rank, vec_id, score) over rows (id, vector)."""
    rows = [(i, v) for i, v in rows if i is not None and v and all(x is not None and math.isfinite(x) for x in v)]
    length = max((len(v) for _, v in rows), default=0)
    ids, data = np.array([i for i, _ in rows]), np.array([[*v, *[0] * (length - len(v))] for _, v in rows], dtype=float)
    found = []
    for at in [i for i, (own, _) in enumerate(rows) if asks(own)]:
        scores = data @ data[at]
        order = [j for j in np.lexsort((ids, -scores)) if j != at][:k]
        found += [(int(ids[at]), rank, int(ids[j]), float(scores[j])) for rank, j in enumerate(order, 1)]
    return sorted(found)


@pytest.mark.parametrize("folder", ["odd", "sf0.001", "sf0.01"])
def test_matches_of_embeddings(spark, data_root, folder):
    rows = spark.read.parquet(f"{data_root}/{folder}/embeddings.parquet").collect()
    floored = [(r.vec_id, r.embedding and [math.floor(64 * x) if x is not None and math.isfinite(x) else x for x in r.embedding]) for r in rows]
    found = corpus.similar_embeddings(spark, f"{data_root}/{folder}")
    assert dict(found.dtypes) == {"query_id": "bigint", "rank": "int", "vec_id": "bigint", "score": "bigint"}
    assert sorted(map(tuple, found.collect())) == _expected(floored, lambda i: i % 20 == 0, 20)


def test_small_blocks_and_a_large_group_of_copies(spark, monkeypatch):
    """Three clusters, one of copies: many cells, blocks and slices, and vectors that stay away from far cells."""
    monkeypatch.setattr(nearest, "BLOCK", 16)
    monkeypatch.setattr(nearest, "SLICE", 64)
    rng = np.random.default_rng(3)
    centres = np.array([[90.0, 0, 0, 5], [0, 90, 0, 5], [0, 0, 90, 5]])
    data = [(centres[i % 3] + (0 if i % 3 == 0 else rng.integers(-2, 3, 4))).tolist() for i in range(600)]
    found = nearest.top_matches(spark.createDataFrame(list(enumerate(data)), "vec_id long, vector array<double>"), F.col("vec_id") % 4 == 0, 5)
    assert sorted(map(tuple, found.collect())) == _expected(list(enumerate(data)), lambda i: i % 4 == 0, 5)


def test_odd_vectors(spark):
    """Fewer vectors than asked for, ties, repeated ids, other lengths, and vectors that cannot be compared."""
    rows = [(1, [1.0, 2.0]), (2, [1.0, 2.0]), (2, [3.0]), (3, [0.0, 0.0]), (None, [9.0, 9.0]), (5, None), (6, []), (7, [None, 1.0]), (8, [float("nan"), 1.0]), (9, [float("inf"), 0.0])]
    vectors = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, vector array<double>, row string")
    found = nearest.top_matches(vectors, F.col("vec_id") < 3, 4)
    assert sorted(map(tuple, found.collect())) == _expected(rows, lambda i: i < 3, 4)
    assert nearest.top_matches(vectors.limit(0), F.lit(True), 4).collect() == []
