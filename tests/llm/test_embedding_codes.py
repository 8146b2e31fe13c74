"""Embedding links against brute force."""

import numpy as np

from ledgerspan.llm import embedding_codes
from ledgerspan.llm.embedding_codes import near_duplicate_vectors


def test_links_at_the_threshold_are_found(spark):
    rng = np.random.default_rng(4)
    base = rng.standard_normal((600, 48))
    base /= np.linalg.norm(base, axis=1, keepdims=True)
    noise = rng.standard_normal(base.shape)
    noise -= (noise * base).sum(axis=1, keepdims=True) * base
    noise /= np.linalg.norm(noise, axis=1, keepdims=True)
    cosine = rng.uniform(0.93, 0.99, (600, 1))
    vectors = np.vstack([base, cosine * base + np.sqrt(1 - cosine**2) * noise, base[:20], 3 * base[:5]])
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {r.vec_id: r for r in near_duplicate_vectors(table).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    counted = np.array([found[i].n_links for i in range(len(vectors))])
    assert (counted <= links).all() and counted.sum() >= 0.95 * links.sum()
    assert all(found[i].component_id == i - 1200 for i in range(1200, 1220))
    assert all(r.kept == (r.vec_id == r.component_id) for r in found.values())


def test_unusable_vectors_link_with_nothing(spark):
    rows = [(1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, None), (4, [0.0, 0.0]), (5, [float("nan"), 1.0]), (6, [None, 1.0]), (7, []), (8, [float("inf"), 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = {tuple(r) for r in near_duplicate_vectors(table).collect()}
    assert found == {(1, 1, 1, True), (2, 1, 1, False), *((i, 0, i, True) for i in range(3, 9))}
    assert {r.n_links for r in near_duplicate_vectors(table.where("vec_id > 2")).collect()} == {0}
    assert near_duplicate_vectors(table.limit(0)).collect() == []


def test_tiny_and_huge_vectors(spark):
    rows = [(1, [1e-200, 0.0]), (2, [3e-200, 0.0]), (3, [0.0, 1e-200]), (4, [1e300, 1e300]), (5, [1.0, 1.0])]
    found = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    assert {(r.vec_id, r.n_links, r.component_id) for r in found.collect()} == {(1, 1, 1), (2, 1, 1), (3, 0, 3), (4, 1, 4), (5, 1, 4)}


def test_keys_get_shorter_until_recall_is_reached(monkeypatch):
    """With two rotations at most, long keys miss many neighbours."""
    monkeypatch.setattr(embedding_codes, "_ROTATIONS", 2)
    rng = np.random.default_rng(1)
    sample = rng.standard_normal((500, 32))
    sample /= np.linalg.norm(sample, axis=1, keepdims=True)
    tables = embedding_codes.HammingTables.fit(sample, 1 << 26)
    noise = rng.standard_normal(sample.shape)
    noise -= (noise * sample).sum(axis=1, keepdims=True) * sample
    turned = 0.95 * sample + np.sqrt(1 - 0.95**2) * noise / np.linalg.norm(noise, axis=1, keepdims=True)
    assert tables.key_bits < 23
    assert (tables.keys(sample) == tables.keys(turned)).any(axis=1).mean() > 0.95
