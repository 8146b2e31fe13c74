"""Hash trees against a recursive version."""

from __future__ import annotations

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from ledgerspan.llm import corpus, merkle, positions
from ledgerspan.llm.positions import numbered
from ledgerspan.sources import stored


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _tree(nodes):
    """(root, siblings of each leaf from the bottom up)."""
    paths, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        parents, leaves = [], []
        for i in range(0, len(nodes), 3):
            for k in range(i, min(i + 3, len(nodes))):
                for leaf in below[k]:
                    paths[leaf] += [nodes[j] for j in range(i, min(i + 3, len(nodes))) if j != k]
            parents.append(_hash(*nodes[i : i + 3]))
            leaves.append(sum(below[i : i + 3], []))
        nodes, below = parents, leaves
    return nodes[0], paths


def _expected(rows):
    """The manifest of (doc_id, text, lang, source, n_chars) rows with different ids."""
    framed = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaf = lambda r, text: _hash(*map(framed, (r.doc_id, r.source, r.lang, r.n_chars, text)))
    groups = {}
    for row in sorted(rows, key=lambda r: r.doc_id):
        groups.setdefault(row.source, []).append(row)
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: _tree([leaf(r, r.text) for r in groups[s]]) for s in order}
    root, above = _tree([trees[s][0] for s in order])
    found = set()
    for s, upper in zip(order, above, strict=True):
        for row, path in zip(groups[s], trees[s][1], strict=True):
            tampered = zlib.crc32(str(row.doc_id).encode()) % 2 == 0 and "\n" in (row.text or "")
            found.add((row.doc_id, leaf(row, row.text), trees[s][0], root, _hash(*path, *upper), not tampered))
    return found


@pytest.mark.parametrize("folder", ["odd", "sf0.001", "sf0.01"])
def test_manifest_of_documents_equals_a_recursive_tree(spark, data_root, folder):
    rows = spark.read.parquet(f"{data_root}/{folder}/documents.parquet").collect()
    found = corpus.document_manifest(spark, f"{data_root}/{folder}").collect()
    assert {(r.doc_id, r.leaf, r.subroot, r.root, r.proof_sha256, r.verified) for r in found} == _expected(rows)
    assert len(found) == len(rows)
    assert all((r.folded_root == r.root) == r.verified for r in found)


def test_trees_higher_than_a_round(spark, monkeypatch):
    """Blocks of 9 leaves, so that trees of up to 100 leaves take three rounds."""
    monkeypatch.setattr(merkle, "LEVELS", 2)
    monkeypatch.setattr(merkle, "BLOCK", 9)
    sizes = [1, 2, 3, 4, 9, 10, 27, 28, 82, 100]
    leaves = [(n, i, n, _hash(str(n), str(i))) for n in sizes for i in range(n)]
    found = merkle.merkle_paths(spark.createDataFrame(leaves, "tree long, place long, size long, digest string"))
    found = {(r.tree, r.place): (r.root, "".join(s.left + s.right for s in r.path)) for r in found.collect()}
    for n in sizes:
        root, paths = _tree([_hash(str(n), str(i)) for i in range(n)])
        assert {i: found[n, i] for i in range(n)} == {i: (root, "".join(p)) for i, p in enumerate(paths)}


def test_odd_rows(spark):
    """Equal rows, rows without an id, columns with the names of the result, and no rows at all."""
    rows = spark.createDataFrame(
        [(1, "a", "x", 5), (1, "a", "x", 5), (None, None, None, 6), (2, None, "", 7)], "doc_id long, source string, text string, root int"
    )
    rows = rows.withColumn("leaf", merkle.leaf_digest(F.col("doc_id"), F.col("text")))
    found = merkle.merkle_manifest(rows, "leaf", "source", "doc_id")
    assert found.columns == ["doc_id", "source", "text", "leaf", "subroot", "root", "path"]
    checked = found.select(merkle.folded(F.col("leaf"), F.col("path")).alias("again"), "root").collect()
    assert len(checked) == 4 and len({r.root for r in checked}) == 1 and all(r.again == r.root for r in checked)
    assert merkle.merkle_manifest(rows.limit(0), "leaf", "source", "doc_id").collect() == []


def test_one_group_is_numbered_in_parts(spark, monkeypatch):
    """A group with half of all rows: every task holds an equal share of the rows."""
    rows = spark.range(8000).select(F.when(F.col("id") % 2 == 0, F.lit("hot")).otherwise((F.col("id") % 97).cast("string")).alias("key"), "id")
    ranges = []
    monkeypatch.setattr(positions, "stored", lambda df, name: ranges.append(stored(df, name)) or ranges[-1])
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # these few rows would share one task
    try:
        found = numbered(rows, ["key"], ["id"])
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    by_key = {}
    for r in found.collect():
        by_key.setdefault(r.key, []).append((r.id, r.place, r.size))
    for members in by_key.values():
        members.sort()
        assert [(p, s) for _, p, s in members] == [(i, len(members)) for i in range(len(members))]
    held = ranges[0].groupBy(F.shiftright("_at", 33)).count().collect()
    assert len(held) == 8 and max(r["count"] for r in held) < 2000
