"""A hash tree over a dataset, with a proof of membership for each row.

Rows are the leaves of one tree per group, and the groups' roots are the leaves
of a last tree, whose root stands for the whole dataset.  A node is the SHA-256
of its ``FANOUT`` children's digests, written in hex one after the other; the
last node of a level may have fewer.  A tree of one leaf is that leaf.

In the order of the leaves, the first leaf below a node stands for it.  So the
siblings of a node lie at fixed distances, which grow with the level, and
``lag`` and ``lead`` find them.  A window holds a block of ``FANOUT ** LEVELS``
nodes: one shuffle and sort serves ``LEVELS`` levels, and the roots of the
blocks are the leaves of the next round.

Anyone with a row's content and its path can recompute the root (:func:`folded`)
and see whether the row is what it was.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerspan.llm.positions import numbered
from ledgerspan.sources import stored

FANOUT, LEVELS = 3, 6
BLOCK = FANOUT**LEVELS


def digest(*parts: Column) -> Column:
    """SHA-256 in lower-case hex of the texts in ``parts``, one after the other; nulls are left out."""
    return F.sha2(F.concat_ws("", *parts), 256)


def leaf_digest(*fields: Column) -> Column:
    """Digest of a row: each field as its length in bytes, a colon and its text, or ``-`` if null."""

    def framed(field: Column) -> Column:
        text = field.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return digest(*map(framed, fields))


def folded(leaf: Column, path: Column) -> Column:
    """The root that ``leaf`` gives with the siblings in ``path``."""
    return F.aggregate(path, leaf, lambda node, s: digest(s["left"], node, s["right"]))


def _climb(nodes: DataFrame) -> DataFrame:
    """``nodes`` (tree, place, size, digest) with their paths within their blocks; the first of a block has its top.

    ``left`` and ``right`` of a step in a path are the digests of the siblings.
    """
    block = F.floor(F.col("place") / BLOCK)
    within = Window.partitionBy("tree", "block").orderBy("place")
    nodes = nodes.withColumn("block", block).withColumn("node0", F.col("digest"))
    for level in range(LEVELS):
        step, node = FANOUT**level, F.col(f"node{level}")
        slot = F.floor(F.col("place") / step) % FANOUT
        # Slots before and after the node in its run.  Past the end of the tree, or beside a row that stands for no node, there is null.
        before = {k: F.lag(node, k * step).over(within) for k in range(FANOUT - 1, 0, -1)}
        after = {k: F.lead(node, k * step).over(within) for k in range(1, FANOUT)}
        nodes = nodes.select(
            "*",
            F.concat_ws("", *[F.when(slot >= k, c) for k, c in before.items()]).alias("left"),
            F.concat_ws("", *[F.when(slot + k < FANOUT, c) for k, c in after.items()]).alias("right"),
        )
        grows = F.col("size") > step  # else the level has one node, the root
        parent = F.when(grows, digest(node, F.col("right"))).otherwise(node)
        nodes = nodes.select(
            *[c for c in nodes.columns if c not in ("left", "right", f"node{level}")],
            F.when(node.isNotNull() & (slot == 0), parent).alias(f"node{level + 1}"),
            F.when(node.isNotNull() & grows, F.struct("left", "right")).alias(f"step{level}"),
        )
    # A row's ancestor on a level is the nearest row at or before it that stands for a node there.
    steps = [F.last(f"step{level}", ignorenulls=True).over(within) for level in range(LEVELS)]
    path = F.array_compact(F.array(*steps))
    return nodes.select("tree", "place", "size", "block", "digest", path.alias("path"), F.col(f"node{LEVELS}").alias("top"))


def merkle_paths(leaves: DataFrame) -> DataFrame:
    """(tree, place, path, root) for each of ``leaves`` (tree, place from 0 on, size of the tree, digest).

    Takes one round per ``LEVELS`` levels of the largest tree.
    """
    rounds = []
    largest = BLOCK + 1
    while largest > BLOCK:
        climbed = stored(_climb(leaves), "merkle-nodes")
        rounds.append(climbed)
        largest = climbed.agg(F.max("size")).first()[0] or 0
        leaves = climbed.where("top is not null").select(
            "tree", F.col("block").alias("place"), F.ceil(F.col("size") / BLOCK).alias("size"), F.col("top").alias("digest")
        )
    roots = leaves.select("tree", F.col("digest").alias("root"))
    paths = rounds.pop().join(roots, "tree").select("tree", "place", "path", "root")
    while rounds:
        above = paths.select("tree", F.col("place").alias("block"), F.col("path").alias("above"), "root")
        paths = rounds.pop().join(above, ["tree", "block"]).select("tree", "place", F.concat("path", "above").alias("path"), "root")
    return paths


def merkle_manifest(rows: DataFrame, leaf: str, group: str, order: str) -> DataFrame:
    """``rows`` with subroot (of its group's tree), root (of the dataset) and path (its siblings up to the root).

    ``leaf`` names the column with a row's digest (:func:`leaf_digest`).  Leaves
    follow ``order`` within their ``group``, and groups follow each other by
    value; null is a value, and comes first.  Rows that are equal in both are
    ordered by digest.  Columns that ``rows`` has under the three names are
    replaced.  An empty table gives an empty manifest.
    """
    kept = [rows[c] for c in rows.columns if c not in ("subroot", "root", "path")]
    narrow = rows.select(F.struct(*kept).alias("row"), F.col(group).alias("of"), F.col(order).alias("by"), F.col(leaf).alias("digest"))
    leaves = stored(numbered(stored(narrow, "leaves"), ["of"], ["by", "digest"]).withColumnRenamed("group_id", "tree"), "placed-leaves")
    own = merkle_paths(leaves.select("tree", "place", "size", "digest"))
    own = stored(leaves.select("tree", "place", "row").join(own, ["tree", "place"]), "group-paths")

    subroots = stored(own.where("place = 0").select(F.col("tree").alias("group"), F.col("root").alias("digest")), "subroots")
    groups = stored(numbered(subroots, [], ["group"]).withColumnRenamed("group_id", "tree"), "placed-groups")
    last = groups.select("tree", "place", "group").join(merkle_paths(groups.drop("group")), ["tree", "place"])
    last = last.select(F.col("group").alias("tree"), F.col("path").alias("above"), F.col("root").alias("whole"))
    return own.join(last, "tree").select(
        "row.*", F.col("root").alias("subroot"), F.col("whole").alias("root"), F.concat("path", "above").alias("path")
    )


def path_digest(path: Column) -> Column:
    """One digest for all siblings of a path, from the leaf up, left to right."""
    return digest(F.array_join(F.transform(path, lambda s: F.concat(s["left"], s["right"])), ""))
