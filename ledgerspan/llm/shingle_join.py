"""Near-duplicate texts: an exact Jaccard join on word shingles through an R-tree of count vectors.

Two texts link when their sets of ``SIZE``-word shingles have a Jaccard
similarity of at least ``PERCENT`` / 100.  The steps:

1. Equal sets are one node from here on, so exact copies cost nothing more.
2. Similar sets must share one of their rarest shingles (a set of n has to keep
   all but a quarter of them), so only sets that do meet at all.  Rarity comes
   from counts of all shingles of the corpus, kept in ``SLOTS`` slots: passages
   that many texts quote are common, and bring nobody together.
3. The sets that share a rare shingle form the neighbourhood of the first of
   them.  In it a set is a point: its shingles are dealt into groups by hash,
   and the counts are the coordinates.  Large sets have more groups, as chance
   evens out large counts; for comparison they are folded to the smaller
   number.  Points are packed by size into
   leaves of ``LEAF`` with their bounding corners.  Two sets share at most the
   sum of the smaller coordinates, two leaves at most that of their corners, so
   pairs of leaves, then pairs of points, that cannot reach the similarity go.
4. Surviving pairs are verified on the shingles, unless links already found
   join the two.

A text of 1 to 4 words has one shingle, all of it.  A null text or one without
words has none, and links with nothing.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerspan.llm.components import connected_components
from ledgerspan.llm.corpus_counts import corpus_counts
from ledgerspan.llm.key_filter import key_filter, may_hold
from ledgerspan.sources import stored
from ledgerspan.llm.text_arrays import SPACED, mixed, shingle_sets, text_runs, words_of
from ledgerspan.llm.tiles import Joined, by_pair, in_tile_pairs, runs

SIZE, PERCENT = 5, 75
LEAF = 512
SLOTS = 1 << 20


def _sets(batches):
    """(batch, first row, shingle set of each text) for runs of texts."""
    for batch in batches:
        for texts in text_runs(batch.column("text")):
            yield batch, texts.first, shingle_sets(words_of(texts, SPACED), SIZE)


def _slot(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(44)).astype(np.int64)


def _identity(shingles: np.ndarray) -> int:
    """One number for a whole set."""
    return int(mixed(shingles ^ np.uint64(len(shingles))).sum(dtype=np.uint64).view(np.int64))


def _groups(size: int) -> int:
    """Coordinates of a set of ``size`` shingles: a power of two that leaves two to four to each, far below 255."""
    return max(32, 1 << (max(size, 1) // 4).bit_length())


def _tally(batches) -> np.ndarray:
    counts = np.zeros(SLOTS, dtype=np.int64)
    for _, _, sets in _sets(batches):
        counts += np.bincount(_slot(np.concatenate(sets)), minlength=SLOTS)
    return counts


def _commonness(texts: DataFrame) -> np.ndarray:
    """How common each slot's shingles are in the whole corpus, as 8 steps per doubling up to 255."""
    return np.minimum(255, 8 * np.log2(1 + corpus_counts(texts.select("text"), _tally, SLOTS))).astype(np.uint8)


def _profiles(batches, commonness: np.ndarray):
    """Per text the size and identity of its set, and the rare shingles it is found by."""
    for batch, first, sets in _sets(batches):
        rare, identity, counts = [], [], []
        for shingles in sets:
            n = len(shingles)
            groups = _groups(n)
            counted = np.bincount((shingles % np.uint64(groups)).astype(np.int64), minlength=groups)
            counts.append(np.minimum(counted, 255).astype(np.uint8).tobytes())
            order = (commonness[_slot(shingles)].astype(np.uint64) << np.uint64(56)) | (shingles >> np.uint64(8))
            keep = n - -(-PERCENT * n // 100) + 1 if n else 0
            rare.append((np.partition(order, keep - 1)[:keep] if keep < n else order).view(np.int64))
            identity.append(_identity(shingles) if n else None)
        ends = np.cumsum([0] + [len(r) for r in rare])
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id").slice(first, len(sets)),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array(identity, pa.int64()),
                pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(rare), pa.int64())),
                pa.array(counts, pa.binary()),
            ],
            ["doc_id", "n_shingles", "node", "rare", "counts"],
        )


def _shingles(batches, wanted: np.ndarray):
    """The shingles of the texts whose keys pass the filter."""
    for batch in batches:
        keys = batch.column("doc_id").fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
        batch = batch.filter(pa.array(may_hold(wanted, keys.view(np.uint64))))
        for _, _, sets in _sets([batch]):
            sets = [s for s in sets if len(s)]
            nodes = pa.array([_identity(s) for s in sets], pa.int64())
            yield pa.RecordBatch.from_arrays([nodes, pa.array([s.tobytes() for s in sets], pa.binary())], ["node", "shingles"])


def _folded(counts: list[np.ndarray], groups: int) -> np.ndarray:
    """Points on ``groups`` coordinates; each has that many or a multiple."""
    return np.array([c.reshape(-1, groups).sum(axis=0, dtype=np.int32) for c in counts])


class _Leaves:
    """The points of one leaf, or of two that are compared with one another, by size."""

    def __init__(self, rows: pa.Table) -> None:
        self.nodes, sizes, leaf = (rows.column(c).to_numpy() for c in ("node", "size", "tile"))
        order = np.lexsort((self.nodes, sizes))
        self.rows, self.nodes, self.sizes, self.leaf = rows.take(order), self.nodes[order], sizes[order], leaf[order]
        self.counts = [np.frombuffer(c.as_buffer(), np.uint8) for c in self.rows.column("counts")]
        self.across = rows.column("first")[0] != rows.column("second")[0]
        self._last = np.searchsorted(PERCENT * self.sizes, 100 * self.sizes, side="right")
        self._groups, self._points, self._first = 0, np.zeros((0, 0)), 0

    def far(self) -> bool:
        """Whether the corners of two leaves rule out any link between them."""
        if not self.across:
            return False
        one, points = self.leaf == self.leaf[0], _folded(self.counts, len(self.counts[0]))
        corners = np.minimum(points[one].max(axis=0), points[~one].max(axis=0))
        return (100 + PERCENT) * corners.sum() < PERCENT * (self.sizes[one].min() + self.sizes[~one].min())

    def partners(self, i: int, apart: np.ndarray | None = None) -> np.ndarray:
        """Points after ``i`` that may link with it by size and counts."""
        later = np.arange(i + 1, self._last[i])
        if apart is not None:
            later = later[apart[later] != apart[i]]
        if self.across:
            later = later[self.leaf[later] != self.leaf[i]]
        if not len(later):
            return later
        if len(self.counts[i]) != self._groups:  # the next size class begins; fold all that its points can meet
            self._groups, self._first = len(self.counts[i]), i
            same = i + sum(len(c) == self._groups for c in self.counts[i:])
            self._points = _folded(self.counts[i : self._last[same - 1]], self._groups)
        most = np.minimum(self._points[i - self._first], self._points[later - self._first]).sum(axis=1)
        return later[(100 + PERCENT) * most >= PERCENT * (self.sizes[i] + self.sizes[later])]


def _candidates(batches):
    """Nodes that have at least one possible partner in their leaves."""
    for rows in runs(batches):
        leaves = _Leaves(rows)
        if leaves.far():
            continue
        kept = np.zeros(len(leaves.nodes), dtype=bool)
        for i in range(len(kept)):
            found = leaves.partners(i)
            kept[found] = True
            kept[i] |= len(found) > 0
        yield from leaves.rows.filter(pa.array(kept)).to_batches()


def _verified(batches):
    """Links that join the points of the leaves as all links between them would."""
    for rows in runs(batches):
        leaves = _Leaves(rows)
        sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in leaves.rows.column("shingles")]
        joined, links = Joined(len(sets)), []
        for i in range(len(sets)):
            for j in leaves.partners(i, joined.root).tolist():
                if joined.root[j] == joined.root[i]:
                    continue
                at = np.searchsorted(sets[j], sets[i])
                at[at == len(sets[j])] = 0
                both = int((sets[j][at] == sets[i]).sum())
                if (100 + PERCENT) * both >= PERCENT * (len(sets[i]) + len(sets[j])):
                    joined.link(i, j)
                    links.append((i, j))
        a, b = np.array(links, dtype=np.int64).reshape(-1, 2).T
        yield pa.RecordBatch.from_arrays([pa.array(leaves.nodes[a]), pa.array(leaves.nodes[b])], ["a", "b"])


def near_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs`` (doc_id bigint, text).

    component_id is the smallest doc_id reachable over links, the row's own
    where nothing links with it.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    commonness = texts.sparkSession.sparkContext.broadcast(_commonness(texts))
    profiles = stored(
        texts.mapInArrow(
            lambda batches: _profiles(batches, commonness.value),
            "doc_id bigint, n_shingles bigint, node bigint, rare array<bigint>, counts binary",
        ),
        "shingle-profiles",
    )
    postings = profiles.select("node", F.explode("rare").alias("shingle"))
    first = F.min("node").over(Window.partitionBy("shingle"))
    meeting = postings.withColumn("hood", first).where("node <> hood").select("hood", "node").distinct()
    meeting = stored(meeting, "neighbourhoods")
    hoods = meeting.unionByName(meeting.select("hood", F.col("hood").alias("node")).distinct())
    points = profiles.groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("size"), F.first("counts").alias("counts")
    )
    members = in_tile_pairs(hoods.join(points.drop("doc_id"), "node"), ["hood"], ["size", "node"], LEAF).drop("hood")
    members = stored(by_pair(members).mapInArrow(_candidates, members.schema), "candidates")

    chosen = points.join(members, "node", "left_semi").select(F.coalesce("doc_id", F.lit(0)).alias("doc_id"))
    wanted = key_filter(chosen, "doc_id")
    shingles = texts.mapInArrow(lambda batches: _shingles(batches, wanted), "node bigint, shingles binary")
    shingles = shingles.join(members, "node", "left_semi").dropDuplicates(["node"])
    links = by_pair(members.join(shingles, "node")).mapInArrow(_verified, "a bigint, b bigint")
    joined = connected_components(links)

    labelled = profiles.select("doc_id", "n_shingles", "node").join(joined, "node", "left")
    labelled = labelled.withColumn("component", F.coalesce("component", "node"))
    first = labelled.where("node is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return labelled.join(first, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )
