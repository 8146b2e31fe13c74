"""Near-duplicate embeddings: balanced binary codes, multi-index Hamming tables, exact reranking.

Iterative quantisation turns the data's main directions so that the signs of
the coordinates lose as little as possible; the signs are a vector's code.  The
code is cut into keys of a few bits, one table per key, and vectors that agree
on a whole key meet.  In a table's bucket, vectors whose full codes differ too
much go; the rest are compared exactly on the original vectors.

How many tables there are follows from the data: rotations are added until
``RECALL`` of sampled vectors meet a copy turned to the very threshold.  Keys
grow with the logarithm of the number of vectors, which keeps buckets small;
where ``_ROTATIONS`` rotations are not enough, keys get shorter instead.
The rotations are learned from at most ``SAMPLE`` vectors; all are indexed.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspan.llm.components import connected_components
from ledgerspan.sources import stored
from ledgerspan.llm.tiles import Joined, by_pair, in_tile_pairs, runs

COSINE, RECALL = 0.95, 0.98
SAMPLE, TILE = 8000, 1024
_TURNS, _ROTATIONS = 30, 64


@dataclass(frozen=True)
class HammingTables:
    """``rotations`` give the codes; ``key_bits`` of a code make a key; near codes differ in ``reach`` bits at most."""

    mean: np.ndarray
    rotations: list[np.ndarray]
    key_bits: int
    reach: int

    @staticmethod
    def fit(sample: np.ndarray, population: int) -> HammingTables:
        """Learn from the unit vectors ``sample`` of a table of ``population`` vectors."""
        rng = np.random.default_rng(0)
        mean = sample.mean(axis=0)
        _, spread = np.linalg.eigh((sample - mean).T @ (sample - mean))
        main = spread[:, ::-1][:, :64]
        key_bits = min(main.shape[1], max(8, int(np.ceil(np.log2(max(population, 2)))) - 3))
        noise = rng.standard_normal(sample.shape)
        noise -= (noise * sample).sum(axis=1, keepdims=True) * sample
        turned = COSINE * sample + np.sqrt(1 - COSINE**2) * noise / np.maximum(np.linalg.norm(noise, axis=1, keepdims=True), 1e-12)
        while True:
            found, recall = HammingTables._rotated(sample, turned, mean, main, key_bits, rng)
            if recall >= RECALL or key_bits == 1:
                return found
            key_bits = key_bits * 3 // 4

    @staticmethod
    def _rotated(
        sample: np.ndarray, turned: np.ndarray, mean: np.ndarray, main: np.ndarray, key_bits: int, rng: np.random.Generator
    ) -> tuple[HammingTables, float]:
        """Tables with as many rotations as it takes, and the share of ``sample`` that meets its ``turned`` copy."""
        tables = HammingTables(mean, [], key_bits, 0)
        met = np.zeros(len(sample), dtype=bool)
        apart = np.zeros(len(sample), dtype=np.int64)
        while met.mean() < RECALL and len(tables.rotations) < _ROTATIONS:
            one = HammingTables(mean, [main @ _rotation((sample - mean) @ main, rng)], key_bits, 0)
            met |= (one.keys(sample) == one.keys(turned)).any(axis=1)
            apart += (one.bits(sample) != one.bits(turned)).sum(axis=1)
            tables.rotations.extend(one.rotations)
        return HammingTables(mean, tables.rotations, key_bits, int(np.quantile(apart, 0.999)) + 1), float(met.mean())

    def bits(self, vectors: np.ndarray) -> np.ndarray:
        return np.hstack([(vectors - self.mean) @ r > 0 for r in self.rotations])

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """One integer per table."""
        bits = self.bits(vectors).reshape(len(vectors), len(self.rotations), -1)
        whole = bits.shape[2] // self.key_bits * self.key_bits
        cut = bits[:, :, :whole].reshape(len(vectors), -1, self.key_bits)
        return cut @ (1 << np.arange(self.key_bits, dtype=np.int64))


def _rotation(points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """The rotation that brings ``points`` closest to the corners of a cube, from a random start."""
    turn, _ = np.linalg.qr(rng.standard_normal((points.shape[1], points.shape[1])))
    for _ in range(_TURNS):
        left, _, right = np.linalg.svd(np.sign(points @ turn).T @ points)
        turn = (left @ right).T
    return turn


def _vectors(column, length: int) -> np.ndarray:
    """Unit vectors in double precision."""
    rows = np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(-1, length)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # squares of very small or large components are out of range
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _coded(batches, tables: HammingTables, length: int):
    """The code and the keys of each vector."""
    for batch in batches:
        for first in range(0, len(batch), TILE):
            part = batch.slice(first, TILE)
            vectors = _vectors(part.column("vector"), length)
            codes = [c.tobytes() for c in np.packbits(tables.bits(vectors), axis=1)]
            yield pa.RecordBatch.from_arrays(
                [part.column("node"), pa.array(codes, pa.binary()), pa.array(tables.keys(vectors).tolist(), pa.list_(pa.int64()))],
                ["node", "code", "keys"],
            )


def _across(rows: pa.Table) -> np.ndarray:
    """Which pairs (i, j) of the rows this unit of work has to compare, each once."""
    tile = rows.column("tile").to_numpy()
    wanted = np.triu(np.ones((len(tile), len(tile)), dtype=bool), 1)
    if rows.column("first")[0] != rows.column("second")[0]:
        wanted &= tile[:, None] != tile
    return wanted


def _near_codes(batches, reach: int):
    """Rows whose code is near that of another row they are compared with."""
    for rows in runs(batches):
        codes = np.frombuffer(b"".join(rows.column("code").to_pylist()), np.uint8).reshape(len(rows), -1)
        apart = np.zeros((len(rows), len(rows)), dtype=np.uint16)
        for column in codes.T:
            apart += np.bitwise_count(column[:, None] ^ column)
        near = _across(rows) & (apart <= reach)
        yield from rows.filter(pa.array(near.any(axis=0) | near.any(axis=1))).to_batches()


def _linked(batches, length: int):
    """Per vector how many others it links with here, and a vector it is connected to.

    Two vectors may meet in many tables; the first one counts.
    """
    for rows in runs(batches):
        vectors, nodes = _vectors(rows.column("vector"), length), rows.column("node").to_numpy()
        keys, copies = np.array(rows.column("keys").to_pylist()), rows.column("copies").to_numpy()
        one, two = np.nonzero(_across(rows) & (vectors @ vectors.T >= COSINE))
        table = rows.column("table")[0].as_py()
        seen = np.zeros(len(one), dtype=bool)
        for earlier in range(table):
            seen |= keys[one, earlier] == keys[two, earlier]
        one, two = one[~seen], two[~seen]
        links = np.bincount(one, copies[two], len(nodes)) + np.bincount(two, copies[one], len(nodes))
        joined = Joined(len(nodes))
        for i in np.unique(one).tolist():
            others = two[np.searchsorted(one, i) : np.searchsorted(one, i, side="right")]
            for j in others[joined.root[others] != joined.root[i]].tolist():
                joined.link(i, j)
        found = links > 0
        yield pa.RecordBatch.from_arrays(
            [pa.array(nodes[found]), pa.array(nodes[joined.root[found]]), pa.array(links[found].astype(np.int64))], ["a", "b", "links"]
        )


def near_duplicate_vectors(embeddings: DataFrame) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for each row of ``embeddings`` (vec_id bigint, embedding).

    Vectors link when their cosine is ``COSINE`` or more.  component_id is the
    smallest vec_id reachable over links, and kept marks the rows that have it.
    Vectors that are null, empty, zero or hold null or non-finite components
    link with nothing.  Shorter vectors count as filled up with zeros.
    """
    spark = embeddings.sparkSession
    numbers = F.col("embedding").cast("array<double>")
    usable = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(numbers, lambda x: x != 0)
    rows = embeddings.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.when(usable, numbers).alias("vector"))
    rows = rows.withColumn("node", F.when(F.col("vector").isNotNull(), F.xxhash64("vector")))
    # Equal vectors are one node from here on.
    distinct = rows.where("node is not null").groupBy("node").agg(F.first("vector").alias("vector"), F.count(F.lit(1)).alias("copies"))
    distinct = stored(distinct, "distinct-vectors")
    population, length = distinct.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    if not population:
        alone = rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
        return alone.withColumn("kept", F.lit(True))

    def packed(batches):
        for batch in batches:
            padded = [np.array(v + [0.0] * (length - len(v))).tobytes() for v in batch.column("vector").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(padded, pa.binary()), batch.column("copies")], ["node", "vector", "copies"])

    vectors = distinct.mapInArrow(packed, "node bigint, vector binary, copies bigint")
    sample = vectors.orderBy(F.xxhash64("node")).limit(SAMPLE).select("vector").toArrow()
    tables = spark.sparkContext.broadcast(HammingTables.fit(_vectors(sample.column("vector"), length), population))

    coded = vectors.mapInArrow(lambda b: _coded(b, tables.value, length), "node bigint, code binary, keys array<bigint>")
    entries = coded.select("node", "code", "keys", F.posexplode("keys").alias("table", "key"))
    entries = in_tile_pairs(entries, ["table", "key"], ["node"], TILE)
    reach = tables.value.reach
    near = stored(by_pair(entries).mapInArrow(lambda b: _near_codes(b, reach), entries.schema), "near-codes")
    met = by_pair(near.drop("code", "key").join(vectors, "node"))
    links = stored(met.mapInArrow(lambda b: _linked(b, length), "a bigint, b bigint, links bigint"), "vector-links")

    joined = connected_components(links.select("a", "b")).withColumnRenamed("component", "group")
    counted = links.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    nodes = distinct.select("node", "copies").join(counted, "node", "left").join(joined, "node", "left")
    nodes = nodes.select("node", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("group", "node").alias("group"))
    placed = rows.select("vec_id", "node").join(nodes, "node", "left")
    first = placed.where("group is not null").groupBy("group").agg(F.min("vec_id").alias("component_id"))
    return placed.join(first, "group", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("vec_id"), F.lit(True)).alias("kept"),
    )
