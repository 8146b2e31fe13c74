"""Exact search for the vectors with the highest inner products, by Voronoi cells.

The questions are dealt to their nearest pivots.  For each cell, its radius and
the lower bounds of all vectors give a score that every question of the cell is
sure to reach with ``k`` vectors; a vector whose upper bound is lower never
travels there.  What is left is compared in blocks of bounded size: a cell's
questions are cut into blocks, the vectors into slices, and each pair of block
and slice is a unit of work of its own.  The best of each unit are merged.

Where vectors lie close together, most of them stay at home.  Vectors without
any such order have no bounds that tell them apart, and every question meets
every vector, as in any exact search.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerspan.llm.tiles import runs
from ledgerspan.sources import stored

#: Questions of a block, vectors of a slice, and rows compared at once within them.
BLOCK, SLICE, ROWS = 4096, 16384, 256
#: Pivots are found among so many questions for each, and there are at most so many.
SAMPLE, PIVOTS = 16, 1024
_ROUNDS = 5


def _matrix(column: pa.Array | pa.ChunkedArray, length: int) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, length)


def _distances(rows: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Squared distances between rows and pivots, up to rounding."""
    return np.maximum((rows**2).sum(axis=1)[:, None] - 2 * rows @ pivots.T + (pivots**2).sum(axis=1), 0)


def _pivots(sample: np.ndarray, count: int) -> np.ndarray:
    """Centres of ``count`` cells of the sample, or fewer where it has fewer different rows."""
    pivots = np.unique(sample, axis=0)
    pivots = pivots[np.linspace(0, len(pivots) - 1, min(count, len(pivots))).astype(int)]
    for _ in range(_ROUNDS):
        cell = _distances(sample, pivots).argmin(axis=1)
        sums = np.zeros_like(pivots)
        np.add.at(sums, cell, sample)
        size = np.bincount(cell, minlength=len(pivots))
        pivots = np.where(size[:, None] > 0, sums / np.maximum(size, 1)[:, None], pivots)
    return pivots


@dataclass(frozen=True)
class Cells:
    """Pivots with the radius of their questions, the score sure to be reached, and the blocks they are cut into."""

    pivots: np.ndarray
    radius: np.ndarray
    reached: np.ndarray
    blocks: np.ndarray

    def bounds(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The least and the highest inner product of each row with any question of each cell."""
        middle = rows @ self.pivots.T
        spread = np.linalg.norm(rows, axis=1)[:, None] * self.radius
        # Room for rounding.
        spread += 1e-9 * (spread + np.abs(middle)) + 1e-9
        return middle - spread, middle + spread


def _placed(batches, pivots: np.ndarray, length: int):
    """The cell of each question and its distance from the pivot."""
    for batch in batches:
        squared = _distances(_matrix(batch.column("vector"), length), pivots)
        cell = squared.argmin(axis=1)
        far = np.sqrt(squared[np.arange(len(cell)), cell])
        yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(cell, pa.int32()), pa.array(far)], ["row", "cell", "far"])


def _least(batches, cells: Cells, length: int, k: int):
    """The ``k`` highest lower bounds of this task's vectors for each cell."""
    best = np.zeros((0, len(cells.pivots)))
    for batch in batches:
        rows = _matrix(batch.column("vector"), length)
        for first in range(0, len(rows), SLICE // 4):
            best = np.concatenate([best, cells.bounds(rows[first : first + SLICE // 4])[0]])
            best = np.sort(best, axis=0)[-k:]
    cell = np.tile(np.arange(len(cells.pivots)), len(best))
    yield pa.RecordBatch.from_arrays([pa.array(cell, pa.int32()), pa.array(best.ravel())], ["cell", "bound"])


def _sent(batches, cells: Cells, length: int, slices: int):
    """The units of work that each vector has to reach."""
    starts = np.cumsum(cells.blocks) - cells.blocks
    for batch in batches:
        own = batch.column("slice").to_numpy()
        wanted = cells.bounds(_matrix(batch.column("vector"), length))[1] >= cells.reached
        units = [
            np.concatenate([np.arange(starts[c], starts[c] + cells.blocks[c]) for c in np.flatnonzero(row)] or [own[:0]]) * slices + own[i]
            for i, row in enumerate(wanted)
        ]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(units, pa.list_(pa.int64()))], [*batch.schema.names, "units"])


def _best(batches, length: int, k: int):
    """The ``k`` best vectors of a unit for each of its questions; ties go to the smaller id, then to the earlier row."""
    for rows in runs(batches, "unit"):
        asked = rows.column("asks").to_numpy()
        vectors, ids, row = _matrix(rows.column("vector"), length), rows.column("id").to_numpy(), rows.column("row").to_numpy()
        order = np.flatnonzero(~asked)
        order = order[np.lexsort((row[order], ids[order]))]
        data, questions = vectors[order], np.flatnonzero(asked)
        for first in range(0, len(questions), ROWS):
            some = questions[first : first + ROWS]
            scores = vectors[some] @ data.T
            scores[row[some][:, None] == row[order]] = -np.inf  # its own row
            count = min(k, len(order))
            if not count:
                continue
            # The k-th highest score decides; of the rows that have just that one, the first are taken.
            edge = -np.partition(-scores, count - 1, axis=1)[:, count - 1 : count]
            above, level = scores > edge, scores == edge
            taken = above | (level & (np.cumsum(level, axis=1) <= count - above.sum(axis=1, keepdims=True)))
            one, two = np.nonzero(taken & (scores > -np.inf))
            yield pa.RecordBatch.from_arrays(
                [pa.array(row[some][one]), pa.array(ids[some][one]), pa.array(row[order][two]), pa.array(ids[order][two]), pa.array(scores[one, two])],
                ["question", "query_id", "row", "vec_id", "score"],
            )


def usable(vector: Column) -> Column:
    """Whether a vector is there, holds anything, and has finite components only."""
    return F.coalesce(F.size(vector) > 0, F.lit(False)) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def top_matches(vectors: DataFrame, asks: Column, k: int) -> DataFrame:
    """For each row of ``vectors`` (vec_id bigint, vector) where ``asks`` holds, the ``k`` others with the highest inner products.

    Columns: query_id, rank (from 1 on; ties go to the smaller vec_id), vec_id
    and score.  Where there are fewer other vectors, all are listed.  Products
    of whole numbers are exact below 2**53.  Rows without an id, and vectors
    that are null, empty or hold null or non-finite components, take no part;
    shorter vectors count as filled up with zeros.  Rows that share a vec_id
    are different vectors, each with its own list.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col("vec_id").cast("long").alias("id"), F.col("vector").cast("array<double>").alias("vector"), F.coalesce(asks, F.lit(False)).alias("asks"))
    rows = rows.where(F.col("id").isNotNull() & usable(F.col("vector"))).withColumn("row", F.monotonically_increasing_id())
    rows = stored(rows, "search-vectors")
    total, questions, length = rows.agg(F.count(F.lit(1)), F.count_if("asks"), F.max(F.size("vector"))).first()
    if not questions:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    filled = F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(length) - F.size("vector")))
    slices = -(-total // SLICE)
    rows = rows.withColumn("vector", filled).withColumn("slice", F.pmod(F.xxhash64("row"), F.lit(slices)))
    asked = rows.where("asks")

    count = min(PIVOTS, -(-questions // BLOCK))
    sample = asked.orderBy(F.xxhash64("row")).limit(count * SAMPLE).select("vector").toArrow()
    pivots = _pivots(_matrix(sample.column("vector"), length), count)
    placed = asked.select("row", "vector").mapInArrow(lambda b: _placed(b, pivots, length), "row bigint, cell int, far double")
    placed = stored(placed, "question-cells")
    # One row per pivot.
    summary = {r.cell: r for r in placed.groupBy("cell").agg(F.max("far").alias("far"), F.count(F.lit(1)).alias("n")).collect()}
    radius = np.array([summary[c].far if c in summary else 0.0 for c in range(len(pivots))]) * (1 + 1e-6) + 1e-6
    blocks = np.array([-(-summary[c].n // BLOCK) if c in summary else 0 for c in range(len(pivots))])
    cells = Cells(pivots, radius, np.full(len(pivots), -np.inf), blocks)
    # A question is no match of its own, so one more vector has to reach the score.
    least = rows.select("vector").mapInArrow(lambda b: _least(b, cells, length, k + 1), "cell int, bound double")
    nth = F.row_number().over(Window.partitionBy("cell").orderBy(F.desc("bound")))
    for r in least.withColumn("nth", nth).where(F.col("nth") == k + 1).collect():
        cells.reached[r.cell] = r.bound

    columns = "id bigint, vector array<double>, asks boolean, row bigint"
    sent = rows.select("id", "vector", F.lit(False).alias("asks"), "row", "slice")
    sent = sent.mapInArrow(lambda b: _sent(b, cells, length, slices), f"{columns}, slice bigint, units array<bigint>").drop("slice")
    starts = F.array(*[F.lit(int(s)) for s in np.cumsum(blocks) - blocks])
    sizes = F.array(*[F.lit(int(n)) for n in blocks])
    block = F.get(starts, F.col("cell")) + F.pmod(F.xxhash64("row"), F.get(sizes, F.col("cell")))
    asking = asked.drop("slice").join(placed.select("row", "cell"), "row")
    asking = asking.select("id", "vector", "asks", "row", F.transform(F.sequence(F.lit(0), F.lit(slices - 1)), lambda s: block * slices + s).alias("units"))
    work = sent.unionByName(asking).select("id", "vector", "asks", "row", F.explode("units").alias("unit"))
    work = work.repartition("unit").sortWithinPartitions("unit")
    best = work.mapInArrow(lambda b: _best(b, length, k), "question bigint, query_id bigint, row bigint, vec_id bigint, score double")
    order = Window.partitionBy("question").orderBy(F.desc("score"), "vec_id", "row")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
