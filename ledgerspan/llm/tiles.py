"""Compare the rows of a group with one another in pieces of bounded size.

A group is cut into tiles of neighbouring rows, and each pair of tiles is a unit
of work of its own.  A group of any size is so spread over many tasks, none of
which holds more than two tiles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def in_tile_pairs(rows: DataFrame, group: list[str], order: list[str], size: int) -> DataFrame:
    """``rows`` once for each pair of tiles they are in.

    Adds tile (the row's own), first and second (the two tiles compared) and
    pair, which names the unit of work.  Tiles follow ``order``, which has to
    leave no ties within a group.
    """
    whole = Window.partitionBy(*group)
    rows = rows.withColumn("tile", ((F.row_number().over(whole.orderBy(*order)) - 1) / size).cast("int"))
    rows = rows.withColumn("last", F.max("tile").over(whole))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), "last")))
    rows = rows.withColumn("first", F.least("tile", "other")).withColumn("second", F.greatest("tile", "other"))
    return rows.withColumn("pair", F.xxhash64(*group, "first", "second")).drop("last", "other")


def by_pair(rows: DataFrame) -> DataFrame:
    """Bring the rows of each unit of work together, for :func:`runs` to read."""
    return rows.repartition("pair").sortWithinPartitions("pair")


def runs(batches, key: str = "pair") -> Iterator[pa.Table]:
    """The rows with equal ``key`` as one table each; the rows come sorted by it."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if held is None else pa.concat_tables([held, table])
        keys = table.column(key).to_numpy()
        edges = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist()]
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            yield table.slice(a, b - a)
        held = table.slice(edges[-1])
    if held is not None and len(held):
        yield held


class Joined:
    """Which of ``count`` items are connected by the links seen so far."""

    def __init__(self, count: int) -> None:
        self.root = np.arange(count)

    def link(self, i: int, j: int) -> bool:
        """Join the items; false if they were connected before."""
        one, two = self.root[i], self.root[j]
        if one == two:
            return False
        self.root[self.root == max(one, two)] = min(one, two)
        return True
