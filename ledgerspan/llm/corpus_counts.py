"""Counts over a whole corpus in a fixed number of slots."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

BLOCK = 1 << 10
_SCHEMA = "block int, counts binary"


def _rows(blocks: dict[int, np.ndarray]):
    if blocks:
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(blocks), pa.int32()), pa.array([b.tobytes() for b in blocks.values()], pa.binary())],
            ["block", "counts"],
        )


def _summed(batches):
    """Sums of the blocks that meet in this task; holds one array per block."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, counts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            sums[block] = sums.get(block, 0) + np.frombuffer(counts, np.int64)
    yield from _rows(sums)


def corpus_counts(df: DataFrame, tally: Callable[[Iterable[pa.RecordBatch]], np.ndarray], slots: int) -> np.ndarray:
    """Sum of ``tally`` over all tasks; it maps a task's batches to ``slots`` integers.

    Tasks send their counts in blocks, which are summed on the cluster.  The
    result is the only thing that reaches the driver and has ``slots`` numbers
    for a corpus of any size.
    """

    def counted(batches):
        counts = np.zeros(-(-slots // BLOCK) * BLOCK, dtype=np.int64)
        counts[:slots] = tally(batches)
        yield from _rows({i: block for i, block in enumerate(counts.reshape(-1, BLOCK)) if block.any()})

    total = np.zeros((-(-slots // BLOCK), BLOCK), dtype=np.int64)
    for block, counts in df.mapInArrow(counted, _SCHEMA).repartition("block").mapInArrow(_summed, _SCHEMA).collect():
        total[block] = np.frombuffer(counts, np.int64)
    return total.ravel()[:slots]
