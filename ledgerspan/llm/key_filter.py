"""A filter of fixed size over a set of 64-bit keys, for use inside tasks.

The filter lets every key of the set pass and most others not.  It only saves
work: a join on the keys themselves has to follow.  With more keys than bits it
lets everything pass, and the join does all the work.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 1 << 22


def key_filter(keys: DataFrame, column: str, size: int = BITS) -> np.ndarray:
    """The filter of ``size`` bits as bytes; at most ``size / 8`` rows reach the driver, however many keys there are."""
    slot = F.pmod(F.col(column), F.lit(size))
    marks = keys.where(F.col(column).isNotNull()).select(slot.alias("slot")).groupBy(F.shiftright("slot", 3).alias("at"))
    marks = marks.agg(F.bit_or(F.expr("shiftleft(1, cast(slot & 7 as int))")).alias("bits")).toPandas()
    table = np.zeros(size >> 3, dtype=np.uint8)
    table[marks["at"].to_numpy(np.int64)] = marks["bits"].to_numpy(np.int64)
    return table


def may_hold(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Flags of the unsigned 64-bit ``keys`` that may be in the set."""
    slot = keys % np.uint64(8 * len(table))
    return (table[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 > 0
