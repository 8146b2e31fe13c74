"""Number the rows of groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerspan.sources import stored

_ROW_BITS = 33  # of monotonically_increasing_id: the row's number in its partition


def numbered(rows: DataFrame, group: list[str], order: list[str]) -> DataFrame:
    """``rows`` with place (from 0 on, by ``order`` within its group), size (of the group) and group_id.

    The rows are dealt into sorted ranges of equal size, counted per range, and
    the counts of earlier ranges are added, so no task holds a whole group.
    Nulls come first and are values like any other.  group_id is a number that
    follows the order of the groups.  Rows that are equal in ``group`` and
    ``order`` may take their places in any order.  ``rows`` is computed twice,
    so it should be a stored table, and it must not have columns of the three
    names.
    """
    at = F.monotonically_increasing_id()
    rows = rows.repartitionByRange(*group, *order).sortWithinPartitions(*group, *order).withColumn("_at", at)
    rows = stored(rows, "numbered-rows").withColumn("_range", F.shiftright("_at", _ROW_BITS))
    held = rows.groupBy("_range", *group).agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
    whole = Window.partitionBy(*group)
    earlier = whole.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    held = held.select(
        F.col("_range").alias("_in"),
        *[F.col(c).alias(f"_of_{i}") for i, c in enumerate(group)],
        (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"),
        F.sum("_n").over(whole).alias("size"),
        F.min("_first").over(whole).alias("group_id"),
    )
    same = F.col("_range") == F.col("_in")
    for i, c in enumerate(group):
        same &= F.col(c).eqNullSafe(F.col(f"_of_{i}"))
    return rows.join(held, same).select(
        *[c for c in rows.columns if c not in ("_at", "_range")], (F.col("_at") + F.col("_shift")).alias("place"), "size", "group_id"
    )
