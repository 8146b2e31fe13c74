"""Deduplication of append-only logs.

All three forms are hash aggregations on the key, so Spark combines rows on
the map side before the shuffle: a key repeated millions of times, or one
account holding a large share of the rows, costs one row per key and map task
in the shuffle rather than one per copy.  NULL is a value of the key like any
other, as in ``GROUP BY``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per distinct combination of ``columns``; other columns dropped."""
    return df.select(*columns).distinct()


def max_per_key(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """One row per key with the largest non-NULL ``value``; NULL only if all are.

    Values are never added up, so a restated count replaces the earlier one
    when it is larger and is ignored when it is smaller.
    """
    return df.groupBy(*keys).agg(F.max(value).alias(value)).select(*df.columns)


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """One row per key: the row that sorts first by ``order_by``.

    Each ``order_by`` column sorts ascending (text by code point) with NULLs
    after every value; remaining ties are broken by the other columns, so the
    winner never depends on arrival order.  Implemented as ``min`` over a
    struct, which aggregates partially on the map side, rather than a
    ``row_number`` window, which would sort every copy of a key in one task.
    """
    payload = [c for c in df.columns if c not in keys]
    rank = []
    for i, c in enumerate(order_by):
        rank.append(F.col(c).isNull().alias(f"__null{i}"))
        rank.append(F.col(c).alias(f"__rank{i}"))
    packed = F.struct(*rank, *[F.col(c) for c in payload])
    best = df.groupBy(*keys).agg(F.min(packed).alias("__best"))
    return best.select(*keys, *[F.col(f"__best.{c}").alias(c) for c in payload]).select(*df.columns)
