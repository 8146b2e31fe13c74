"""Data-quality checks and diagnostics.

Every check returns the rows that violate it: an empty result passes.  Checks
are lazy DataFrames, so a caller can count them, show a sample or write the
failures out, and Spark prunes each check's scan to the columns it reads.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerspan.functions import packed_id, unpacked_id
from ledgerspan.operators.timeline import status_rank


def not_null(df: DataFrame, column: str, where: Column | None = None) -> DataFrame:
    """Rows (all columns, as often as stored) holding NULL in ``column``.

    ``where`` limits the check to the rows that satisfy it.
    """
    if where is not None:
        df = df.where(where)
    return df.where(F.col(column).isNull())


def unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of ``column`` found in more than one row, with ``n_records``."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n_records"))
        .where(F.col("n_records") > 1)
    )


def unique_combination(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Combinations of ``columns`` found in more than one row, with ``row_count``.

    NULL groups with NULL like a value.  Text is packed while the rows are moved.
    """
    text = [c for c in columns if df.schema[c].dataType == T.StringType()]
    rows = df.select(*columns).withColumns({c: packed_id(c) for c in text})
    repeated = rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("row_count")).where(F.col("row_count") > 1)
    return repeated.withColumns({c: unpacked_id(c) for c in text})


def accepted_values(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Non-NULL values of ``column`` outside ``values``, with ``n_records``.

    Matching is exact: case and white space matter.
    """
    return (
        df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n_records"))
    )


def relationships(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL ``column`` equals no parent ``field``.

    Returned once per child row, as ``column`` only.  A left anti join: the
    parent side is hashed or sorted once, never deduplicated first.
    """
    kids = child.where(F.col(column).isNotNull()).select(F.col(column).alias("__v"), F.col(column))
    parents = parent.select(F.col(field).alias("__p"))
    return kids.join(parents, F.col("__v") == F.col("__p"), "left_anti").select(column)


def between(df: DataFrame, column: str, lo, hi) -> DataFrame:
    """Rows whose non-NULL ``column`` is below ``lo`` or above ``hi``."""
    c = F.col(column)
    return df.where(c.isNotNull() & ((c < F.lit(lo)) | (c > F.lit(hi))))


def row_count_equal(df: DataFrame, other: DataFrame, name: str = "rows", other_name: str = "other_rows") -> DataFrame:
    """One row holding both row counts when they differ, else no row.

    Each count is a global aggregate used as a scalar subquery.
    """
    counts = df.sparkSession.range(1).select(
        df.agg(F.count(F.lit(1))).scalar().alias(name),
        other.agg(F.count(F.lit(1))).scalar().alias(other_name),
    )
    return counts.where(F.col(name) != F.col(other_name))


def lifecycle_start(
    timeline: DataFrame,
    *,
    key: str,
    ts: str,
    status: str,
    first: str,
    order: Sequence[str],
) -> DataFrame:
    """Keys whose timeline lacks exactly one ``first`` event or does not start with it.

    Returns (key, violation_type): the number of ``first`` events as decimal
    text when it is not 1, and ``'first_event_not_created'`` when the earliest
    event (NULL times first, ties ranked by ``order``) is not ``first``.  NULL
    keys form one group.  One aggregation per key; the earliest event is a
    ``min`` over (time, rank), so no per-key sort is needed.
    """
    earliest = F.min(
        F.struct(
            F.col(ts).isNotNull().alias("__has_time"),
            F.col(ts).alias("__t"),
            status_rank(F.col(status), order).alias("__rank"),
            F.col(status).alias("__status"),
        )
    )
    per_key = timeline.groupBy(key).agg(
        F.count_if(F.col(status) == first).alias("__n"),
        earliest.alias("__first"),
    )
    count_rows = per_key.where(F.col("__n") != 1).select(
        F.col(key), F.col("__n").cast("string").alias("violation_type")
    )
    first_rows = per_key.where(F.col("__first.__status") != first).select(
        F.col(key), F.lit("first_event_not_created").alias("violation_type")
    )
    return count_rows.unionByName(first_rows)


def one_current(periods: DataFrame, *, key: str, current: str = "is_current") -> DataFrame:
    """Keys with more than one current row, as (key, current_count); 0 passes."""
    return (
        periods.groupBy(key)
        .agg(F.count_if(F.col(current)).alias("current_count"))
        .where(F.col("current_count") > 1)
    )


def no_overlap(
    periods: DataFrame,
    *,
    key: str,
    sk: str,
    start: str = "valid_from_at",
    end: str = "valid_to_at",
) -> DataFrame:
    """Inverted periods, then the smaller-key row of each overlapping pair.

    First every row whose end is not after its start.  Then, for each pair
    (a, b) of rows of one key with ``a.sk < b.sk`` whose half-open ranges
    overlap (an open end reaches forever), row a, once per pair: periods that
    only touch pass, and a NULL bound or key pairs with nothing.

    The pairwise part runs only over keys holding two or more periods, found
    with a count per key; the self join then reuses that partitioning by key.
    """
    cols = [sk, key, start, end]
    inverted = periods.where(F.col(end).isNotNull() & (F.col(start) >= F.col(end))).select(*cols)
    multi = (
        periods.where(F.col(key).isNotNull() & F.col(sk).isNotNull() & F.col(start).isNotNull())
        .select(*cols)
        .withColumn("__n", F.count(F.lit(1)).over(Window.partitionBy(key)))
        .where(F.col("__n") > 1)
        .drop("__n")
    )
    a = multi.alias("__a")
    b = multi.alias("__b")

    def ca(c):
        return F.col(f"__a.{c}")

    def cb(c):
        return F.col(f"__b.{c}")

    cond = (
        (ca(key) == cb(key))
        & (ca(sk) < cb(sk))
        & (ca(end).isNull() | (ca(end) > cb(start)))
        & (cb(end).isNull() | (cb(end) > ca(start)))
    )
    pairs = a.join(b, cond, "inner").select(*[ca(c).alias(c) for c in cols])
    return inverted.unionByName(pairs)


def current_breakdown(periods: DataFrame, *, key: str, current: str = "is_current") -> DataFrame:
    """Accounts per number of current rows, for every number other than 1.

    Returns (current_count, number_of_accounts) ordered by current_count,
    including 0.  Two aggregations; the result has one row per distinct count.
    """
    per_key = periods.groupBy(key).agg(F.count_if(F.col(current)).alias("current_count"))
    return (
        per_key.where(F.col("current_count") != 1)
        .groupBy("current_count")
        .agg(F.count(F.lit(1)).alias("number_of_accounts"))
        .orderBy("current_count")
    )


def value_frequencies(df: DataFrame, column: str) -> DataFrame:
    """Rows per value of ``column`` (NULL a value of its own), most frequent first."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias("row_count")).orderBy(F.desc("row_count"))
