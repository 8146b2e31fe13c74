"""Validity periods (SCD Type 2) from an event timeline, and joins against them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerspan.functions import period_key, utc_date


def next_end_after_start(
    timeline: DataFrame,
    *,
    key: str,
    ts: str,
    status: str,
    starts: Sequence[str],
    ends: Sequence[str],
    start_col: str = "valid_from_at",
    end_col: str = "valid_to_at",
    within: Sequence[str] = (),
) -> DataFrame:
    """Distinct (key, start) with the earliest end event strictly later.

    Starts are the distinct (key, ts) of events in ``starts``; each gets the
    earliest ``ends`` time of the same key that is strictly later, else NULL.
    A NULL start gets a NULL end.  Rows with a NULL key are left out, since a
    period needs an entity.

    One window per key replaces the pairwise "every later end, then min" join:
    events are ordered newest first with starts ahead of ends at the same
    instant, and a running ``min`` over end times seen so far is the next end
    after each start.  Two starts may share one end, which a ``lead`` would
    get wrong.  The window's partitioning by key is reused by the final
    ``distinct``, so the whole operator costs one shuffle of the events.

    ``within`` names columns that tell several timelines of one key apart.
    """
    events = timeline.where(F.col(key).isNotNull())
    kind = F.when(F.col(status).isin(list(starts)), F.lit(0)).when(F.col(status).isin(list(ends)), F.lit(1))
    events = (
        events.select(F.col(key), *within, F.col(ts).alias("__t"), kind.alias("__kind"))
        .where(F.col("__kind").isNotNull())
        .where((F.col("__kind") == 0) | F.col("__t").isNotNull())
    )
    newest_first = (
        Window.partitionBy(key, *within)
        .orderBy(F.col("__t").desc_nulls_last(), F.col("__kind").asc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    next_end = F.min(F.when(F.col("__kind") == 1, F.col("__t"))).over(newest_first)
    return (
        events.withColumn("__end", F.when(F.col("__t").isNotNull(), next_end))
        .where(F.col("__kind") == 0)
        .select(F.col(key), *within, F.col("__t").alias(start_col), F.col("__end").alias(end_col))
        .distinct()
    )


def scd2_periods(
    timeline: DataFrame,
    *,
    key: str,
    ts: str,
    status: str,
    starts: Sequence[str],
    ends: Sequence[str],
    attribute_status: str,
    attributes: Sequence[str],
    sk: str,
    current: str = "is_current",
    within: Sequence[str] = (),
) -> DataFrame:
    """Type 2 periods: one row per open period, with attributes and a key.

    Each start (see ``next_end_after_start``) is joined to every
    ``attribute_status`` event of its key to take ``attributes``: a key with n
    such events gets every period n times, and a key with none has no period.
    Adds the surrogate key ``sk`` (``period_key``), UTC dates of both bounds
    and ``current`` (no end).  The attribute join is a plain equi-join on the
    key; the period side arrives partitioned by the key already.  ``within``
    names columns that tell several timelines of one key apart; they are kept.
    """
    periods = next_end_after_start(timeline, key=key, ts=ts, status=status, starts=starts, ends=ends, within=within)
    attrs = timeline.where((F.col(status) == attribute_status) & F.col(key).isNotNull()).select(
        key, *within, *attributes
    )
    joined = periods.join(attrs, [key, *within], "inner")
    return joined.select(
        *within,
        period_key(F.col(key), F.col("valid_from_at")).alias(sk),
        F.col(key),
        *[F.col(a) for a in attributes],
        F.col("valid_to_at").isNull().alias(current),
        utc_date("valid_from_at").alias("valid_from_date"),
        utc_date("valid_to_at").alias("valid_to_date"),
        F.col("valid_from_at"),
        F.col("valid_to_at"),
    )


def period_starts(timeline: DataFrame, *, key: str, ts: str, status: str, starts: Sequence[str]) -> DataFrame:
    """Every start event as (key, valid_from_at); nothing deduplicated."""
    return timeline.where(F.col(status).isin(list(starts))).select(F.col(key), F.col(ts).alias("valid_from_at"))


def within_period(at, valid_from, valid_to):
    """``valid_from <= at`` and (open, or ``at <= valid_to``): both ends count."""
    return (valid_from <= at) & (valid_to.isNull() | (at <= valid_to))


def point_in_time_join(
    facts: DataFrame,
    periods: DataFrame,
    *,
    key: str,
    at: str,
    valid_from: str = "valid_from_date",
    valid_to: str = "valid_to_date",
    how: str = "inner",
) -> DataFrame:
    """Pair each fact with every period of its key that covers the fact's time.

    The key equality stays in the condition, so Spark plans a hash or
    sort-merge join on the key with the range as a residual predicate; the
    dimension grows with the number of keys and is never forced into a
    broadcast.
    """
    p = periods.alias("__p")
    f = facts.alias("__f")
    cond = (F.col(f"__f.{key}") == F.col(f"__p.{key}")) & within_period(
        F.col(f"__f.{at}"), F.col(f"__p.{valid_from}"), F.col(f"__p.{valid_to}")
    )
    return f.join(p, cond, how)
