"""Day intervals: merging, expanding and counting distinct entities per day.

Questions such as "how many distinct users were active in the seven days
ending on D" or "how many users held an open account on D" are counts of
distinct entities whose inclusive day intervals cover D.  A range join of
every day against every interval is a nested-loop join, and Spark has no
``count(distinct)`` over a window, so these operators treat the rows as
intervals instead:

1. per entity, intervals are cut so that they no longer overlap;
2. each remaining interval adds +1 on its first day and -1 on the day after
   its last one, and a running sum over days gives the count.

Cost follows the number of intervals, never entities times days.

Skew: every per-entity step first aggregates by (entity, day) with map-side
combining, so an entity holding a third of all rows still reaches its window
as at most one row per distinct day (a few thousand over a decade).  The final
running sum sees one row per day, a size set by the calendar, not the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerspan.operators.calendar import bounds_value


def _valid(df: DataFrame, start: str, end: str) -> DataFrame:
    return df.where(F.col(start).isNotNull() & F.col(end).isNotNull() & (F.col(start) <= F.col(end)))


def disjoint_intervals(
    df: DataFrame, by: Sequence[str], start: str, end: str, *, unique_starts: bool = False
) -> DataFrame:
    """Cut each group's inclusive [start, end] intervals so none overlap.

    Returns (by..., start, end) covering exactly the days the input covers,
    each day once per group.  NULL bounds and intervals ending before they
    start are dropped.  Intervals sharing a start first collapse to the
    longest (a map-side-combined aggregation); then, per group in start
    order, each start moves past the furthest end seen so far, and intervals
    left empty disappear.

    ``unique_starts=True`` skips the first aggregation when the caller knows
    (group, start) is already unique, as for daily activity, which holds at
    most one row per group and day; the window then still sees at most one row
    per distinct day of a group.
    """
    longest = _valid(df, start, end)
    if not unique_starts:
        longest = longest.groupBy(*by, start).agg(F.max(end).alias(end))
    earlier = Window.partitionBy(*by).orderBy(start).rowsBetween(Window.unboundedPreceding, -1)
    reach = F.max(end).over(earlier)
    trimmed = longest.withColumn(
        start, F.when(reach.isNull(), F.col(start)).otherwise(F.greatest(F.col(start), F.date_add(reach, 1)))
    )
    return trimmed.where(F.col(start) <= F.col(end)).select(*by, start, end)


def expand_days(intervals: DataFrame, start: str, end: str, day: str) -> DataFrame:
    """One row per day of each inclusive interval, other columns kept.

    Callers must have dropped intervals with ``start > end``: ``sequence``
    would count backwards over them.
    """
    others = [c for c in intervals.columns if c not in (start, end)]
    return intervals.select(F.explode(F.sequence(F.col(start), F.col(end))).alias(day), *others)


#: Days per piece when expanded rows are dealt to tasks: a multiple of days of the Unix epoch.
PIECE_DAYS = 16
#: Pieces per task, so that a task sorts its days (2.4 million rows at most) in memory.
TASK_PIECES = 150_000


def expand_days_in_place(intervals: DataFrame, start: str, end: str, day: str) -> DataFrame:
    """``expand_days``, with all rows of a day in one partition, or in few where a day is large.

    The result can be written by day without moving it again: intervals are cut
    into pieces of ``PIECE_DAYS`` days at most, only these are shuffled, and each
    partition expands its own.  Pieces are dealt in hashed order, so every
    partition gets quiet and busy times alike.  Days too large for one partition
    are split by the other columns.
    """
    others = [c for c in intervals.columns if c not in (start, end)]
    piece = lambda c: F.floor(F.unix_date(c) / PIECE_DAYS).cast("int")
    first = F.date_from_unix_date(F.col("__piece") * PIECE_DAYS)
    pieces = intervals.withColumn("__piece", F.explode(F.sequence(piece(start), piece(end)))).select(
        "__piece", *others, F.greatest(start, first).alias(start), F.least(end, F.date_add(first, PIECE_DAYS - 1)).alias(end)
    )
    total, largest = pieces.groupBy("__piece").count().agg(F.sum("count"), F.max("count")).first()
    tasks = max(int(intervals.sparkSession.conf.get("spark.sql.shuffle.partitions")), (total or 0) // TASK_PIECES + 1)
    split = others if (largest or 0) > TASK_PIECES else []
    dealt = pieces.repartitionByRange(tasks, F.hash("__piece"), "__piece", *split)
    return expand_days(dealt.drop("__piece"), start, end, day)


def _edges(df: DataFrame, keep: Sequence[str], start: str, end: str) -> DataFrame:
    weight = F.lit(1)
    edge = F.explode(
        F.array(
            F.struct(F.col(start).alias("day"), weight.alias("delta")),
            F.struct(F.date_add(F.col(end), 1).alias("day"), (-weight).alias("delta")),
        )
    )
    return df.select(*keep, edge.alias("__e")).select(*keep, "__e.day", "__e.delta")


def coverage_changes(
    intervals: DataFrame,
    entity: Sequence[str],
    start: str,
    end: str,
    group_by: Sequence[str] = (),
    *,
    unique_starts: bool = False,
) -> DataFrame:
    """Day-to-day changes in the number of distinct entities covering a day.

    Returns (group_by..., day, delta): the running sum of ``delta`` over days,
    per group, is the number of distinct ``entity`` values with an interval
    covering that day.  Only days where the count changes appear.
    ``unique_starts`` is passed to ``disjoint_intervals``.
    """
    disjoint = disjoint_intervals(intervals, [*group_by, *entity], start, end, unique_starts=unique_starts)
    return (
        _edges(disjoint, list(group_by), start, end)
        .groupBy(*group_by, "day")
        .agg(F.sum("delta").alias("delta"))
        .where(F.col("delta") != 0)
    )


def both_covered_changes(
    first: DataFrame,
    second: DataFrame,
    entity: Sequence[str],
    start: str,
    end: str,
    *,
    unique_starts: bool = False,
) -> DataFrame:
    """Changes in the number of entities covered by both interval sets on a day.

    Both inputs are (entity..., start, end).  Per entity, a sweep over the days
    where either coverage changes tracks whether each set covers the day; the
    entity counts when both do.  Returns (day, delta) as ``coverage_changes``.
    This intersects the sets without pairing intervals, so an entity's cost is
    linear in its distinct edge days.

    Intervals sharing a start first collapse to the longest; what remains is
    shuffled once, by entity, and only there cut into edges.
    ``unique_starts=True`` says that ``first`` holds no two with one start.
    """
    ent = list(entity)

    def longest(df: DataFrame) -> DataFrame:
        return _valid(df, start, end).groupBy(*ent, start).agg(F.max(end).alias(end))

    a = _valid(first, start, end).select(*ent, start, end) if unique_starts else longest(first)
    sides = a.withColumn("__second", F.lit(False)).unionByName(longest(second).withColumn("__second", F.lit(True)))
    edges = _edges(sides.repartition(*ent), [*ent, "__second"], start, end)
    of = lambda side: F.sum(F.when(side, F.col("delta")).otherwise(0))
    per_day = edges.groupBy(*ent, "day").agg(of(~F.col("__second")).alias("da"), of(F.col("__second")).alias("db"))
    w = Window.partitionBy(*ent).orderBy("day")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    both = ((F.sum("da").over(upto) > 0) & (F.sum("db").over(upto) > 0)).cast("int")
    flagged = per_day.withColumn("__both", both)
    change = F.col("__both") - F.lag("__both", 1, 0).over(w)
    return (
        flagged.withColumn("delta", change)
        .where(F.col("delta") != 0)
        .groupBy("day")
        .agg(F.sum("delta").alias("delta"))
        .where(F.col("delta") != 0)
    )


def totals_on_days(series: dict[str, DataFrame], days: DataFrame, day: str, *, running: Sequence[str] = ()) -> DataFrame:
    """Put several day-keyed series side by side on the days of ``days``.

    ``series`` maps an output column to a DataFrame of (day, value).  Names
    listed in ``running`` hold changes (``coverage_changes`` output) and are
    turned into running sums over all days, including days before the first
    row of ``days``; the others are plain per-day values.  Every day of
    ``days`` gets a row, 0 where a series has nothing.

    Implemented as one union and one aggregation by day, then a single running
    window.  The window has no partition key, but its input holds one row per
    distinct day, bounded by the calendar rather than by the data.
    """
    names = list(series)
    zero = F.lit(0).cast("long")
    parts = [days.select(F.col(day).alias("__day"), F.lit(1).alias("__keep"), *[zero.alias(n) for n in names])]
    for name, df in series.items():
        value = [c for c in df.columns if c != day][0]
        parts.append(
            df.select(
                F.col(day).alias("__day"),
                F.lit(0).alias("__keep"),
                *[(F.col(value).cast("long") if n == name else zero).alias(n) for n in names],
            )
        )
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part)
    per_day = stacked.groupBy("__day").agg(F.max("__keep").alias("__keep"), *[F.sum(n).alias(n) for n in names])
    ordered = Window.orderBy("__day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = per_day.select(
        "__day",
        "__keep",
        *[(F.sum(n).over(ordered) if n in running else F.col(n)).alias(n) for n in names],
    )
    return out.where(F.col("__keep") == 1).select(F.col("__day").alias(day), *names)


def running_segments(
    changes: DataFrame,
    group_by: Sequence[str],
    value: str,
    bounds: DataFrame,
    day: str = "date_day",
) -> DataFrame:
    """Daily values of per-group running sums, on the days where they are positive.

    ``changes`` is (group_by..., day, delta).  Per group, the running sum holds
    from one change day to the day before the next; each positive stretch is
    clipped to the one-row ``bounds`` (__lo, __hi), applied as a scalar
    subquery, and expanded to its days.  Output size is the number of (group, day) rows
    returned: no calendar is crossed with the groups.
    """
    w = Window.partitionBy(*group_by).orderBy("day")
    seg = changes.select(
        *group_by,
        F.col("day").alias("__from"),
        F.sum("delta").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias(value),
        F.date_sub(F.lead("day").over(w), 1).alias("__to"),
    ).where(F.col(value) > 0)
    b = bounds_value(bounds)
    lo, hi = b["__lo"], b["__hi"]
    clipped = (
        seg.where(lo.isNotNull() & hi.isNotNull())
        .select(
            *group_by,
            value,
            F.greatest(F.col("__from"), lo).alias("__from"),
            F.least(F.coalesce(F.col("__to"), hi), hi).alias("__to"),
        )
        .where(F.col("__from") <= F.col("__to"))
    )
    return expand_days(clipped, "__from", "__to", day).select(day, *group_by, value)
