"""Daily user metrics: open users, active users and their ratio.

All day counts are exact distinct counts computed from day intervals
(``ledgerspan.operators.intervals``): an account period covers the days from
its start to its end (or ``as_of`` while open), and an active day covers the
seven days it counts toward.  Nothing here expands users times days except
``open_users_daily`` itself, whose rows are that expansion.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspan.functions import packed_id
from ledgerspan.operators import (
    bounds_value,
    both_covered_changes,
    coverage_changes,
    disjoint_intervals,
    expand_days,
    expand_days_in_place,
    running_segments,
    spine_from,
    totals_on_days,
)
from ledgerspan.plans.model import CALENDAR_END, CALENDAR_START, activity_pairs
from ledgerspan.sources import stored

ROLLING_DAYS = 7

FACT_COLUMNS = [
    "date_day",
    "daily_active_users",
    "seven_day_active_users",
    "users_with_open_account",
    "seven_day_active_rate",
]


def open_intervals(
    dim: DataFrame,
    as_of: dt.date,
    *,
    entity: str = "user_id_hashed",
    extra: tuple[str, ...] = (),
    since: dt.date | None = None,
) -> DataFrame:
    """(entity, *extra, start, end) days each period covers.

    From ``valid_from_date`` (or ``since``, if later) to ``valid_to_date``, or
    ``as_of`` while the period is open.  A close dated after ``as_of`` still
    runs to its own day.  Periods without a start day are dropped, and one
    ending before it starts covers nothing.
    """
    start = F.col("valid_from_date")
    if since is not None:
        start = F.greatest(start, F.lit(since))
    out = dim.where(F.col("valid_from_date").isNotNull()).select(
        F.col(entity),
        *[F.col(c) for c in extra],
        start.alias("start"),
        F.coalesce(F.col("valid_to_date"), F.lit(as_of)).alias("end"),
    )
    return out.where(F.col("start") <= F.col("end"))


def open_users_daily(
    dim: DataFrame, as_of: dt.date, since: dt.date | None = None, *, in_place: bool = False
) -> DataFrame:
    """Every (day, user) on which the user held at least one open account.

    A user's periods are first cut so they no longer overlap, so each day is
    produced once and no ``distinct`` over the expanded rows is needed.  With
    ``since``, only days from ``since`` on are produced (the repair window of
    an incremental refresh), and periods are clamped before expanding.
    ``in_place`` deals the periods to the tasks that write their days, for
    ``Warehouse.write(..., in_place=True)``.
    """
    periods = open_intervals(dim, as_of, since=since)
    disjoint = disjoint_intervals(periods, ["user_id_hashed"], "start", "end")
    if in_place:
        days = expand_days_in_place(stored(disjoint, "open-stretches"), "start", "end", "date_day")
    else:
        days = expand_days(disjoint, "start", "end", "date_day")
    return days.select("date_day", "user_id_hashed")


def spine_bounds(activity: DataFrame, as_of: dt.date, days: int = ROLLING_DAYS) -> DataFrame:
    """One row (__lo, __hi): first activity day minus ``days - 1``, and ``as_of``.

    Clipped to the calendar.  Without activity both are NULL, which gives an
    empty spine.
    """
    first = F.min("date")
    low = F.greatest(F.date_sub(first, days - 1), F.lit(CALENDAR_START))
    high = F.least(F.lit(as_of), F.date_sub(F.lit(CALENDAR_END), 1))
    return activity.agg(
        F.when(first.isNotNull(), low).alias("__lo"), F.when(first.isNotNull(), high).alias("__hi")
    )


def fact_spine(calendar: DataFrame, activity: DataFrame, as_of: dt.date) -> DataFrame:
    """Calendar days from six days before the first activity to ``as_of``."""
    return spine_from(calendar, spine_bounds(activity, as_of))


def daily_active_users(activity: DataFrame) -> DataFrame:
    """(date, daily_active_users): distinct users per day with any activity.

    ``activity`` is distinct on (date, user), so a row count per day is the
    exact distinct count, with partial aggregation before the shuffle.
    """
    return activity.groupBy("date").agg(F.count(F.lit(1)).alias("daily_active_users"))


def _activity_windows(activity: DataFrame, days: int) -> DataFrame:
    return activity.select(
        "user_id_hashed", F.col("date").alias("start"), F.date_add(F.col("date"), days - 1).alias("end")
    )


def rolling_changes(activity: DataFrame, days: int = ROLLING_DAYS) -> DataFrame:
    """Changes in the number of users active in the ``days`` days ending on a day.

    ``activity`` is distinct on (date, user), so each user's windows already
    have distinct starts and the pre-aggregation is skipped.
    """
    users = activity.withColumn("user_id_hashed", packed_id("user_id_hashed"))
    return coverage_changes(_activity_windows(users, days), ["user_id_hashed"], "start", "end", unique_starts=True)


def open_changes(dim: DataFrame, as_of: dt.date, entity: str = "user_id_hashed") -> DataFrame:
    """Changes in the number of distinct ``entity`` values with an open period on a day."""
    return coverage_changes(open_intervals(dim, as_of, entity=entity), [entity], "start", "end")


def _with_rate(df: DataFrame) -> DataFrame:
    rate = F.when(
        F.col("users_with_open_account") > 0,
        F.col("seven_day_active_users").cast("double") / F.col("users_with_open_account").cast("double"),
    )
    return df.withColumn("seven_day_active_rate", rate).select(*FACT_COLUMNS)


def _day(df: DataFrame, column: str) -> DataFrame:
    return df.withColumnRenamed(column, "date_day")


def user_metrics_daily(
    activity: DataFrame,
    dim: DataFrame,
    calendar: DataFrame,
    as_of: dt.date,
    *,
    days: int = ROLLING_DAYS,
    eligible_only: bool = False,
) -> DataFrame:
    """The daily fact over the spine.

    ``daily_active_users``: distinct active users on the day.
    ``seven_day_active_users``: distinct users active in the ``days`` days
    ending on the day; with ``eligible_only``, only those also holding an open
    account that day.  ``users_with_open_account``: distinct users with an
    open period covering the day.  The rate is the second over the third,
    NULL when no user is open, and never clamped: without ``eligible_only`` a
    user who transacted and then closed still counts, so it can exceed 1.

    All three series come from one union aggregated by day and one running
    sum, with no join between them.
    """
    spine = fact_spine(calendar, activity, as_of).select("date_day")
    if eligible_only:
        seven = both_covered_changes(
            _activity_windows(activity, days),
            open_intervals(dim, as_of),
            ["user_id_hashed"],
            "start",
            "end",
            unique_starts=True,
        )
    else:
        seven = rolling_changes(activity, days)
    out = totals_on_days(
        {
            "daily_active_users": _day(daily_active_users(activity), "date"),
            "seven_day_active_users": _day(seven, "day"),
            "users_with_open_account": _day(open_changes(dim, as_of), "day"),
        },
        spine,
        "date_day",
        running=["seven_day_active_users", "users_with_open_account"],
    )
    return _with_rate(out)


def metrics_on_window(
    activity: DataFrame,
    open_users: DataFrame,
    calendar: DataFrame,
    as_of: dt.date,
    since: dt.date,
    *,
    days: int = ROLLING_DAYS,
) -> DataFrame:
    """The fact for spine days from ``since`` to ``as_of`` only.

    Activity from ``since - (days - 1)`` on is read, and the open-user count
    is a row count per day of a stored ``open_users`` table (one row per day
    and user), restricted to the window so its day partitions are pruned.
    """
    recent = activity.where(F.col("date") >= F.lit(since - dt.timedelta(days=days - 1)))
    spine = fact_spine(calendar, activity, as_of).where(F.col("date_day") >= F.lit(since))
    open_counts = (
        open_users.where((F.col("date_day") >= F.lit(since)) & (F.col("date_day") <= F.lit(as_of)))
        .groupBy("date_day")
        .agg(F.count(F.lit(1)).alias("users_with_open_account"))
    )
    out = totals_on_days(
        {
            "daily_active_users": _day(daily_active_users(recent), "date"),
            "seven_day_active_users": _day(rolling_changes(recent, days), "day"),
            "users_with_open_account": open_counts,
        },
        spine,
        "date_day",
        running=["seven_day_active_users"],
    )
    return _with_rate(out)


def rolling_active_users(activity: DataFrame, calendar: DataFrame, as_of: dt.date, days: int = ROLLING_DAYS) -> DataFrame:
    """(date_day, seven_day_active_users) for every spine day; 0 when none."""
    spine = fact_spine(calendar, activity, as_of)
    return totals_on_days(
        {"seven_day_active_users": _day(rolling_changes(activity, days), "day")},
        spine,
        "date_day",
        running=["seven_day_active_users"],
    )


def users_with_open_account(activity: DataFrame, dim: DataFrame, calendar: DataFrame, as_of: dt.date) -> DataFrame:
    """(date_day, users_with_open_account) for every spine day; 0 when none."""
    spine = fact_spine(calendar, activity, as_of)
    return totals_on_days(
        {"users_with_open_account": _day(open_changes(dim, as_of), "day")},
        spine,
        "date_day",
        running=["users_with_open_account"],
    )


def open_accounts_daily(activity: DataFrame, dim: DataFrame, calendar: DataFrame, as_of: dt.date) -> DataFrame:
    """(date_day, open_accounts): distinct accounts with a period covering the day."""
    spine = fact_spine(calendar, activity, as_of)
    return totals_on_days(
        {"open_accounts": _day(open_changes(dim, as_of, entity="account_id_hashed"), "day")},
        spine,
        "date_day",
        running=["open_accounts"],
    )


def _active_per_period(activity: DataFrame, calendar: DataFrame, as_of: dt.date, period: str, name: str) -> DataFrame:
    spine = fact_spine(calendar, activity, as_of)
    starts = spine.select(F.date_trunc(period, "date_day").cast("date").alias("__p")).distinct()
    counts = (
        activity.where(F.col("date") <= F.lit(as_of))
        .select(F.date_trunc(period, "date").cast("date").alias("__p"), "user_id_hashed")
        .distinct()
        .groupBy("__p")
        .agg(F.count(F.lit(1)).alias(name))
    )
    return starts.join(counts, "__p", "left").select(
        F.col("__p").alias("month_start_date" if period == "month" else "iso_week_start_date"),
        F.coalesce(F.col(name), F.lit(0).cast("long")).alias(name),
    )


def weekly_active_users(activity: DataFrame, calendar: DataFrame, as_of: dt.date) -> DataFrame:
    """Distinct active users per ISO week (Monday start) holding a spine day."""
    return _active_per_period(activity, calendar, as_of, "week", "weekly_active_users")


def monthly_active_users(activity: DataFrame, calendar: DataFrame, as_of: dt.date) -> DataFrame:
    """Distinct active users per calendar month holding a spine day."""
    return _active_per_period(activity, calendar, as_of, "month", "monthly_active_users")


def metrics_by_account_type(activity: DataFrame, dim: DataFrame, as_of: dt.date) -> DataFrame:
    """Daily active users and users with an open account, per account type.

    ``activity`` is distinct on (date, user, account_type) and read twice.
    Types are taken as stored, so every spelling is its own type and a user
    can count under several.  Rows are (spine day, type) pairs where either
    count is positive.  Open-user counts per type run as piecewise-constant
    stretches expanded to their days, so no calendar is crossed with types.
    """
    bounds = spine_bounds(activity, as_of)
    b = bounds_value(bounds)
    active = (
        activity.where((F.col("date") >= b["__lo"]) & (F.col("date") <= b["__hi"]))
        .groupBy(F.col("date").alias("date_day"), "account_type")
        .agg(F.count(F.lit(1)).alias("daily_active_users"))
    )
    changes = coverage_changes(
        open_intervals(dim, as_of, extra=("account_type",)),
        ["user_id_hashed"],
        "start",
        "end",
        group_by=["account_type"],
    )
    opened = running_segments(changes, ["account_type"], "users_with_open_account", bounds)
    joined = active.join(opened, ["date_day", "account_type"], "full_outer")
    return joined.select(
        "date_day",
        "account_type",
        F.coalesce("daily_active_users", F.lit(0).cast("long")).alias("daily_active_users"),
        F.coalesce("users_with_open_account", F.lit(0).cast("long")).alias("users_with_open_account"),
    )


# -- estimated counts ----------------------------------------------------------

# Relative standard error of the HyperLogLog++ estimates: 1% keeps nearly
# every estimate within 5% of the exact count.
APPROX_RSD = 0.01
# log2 of the number of buckets of the mergeable sketches behind rolling
# estimates (about 1.1% relative standard error).
SKETCH_LG_K = 13


def approx_daily_active_users(transactions: DataFrame, dim: DataFrame) -> DataFrame:
    """(date, daily_active_users) estimated with HyperLogLog++.

    Works on the undeduplicated (date, user) pairs of the activity join:
    each map task folds its rows into one small sketch per day, so neither
    the distinct (date, user) shuffle nor any per-user state is needed.
    """
    return (
        activity_pairs(transactions, dim)
        .groupBy("date")
        .agg(F.approx_count_distinct("user_id_hashed", APPROX_RSD).alias("daily_active_users"))
    )


def activity_sketches(transactions: DataFrame, dim: DataFrame) -> DataFrame:
    """(date, sketch): one mergeable sketch of the active users per activity day.

    A table of a few thousand rows whatever the number of users; weekly and
    monthly estimates merge it, and the spine starts at its first day.
    """
    return activity_pairs(transactions, dim).groupBy("date").agg(
        F.hll_sketch_agg("user_id_hashed", SKETCH_LG_K).alias("sketch")
    )


def approx_rolling_active_users(
    sketches: DataFrame, calendar: DataFrame, as_of: dt.date, days: int = ROLLING_DAYS
) -> DataFrame:
    """(date_day, seven_day_active_users) estimated from the ``activity_sketches`` of each day.

    Each sketch is copied to the ``days`` spine days it counts toward and
    merged there.  The copies are sketches, not users, so the shuffle is days
    times sketch size however many users there are.
    """
    spread = sketches.select(
        F.explode(F.sequence(F.col("date"), F.date_add(F.col("date"), days - 1))).alias("date_day"), "sketch"
    )
    merged = spread.groupBy("date_day").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch", True)).alias("seven_day_active_users")
    )
    spine = fact_spine(calendar, sketches, as_of)
    return spine.join(merged, "date_day", "left").select(
        "date_day", F.coalesce("seven_day_active_users", F.lit(0).cast("long")).alias("seven_day_active_users")
    )


def approx_users_with_open_account(activity: DataFrame, dim: DataFrame, calendar: DataFrame, as_of: dt.date) -> DataFrame:
    """(date_day, users_with_open_account) for dashboards.

    The interval sweep behind the exact count reads one row per period and
    never expands users times days, which is already cheaper than building a
    sketch per day; so the estimate is the exact count.
    """
    return users_with_open_account(activity, dim, calendar, as_of)


def approx_monthly_active_users(sketches: DataFrame, calendar: DataFrame, as_of: dt.date) -> DataFrame:
    """(month_start_date, monthly_active_users) estimated from the ``activity_sketches`` of each day."""
    spine = fact_spine(calendar, sketches, as_of)
    months = spine.select(F.trunc("date_day", "month").alias("month_start_date")).distinct()
    counts = (
        sketches.where(F.col("date") <= F.lit(as_of))
        .groupBy(F.trunc("date", "month").alias("month_start_date"))
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch", True)).alias("monthly_active_users"))
    )
    return months.join(counts, "month_start_date", "left").select(
        "month_start_date", F.coalesce("monthly_active_users", F.lit(0).cast("long")).alias("monthly_active_users")
    )
