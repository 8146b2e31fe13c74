"""Reports built on the dimension, activity and the daily fact."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerspan.functions import utc_date
from ledgerspan.operators import point_in_time_join, status_rank
from ledgerspan.operators.day_sets import differing_days, in_blocks, read_by_block
from ledgerspan.plans.model import STATUS_ORDER, TIMELINE_COLUMNS, activity_pairs
from ledgerspan.sources.schemas import EVENT_TIME, LOADED_AT

RETENTION_DAYS = (30, 90, 365)
DORMANT_DAYS = 30


def new_users_daily(dim: DataFrame) -> DataFrame:
    """(date_day, new_users): users whose earliest period starts on the day."""
    firsts = (
        dim.where(F.col("valid_from_date").isNotNull())
        .groupBy("user_id_hashed")
        .agg(F.min("valid_from_date").alias("date_day"))
    )
    return firsts.groupBy("date_day").agg(F.count(F.lit(1)).alias("new_users"))


def creation_cohort_retention(dim: DataFrame, as_of: dt.date, days=RETENTION_DAYS) -> DataFrame:
    """Accounts per month of first opening and how many are open N days later.

    An account is open N days after its first day when one of its periods
    covers that day, the open end reaching ``as_of`` and no further.  The
    account's first day comes from a window over its own periods, and the
    per-account aggregation reuses that window's partitioning.
    """
    first = F.min("valid_from_date").over(Window.partitionBy("account_id_hashed"))
    periods = dim.select(
        "account_id_hashed",
        "valid_from_date",
        F.coalesce("valid_to_date", F.lit(as_of)).alias("__end"),
        first.alias("__first"),
    ).where(F.col("__first").isNotNull())

    def covers(n: int):
        target = F.date_add(F.col("__first"), n)
        return F.max(((F.col("valid_from_date") <= target) & (target <= F.col("__end"))).cast("int"))

    per_account = periods.groupBy("account_id_hashed").agg(
        F.first("__first").alias("__first"), *[covers(n).alias(f"open_after_{n}") for n in days]
    )
    return per_account.groupBy(F.trunc("__first", "month").alias("cohort_month")).agg(
        F.count(F.lit(1)).alias("accounts"), *[F.sum(f"open_after_{n}").cast("long").alias(f"open_after_{n}") for n in days]
    )


def dormant_open_accounts(dim: DataFrame, transactions: DataFrame, as_of: dt.date, days: int = DORMANT_DAYS) -> DataFrame:
    """Accounts open on ``as_of`` with no counted activity in the last ``days`` days.

    Counted activity is a positive staged count inside one of the account's
    periods.  ``last_active_date`` is the latest such day, NULL if none.
    """
    positive = transactions.where(
        (F.col("transactions_num") > 0) & F.col("date").isNotNull() & F.col("account_id_hashed").isNotNull()
    ).select("date", "account_id_hashed")
    inside = point_in_time_join(
        positive, dim.select("account_id_hashed", "valid_from_date", "valid_to_date"), key="account_id_hashed", at="date"
    ).select(F.col("__f.account_id_hashed").alias("account_id_hashed"), F.col("__f.date").alias("date"))
    window_start = F.lit(as_of - dt.timedelta(days=days - 1))
    recent = (F.col("date") >= window_start) & (F.col("date") <= F.lit(as_of))
    per_account = inside.groupBy("account_id_hashed").agg(
        F.max("date").alias("last_active_date"), F.max(recent.cast("int")).alias("__recent")
    )
    current = (
        dim.where(F.col("is_current") & (F.col("valid_from_date") <= F.lit(as_of)))
        .select("account_id_hashed", "user_id_hashed", "account_type")
        .distinct()
    )
    return (
        current.join(per_account, "account_id_hashed", "left")
        .where(F.col("__recent").isNull() | (F.col("__recent") == 0))
        .select("account_id_hashed", "user_id_hashed", "account_type", "last_active_date")
    )


def user_account_portfolio(dim: DataFrame) -> DataFrame:
    """Per user: accounts held, accounts open now, first opening day and types.

    Counts come from a (user, account) pre-aggregation, so no distinct
    aggregate is needed; the type list is built from distinct (user, type)
    pairs, bounded by the number of types.
    """
    per_account = dim.groupBy("user_id_hashed", "account_id_hashed").agg(
        F.max(F.col("is_current").cast("int")).alias("__open"), F.min("valid_from_date").alias("__first")
    )
    counts = per_account.groupBy("user_id_hashed").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.sum("__open").cast("long").alias("open_accounts"),
        F.min("__first").alias("first_valid_from_date"),
    )
    types = (
        dim.select("user_id_hashed", "account_type")
        .distinct()
        .groupBy("user_id_hashed")
        .agg(F.array_sort(F.collect_list("account_type")).alias("account_types"))
    )
    return counts.join(types, "user_id_hashed", "inner").select(
        "user_id_hashed", "accounts", "open_accounts", "first_valid_from_date", "account_types"
    )


def user_activation_lag(dim: DataFrame, activity: DataFrame) -> DataFrame:
    """Per user: first open day, first active day and the days between."""
    opened = (
        dim.where(F.col("valid_from_date").isNotNull())
        .groupBy("user_id_hashed")
        .agg(F.min("valid_from_date").alias("first_open_date"))
    )
    active = activity.groupBy("user_id_hashed").agg(F.min("date").alias("first_active_date"))
    return opened.join(active, "user_id_hashed", "left").select(
        "user_id_hashed",
        "first_open_date",
        "first_active_date",
        F.datediff("first_active_date", "first_open_date").alias("days_to_first_activity"),
    )


def late_arrival_profile(raw: dict[str, DataFrame]) -> DataFrame:
    """Rows per (source, whole days between the event's UTC day and its load's).

    ``raw`` holds each log with its event-time column and ``loaded_at``.  Rows
    without an event time fall under a NULL lag.
    """
    parts = []
    for name, df in raw.items():
        event = F.col(EVENT_TIME[name])
        event_day = event if name == "account_transactions" else utc_date(event)
        parts.append(
            df.select(
                F.lit(name).alias("relation"),
                F.datediff(utc_date(LOADED_AT), event_day).alias("lag_days"),
            )
        )
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part)
    return stacked.groupBy("relation", "lag_days").agg(F.count(F.lit(1)).alias("row_count"))


def metrics_year_over_year(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Each fact day beside the same weekday 52 weeks earlier.

    The fact has one row per day, so the self join is small whatever the
    data size.
    """
    days = fact.join(calendar.select("date_day", "prior_year_over_year_date_day"), "date_day", "inner")
    prior = fact.select(
        F.col("date_day").alias("__prior_day"),
        F.col("daily_active_users").alias("prior_daily_active_users"),
        F.col("users_with_open_account").alias("prior_users_with_open_account"),
    )
    return days.join(prior, F.col("prior_year_over_year_date_day") == F.col("__prior_day"), "left").select(
        "date_day",
        "daily_active_users",
        "prior_daily_active_users",
        "users_with_open_account",
        "prior_users_with_open_account",
    )


def account_drilldown(history: DataFrame, account: str | DataFrame) -> DataFrame:
    """Timeline rows of one account, in time order, for investigating a failed check.

    ``account`` is an id, matched exactly (a filter that reaches the scan), or
    a one-row DataFrame of ``account_id_hashed`` chosen by another query, such
    as an account a check reported (a semi join).  Rows are ordered
    by time with NULL first, ties ranked created, closed, reopened.
    """
    if isinstance(account, str):
        chosen = history.where(F.col("account_id_hashed") == F.lit(account))
    else:
        chosen = history.join(account.select("account_id_hashed"), "account_id_hashed", "left_semi")
    return chosen.orderBy(
        F.col("event_ts").asc_nulls_first(), status_rank(F.col("account_status"), STATUS_ORDER)
    ).select(*TIMELINE_COLUMNS)


def close_reopen_alternation(history: DataFrame) -> DataFrame:
    """Events breaking the rule that closes and reopenings alternate.

    Per account (NULL accounts and times left out), in time order with ties
    ranked created, closed, reopened: a close right after a close, or a
    reopening not right after a close.  Returns each with ``previous_status``.
    """
    events = history.where(F.col("account_id_hashed").isNotNull() & F.col("event_ts").isNotNull())
    w = Window.partitionBy("account_id_hashed").orderBy(
        F.col("event_ts"), status_rank(F.col("account_status"), STATUS_ORDER)
    )
    flagged = events.withColumn("previous_status", F.lag("account_status").over(w))
    bad = ((F.col("account_status") == "closed") & (F.col("previous_status") == "closed")) | (
        (F.col("account_status") == "reopened")
        & (F.col("previous_status").isNull() | (F.col("previous_status") != "closed"))
    )
    return flagged.where(bad).select("account_id_hashed", "event_ts", "account_status", "previous_status")


def fact_drift(stored: DataFrame, rebuilt: DataFrame, rel_tol: float = 1e-9) -> DataFrame:
    """Days where two versions of the daily fact disagree.

    A full outer join on the day (one row per day on each side): counts
    compare NULL-safely, rates within ``rel_tol`` relative count as equal, and
    a day present on one side only has NULL in the other side's columns.
    """
    measures = ["daily_active_users", "seven_day_active_users", "users_with_open_account", "seven_day_active_rate"]
    s = stored.select("date_day", *[F.col(c).alias(f"stored_{c}") for c in measures])
    r = rebuilt.select("date_day", *[F.col(c).alias(f"rebuilt_{c}") for c in measures])
    joined = s.join(r, "date_day", "full_outer")
    differs = None
    for c in measures:
        a, b = F.col(f"stored_{c}"), F.col(f"rebuilt_{c}")
        if c == "seven_day_active_rate":
            close = F.abs(a - b) <= F.lit(rel_tol) * F.greatest(F.abs(a), F.abs(b))
            same = (a.isNull() & b.isNull()) | (a.isNotNull() & b.isNotNull() & close)
        else:
            same = a.eqNullSafe(b)
        differs = ~same if differs is None else differs | ~same
    return joined.where(differs).select(
        "date_day", *[f"stored_{c}" for c in measures], *[f"rebuilt_{c}" for c in measures]
    )


def open_users_drift(stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Days where stored open-user rows differ from a full rebuild.

    ``stale_users``: stored (day, user) rows the rebuild no longer holds, such
    as days after a close that arrived late, which a merge never deletes.
    ``missing_users``: rebuilt rows absent from storage, such as days outside
    every repair window.  One row per day with either count positive.  Each
    user's days are compared as sets, so ``stored`` is read by its day
    partitions and neither side is shuffled row by row.
    """
    day, user = "date_day", ["user_id_hashed"]
    differing = differing_days(read_by_block(stored, day, user), in_blocks(rebuilt, day, user), day, user)
    return differing.select(
        day, F.col("only_first").alias("stale_users"), F.col("only_second").alias("missing_users")
    )


def monthly_user_growth(activity: DataFrame, as_of: dt.date) -> DataFrame:
    """Active users per month, split into new, retained and returned, and those lost since the month before.

    ``activity`` is reduced to one row per user and month first, so the window
    per user holds a row per month at most.
    """
    months = (
        activity.where(F.col("date") <= F.lit(as_of))
        .select("user_id_hashed", F.trunc("date", "month").alias("month"))
        .distinct()
    )
    w = Window.partitionBy("user_id_hashed").orderBy("month")
    seen = months.withColumn("before", F.lag("month").over(w)).withColumn("after", F.lead("month").over(w))
    retained = F.col("before") == F.add_months("month", -1)
    next_month = F.add_months("month", 1)
    one = F.lit(1).cast("long")
    changes = F.array(
        F.struct(
            F.col("month"),
            one.alias("active_users"),
            F.when(F.col("before").isNull(), one).alias("new_users"),
            F.when(retained, one).alias("retained_users"),
            F.when(~retained, one).alias("returned_users"),
            F.lit(0).cast("long").alias("lost_users"),
        ),
        F.struct(
            next_month.alias("month"),
            *[F.lit(0).cast("long").alias(c) for c in ("active_users", "new_users", "retained_users", "returned_users")],
            F.when(F.col("after").isNull() | (F.col("after") > next_month), one).alias("lost_users"),
        ),
    )
    counts = ["active_users", "new_users", "retained_users", "returned_users", "lost_users"]
    totals = seen.select(F.inline(changes)).groupBy("month").agg(*[F.sum(c).alias(c) for c in counts])
    spine = totals.agg(F.min("month").alias("first")).where("first is not null").select(
        F.explode(F.sequence("first", F.trunc(F.lit(as_of), "month"), F.expr("interval 1 month"))).alias("month")
    )
    return spine.join(totals, "month", "left").select(
        F.col("month").alias("month_start_date"), *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in counts]
    )


def dim_user(dim: DataFrame) -> DataFrame:
    """One row per unbroken stretch of days on which a user had an open account.

    Periods that share a day or follow on one another join, whatever their
    account.  Periods of a user are first reduced to one row per starting day,
    which bounds the window of a user with very many accounts.
    """
    endless = F.lit(dt.date(9999, 12, 31))
    periods = dim.where(F.col("valid_from_date").isNotNull()).select(
        "user_id_hashed", "account_id_hashed", "valid_from_date", F.coalesce("valid_to_date", endless).alias("end")
    )
    starts = periods.groupBy("user_id_hashed", "valid_from_date").agg(F.max("end").alias("end"))
    w = Window.partitionBy("user_id_hashed").orderBy("valid_from_date")
    reached = F.max("end").over(w.rowsBetween(Window.unboundedPreceding, -1))
    begins = reached.isNull() | (F.datediff("valid_from_date", reached) > 1)
    starts = starts.withColumn("begin", F.when(begins, F.col("valid_from_date"))).select(
        "user_id_hashed", "valid_from_date", F.last("begin", ignorenulls=True).over(w).alias("begin")
    )
    runs = periods.join(starts, ["user_id_hashed", "valid_from_date"]).groupBy("user_id_hashed", "begin").agg(
        F.nullif(F.max("end"), endless).alias("valid_to_date"),
        F.count_distinct("account_id_hashed").alias("accounts"),
    )
    return runs.select(
        "user_id_hashed",
        F.col("begin").alias("valid_from_date"),
        "valid_to_date",
        F.col("valid_to_date").isNull().alias("is_current"),
        "accounts",
    )


def activity_restatement_daily(transactions: DataFrame, dim: DataFrame, lags: tuple[int, ...] = (1, 7, 14, 30)) -> DataFrame:
    """Active users per day, and how many of them were known some days later.

    ``transactions`` are raw counts with ``loaded_at``.  A user is known from
    the first load of a positive count; repeats and restatements add nothing.
    """
    first = transactions.where(F.col("transactions_num") > 0).groupBy("date", "account_id_hashed").agg(
        F.min("loaded_at").alias("loaded_at")
    ).withColumn("transactions_num", F.lit(1))
    known = activity_pairs(first, dim, facts=("loaded_at",)).groupBy("date", "user_id_hashed").agg(
        F.datediff(utc_date(F.min("loaded_at")), F.col("date")).alias("lag")
    )
    return known.groupBy("date").agg(
        *[F.count_if(F.col("lag") <= n).alias(f"known_after_{n}") for n in lags],
        F.count(F.lit(1)).alias("daily_active_users"),
    )


def catalog_rows(name: str, table: DataFrame, description: str) -> DataFrame:
    """(relation, column_name, data_type, descriptions, row, NULL and distinct counts) per column of ``table``.

    One pass over the table; column descriptions come from its field metadata.
    """
    counts = table.agg(
        F.count(F.lit(1)).alias("row_count"),
        *[F.count_if(F.col(c).isNull()).alias(f"n_{c}") for c in table.columns],
        *[F.count_distinct(c).alias(f"d_{c}") for c in table.columns],
    )
    rows = [
        F.struct(
            F.lit(name).alias("relation"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.lit(description).alias("relation_description"),
            F.lit(f.metadata.get("comment", "")).alias("description"),
            F.col("row_count"),
            F.col(f"n_{f.name}").alias("null_count"),
            F.col(f"d_{f.name}").alias("distinct_count"),
        )
        for f in table.schema.fields
    ]
    return counts.select(F.inline(F.array(*rows)))
