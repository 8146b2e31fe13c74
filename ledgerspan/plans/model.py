"""The account model: staging, timeline, dimension and daily activity.

Each function takes and returns lazy DataFrames.  Together they form the
chain

    raw logs -> staged logs -> status_history -> dim_account
    dim_account + staged counts -> user_activity_daily

which ``ledgerspan.plans.metrics`` turns into daily metrics.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspan.functions import packed_id, unpacked_id
from ledgerspan.operators import (
    EventLog,
    distinct_rows,
    event_timeline,
    first_per_key,
    max_per_key,
    period_starts,
    point_in_time_join,
    scd2_periods,
    within_period,
)
from ledgerspan.sources import deal_by_day

# Calendar bounds of the model: first day, and the first day past the end.
CALENDAR_START = dt.date(2017, 1, 1)
CALENDAR_END = dt.date(2030, 12, 31)

# Lifecycle statuses, in the order that breaks ties between events at one instant.
STATUS_ORDER = ("created", "closed", "reopened")
START_STATUSES = ("created", "reopened")
END_STATUSES = ("closed",)

# Placeholder for an owner or type the creation log left empty, and the value
# close and reopening events carry in those columns.
NOT_INFORMED = "not_informed"
NOT_APPLIED = "not_applied"

# Account types the dimension accepts: the three products and the two placeholders.
ACCOUNT_TYPES = ("uk_retail_pot", "uk_retail", "uk_retail_joint", "not_informed", "not_applied")

TIMELINE_COLUMNS = ["account_id_hashed", "event_ts", "account_status", "user_id_hashed", "account_type"]

DIM_ACCOUNT_COLUMNS = [
    "account_sk",
    "account_id_hashed",
    "user_id_hashed",
    "account_type",
    "is_current",
    "valid_from_date",
    "valid_to_date",
    "valid_from_at",
    "valid_to_at",
]

DIM_ACCOUNT_DESCRIPTION = (
    "Account dimension (SCD Type 2): one row per period an account was open, from a creation or "
    "reopening until the next close; a NULL end means the account is still open."
)

DIM_ACCOUNT_COMMENTS = {
    "account_sk": "Surrogate key of one account period: MD5 of the account id and the period start.",
    "account_id_hashed": "Natural key of the account.",
    "user_id_hashed": "Owner of the account, from its creation event; not_informed when missing.",
    "account_type": "Product type from the creation event; not_informed when missing.",
    "is_current": "True when the period has no end, that is the account is open.",
    "valid_from_date": "UTC day the period starts.",
    "valid_to_date": "UTC day the period ends; NULL while open.",
    "valid_from_at": "Instant of the creation or reopening that starts the period.",
    "valid_to_at": "Instant of the first close strictly after the start; NULL while open.",
}

STATUS_HISTORY_DESCRIPTION = (
    "Account lifecycle timeline: one row per staged creation, close or reopening event."
)

STATUS_HISTORY_COMMENTS = {
    "account_id_hashed": "Account the event belongs to.",
    "event_ts": "Instant of the event.",
    "account_status": "created, closed or reopened.",
    "user_id_hashed": "Owner for creations (not_informed when missing); not_applied otherwise.",
    "account_type": "Type for creations (not_informed when missing); not_applied otherwise.",
}


CALENDAR_COMMENTS = {
    "date_day": "The day.",
    "prior_date_day": "The day before.",
    "next_date_day": "The day after.",
    "prior_year_date_day": "The same date a year earlier.",
    "prior_year_over_year_date_day": "The same weekday 52 weeks earlier.",
    "day_of_week": "Day of the week, 1 for Sunday.",
    "day_of_week_iso": "Day of the week, 1 for Monday.",
    "day_of_week_name": "Name of the weekday.",
    "day_of_week_name_short": "Name of the weekday in three letters.",
    "day_of_month": "Day of the month.",
    "day_of_year": "Day of the year.",
    "week_start_date": "Sunday that starts the week.",
    "week_end_date": "Saturday that ends the week.",
    "prior_year_week_start_date": "Sunday that starts the week 52 weeks earlier.",
    "prior_year_week_end_date": "Saturday that ends the week 52 weeks earlier.",
    "week_of_year": "Week of the year; weeks start on Sunday, days before the first one are week 0.",
    "iso_week_start_date": "Monday that starts the ISO week.",
    "iso_week_end_date": "Sunday that ends the ISO week.",
    "prior_year_iso_week_start_date": "Monday that starts the ISO week 52 weeks earlier.",
    "prior_year_iso_week_end_date": "Sunday that ends the ISO week 52 weeks earlier.",
    "iso_week_of_year": "ISO week of the year.",
    "prior_year_week_of_year": "Week of the year 52 weeks earlier.",
    "prior_year_iso_week_of_year": "ISO week of the year 52 weeks earlier.",
    "month_of_year": "Month of the year.",
    "month_name": "Name of the month.",
    "month_name_short": "Name of the month in three letters.",
    "month_start_date": "First day of the month.",
    "month_end_date": "Last day of the month.",
    "prior_year_month_start_date": "First day of the same month a year earlier.",
    "prior_year_month_end_date": "Last day of the same month a year earlier.",
    "quarter_of_year": "Quarter of the year.",
    "quarter_start_date": "First day of the quarter.",
    "quarter_end_date": "Last day of the quarter.",
    "year_number": "The year.",
    "year_start_date": "First day of the year.",
    "year_end_date": "Last day of the year.",
}

# Descriptions of the other stored tables: the table's own, then its columns'.
DESCRIPTIONS = {
    "fact_account_transactions": (
        "Daily transaction counts with the key of the account period they fall in.",
        {
            "date": "Day of the transactions.",
            "account_id_hashed": "Account the count belongs to.",
            "account_sk": "Key of the period in dim_account that covers the day; NULL without one.",
            "transactions_num": "Largest count reported for the account and day.",
        },
    ),
    "stage_created": (
        "Account creations, one row per account and creation time.",
        {
            "account_id_hashed": "Account that was created.",
            "user_id_hashed": "Owner of the account.",
            "account_type": "Product type as sent.",
            "created_ts": "Instant of the creation.",
        },
    ),
    "stage_closed": (
        "Account closes, one row per account and close time.",
        {"account_id_hashed": "Account that was closed.", "closed_ts": "Instant of the close."},
    ),
    "stage_reopened": (
        "Account reopenings, one row per account and reopening time.",
        {"account_id_hashed": "Account that was reopened.", "reopened_ts": "Instant of the reopening."},
    ),
    "stage_transactions": (
        "Transactions per day and account, the largest count reported.",
        {
            "date": "UTC day of the transactions.",
            "account_id_hashed": "Account that made them.",
            "transactions_num": "Largest count reported for the day; NULL when none was.",
        },
    ),
    "expected_periods": (
        "Opening events, one per period the account dimension should hold.",
        {"account_id_hashed": "Account that was opened.", "valid_from_at": "Instant of the creation or reopening."},
    ),
    "dim_date": ("Calendar of the model, one row per day.", CALENDAR_COMMENTS),
    "user_activity_daily": (
        "Users with a positive transaction count on a day their account was open.",
        {"date": "UTC day of the activity.", "user_id_hashed": "Active user."},
    ),
    "open_users_daily": (
        "Users with at least one open account, per day.",
        {"date_day": "The day.", "user_id_hashed": "User with an open account."},
    ),
    "user_metrics_daily": (
        "Daily user metrics, one row per day.",
        {
            "date_day": "The day.",
            "daily_active_users": "Users active on the day.",
            "seven_day_active_users": "Users active in the seven days ending on the day.",
            "users_with_open_account": "Users with an open account on the day.",
            "seven_day_active_rate": "Seven-day active users per user with an open account; NULL without any.",
        },
    ),
    "check_history": (
        "Failures per declared check and run.",
        {
            "run_date": "Reporting day of the run.",
            "relation": "Table or log that was tested.",
            "check_name": "Kind of check.",
            "column_name": "Column tested; NULL for checks on whole rows.",
            "failures": "Rows that failed.",
        },
    ),
    "dim_account_snapshots": (
        "Versions of the account dimension: its rows with the days on which the loads showed them.",
        {
            **DIM_ACCOUNT_COMMENTS,
            "known_from": "First day of an unbroken run of days whose loads gave this row.",
            "known_to": "Last day of the run; NULL while the row still holds.",
        },
    ),
    "dim_account_repaired": (
        "Account dimension in which the periods of an account never overlap.",
        {
            **DIM_ACCOUNT_COMMENTS,
            "valid_from_at": "Instant of the first creation, or of the first reopening since the last end.",
            "valid_to_at": "Instant of the first close strictly after the start; NULL while open.",
        },
    ),
    "lifecycle_quarantine": (
        "Lifecycle events that start or end no period of the repaired account dimension.",
        STATUS_HISTORY_COMMENTS,
    ),
    "transactions_quarantine": (
        "Staged counts that daily activity leaves out.",
        {
            "date": "UTC day of the transactions.",
            "account_id_hashed": "Account they were reported for.",
            "transactions_num": "Count reported.",
            "reason": "Why the count is left out.",
        },
    ),
    "dim_user": (
        "User dimension (SCD Type 2): one row per unbroken stretch of days with an open account.",
        {
            "user_id_hashed": "Natural key of the user.",
            "valid_from_date": "First day of the stretch.",
            "valid_to_date": "Last day of the stretch; NULL while an account is open.",
            "is_current": "True when the stretch has no end.",
            "accounts": "Distinct accounts the user held in the stretch.",
        },
    ),
}


# -- staging ---------------------------------------------------------------


def stage_created(created: DataFrame) -> DataFrame:
    """One row per (account, creation time), NULL counting as a value.

    Conflicting rows for one pair keep the smallest owner, then the smallest
    type (code point order, NULLs last).  Values are kept exactly as sent.
    """
    return first_per_key(
        created.select("account_id_hashed", "user_id_hashed", "account_type", "created_ts"),
        ["account_id_hashed", "created_ts"],
        ["user_id_hashed", "account_type"],
    )


def stage_closed(closed: DataFrame) -> DataFrame:
    """One row per distinct (account, close time)."""
    return distinct_rows(closed, ["account_id_hashed", "closed_ts"])


def stage_reopened(reopened: DataFrame) -> DataFrame:
    """One row per distinct (account, reopening time)."""
    return distinct_rows(reopened, ["account_id_hashed", "reopened_ts"])


def stage_transactions(transactions: DataFrame) -> DataFrame:
    """One row per (date, account) with the largest reported count.

    Restated counts never add up; zero and negative counts are kept, and the
    count is NULL only when every report was NULL.  Accounts are packed while
    the rows are moved.
    """
    largest = max_per_key(
        transactions.select("date", packed_id("account_id_hashed").alias("account_id_hashed"), "transactions_num"),
        ["date", "account_id_hashed"],
        "transactions_num",
    )
    return largest.withColumn("account_id_hashed", unpacked_id("account_id_hashed"))


# -- timeline and dimension -------------------------------------------------


def status_history(created: DataFrame, closed: DataFrame, reopened: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    """Stack the three staged logs into one timeline of account events.

    ``within`` names columns of all three logs that tell several timelines of
    one account apart; they are kept.

    Creations carry their owner and type, with NULL shown as
    ``not_informed``; closes and reopenings carry ``not_applied`` in both.
    """
    kept = {name: F.col(name) for name in within}
    return event_timeline(
        [
            EventLog(
                created,
                "created_ts",
                "created",
                kept
                | {
                    "user_id_hashed": F.coalesce(F.col("user_id_hashed"), F.lit(NOT_INFORMED)),
                    "account_type": F.coalesce(F.col("account_type"), F.lit(NOT_INFORMED)),
                },
            ),
            EventLog(
                closed,
                "closed_ts",
                "closed",
                kept | {"user_id_hashed": F.lit(NOT_APPLIED), "account_type": F.lit(NOT_APPLIED)},
            ),
            EventLog(
                reopened,
                "reopened_ts",
                "reopened",
                kept | {"user_id_hashed": F.lit(NOT_APPLIED), "account_type": F.lit(NOT_APPLIED)},
            ),
        ],
        key="account_id_hashed",
        ts="event_ts",
        status="account_status",
        attributes=["user_id_hashed", "account_type", *within],
    )


def dim_account(history: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    """Type 2 dimension of the periods each account was open.

    A creation or reopening starts a period that ends at the first close
    strictly later; a close at the very instant of a start does not end it.
    Owner and type come from the account's creation events, one copy of each
    period per creation; accounts without a creation have no rows.
    """
    return scd2_periods(
        history,
        key="account_id_hashed",
        ts="event_ts",
        status="account_status",
        starts=START_STATUSES,
        ends=END_STATUSES,
        attribute_status="created",
        attributes=["user_id_hashed", "account_type"],
        sk="account_sk",
        within=within,
    ).select(*within, *DIM_ACCOUNT_COLUMNS)


def expected_periods(history: DataFrame) -> DataFrame:
    """Every opening event as (account, valid_from_at), for reconciling the dimension."""
    return period_starts(
        history, key="account_id_hashed", ts="event_ts", status="account_status", starts=START_STATUSES
    )


# -- daily activity ------------------------------------------------------------


def activity_pairs(
    transactions: DataFrame, dim: DataFrame, extra: tuple[str, ...] = (), facts: tuple[str, ...] = ()
) -> DataFrame:
    """(date, user, *extra of the period, *facts of the count) of every positive staged count inside one of its account's periods.

    Not deduplicated: a day of an account with n copies of a period appears n
    times.  Staged counts hold one row per (date, account), so even the
    busiest account reaches the join as at most one row per day, its id packed.
    """
    account = packed_id("account_id_hashed").alias("account_id_hashed")
    positive = transactions.where(
        (F.col("transactions_num") > 0) & F.col("date").isNotNull() & F.col("account_id_hashed").isNotNull()
    ).select("date", account, *facts)
    periods = dim.select(account, "user_id_hashed", "valid_from_date", "valid_to_date", *extra)
    joined = point_in_time_join(positive, periods, key="account_id_hashed", at="date")
    return joined.select(F.col("__f.date").alias("date"), F.col("__p.user_id_hashed").alias("user_id_hashed"),
                         *[F.col(f"__p.{c}").alias(c) for c in extra],
                         *[F.col(f"__f.{c}").alias(c) for c in facts])


def user_activity_daily(transactions: DataFrame, dim: DataFrame, *, in_place: bool = False) -> DataFrame:
    """Distinct (date, user) with a positive count on a day the account was open.

    Opening and closing days both count.  Unknown accounts, NULL dates or
    accounts and days outside every period give nothing.  ``in_place`` deals
    the rows to the tasks that write their days, for
    ``Warehouse.write(..., in_place=True)``.  Users are packed while the rows are moved.
    """
    pairs = activity_pairs(transactions, dim.withColumn("user_id_hashed", packed_id("user_id_hashed")))
    days = deal_by_day(pairs, "date", "user_id_hashed") if in_place else pairs.distinct()
    return days.withColumn("user_id_hashed", unpacked_id("user_id_hashed"))


def transactions_quarantine(transactions: DataFrame, dim: DataFrame) -> DataFrame:
    """Staged counts that daily activity leaves out, with the first reason that applies.

    ``non_positive_count`` (NULL or at most 0), then ``unknown_account`` (NULL
    or absent from the dimension), then ``outside_period`` (NULL date, or in no
    period of the account).  The periods of an account are gathered first, so
    the counts meet the dimension once.
    """
    periods = (
        dim.where(F.col("account_id_hashed").isNotNull())
        .groupBy("account_id_hashed")
        .agg(F.collect_set(F.struct("valid_from_date", "valid_to_date")).alias("__periods"))
    )
    covered = F.exists(
        "__periods",
        lambda p: F.coalesce(within_period(F.col("date"), p["valid_from_date"], p["valid_to_date"]), F.lit(False)),
    )
    reason = (
        F.when(F.col("transactions_num").isNull() | (F.col("transactions_num") <= 0), "non_positive_count")
        .when(F.col("__periods").isNull(), "unknown_account")
        .when(~covered, "outside_period")
    )
    return (
        transactions.join(periods, "account_id_hashed", "left")
        .withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select("date", "account_id_hashed", "transactions_num", "reason")
    )


def stage_all(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Staged versions of the four raw logs, keyed by table name."""
    return {
        "stage_created": stage_created(raw["account_created"]),
        "stage_closed": stage_closed(raw["account_closed"]),
        "stage_reopened": stage_reopened(raw["account_reopened"]),
        "stage_transactions": stage_transactions(raw["account_transactions"]),
    }
