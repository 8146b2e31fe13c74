"""The declared data checks of the account model, and their reports."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspan.operators import checks as C
from ledgerspan.operators.day_sets import repeated_days
from ledgerspan.plans.model import ACCOUNT_TYPES, STATUS_ORDER
from ledgerspan.sources.schemas import NOT_NULL


@dataclass(frozen=True)
class Check:
    """One data check: its kind, the relation and the column it tests, and its failing rows."""

    name: str
    relation: str
    column: str | None
    failures: DataFrame
    #: The table and the condition of its failing rows, where one row alone decides.
    rule: tuple[DataFrame, Column] | None = None


def _not_null(relation: str, table: DataFrame, column: str, where: Column | None = None) -> Check:
    empty = F.col(column).isNull()
    rule = (table, empty if where is None else empty & where)
    return Check("not_null", relation, column, C.not_null(table, column, where), rule)


def source_not_null_checks(raw: dict[str, DataFrame]) -> list[Check]:
    """The declared not-null checks on the raw lifecycle logs."""
    return [_not_null(name, raw[name], column) for name, columns in NOT_NULL.items() for column in columns]


def source_validation(raw: dict[str, DataFrame]) -> DataFrame:
    """(relation, column_name, failures) for every declared not-null check.

    One scan per log: all of a log's NULL counts are one aggregation, and
    checks with no failure are listed with 0.
    """
    parts = []
    for name, columns in NOT_NULL.items():
        if not columns:
            continue
        counts = raw[name].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
        stacked = F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("failures")) for c in columns])
        )
        parts.append(counts.select(F.lit(name).alias("relation"), stacked.alias("__c")).select(
            "relation", "__c.column_name", F.col("__c.failures").cast("long").alias("failures")
        ))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def declared_checks(raw: dict[str, DataFrame], tables: dict[str, DataFrame]) -> list[Check]:
    """All 38 declared checks over the raw logs and the built tables.

    ``tables`` holds the staged logs, ``status_history``, ``expected_periods``,
    ``dim_account``, ``dim_date``, ``user_activity_daily``,
    ``open_users_daily`` and ``user_metrics_daily``, ideally as read back from
    storage so that each check scans a written table.
    """
    t = tables
    dim = t["dim_account"]
    fact = t["user_metrics_daily"]
    required = {
        "stage_reopened": ["account_id_hashed", "reopened_ts"],
        "user_activity_daily": ["date", "user_id_hashed"],
        "open_users_daily": ["date_day", "user_id_hashed"],
        "dim_account": ["account_sk", "account_id_hashed", "is_current", "valid_from_at", "valid_from_date"],
        "dim_date": ["date_day"],
        "user_metrics_daily": ["date_day"],
    }
    keys = {
        "stage_created": ["account_id_hashed", "created_ts"],
        "stage_closed": ["account_id_hashed", "closed_ts"],
        "stage_reopened": ["account_id_hashed", "reopened_ts"],
        "stage_transactions": ["date", "account_id_hashed"],
        "user_activity_daily": ["date", "user_id_hashed"],
    }
    unique = {"dim_account": "account_sk", "dim_date": "date_day", "user_metrics_daily": "date_day"}
    history = t["status_history"]
    return [
        *source_not_null_checks(raw),
        *[_not_null(name, t[name], column) for name, columns in required.items() for column in columns],
        _not_null("user_metrics_daily", fact, "seven_day_active_rate", F.col("users_with_open_account") > 0),
        *[Check("unique", name, column, C.unique(t[name], column)) for name, column in unique.items()],
        *[Check("unique_combination", name, None, C.unique_combination(t[name], key)) for name, key in keys.items()],
        Check("unique_combination", "open_users_daily", None,
              repeated_days(t["open_users_daily"], "date_day", ["user_id_hashed"])),
        Check("lifecycle", "status_history", None,
              C.lifecycle_start(history, key="account_id_hashed", ts="event_ts", status="account_status",
                                first="created", order=STATUS_ORDER)),
        Check("between", "user_metrics_daily", "seven_day_active_rate", C.between(fact, "seven_day_active_rate", 0, 1)),
        Check("accepted_values", "dim_account", "account_type", C.accepted_values(dim, "account_type", ACCOUNT_TYPES)),
        Check("relationships", "dim_account", "account_id_hashed",
              C.relationships(dim, "account_id_hashed", history, "account_id_hashed")),
        Check("relationships", "dim_account", "valid_from_date",
              C.relationships(dim, "valid_from_date", t["dim_date"], "date_day")),
        Check("row_count", "dim_account", None,
              C.row_count_equal(dim, t["expected_periods"], "dim_rows", "expected_rows")),
        Check("one_current", "dim_account", None, C.one_current(dim, key="account_id_hashed")),
        Check("no_overlap", "dim_account", None, C.no_overlap(dim, key="account_id_hashed", sk="account_sk")),
    ]


def check_report(checks: list[Check]) -> DataFrame:
    """(relation, check_name, column_name, failures): the number of failing rows of each check.

    Checks that look at one row at a time share a single scan of their table;
    the others are one count each.  All are one union, so Spark runs them in one
    job and reuses the scans and shuffles they share.
    """
    scans: dict[int, list[Check]] = {}
    for check in checks:
        scans.setdefault(id(check.rule[0]) if check.rule else id(check), []).append(check)
    parts = []
    for shared in scans.values():
        if shared[0].rule:
            counts = shared[0].rule[0].agg(*[F.count_if(c.rule[1]).alias(f"c{i}") for i, c in enumerate(shared)])
        else:
            counts = shared[0].failures.agg(F.count(F.lit(1)).alias("c0"))
        rows = [
            F.struct(
                F.lit(c.relation).alias("relation"),
                F.lit(c.name).alias("check_name"),
                F.lit(c.column).cast("string").alias("column_name"),
                F.col(f"c{i}").alias("failures"),
            )
            for i, c in enumerate(shared)
        ]
        parts.append(counts.select(F.inline(F.array(*rows))))
    return reduce(DataFrame.unionByName, parts)


def active_within_eligible(fact: DataFrame) -> DataFrame:
    """Fact days counting more active users than users with an open account."""
    return fact.where(
        (F.col("daily_active_users") > F.col("users_with_open_account"))
        | (F.col("seven_day_active_users") > F.col("users_with_open_account"))
    )
