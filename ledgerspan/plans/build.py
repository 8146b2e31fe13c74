"""Full and incremental builds of the account model."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspan.operators import date_dimension
from ledgerspan.plans import metrics as X
from ledgerspan.plans import model as M
from ledgerspan.plans.quality import check_report, declared_checks
from ledgerspan.plans.warehouse import Warehouse
from ledgerspan.session import prepare_session
from ledgerspan.sources import read_sources, stored

OPEN_USERS_REPAIR_DAYS = 30
FACT_REPAIR_DAYS = 14


@dataclass
class BuildResult:
    """Tables written by a build, read back, and the failures per check where the checks ran."""

    warehouse: Warehouse
    tables: dict[str, DataFrame]
    report: DataFrame | None = None


def calendar(spark: SparkSession) -> DataFrame:
    """The model's calendar, 2017-01-01 up to its end date."""
    return date_dimension(spark, M.CALENDAR_START, M.CALENDAR_END)


def build_upstream(spark: SparkSession, raw: dict[str, DataFrame], warehouse: Warehouse) -> dict[str, DataFrame]:
    """Rewrite staged logs, timeline, dimension, calendar and activity in full.

    Each table is written and read back before the next one uses it, which
    cuts the lineage at every table: a lost executor recomputes from the last
    written table, never from the raw logs.  An error ends the run, so no table
    is ever built from one that failed.
    """
    t = {name: warehouse.write(name, staged, plain=True) for name, staged in M.stage_all(raw).items()}
    history = M.status_history(t["stage_created"], t["stage_closed"], t["stage_reopened"])
    t["status_history"] = warehouse.write("status_history", history, register=True)
    t["expected_periods"] = expected_view(t["status_history"])
    t["dim_account"] = warehouse.write("dim_account", M.dim_account(t["status_history"]), register=True)
    t["dim_date"] = warehouse.write("dim_date", calendar(spark))
    activity = M.user_activity_daily(t["stage_transactions"], t["dim_account"], in_place=True)
    t["user_activity_daily"] = warehouse.write("user_activity_daily", activity, in_place=True)
    return t


def expected_view(history: DataFrame) -> DataFrame:
    """Expose the opening events as the temporary view ``expected_periods``."""
    view = M.expected_periods(history)
    view.createOrReplaceTempView("expected_periods")
    return view


def run_checks(raw: dict[str, DataFrame], warehouse: Warehouse, tables: dict[str, DataFrame], as_of: dt.date) -> DataFrame:
    """Run the declared checks over the written tables, add them to the history and return this run's.

    The report is stored first, as laying out the history reads it twice.
    """
    report = stored(check_report(declared_checks(raw, tables)), "check-report").withColumn("run_date", F.lit(as_of))
    history = warehouse.add_run("check_history", report)
    return history.where(F.col("run_date") == F.lit(as_of)).drop("run_date")


def full_build(
    spark: SparkSession,
    source_dir: str,
    root: str,
    as_of: dt.date,
    *,
    loaded_before: dt.datetime | None = None,
    checks: bool = True,
) -> BuildResult:
    """Build and write every table from the raw logs, then run the checks.

    Reads the four logs with their declared columns (only rows loaded before
    ``loaded_before``, if given), writes each table under ``root`` and runs the
    38 declared checks over what was written.  An error ends the build.
    """
    prepare_session(spark)
    raw = read_sources(spark, source_dir, loaded_before=loaded_before)
    warehouse = Warehouse(spark, root)
    t = build_upstream(spark, raw, warehouse)
    open_users = X.open_users_daily(t["dim_account"], as_of, in_place=True)
    t["open_users_daily"] = warehouse.write("open_users_daily", open_users, in_place=True)
    fact = X.user_metrics_daily(t["user_activity_daily"], t["dim_account"], t["dim_date"], as_of)
    t["user_metrics_daily"] = warehouse.write("user_metrics_daily", fact)
    return BuildResult(warehouse, t, run_checks(raw, warehouse, t, as_of) if checks else None)


def refresh_open_users(
    warehouse: Warehouse,
    dim: DataFrame,
    as_of: dt.date,
    *,
    repair_days: int = OPEN_USERS_REPAIR_DAYS,
    mode: str = "upsert",
) -> DataFrame:
    """Re-expand open-user days from ``as_of - repair_days`` and store them.

    ``mode='upsert'`` merges on (day, user) and never deletes, so days of a
    close that arrived late stay; ``mode='replace'`` rewrites every day of the
    window, emptying days the new expansion no longer holds.  Either way only
    the window's day partitions are rewritten, and a rerun changes nothing.
    """
    since = as_of - dt.timedelta(days=repair_days)
    batch = X.open_users_daily(dim, as_of, since=since)
    if mode == "upsert":
        return warehouse.upsert("open_users_daily", batch, ["date_day", "user_id_hashed"])
    if mode == "replace":
        return warehouse.replace_since("open_users_daily", batch, since)
    raise ValueError(f"unknown refresh mode {mode!r}")


def refresh_user_metrics(
    warehouse: Warehouse,
    activity: DataFrame,
    open_users: DataFrame,
    calendar_df: DataFrame,
    as_of: dt.date,
    *,
    repair_days: int | None = FACT_REPAIR_DAYS,
) -> DataFrame:
    """Recompute the fact from the latest activity day minus ``repair_days`` and merge by day.

    ``repair_days`` None recomputes every day, for data that landed after the
    window had passed.

    The bound is one date collected from the activity table, so the stored
    fact and the activity are both pruned by a literal.  Users with an open
    account are counted from the stored ``open_users`` table, as refreshed.
    """
    earliest, latest = activity.agg(F.min("date"), F.max("date")).first()
    if latest is None:
        return warehouse.read("user_metrics_daily")
    bound = earliest - dt.timedelta(days=X.ROLLING_DAYS - 1) if repair_days is None else latest - dt.timedelta(days=repair_days)
    batch = X.metrics_on_window(activity, open_users, calendar_df, as_of, bound)
    return warehouse.upsert("user_metrics_daily", batch, ["date_day"])


def daily_refresh(
    spark: SparkSession,
    source_dir: str,
    root: str,
    as_of: dt.date,
    *,
    loaded_before: dt.datetime | None = None,
    checks: bool = True,
) -> BuildResult:
    """One scheduled incremental run over the tables stored under ``root``.

    Rewrites the upstream tables in full from the raw logs, merges the open-user
    repair window into the stored ``open_users_daily``, merges the fact's
    repair window by day, then runs the checks over the written tables.
    """
    prepare_session(spark)
    raw = read_sources(spark, source_dir, loaded_before=loaded_before)
    warehouse = Warehouse(spark, root)
    t = build_upstream(spark, raw, warehouse)
    t["open_users_daily"] = refresh_open_users(warehouse, t["dim_account"], as_of)
    t["user_metrics_daily"] = refresh_user_metrics(
        warehouse, t["user_activity_daily"], t["open_users_daily"], t["dim_date"], as_of
    )
    return BuildResult(warehouse, t, run_checks(raw, warehouse, t, as_of) if checks else None)
