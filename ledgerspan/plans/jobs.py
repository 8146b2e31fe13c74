"""Runnable jobs: each takes a Spark session and a folder of raw logs.

The folder holds one Parquet dataset per log (``account_created``,
``account_closed``, ``account_reopened`` and ``account_transactions``).  Jobs
write the tables they build, and what several steps share, under fresh folders
below the session's ``spark.checkpoint.dir``; jobs named for a table return it
as read back.

``REPORT_DAY`` is the default reporting day ("today") of the daily reports,
and the refresh jobs replay the week before it: the stored state is built as
of ``STATE_DAY`` from the rows loaded by the end of that day.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspan.operators import checks as C
from ledgerspan.plans import analytics as A
from ledgerspan.plans import build as B
from ledgerspan.plans import forecast, keyed_counts, release
from ledgerspan.plans import lifecycle as L
from ledgerspan.plans import metrics as X
from ledgerspan.plans import model as M
from ledgerspan.plans import quality as Q
from ledgerspan.plans.warehouse import Warehouse
from ledgerspan.session import new_run_dir, prepare_session
from ledgerspan.sources import ACCOUNT_TRANSACTIONS, describe, read_source, read_sources, source_path, stored
from ledgerspan.sources.schemas import EVENT_TIME, LOADED_AT, NOT_NULL, SOURCES

REPORT_DAY = dt.date(2025, 12, 31)
STATE_DAY = dt.date(2025, 12, 24)
#: The activity forecast looks from here into the last month of the logs, so it can be judged.
FORECAST_DAY = dt.date(2025, 12, 1)


def _day_end(day: dt.date) -> dt.datetime:
    """The first instant after ``day`` (UTC)."""
    return dt.datetime.combine(day + dt.timedelta(days=1), dt.time(), tzinfo=dt.timezone.utc)


class Model:
    """The account model over one folder of raw logs, built on first use.

    Only the logs that a query needs are opened.  The dimension and the daily
    activity feed several branches of one query (spine bounds, daily, rolling
    and open counts), each pruning different columns, so Spark could not reuse
    their shuffles.  They are written to the shared storage once per query and
    read back: nothing outlives the query, so the next one sees new loads.
    """

    def __init__(self, spark: SparkSession, source_dir: str, as_of: dt.date = REPORT_DAY,
                 loaded_before: dt.datetime | None = None):
        prepare_session(spark)
        self.spark = spark
        self.source_dir = source_dir
        self.as_of = as_of
        self.loaded_before = loaded_before

    def log(self, name: str) -> DataFrame:
        """A raw log with its declared columns."""
        return read_source(self.spark, source_path(self.source_dir, name), SOURCES[name],
                           loaded_before=self.loaded_before)

    def loads(self, name: str) -> DataFrame:
        """A raw log with its declared columns and load times."""
        raw = self.spark.read.parquet(source_path(self.source_dir, name))
        return raw.select(*SOURCES[name].fieldNames(), LOADED_AT)

    def written(self, name: str, df: DataFrame, *, register: bool = False, in_place: bool = False) -> DataFrame:
        """``df`` written in the layout of table ``name``, read back."""
        return Warehouse(self.spark, new_run_dir(self.spark, name)).write(name, df, register=register, in_place=in_place)

    @cached_property
    def created(self) -> DataFrame:
        return M.stage_created(self.log("account_created"))

    @cached_property
    def closed(self) -> DataFrame:
        return M.stage_closed(self.log("account_closed"))

    @cached_property
    def reopened(self) -> DataFrame:
        return M.stage_reopened(self.log("account_reopened"))

    @cached_property
    def transactions(self) -> DataFrame:
        return M.stage_transactions(self.log("account_transactions"))

    @cached_property
    def history(self) -> DataFrame:
        return M.status_history(self.created, self.closed, self.reopened)

    @cached_property
    def dim(self) -> DataFrame:
        return stored(M.dim_account(self.history), "periods")

    @cached_property
    def calendar(self) -> DataFrame:
        return B.calendar(self.spark)

    @cached_property
    def activity(self) -> DataFrame:
        return stored(M.user_activity_daily(self.transactions, self.dim), "activity")

    @cached_property
    def activity_days(self) -> DataFrame:
        """Activity with repeats, for queries that only need its first day."""
        return M.activity_pairs(self.transactions, self.dim)

    @cached_property
    def sketches(self) -> DataFrame:
        return stored(X.activity_sketches(self.transactions, M.dim_account(self.history)), "activity-sketches")

    @cached_property
    def fact(self) -> DataFrame:
        return X.user_metrics_daily(self.activity, self.dim, self.calendar, self.as_of)


# -- staging, timeline, dimension --------------------------------------------


def source_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw daily counts with their declared columns and types, every row."""
    prepare_session(spark)
    return read_source(spark, source_path(source_dir, "account_transactions"), ACCOUNT_TRANSACTIONS)


def stage_created(spark: SparkSession, source_dir: str) -> DataFrame:
    m = Model(spark, source_dir)
    return m.written("stage_created", m.created)


def stage_closed(spark: SparkSession, source_dir: str) -> DataFrame:
    m = Model(spark, source_dir)
    return m.written("stage_closed", m.closed)


def stage_reopened(spark: SparkSession, source_dir: str) -> DataFrame:
    m = Model(spark, source_dir)
    return m.written("stage_reopened", m.reopened)


def stage_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    m = Model(spark, source_dir)
    return m.written("stage_transactions", m.transactions)


def status_history(spark: SparkSession, source_dir: str) -> DataFrame:
    m = Model(spark, source_dir)
    return m.written("status_history", m.history)


def expected_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every opening event, also exposed as the temporary view ``expected_periods``."""
    return B.expected_view(Model(spark, source_dir).history)


def dim_account(spark: SparkSession, source_dir: str) -> DataFrame:
    """The dimension, written with its descriptions and registered in the catalog."""
    m = Model(spark, source_dir)
    return m.written("dim_account", M.dim_account(m.history), register=True)


def user_activity_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    m = Model(spark, source_dir)
    return m.written("user_activity_daily", m.activity)


def transactions_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged counts left out of activity with their reason, written as a table."""
    m = Model(spark, source_dir)
    return m.written("transactions_quarantine", M.transactions_quarantine(m.transactions, M.dim_account(m.history)))


# -- daily metrics -------------------------------------------------------------


def open_users_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    m = Model(spark, source_dir)
    return m.written("open_users_daily", X.open_users_daily(m.dim, m.as_of, in_place=True), in_place=True)


def daily_active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    return X.daily_active_users(Model(spark, source_dir).activity)


def rolling_active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    m = Model(spark, source_dir)
    return X.rolling_active_users(m.activity, m.calendar, m.as_of)


def users_with_open_account(spark: SparkSession, source_dir: str) -> DataFrame:
    m = Model(spark, source_dir)
    return X.users_with_open_account(m.activity_days, m.dim, m.calendar, m.as_of)


def user_metrics_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    m = Model(spark, source_dir)
    return m.written("user_metrics_daily", m.fact)


def user_metrics_daily_eligible(spark: SparkSession, source_dir: str) -> DataFrame:
    m = Model(spark, source_dir)
    return X.user_metrics_daily(m.activity, m.dim, m.calendar, m.as_of, eligible_only=True)


def weekly_active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    m = Model(spark, source_dir)
    return X.weekly_active_users(m.activity, m.calendar, m.as_of)


def monthly_active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    m = Model(spark, source_dir)
    return X.monthly_active_users(m.activity, m.calendar, m.as_of)


def open_accounts_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    m = Model(spark, source_dir)
    return X.open_accounts_daily(m.activity_days, m.dim, m.calendar, m.as_of)


def metrics_by_account_type(spark: SparkSession, source_dir: str) -> DataFrame:
    m = Model(spark, source_dir)
    by_type = M.activity_pairs(m.transactions, m.dim, extra=("account_type",)).distinct()
    return X.metrics_by_account_type(stored(by_type, "activity-by-type"), m.dim, m.as_of)


def approx_daily_active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    m = Model(spark, source_dir)
    return X.approx_daily_active_users(m.transactions, M.dim_account(m.history))


def approx_rolling_active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    m = Model(spark, source_dir)
    return X.approx_rolling_active_users(m.sketches, m.calendar, m.as_of)


def approx_users_with_open_account(spark: SparkSession, source_dir: str) -> DataFrame:
    m = Model(spark, source_dir)
    return X.approx_users_with_open_account(m.activity_days, m.dim, m.calendar, m.as_of)


def approx_monthly_active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    m = Model(spark, source_dir)
    return X.approx_monthly_active_users(m.sketches, m.calendar, m.as_of)


# -- reports ---------------------------------------------------------------------


def new_users_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.new_users_daily(Model(spark, source_dir).dim)


def creation_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    m = Model(spark, source_dir)
    return A.creation_cohort_retention(m.dim, m.as_of)


def dormant_open_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    m = Model(spark, source_dir)
    return A.dormant_open_accounts(m.dim, m.transactions, m.as_of)


def user_account_portfolio(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.user_account_portfolio(Model(spark, source_dir).dim)


def user_activation_lag(spark: SparkSession, source_dir: str) -> DataFrame:
    m = Model(spark, source_dir)
    return A.user_activation_lag(m.dim, m.activity)


def late_arrival_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per whole day of load lag, per raw log."""
    prepare_session(spark)
    raw = {}
    for name in SOURCES:
        df = spark.read.parquet(source_path(source_dir, name))
        raw[name] = df.select(EVENT_TIME[name], LOADED_AT)
    return A.late_arrival_profile(raw)


def monthly_user_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    m = Model(spark, source_dir)
    return A.monthly_user_growth(stored(m.activity_days.distinct(), "activity"), m.as_of)


def dim_user(spark: SparkSession, source_dir: str) -> DataFrame:
    """The user dimension, written with its descriptions and registered in the catalog."""
    m = Model(spark, source_dir)
    return m.written("dim_user", A.dim_user(m.dim), register=True)


def dim_account_snapshots(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which rows the dimension held on which days, as the loads stood then; written as a table."""
    m = Model(spark, source_dir)
    return m.written("dim_account_snapshots", L.account_snapshots({name: m.loads(name) for name in L.LIFECYCLE_LOGS}))


def dim_account_repaired(spark: SparkSession, source_dir: str) -> DataFrame:
    """The dimension without overlapping periods; events that start or end none go to ``lifecycle_quarantine``."""
    m = Model(spark, source_dir)
    marked = stored(L.marked_alternation(m.history), "lifecycle-turns")
    m.written("lifecycle_quarantine", marked.where("not turn").drop("turn"))
    return m.written("dim_account_repaired", L.repaired_dimension(marked))


def source_load_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and new, restated and re-sent keys per raw log and load day."""
    m = Model(spark, source_dir)
    keys = {name: [EVENT_TIME[name], "account_id_hashed"] for name in SOURCES}
    return L.load_history({name: m.loads(name) for name in SOURCES}, keys)


def activity_restatement_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    m = Model(spark, source_dir)
    raw = spark.read.parquet(source_path(source_dir, "account_transactions"))
    return A.activity_restatement_daily(raw, M.dim_account(m.history))


def user_activity_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """The chance of each user with an open account to be active in the next 30 days, from what was known that day."""
    m = Model(spark, source_dir, FORECAST_DAY, _day_end(FORECAST_DAY))
    return forecast.activity_chances(m.activity, m.dim, FORECAST_DAY)


def metrics_year_over_year(spark: SparkSession, source_dir: str) -> DataFrame:
    m = Model(spark, source_dir)
    return A.metrics_year_over_year(m.fact, m.calendar)


# -- checks and diagnostics ---------------------------------------------------------


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw creation rows without an owner, all columns, repeats included."""
    prepare_session(spark)
    raw = spark.read.parquet(source_path(source_dir, "account_created"))
    return C.not_null(raw.select(*SOURCES["account_created"].fieldNames(), LOADED_AT), "user_id_hashed")


def check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.unique(Model(spark, source_dir).dim, "account_sk")


def check_unique_combination(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.unique_combination(Model(spark, source_dir).log("account_transactions"), ["date", "account_id_hashed"])


def check_accepted_values(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.accepted_values(Model(spark, source_dir).dim, "account_type", M.ACCOUNT_TYPES)


def check_relationships(spark: SparkSession, source_dir: str) -> DataFrame:
    m = Model(spark, source_dir)
    return C.relationships(m.dim, "valid_from_date", m.calendar, "date_day")


def check_between(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.between(Model(spark, source_dir).fact, "seven_day_active_rate", 0, 1)


def check_row_count(spark: SparkSession, source_dir: str) -> DataFrame:
    m = Model(spark, source_dir)
    return C.row_count_equal(m.dim, M.expected_periods(m.history), "dim_rows", "expected_rows")


def check_lifecycle(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.lifecycle_start(Model(spark, source_dir).history, key="account_id_hashed", ts="event_ts",
                             status="account_status", first="created", order=M.STATUS_ORDER)


def check_one_current(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.one_current(Model(spark, source_dir).dim, key="account_id_hashed")


def check_no_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.no_overlap(Model(spark, source_dir).dim, key="account_id_hashed", sk="account_sk")


def check_close_reopen_alternation(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.close_reopen_alternation(Model(spark, source_dir).history)


def check_active_within_eligible(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.active_within_eligible(Model(spark, source_dir).fact)


def current_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.current_breakdown(Model(spark, source_dir).dim, key="account_id_hashed")


def value_frequencies(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.value_frequencies(Model(spark, source_dir).log("account_created"), "account_type")


def account_drilldown(spark: SparkSession, source_dir: str, account: str | None = None) -> DataFrame:
    """The timeline of ``account``; by default the first account the lifecycle check reports."""
    m = Model(spark, source_dir)
    if account is None:
        flagged = C.lifecycle_start(m.history, key="account_id_hashed", ts="event_ts", status="account_status",
                                    first="created", order=M.STATUS_ORDER)
        chosen = flagged.where(F.col("account_id_hashed").isNotNull()).agg(
            F.min("account_id_hashed").alias("account_id_hashed")
        )
        return A.account_drilldown(m.history, chosen)
    return A.account_drilldown(m.history, account)


def source_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULLs in the required columns of the raw lifecycle logs."""
    m = Model(spark, source_dir)
    return Q.source_validation({name: m.log(name) for name, columns in NOT_NULL.items() if columns})


# -- stored builds and refreshes ------------------------------------------------------


def full_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build, write and check every table; return the fact as written."""
    result = B.full_build(spark, source_dir, new_run_dir(spark, "full_build"), REPORT_DAY)
    return result.tables["user_metrics_daily"]


def quality_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build every table, run the 38 declared checks, return failures per check."""
    result = B.full_build(spark, source_dir, new_run_dir(spark, "quality_run"), REPORT_DAY)
    return result.report


def build_state(spark: SparkSession, source_dir: str, job: str) -> str:
    """Every table as of ``STATE_DAY``, from rows loaded by its end; returns their root."""
    root = new_run_dir(spark, job)
    B.full_build(spark, source_dir, root, STATE_DAY, loaded_before=_day_end(STATE_DAY), checks=False)
    return root


def open_users_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored open users as of the state day, refreshed by merging the last 30 days."""
    root = build_state(spark, source_dir, "open_users_incremental")
    fresh = Model(spark, source_dir)
    return B.refresh_open_users(Warehouse(spark, root), fresh.dim, REPORT_DAY, mode="upsert")


def open_users_replace_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored open users as of the state day, with the last 30 days rewritten."""
    root = build_state(spark, source_dir, "open_users_replace_refresh")
    fresh = Model(spark, source_dir)
    return B.refresh_open_users(Warehouse(spark, root), fresh.dim, REPORT_DAY, mode="replace")


def open_users_drift_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days where open users stored by the merge refresh differ from a full rebuild."""
    root = build_state(spark, source_dir, "open_users_drift_report")
    fresh = Model(spark, source_dir)
    refreshed = B.refresh_open_users(Warehouse(spark, root), fresh.dim, REPORT_DAY, mode="upsert")
    return A.open_users_drift(refreshed, X.open_users_daily(fresh.dim, REPORT_DAY))


def user_metrics_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored fact as of the state day, refreshed from the latest activity minus 14 days."""
    root = build_state(spark, source_dir, "user_metrics_incremental")
    w = Warehouse(spark, root)
    fresh = Model(spark, source_dir)
    open_users = B.refresh_open_users(w, fresh.dim, REPORT_DAY, mode="upsert")
    return B.refresh_user_metrics(w, fresh.activity, open_users, fresh.calendar, REPORT_DAY)


def user_metrics_full_recompute(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored fact as of the state day, with every day recomputed."""
    root = build_state(spark, source_dir, "user_metrics_full_recompute")
    w = Warehouse(spark, root)
    fresh = Model(spark, source_dir)
    open_users = B.refresh_open_users(w, fresh.dim, REPORT_DAY, mode="upsert")
    return B.refresh_user_metrics(w, fresh.activity, open_users, fresh.calendar, REPORT_DAY, repair_days=None)


def warehouse_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every column of the built warehouse with its type, description and counts."""
    result = B.full_build(spark, source_dir, new_run_dir(spark, "warehouse_catalog"), REPORT_DAY, checks=False)
    parts = []
    for name, table in result.tables.items():
        if name == "dim_date":
            continue
        text, comments = M.DESCRIPTIONS[name] if name == "expected_periods" else result.warehouse.stored_descriptions(name)
        parts.append(A.catalog_rows(name, describe(table, {c: comments[c] for c in table.columns}), text))
    return reduce(DataFrame.unionByName, parts)


def daily_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """The scheduled run at the reporting day over tables stored as of the state day."""
    root = build_state(spark, source_dir, "daily_refresh")
    result = B.daily_refresh(spark, source_dir, root, REPORT_DAY)
    return result.tables["user_metrics_daily"]


def _replay(spark: SparkSession, source_dir: str, job: str) -> B.BuildResult:
    """A week of daily runs after the state day, each over the rows loaded by its day."""
    root = build_state(spark, source_dir, job)
    for n in range(1, (REPORT_DAY - STATE_DAY).days + 1):
        day = STATE_DAY + dt.timedelta(days=n)
        result = B.daily_refresh(spark, source_dir, root, day, loaded_before=_day_end(day))
    return result


def refresh_replay(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact after a week of daily runs, each seeing only what had landed by its day."""
    return _replay(spark, source_dir, "refresh_replay").tables["user_metrics_daily"]


def check_suite_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Failures per declared check for each of a week of daily runs."""
    return _replay(spark, source_dir, "check_suite_history").warehouse.read("check_history")


def fact_account_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts with their period keys, stored as of the state day and brought up to date with the rows loaded since."""
    cutoff = _day_end(STATE_DAY)
    state = Model(spark, source_dir, STATE_DAY, cutoff)
    w = Warehouse(spark, new_run_dir(spark, "fact_account_transactions"))
    w.write(keyed_counts.TABLE, keyed_counts.with_period_key(state.transactions, state.dim))
    return keyed_counts.refresh(w, read_sources(spark, source_dir, loaded_from=cutoff), Model(spark, source_dir).dim)


def release_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the warehouse anew beside the one published on the state day, list what changed and publish it."""
    prod = Warehouse(spark, build_state(spark, source_dir, "release_prod"))
    dev = B.full_build(spark, source_dir, new_run_dir(spark, "release_dev"), REPORT_DAY, checks=False).warehouse
    return release.release(dev, prod)


def refresh_drift_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days where the incrementally refreshed fact differs from a full rebuild.

    The run has just rewritten the activity and the dimension in full from all
    rows, so every day is rebuilt from those tables.
    """
    root = build_state(spark, source_dir, "refresh_drift_report")
    t = B.daily_refresh(spark, source_dir, root, REPORT_DAY).tables
    rebuilt = X.user_metrics_daily(t["user_activity_daily"], t["dim_account"], t["dim_date"], REPORT_DAY)
    return A.fact_drift(t["user_metrics_daily"], rebuilt)


# -- sinks ---------------------------------------------------------------------------


def table_roundtrip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the dimension as a described catalog table and read it back."""
    m = Model(spark, source_dir)
    w = Warehouse(spark, new_run_dir(spark, "table_roundtrip"))
    w.write("dim_account", M.dim_account(m.history), register=True)
    B.expected_view(m.history)
    return spark.table(f"{w.database}.dim_account")


def partitioned_roundtrip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write staged counts partitioned by day, sorted by account, and read them back."""
    m = Model(spark, source_dir)
    w = Warehouse(spark, new_run_dir(spark, "partitioned_roundtrip"))
    return w.write("stage_transactions", m.transactions)


def upsert_by_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts loaded before the state day's end, merged with the counts loaded since."""
    prepare_session(spark)
    cutoff = _day_end(STATE_DAY)
    path = source_path(source_dir, "account_transactions")
    target = M.stage_transactions(read_source(spark, path, ACCOUNT_TRANSACTIONS, loaded_before=cutoff))
    batch = M.stage_transactions(read_source(spark, path, ACCOUNT_TRANSACTIONS, loaded_from=cutoff))
    w = Warehouse(spark, new_run_dir(spark, "upsert_by_key"))
    w.write("stage_transactions", target)
    return w.upsert("stage_transactions", batch, ["date", "account_id_hashed"])
