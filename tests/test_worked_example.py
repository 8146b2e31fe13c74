"""The hand-worked history: staging, dimension, activity, open users and the fact."""

from __future__ import annotations

import datetime as dt

import pytest
import worked as W
from pyspark.sql import functions as F

from ledgerspan.operators import checks as C
from ledgerspan.plans import build as B
from ledgerspan.plans import metrics as X
from ledgerspan.plans import model as M
from ledgerspan.plans import quality as Q
from ledgerspan.sources import stored


@pytest.fixture(scope="module")
def built(spark):
    raw = W.raw_logs(spark)
    staged = M.stage_all(raw)
    history = M.status_history(staged["stage_created"], staged["stage_closed"], staged["stage_reopened"])
    dim = M.dim_account(history)
    activity = M.user_activity_daily(staged["stage_transactions"], dim)
    calendar = B.calendar(spark)
    return dict(raw=raw, staged=staged, history=history, dim=dim, activity=activity, calendar=calendar)


def test_staging_counts(built):
    s = built["staged"]
    assert [s[n].count() for n in ("stage_created", "stage_closed", "stage_reopened", "stage_transactions")] == [
        4, 4, 1, 9
    ]
    row = s["stage_transactions"].where((F.col("account_id_hashed") == "A1") & (F.col("date") == W.d("2024-01-02")))
    assert row.first().transactions_num == 5
    assert built["history"].count() == 9


def test_dimension_rows_and_keys(built):
    got = sorted(
        (r.account_id_hashed, r.user_id_hashed, r.account_type, r.valid_from_at, r.valid_to_at, r.is_current,
         r.account_sk)
        for r in built["dim"].collect()
    )
    naive = [(a, u, t, f.replace(tzinfo=None), e and e.replace(tzinfo=None), c, k) for a, u, t, f, e, c, k in W.DIM]
    assert got == sorted(naive)


def test_activity_and_open_users(built):
    assert {(r.date, r.user_id_hashed) for r in built["activity"].collect()} == W.ACTIVITY
    open_users = X.open_users_daily(built["dim"], W.AS_OF).collect()
    assert len(open_users) == 24
    assert len({(r.date_day, r.user_id_hashed) for r in open_users}) == 24
    u2 = sorted(r.date_day for r in open_users if r.user_id_hashed == "U2")
    assert u2 == [W.d(f"2024-01-{n:02d}") for n in (2, 3, 4, 9, 10, 11, 12)]


def test_fact(built):
    fact = X.user_metrics_daily(built["activity"], built["dim"], built["calendar"], W.AS_OF)
    got = {r.date_day: (r.daily_active_users, r.seven_day_active_users, r.users_with_open_account,
                        r.seven_day_active_rate) for r in fact.collect()}
    assert set(got) == set(W.METRICS)
    for day, (daily, seven, opened, _) in W.METRICS.items():
        assert got[day][:3] == (daily, seven, opened), day
        rate = got[day][3]
        assert (rate is None) if opened == 0 else rate == pytest.approx(seven / opened)


def test_fact_eligible_only(built):
    fact = X.user_metrics_daily(built["activity"], built["dim"], built["calendar"], W.AS_OF, eligible_only=True)
    got = {r.date_day: r.seven_day_active_users for r in fact.collect()}
    assert got == {day: v[3] for day, v in W.METRICS.items()}
    assert fact.where(F.col("seven_day_active_rate") > 1).count() == 0


def test_only_rate_bound_fails_and_breakdown(built, spark):
    dim = built["dim"]
    fact = X.user_metrics_daily(built["activity"], dim, built["calendar"], W.AS_OF)
    tables = {
        **built["staged"],
        "status_history": built["history"],
        "expected_periods": M.expected_periods(built["history"]),
        "dim_account": dim,
        "dim_date": built["calendar"],
        "user_activity_daily": built["activity"],
        "open_users_daily": X.open_users_daily(dim, W.AS_OF),
        "user_metrics_daily": fact,
    }
    tables = {name: stored(table, name) for name, table in tables.items()}
    checks = Q.declared_checks(built["raw"], tables)
    assert len(checks) == 38
    report = {(r.check_name, r.relation, r.column_name): r.failures for r in Q.check_report(checks).collect()}
    assert len(report) == 38
    failing = {k: v for k, v in report.items() if v}
    assert failing == {("between", "user_metrics_daily", "seven_day_active_rate"): 4}
    bad_days = sorted(r.date_day for r in C.between(fact, "seven_day_active_rate", 0, 1).collect())
    assert bad_days == [W.d(f"2024-01-{n:02d}") for n in (6, 7, 8, 9)]
    assert [tuple(r) for r in C.current_breakdown(dim, key="account_id_hashed").collect()] == [(0, 2)]


def test_spine_is_empty_without_activity(built, spark):
    empty = built["activity"].limit(0)
    fact = X.user_metrics_daily(empty, built["dim"], built["calendar"], W.AS_OF)
    assert fact.count() == 0


def test_weekly_and_monthly(built):
    weekly = {r.iso_week_start_date: r.weekly_active_users
              for r in X.weekly_active_users(built["activity"], built["calendar"], W.AS_OF).collect()}
    assert weekly == {W.d("2023-12-25"): 0, W.d("2024-01-01"): 3, W.d("2024-01-08"): 1}
    monthly = {r.month_start_date: r.monthly_active_users
               for r in X.monthly_active_users(built["activity"], built["calendar"], W.AS_OF).collect()}
    assert monthly == {W.d("2023-12-01"): 0, W.d("2024-01-01"): 3}


def test_calendar_attributes(spark):
    cal = B.calendar(spark)
    assert cal.count() == 5112
    row = cal.where(F.col("date_day") == dt.date(2024, 1, 3)).first()
    assert row.day_of_week == 4 and row.day_of_week_iso == 3 and row.day_of_week_name == "Wednesday"
    assert row.week_start_date == dt.date(2023, 12, 31) and row.iso_week_start_date == dt.date(2024, 1, 1)
    assert row.week_of_year == 0 and row.iso_week_of_year == 1
    assert row.prior_year_over_year_date_day == dt.date(2023, 1, 4)
    assert row.quarter_end_date == dt.date(2024, 3, 31) and row.month_end_date == dt.date(2024, 1, 31)
