"""Incremental refreshes of stored tables against late data."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
import worked as W

from ledgerspan.plans import build as B
from ledgerspan.plans import jobs
from ledgerspan.plans import metrics as X
from ledgerspan.plans import model as M
from ledgerspan.plans.warehouse import Warehouse
from ledgerspan.session import new_run_dir


def logs_dir(spark, name, **changes):
    return W.write_logs(W.raw_logs(spark, **changes), new_run_dir(spark, name))


def model(spark, source_dir):
    from ledgerspan.sources import read_sources

    staged = M.stage_all(read_sources(spark, source_dir))
    dim = M.dim_account(M.status_history(staged["stage_created"], staged["stage_closed"], staged["stage_reopened"]))
    return dim, M.user_activity_daily(staged["stage_transactions"], dim)


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture(scope="module")
def stored(spark):
    source = logs_dir(spark, "refresh_logs")
    root = new_run_dir(spark, "refresh_state")
    result = B.full_build(spark, source, root, W.AS_OF, checks=False)
    return source, root, result


def test_rerun_changes_nothing(spark, stored):
    source, root, result = stored
    before_open = rows(result.tables["open_users_daily"])
    before_fact = rows(result.tables["user_metrics_daily"])
    again = B.daily_refresh(spark, source, root, W.AS_OF, checks=False)
    assert rows(again.tables["open_users_daily"]) == before_open
    assert rows(again.tables["user_metrics_daily"]) == before_fact
    assert len(before_open) == 24


@pytest.mark.parametrize("mode,expected,stale", [("upsert", 25, 5), ("replace", 20, 0)])
def test_late_close(spark, stored, mode, expected, stale):
    source, root, _ = stored
    # Copy the stored state so each mode starts from it.
    state = Warehouse(spark, new_run_dir(spark, f"late_close_{mode}"))
    state.write("open_users_daily", Warehouse(spark, root).read("open_users_daily"))
    late = logs_dir(spark, "late_close", closed=W.CLOSED + [("A1", W.ts("2024-01-07 12:00:00"))])
    dim, _ = model(spark, late)
    as_of = dt.date(2024, 1, 13)
    out = B.refresh_open_users(state, dim, as_of, mode=mode)
    got = set(map(tuple, out.collect()))
    full = set(map(tuple, X.open_users_daily(dim, as_of).collect()))
    assert len(got) == expected and len(full) == 20
    assert len(got - full) == stale
    if stale:
        assert sorted(d for d, u in got - full) == [W.d(f"2024-01-{n:02d}") for n in range(8, 13)]
    again = B.refresh_open_users(state, dim, as_of, mode=mode)
    assert set(map(tuple, again.collect())) == got


def test_old_periods_outside_the_window(spark, stored):
    source, root, _ = stored
    state = Warehouse(spark, new_run_dir(spark, "old_periods"))
    state.write("open_users_daily", Warehouse(spark, root).read("open_users_daily"))
    dim, _ = model(spark, source)
    as_of = dt.date(2024, 2, 20)
    batch = X.open_users_daily(dim, as_of, since=as_of - dt.timedelta(days=30))
    got = rows(batch)
    assert len(got) == 62 and {u for _, u in got} == {"U1", "U2"}
    out = B.refresh_open_users(state, dim, as_of)
    days = {d for d, _ in map(tuple, out.collect())}
    assert not any(dt.date(2024, 1, 13) <= d <= dt.date(2024, 1, 20) for d in days)


def test_late_transactions_repair_window(spark):
    first = W.TRANSACTIONS + [(W.d("2024-02-15"), "A1", 1)]
    source = logs_dir(spark, "late_txn_1", transactions=first)
    root = new_run_dir(spark, "late_txn_state")
    as_of = dt.date(2024, 2, 20)
    before = B.full_build(spark, source, root, as_of, checks=False)
    before_fact = {r.date_day: tuple(r) for r in before.tables["user_metrics_daily"].collect()}
    later = first + [(W.d("2024-01-20"), "A1", 1), (W.d("2024-01-28"), "A1", 1)]
    source2 = logs_dir(spark, "late_txn_2", transactions=later)
    after = B.daily_refresh(spark, source2, root, as_of, checks=False)
    after_fact = {r.date_day: tuple(r) for r in after.tables["user_metrics_daily"].collect()}
    assert set(after_fact) == set(before_fact)
    changed = sorted(d for d in after_fact if after_fact[d] != before_fact[d])
    assert changed == [W.d("2024-02-01"), W.d("2024-02-02"), W.d("2024-02-03")]
    for d in changed:
        assert after_fact[d][2] == before_fact[d][2] + 1


def test_drift_report_finds_stale_days(spark, stored):
    from ledgerspan.plans.analytics import open_users_drift

    source, root, _ = stored
    state = Warehouse(spark, new_run_dir(spark, "drift_state"))
    state.write("open_users_daily", Warehouse(spark, root).read("open_users_daily"))
    late = logs_dir(spark, "drift_close", closed=W.CLOSED + [("A1", W.ts("2024-01-07 12:00:00"))])
    dim, _ = model(spark, late)
    as_of = dt.date(2024, 1, 13)
    merged = B.refresh_open_users(state, dim, as_of, mode="upsert")
    drift = {r.date_day: (r.stale_users, r.missing_users)
             for r in open_users_drift(merged, X.open_users_daily(dim, as_of)).collect()}
    assert drift == {W.d(f"2024-01-{n:02d}"): (1, 0) for n in range(8, 13)}


def test_replay_of_two_days(spark):
    """Two runs, each over the loads of its day; a late close and a late count land before the second."""
    source, root = new_run_dir(spark, "replay_logs"), new_run_dir(spark, "replay_state")
    first = W.raw_logs(spark, created=W.CREATED[:1], closed=[], reopened=[], transactions=[(W.d("2024-01-09"), "A1", 1)],
                       loaded_at=W.ts("2024-01-10 06:00:00"))
    late = W.raw_logs(spark, created=[], closed=[("A1", W.ts("2024-01-09 12:00:00"))], reopened=[],
                      transactions=[(W.d("2024-01-08"), "A1", 2)], loaded_at=W.ts("2024-01-11 06:00:00"))
    W.write_logs({name: log.unionByName(late[name]) for name, log in first.items()}, source)
    B.full_build(spark, source, root, W.d("2024-01-09"), loaded_before=W.ts("2024-01-10 12:00:00"), checks=False)
    for day in (10, 11):
        result = B.daily_refresh(spark, source, root, W.d(f"2024-01-{day}"), loaded_before=W.ts(f"2024-01-{day + 1} 00:00:00"))
        fact = {r.date_day: (r.daily_active_users, r.users_with_open_account) for r in result.tables["user_metrics_daily"].collect()}
    # The close of the 9th landed after the 10th was stored as an open day, which a merge never deletes.
    expected = {7: (0, 1), 8: (1, 1), 9: (1, 1), 10: (0, 1), 11: (0, 0)}
    assert {n: fact[W.d(f"2024-01-{n:02d}")] for n in expected} == expected
    history = result.warehouse.read("check_history").groupBy("run_date").count().collect()
    assert sorted(map(tuple, history)) == [(W.d("2024-01-10"), 38), (W.d("2024-01-11"), 38)]


def test_replay_job_runs_every_day_of_the_week(spark):
    """Each day's count lands on the next morning, so only the last run can know the last count."""
    source = new_run_dir(spark, "week_logs")
    logs = W.raw_logs(spark, created=[("A1", "U1", "uk_retail", W.ts("2025-12-20 09:00:00"))], closed=[], reopened=[],
                      transactions=[(W.d("2025-12-20"), "A1", 1)], loaded_at=W.ts("2025-12-21 06:00:00"))
    for day in range(24, 31):
        landed = W.raw_logs(spark, created=[], closed=[], reopened=[], transactions=[(W.d(f"2025-12-{day}"), "A1", 1)],
                            loaded_at=W.ts(f"2025-12-{day + 1} 06:00:00"))
        logs = {name: log.unionByName(landed[name]) for name, log in logs.items()}
    W.write_logs(logs, source)
    history = jobs.check_suite_history(spark, source).groupBy("run_date").count().collect()
    assert sorted(map(tuple, history)) == [(W.d(f"2025-12-{day}"), 38) for day in range(25, 32)]


def test_drift_job_rebuilds_every_day_from_the_tables_of_the_run(spark, monkeypatch):
    """A count that landed long after its day is in the rebuilt fact only; activity is derived for the state and the run."""
    source, derived, derive = new_run_dir(spark, "drift_logs"), [], M.user_activity_daily
    first = W.raw_logs(spark, created=[("A1", "U1", "uk_retail", W.ts("2025-10-01 09:00:00"))], closed=[], reopened=[],
                       transactions=[(W.d("2025-10-05"), "A1", 1)], loaded_at=W.ts("2025-10-06 06:00:00"))
    late = W.raw_logs(spark, created=[], closed=[], reopened=[], loaded_at=W.ts("2025-12-31 06:00:00"),
                      transactions=[(W.d("2025-11-01"), "A1", 1), (W.d("2025-12-30"), "A1", 1)])
    W.write_logs({name: log.unionByName(late[name]) for name, log in first.items()}, source)
    monkeypatch.setattr(M, "user_activity_daily", lambda *a, **k: derived.append(1) or derive(*a, **k))
    drift = {r.date_day: (r.stored_seven_day_active_users, r.rebuilt_seven_day_active_users)
             for r in jobs.refresh_drift_report(spark, source).collect()}
    assert drift == {W.d(f"2025-11-{n:02d}"): (0, 1) for n in range(1, 8)}
    assert len(derived) == 2


def test_an_error_ends_the_build(spark, monkeypatch):
    def fail(*_):
        raise RuntimeError("no timeline")

    monkeypatch.setattr(M, "status_history", fail)
    root = new_run_dir(spark, "failing_build")
    with pytest.raises(RuntimeError, match="no timeline"):
        B.full_build(spark, logs_dir(spark, "failing"), root, W.AS_OF)
    assert {p.name for p in Path(root).iterdir()} == {"stage_created", "stage_closed", "stage_reopened", "stage_transactions"}


def test_fact_drift_lists_differing_days(spark):
    from ledgerspan.plans.analytics import fact_drift

    columns = "date_day date, daily_active_users long, seven_day_active_users long, users_with_open_account long, seven_day_active_rate double"
    one = [(W.d("2024-01-01"), 1, 1, 2, 0.5), (W.d("2024-01-02"), 1, 1, 2, 0.5), (W.d("2024-01-03"), 0, 0, 0, None)]
    two = [(W.d("2024-01-01"), 1, 1, 2, 0.5), (W.d("2024-01-02"), 2, 1, 2, 0.5), (W.d("2024-01-04"), 0, 0, 0, None)]
    drift = fact_drift(spark.createDataFrame(one, columns), spark.createDataFrame(two, columns))
    assert sorted(r.date_day for r in drift.collect()) == [W.d(f"2024-01-0{n}") for n in (2, 3, 4)]
