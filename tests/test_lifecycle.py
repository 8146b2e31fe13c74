"""Snapshots, repair and load history of the account lifecycle, against direct computations."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import worked as W

from ledgerspan.plans import jobs
from ledgerspan.plans import lifecycle as L
from ledgerspan.plans import model as M
from ledgerspan.sources import read_sources


def _dimension(spark, folder, day):
    """The dimension from the rows loaded by the end of ``day``."""
    raw = read_sources(spark, folder, loaded_before=dt.datetime.combine(day + dt.timedelta(days=1), dt.time(), dt.timezone.utc))
    staged = M.stage_all(raw)
    history = M.status_history(staged["stage_created"], staged["stage_closed"], staged["stage_reopened"])
    return set(map(tuple, M.dim_account(history).collect()))


def test_snapshots_of_a_late_close_and_a_changed_owner(spark):
    """Made-up loads: an account lands, then its late close, then a second row that names a smaller owner."""
    def at(day, **logs):
        empty = dict(created=[], closed=[], reopened=[], transactions=[])
        return W.raw_logs(spark, **{**empty, **logs}, loaded_at=W.ts(f"2024-01-{day:02d} 06:00:00"))

    start = W.ts("2024-01-01 09:00:00")
    loads = [
        at(2, created=[("A", "U2", "uk_retail", start), (None, "U9", "uk_retail", start)]),
        at(4, created=[("A", "U2", "uk_retail", start)]),  # sent again, changes nothing
        at(5, closed=[("A", W.ts("2024-01-03 10:00:00"))]),
        at(7, created=[("A", "U1", "uk_retail", start)]),
    ]
    raw = {name: loads[0][name] for name in L.LIFECYCLE_LOGS}
    for load in loads[1:]:
        raw = {name: raw[name].unionByName(load[name]) for name in raw}
    found = L.account_snapshots(raw).select("user_id_hashed", "is_current", "known_from", "known_to").collect()
    assert sorted(map(tuple, found)) == [
        ("U1", False, W.d("2024-01-07"), None),
        ("U2", False, W.d("2024-01-05"), W.d("2024-01-06")),
        ("U2", True, W.d("2024-01-02"), W.d("2024-01-04")),
    ]


def test_snapshots_equal_the_dimension_of_each_day(spark, odd_dir, small_dir):
    for folder in (odd_dir, small_dir):
        snapshots = [tuple(r) for r in jobs.dim_account_snapshots(spark, folder).collect()]
        assert {r[:-2] for r in snapshots if r[-1] is None} == set(map(tuple, jobs.dim_account(spark, folder).collect()))
        changes = sorted({r[-2] for r in snapshots})
        for day in (changes[0], changes[len(changes) // 2], changes[-1] - dt.timedelta(days=1)):
            held = [r[:-2] for r in snapshots if r[-2] <= day and (r[-1] is None or r[-1] >= day)]
            assert len(held) == len(set(held))
            assert set(held) == _dimension(spark, folder, day)


def test_repaired_periods_equal_a_walk_through_the_events(spark, odd_dir, small_dir):
    for folder in (odd_dir, small_dir):
        events = defaultdict(lambda: defaultdict(list))
        for row in jobs.status_history(spark, folder).collect():
            if row.account_id_hashed is not None and row.event_ts is not None:
                events[row.account_id_hashed][row.account_status].append((row.event_ts, row.user_id_hashed, row.account_type))
        expected = set()
        for account, by_status in events.items():
            start, user, kind = min(by_status["created"], default=(None, None, None))
            while start is not None:
                end = min((t for t, *_ in by_status["closed"] if t > start), default=None)
                expected.add((account, user, kind, start, end))
                start = end and min((t for t, *_ in by_status["reopened"] if t >= end), default=None)
        columns = ["account_id_hashed", "user_id_hashed", "account_type", "valid_from_at", "valid_to_at"]
        repaired = jobs.dim_account_repaired(spark, folder)
        assert sorted(map(tuple, repaired.select(columns).collect()), key=str) == sorted(expected, key=str)
        assert set(map(tuple, repaired.collect())) <= set(map(tuple, jobs.dim_account(spark, folder).collect()))


def test_load_history_by_hand(spark):
    """Made-up loads of the daily counts: a new key, the same row again, then a restated count."""
    def counts(day, rows):
        return W.raw_logs(spark, transactions=rows, loaded_at=W.ts(f"2024-01-{day:02d} 06:00:00"))["account_transactions"]

    key = (W.d("2024-01-01"), "A")
    raw = counts(2, [(*key, 1), (*key, 1), (None, None, 4)]).unionByName(counts(3, [(*key, 1)])).unionByName(counts(5, [(*key, 2), (*key, 1)]))
    found = L.load_history({"account_transactions": raw}, {"account_transactions": ["date", "account_id_hashed"]}).collect()
    assert sorted((r.load_date.day, r.row_count, r.new_keys, r.restated_keys, r.resent_keys) for r in found) == [
        (2, 3, 2, 0, 0), (3, 1, 0, 0, 1), (4, 0, 0, 0, 0), (5, 2, 0, 1, 0)
    ]


def test_load_history_adds_up(spark, odd_dir):
    found = jobs.source_load_history(spark, odd_dir).groupBy("relation").sum("new_keys", "restated_keys", "row_count").collect()
    sums = {r[0]: tuple(r)[1:] for r in found}
    staged = {"account_created": jobs.stage_created, "account_closed": jobs.stage_closed,
              "account_reopened": jobs.stage_reopened, "account_transactions": jobs.stage_transactions}
    for name, job in staged.items():
        assert sums[name][0] == job(spark, odd_dir).count()
        assert sums[name][2] == spark.read.parquet(f"{odd_dir}/{name}.parquet").count()
    assert sums["account_closed"][1] == sums["account_reopened"][1] == 0
