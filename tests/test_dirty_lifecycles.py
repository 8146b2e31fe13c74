"""One-account lifecycles with dirty events, and the checks they must fire."""

from __future__ import annotations

import worked as W
from pyspark.sql import functions as F

from ledgerspan.operators import checks as C
from ledgerspan.plans import build as B
from ledgerspan.plans import model as M

EARLY, MIDDLE, LATE = W.ts("2024-03-01 10:00:00"), W.ts("2024-03-05 10:00:00"), W.ts("2024-03-09 10:00:00")


def naive(t):
    return t and t.replace(tzinfo=None)


def build(spark, created=(), closed=(), reopened=()):
    raw = W.raw_logs(spark, created=list(created), closed=list(closed), reopened=list(reopened), transactions=[])
    staged = M.stage_all(raw)
    history = M.status_history(staged["stage_created"], staged["stage_closed"], staged["stage_reopened"])
    dim = M.dim_account(history)
    return raw, history, dim


def periods(dim):
    return sorted(((naive(r.valid_from_at), naive(r.valid_to_at)) for r in dim.collect()), key=str)


def lifecycle(history):
    return sorted(tuple(r) for r in C.lifecycle_start(history, key="account_id_hashed", ts="event_ts",
                                                      status="account_status", first="created",
                                                      order=M.STATUS_ORDER).collect())


def one_current(dim):
    return [r.current_count for r in C.one_current(dim, key="account_id_hashed").collect()]


def overlaps(dim):
    return C.no_overlap(dim, key="account_id_hashed", sk="account_sk").count()


def row_count(dim, history):
    return [tuple(r) for r in C.row_count_equal(dim, M.expected_periods(history), "d", "e").collect()]


def test_reopen_never_closed(spark):
    _, history, dim = build(spark, created=[("A", "U", "uk_retail", EARLY)], reopened=[("A", MIDDLE)])
    assert periods(dim) == [(naive(EARLY), None), (naive(MIDDLE), None)]
    assert one_current(dim) == [2]
    assert overlaps(dim) == 1


def test_two_starts_one_close(spark):
    _, _, dim = build(spark, created=[("A", "U", "uk_retail", EARLY)], reopened=[("A", MIDDLE)], closed=[("A", LATE)])
    assert periods(dim) == [(naive(EARLY), naive(LATE)), (naive(MIDDLE), naive(LATE))]
    assert overlaps(dim) == 1


def test_no_creation(spark):
    _, history, dim = build(spark, reopened=[("A", EARLY)])
    assert dim.count() == 0
    assert lifecycle(history) == [("A", "0"), ("A", "first_event_not_created")]
    assert row_count(dim, history) == [(0, 1)]


def test_two_creations(spark):
    _, history, dim = build(spark, created=[("A", "U", "uk_retail", EARLY), ("A", "U", "uk_retail", MIDDLE)])
    assert dim.count() == 4
    assert lifecycle(history) == [("A", "2")]
    assert C.unique(dim, "account_sk").count() == 2
    assert one_current(dim) == [4]
    assert overlaps(dim) == 4
    assert row_count(dim, history) == [(4, 2)]


def test_close_before_creation(spark):
    _, history, dim = build(spark, created=[("A", "U", "uk_retail", MIDDLE)], closed=[("A", EARLY)])
    assert periods(dim) == [(naive(MIDDLE), None)]
    assert lifecycle(history) == [("A", "first_event_not_created")]


def test_close_at_creation_instant(spark):
    _, history, dim = build(spark, created=[("A", "U", "uk_retail", EARLY)], closed=[("A", EARLY)])
    assert periods(dim) == [(naive(EARLY), None)]
    assert lifecycle(history) == []


def test_reopen_at_close_instant(spark):
    _, history, dim = build(spark, created=[("A", "U", "uk_retail", EARLY)], closed=[("A", MIDDLE)], reopened=[("A", MIDDLE)])
    assert periods(dim) == [(naive(EARLY), naive(MIDDLE)), (naive(MIDDLE), None)]
    assert overlaps(dim) == 0 and one_current(dim) == [] and lifecycle(history) == []


def test_reopen_at_creation_instant(spark):
    _, history, dim = build(spark, created=[("A", "U", "uk_retail", EARLY)], reopened=[("A", EARLY)])
    assert periods(dim) == [(naive(EARLY), None)]
    assert row_count(dim, history) == [(1, 2)]


def test_null_user_and_unknown_type(spark):
    raw, _, dim = build(spark, created=[("A", None, "business", EARLY)])
    assert C.not_null(raw["account_created"], "user_id_hashed").count() == 1
    row = dim.first()
    assert row.user_id_hashed == "not_informed"
    assert [tuple(r) for r in C.accepted_values(dim, "account_type", M.ACCOUNT_TYPES).collect()] == [("business", 1)]


def test_null_creation_time(spark):
    _, _, dim = build(spark, created=[("A", "U", "uk_retail", None)], closed=[("A", EARLY)])
    row = dim.first()
    assert row.valid_from_at is None and row.valid_to_at is None and row.account_sk is None
    assert row.valid_from_date is None and row.is_current
    assert C.not_null(dim, "account_sk").count() == 1


def test_before_the_calendar(spark):
    _, _, dim = build(spark, created=[("A", "U", "uk_retail", W.ts("2016-05-01 12:00:00"))])
    missing = C.relationships(dim, "valid_from_date", B.calendar(spark), "date_day")
    assert [r.valid_from_date for r in missing.collect()] == [W.d("2016-05-01")]


def test_creation_tie_break_prefers_smallest_values(spark):
    # Two rows for one account and instant that disagree on owner and type.
    created = [("A", "U2", "uk_retail", EARLY), ("A", "U1", None, EARLY), ("A", "U1", "uk_retail_pot", EARLY)]
    raw, _, _ = build(spark, created=created)
    staged = M.stage_created(raw["account_created"]).collect()
    assert [(r.user_id_hashed, r.account_type) for r in staged] == [("U1", "uk_retail_pot")]


def test_alternation_check(spark):
    from ledgerspan.plans.analytics import close_reopen_alternation

    _, history, _ = build(
        spark,
        created=[("A", "U", "uk_retail", EARLY)],
        closed=[("A", MIDDLE), ("A", LATE)],
        reopened=[("B", EARLY)],
    )
    got = sorted((r.account_id_hashed, r.account_status, r.previous_status)
                 for r in close_reopen_alternation(history).collect())
    assert got == [("A", "closed", "closed"), ("B", "reopened", None)]
    assert history.where(F.col("account_id_hashed") == "A").count() == 3
