"""Transaction counts with period keys, releases, and the activity forecast."""

from __future__ import annotations

import datetime as dt

import pytest
import worked as W
from compare import duckdb_rows, same_rows, spark_rows
from ledgerspan.plans import forecast, jobs, keyed_counts
from ledgerspan.plans import model as M
from ledgerspan.plans.reference_sql import reference_sql
from ledgerspan.plans.warehouse import Warehouse
from ledgerspan.session import new_run_dir


def dimension(logs):
    staged = M.stage_all(logs)
    return M.dim_account(M.status_history(staged["stage_created"], staged["stage_closed"], staged["stage_reopened"]))


def test_late_close_changes_the_keys_of_stored_counts(spark):
    """A1 is found to have closed on the 3rd and reopened on the 5th after its counts were stored."""
    counts = [(W.d(f"2024-01-0{n}"), "A1", n) for n in range(2, 7)] + [(None, "A1", 1), (W.d("2024-01-02"), None, None)]
    old = W.raw_logs(spark, created=W.CREATED[:1], closed=[], reopened=[], transactions=counts)
    late = W.raw_logs(spark, created=[], closed=[("A1", W.ts("2024-01-03 12:00:00"))], reopened=[("A1", W.ts("2024-01-05 08:00:00"))],
                      transactions=[(W.d("2024-01-02"), "A1", 9), (W.d("2024-01-02"), "A1", 1)])
    every = dimension({name: log.unionByName(late[name]) for name, log in old.items()})
    first, second = [r.account_sk for r in every.orderBy("valid_from_at").collect()]
    w = Warehouse(spark, new_run_dir(spark, "keyed"))
    stored = w.write(keyed_counts.TABLE, keyed_counts.with_period_key(M.stage_transactions(old["account_transactions"]), dimension(old)))
    assert {r.account_sk for r in stored.where("date is not null and account_id_hashed is not null").collect()} == {first}
    expected = {
        (W.d("2024-01-02"), "A1", first, 9), (W.d("2024-01-03"), "A1", first, 3), (W.d("2024-01-04"), "A1", None, 4),
        (W.d("2024-01-05"), "A1", second, 5), (W.d("2024-01-06"), "A1", second, 6), (None, "A1", None, 1), (W.d("2024-01-02"), None, None, None),
    }
    for _ in range(2):  # a rerun changes nothing
        rows = keyed_counts.refresh(w, late, every).select("date", "account_id_hashed", "account_sk", "transactions_num").collect()
        assert len(rows) == len(expected) and set(map(tuple, rows)) == expected


def test_counts_are_moved_once_to_get_their_keys(spark):
    """Counts meet the periods of their account and are not grouped again; rows of other accounts stay where they are read."""
    raw = W.raw_logs(spark)
    counts = spark.createDataFrame([(W.d("2024-01-02"), f"A{n}", 1) for n in range(500)],
                                   "date date, account_id_hashed string, transactions_num bigint")
    keyed = keyed_counts.with_period_key(counts, dimension(raw))
    assert "hashpartitioning(date" not in keyed._jdf.queryExecution().executedPlan().toString()
    assert keyed.count() == 500
    one = counts.where("account_id_hashed = 'A7'").select("account_id_hashed")
    left = [r.account_id_hashed for r in keyed_counts.near(counts, one).collect()]
    assert "A7" in left and len(left) < 5


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_refreshed_keys_equal_those_of_a_full_build(spark, data_root, folder):
    source = f"{data_root}/{folder}"
    cols, got = spark_rows(jobs.fact_account_transactions(spark, source))
    sql_cols, expected = duckdb_rows(source, reference_sql("fact_account_transactions"))
    assert cols == sql_cols
    ok, message = same_rows(got, expected)
    assert ok, message


def test_forecast_beats_the_average_and_ranks_as_well_as_past_activity(spark, medium_dir):
    day = jobs.FORECAST_DAY
    chances = {r.user_id_hashed: r.activity_chance for r in jobs.user_activity_forecast(spark, medium_dir).collect()}
    assert all(0 <= c <= 1 for c in chances.values())
    known = jobs.Model(spark, medium_dir, day, jobs._day_end(day))
    past = known.activity.where(f"date between date'{day - dt.timedelta(days=89)}' and date'{day}'")
    past = {r.user_id_hashed: r["count"] for r in past.groupBy("user_id_hashed").count().collect()}
    later = jobs.Model(spark, medium_dir).activity.where("date between date'2025-12-02' and date'2025-12-31'")
    active = {r.user_id_hashed for r in later.select("user_id_hashed").distinct().collect()}

    def ranked_right(score):
        yes, no = [score(u) for u in chances if u in active], [score(u) for u in chances if u not in active]
        return sum((a > b) + (a == b) / 2 for a in yes for b in no) / (len(yes) * len(no))

    assert ranked_right(chances.get) >= ranked_right(lambda u: past.get(u, 0)) - 0.03
    share = sum(u in active for u in chances) / len(chances)
    assert sum((c - (u in active)) ** 2 for u, c in chances.items()) / len(chances) < share * (1 - share)


def test_forecast_without_anyone_to_learn_from(spark):
    dim = dimension(W.raw_logs(spark, created=W.CREATED[:1], closed=[], reopened=[]))
    activity = spark.createDataFrame([], "date date, user_id_hashed string")
    rows = forecast.activity_chances(activity, dim, W.d("2024-01-05")).collect()
    assert list(map(tuple, rows)) == [("U1", 0.5)]
    assert forecast.activity_chances(activity, dim, W.d("2023-01-05")).collect() == []
