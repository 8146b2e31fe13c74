"""Reports over the small worked history, with results counted by hand."""

from __future__ import annotations

import pytest
import worked as W
from pyspark.sql import functions as F

from ledgerspan.operators import checks as C
from ledgerspan.operators import date_dimension
from ledgerspan.plans import analytics as A
from ledgerspan.plans import metrics as X
from ledgerspan.plans import model as M
from ledgerspan.plans import quality as Q


def day(n: int):
    return W.d(f"2024-01-{n:02d}")


def rows(df) -> set:
    return set(map(tuple, df.collect()))


@pytest.fixture(scope="module")
def model(spark):
    raw = W.raw_logs(spark)
    staged = M.stage_all(raw)
    dim = M.dim_account(M.status_history(staged["stage_created"], staged["stage_closed"], staged["stage_reopened"]))
    return raw, staged, dim.cache(), M.user_activity_daily(staged["stage_transactions"], dim).cache()


def test_users_over_time(spark, model):
    raw, staged, dim, activity = model
    assert rows(A.new_users_daily(dim)) == {(day(1), 1), (day(2), 2)}
    assert rows(A.user_activation_lag(dim, activity)) == {
        ("U1", day(1), day(2), 1), ("U2", day(2), day(4), 2), ("U3", day(2), day(6), 4)
    }
    assert {(r[0], r[1], r[2], r[3], tuple(r[4])) for r in A.user_account_portfolio(dim).collect()} == {
        ("U1", 2, 1, day(1), ("uk_retail", "uk_retail_pot")),
        ("U2", 1, 1, day(2), ("not_informed",)),
        ("U3", 1, 0, day(2), ("uk_retail_joint",)),
    }
    assert rows(A.dim_user(dim)) == {
        ("U1", day(1), None, True, 2), ("U2", day(2), day(4), False, 1), ("U2", day(9), None, True, 1),
        ("U3", day(2), day(6), False, 1),
    }


def test_runs_of_days_join_when_they_touch(spark):
    dim = spark.createDataFrame(
        [("A", "U", day(1), day(3)), ("B", "U", day(4), day(5)), ("C", "U", day(2), day(2)), ("D", "U", day(7), None),
         ("E", "U", day(9), day(10)), ("F", "U", None, None)],
        "account_id_hashed string, user_id_hashed string, valid_from_date date, valid_to_date date",
    )
    assert rows(A.dim_user(dim)) == {("U", day(1), day(5), False, 3), ("U", day(7), None, True, 2)}


def test_accounts_over_time(spark, model):
    raw, staged, dim, activity = model
    calendar = date_dimension(spark, W.d("2023-01-01"), W.d("2025-01-01"))
    opened = {r[0]: r[1] for r in X.open_accounts_daily(activity, dim, calendar, W.AS_OF).collect()}
    assert [opened[day(n)] for n in range(1, 13)] == [1, 3, 4, 4, 3, 2, 1, 1, 2, 2, 2, 2]
    assert rows(A.creation_cohort_retention(dim, W.AS_OF, days=(3, 8))) == {(day(1), 4, 2, 2)}
    late = W.d("2024-02-05")
    assert rows(A.dormant_open_accounts(dim, staged["stage_transactions"], late)) == {("A1", "U1", "uk_retail", day(3))}


def test_counts_left_out_and_counts_by_type(spark, model):
    raw, staged, dim, activity = model
    transactions = staged["stage_transactions"]
    assert rows(M.transactions_quarantine(transactions, dim)) == {
        (day(6), "A3", 4, "outside_period"), (day(8), "A1", 0, "non_positive_count"), (day(10), "A9", 3, "unknown_account")
    }
    by_type = M.activity_pairs(transactions, dim, extra=("account_type",)).distinct()
    found = {(r[0], r[1]): r[2:] for r in X.metrics_by_account_type(by_type, dim, W.AS_OF).collect()}
    assert len(found) == 12 + 3 + 3 + 4 + 5
    assert found[day(3), "uk_retail_pot"] == (1, 1) and found[day(12), "uk_retail"] == (0, 1)
    assert found[day(10), "not_informed"] == (1, 1) and found[day(6), "uk_retail_joint"] == (1, 1)


def test_checks_and_load_lag(spark, model):
    raw, staged, dim, activity = model
    assert rows(A.late_arrival_profile({"account_reopened": raw["account_reopened"]})) == {("account_reopened", 3, 1)}
    assert sum(r.failures for r in Q.source_validation(raw).collect()) == 0
    fact = spark.createDataFrame([(day(1), 3, 3, 2), (day(2), 1, 2, 2)],
                                 "date_day date, daily_active_users long, seven_day_active_users long, users_with_open_account long")
    assert [r.date_day for r in Q.active_within_eligible(fact).collect()] == [day(1)]


def test_monthly_growth(spark):
    active = [("a", "2024-01-05"), ("a", "2024-01-09"), ("a", "2024-02-01"), ("b", "2024-01-31"), ("b", "2024-04-01"), ("c", "2024-04-02"),
              ("c", "2024-06-01")]
    activity = spark.createDataFrame([(W.d(d), u) for u, d in active], "date date, user_id_hashed string")
    found = [tuple(r)[1:] for r in A.monthly_user_growth(activity, W.d("2024-05-15")).orderBy("month_start_date").collect()]
    assert found == [(2, 2, 0, 0, 0), (1, 0, 1, 0, 1), (0, 0, 0, 0, 1), (2, 1, 0, 1, 0), (0, 0, 0, 0, 2)]
    assert A.monthly_user_growth(activity.limit(0), W.AS_OF).collect() == []


def test_restatement(spark, model):
    _, _, dim, _ = model
    loads = [(day(2), "A1", 0, "2024-01-03"), (day(2), "A1", 2, "2024-01-08"), (day(2), "A1", 0, "2024-01-09"),
             (day(2), "A3", 1, "2024-01-03"), (day(3), "A1", 1, "2024-06-01"), (day(3), "A9", 1, "2024-01-04")]
    raw = spark.createDataFrame(
        [(d, a, n, W.ts(f"{t} 23:59:59")) for d, a, n, t in loads],
        "date date, account_id_hashed string, transactions_num bigint, loaded_at timestamp",
    )
    assert rows(A.activity_restatement_daily(raw, dim)) == {(day(2), 1, 2, 2, 2, 2), (day(3), 0, 0, 0, 0, 1)}


def test_last_instant_keeps_its_day(spark):
    from ledgerspan.functions import utc_date

    last = spark.sql("SELECT timestamp'9999-12-31 23:59:59.999999Z' AS t, timestamp'1969-12-31 23:59:59Z' AS u")
    assert [str(v) for v in last.select(utc_date("t").cast("string"), utc_date("u").cast("string")).first()] == [
        "9999-12-31", "1969-12-31"
    ]


def test_repeated_keys_and_values(spark):
    made_up = spark.createDataFrame(
        [("A", 1), ("A", 1), ("A", 2), (None, 3), (None, 3), (None, 3), ("B", None)], "name string, number int"
    )
    assert rows(C.unique_combination(made_up, ["name", "number"])) == {("A", 1, 2), (None, 3, 3)}
    frequent = C.value_frequencies(made_up, "name").collect()
    assert [r.row_count for r in frequent] == [3, 3, 1] and {r.name: r.row_count for r in frequent} == {"A": 3, None: 3, "B": 1}


def test_drilldown_lists_one_account_in_time_order(spark, model):
    _, staged, _, _ = model
    history = M.status_history(staged["stage_created"], staged["stage_closed"], staged["stage_reopened"])
    found = [(r.event_ts, r.account_status) for r in A.account_drilldown(history, "A3").select(
        F.date_format("event_ts", "dd HH").alias("event_ts"), "account_status").collect()]
    assert found == [("02 08", "created"), ("04 18", "closed"), ("04 19", "closed"), ("09 08", "reopened")]


def test_year_over_year_pairs_equal_weekdays(spark):
    columns = "date_day date, daily_active_users long, users_with_open_account long"
    fact = spark.createDataFrame([(W.d("2023-01-04"), 5, 9), (W.d("2024-01-03"), 7, 11)], columns)
    found = A.metrics_year_over_year(fact, date_dimension(spark, W.d("2023-01-01"), W.d("2024-02-01")))
    assert rows(found) == {(W.d("2023-01-04"), 5, None, 9, None), (W.d("2024-01-03"), 7, 5, 11, 9)}
