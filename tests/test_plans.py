"""Physical plans: no Python UDFs, no unbounded nested loops, pruned scans."""

from __future__ import annotations

import os
import re

import pytest

from ledgerspan.plans import jobs

LAZY = [
    "dim_account", "user_activity_daily", "open_users_daily", "user_metrics_daily", "user_metrics_daily_eligible",
    "metrics_by_account_type", "open_accounts_daily", "check_no_overlap", "transactions_quarantine",
    "creation_cohort_retention", "dormant_open_accounts", "user_account_portfolio", "approx_rolling_active_users",
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", [n for n in LAZY if n != "transactions_quarantine"])
def test_no_python_and_no_cartesian(spark, data_root, name):
    df = getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001"))
    plan = plan_text(df)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan


def test_nested_loop_joins_only_against_one_row(spark, data_root):
    df = jobs.user_metrics_daily(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    # The only non-equi join is the calendar against the one-row spine bounds.
    assert plan.count("Join Inner, ((date_day") <= 1


def test_scans_read_only_needed_columns(spark, data_root):
    df = jobs.user_activity_daily(spark, os.path.join(data_root, "sf0.001"))
    df.write.format("noop").mode("overwrite").save()
    plan = plan_text(df)
    schemas = set(re.findall(r"ReadSchema: (struct<[^>]*>)", plan))
    assert all("loaded_at" not in s for s in schemas)
