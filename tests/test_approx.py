"""Estimated counts stay within their error bounds of the exact counts."""

from __future__ import annotations

import os

import pytest

from ledgerspan.plans import jobs

PAIRS = [
    ("approx_daily_active_users", "daily_active_users", "date", "daily_active_users"),
    ("approx_rolling_active_users", "rolling_active_users", "date_day", "seven_day_active_users"),
    ("approx_users_with_open_account", "users_with_open_account", "date_day", "users_with_open_account"),
    ("approx_monthly_active_users", "monthly_active_users", "month_start_date", "monthly_active_users"),
]


@pytest.mark.parametrize("approx,exact,key,value", PAIRS)
def test_estimates_within_bounds(spark, data_root, approx, exact, key, value):
    source = os.path.join(data_root, "sf0.01")
    est = {r[key]: r[value] for r in getattr(jobs, approx)(spark, source).collect()}
    ref = {r[key]: r[value] for r in getattr(jobs, exact)(spark, source).collect()}
    assert set(est) == set(ref)
    errors = []
    for k, v in ref.items():
        if v == 0:
            assert est[k] == 0
            continue
        errors.append(abs(est[k] - v) / v)
    assert all(e <= 0.15 for e in errors)
    assert sum(e <= 0.05 for e in errors) >= 0.99 * len(errors)
