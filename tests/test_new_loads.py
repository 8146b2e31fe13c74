"""Queries in an open session see loads that land between them."""

from __future__ import annotations

import shutil
from pathlib import Path

import worked as W

from ledgerspan.plans import jobs
from ledgerspan.session import new_run_dir


def test_new_files_are_seen(spark):
    folder = W.write_logs(W.raw_logs(spark), new_run_dir(spark, "loads"))
    assert jobs.dim_account(spark, folder).count() == 5
    assert sum(r.daily_active_users for r in jobs.user_metrics_daily(spark, folder).collect()) == 5
    # The second load is copied in from outside Spark.
    more = W.raw_logs(
        spark, created=[("A8", "U8", "uk_retail", W.ts("2024-01-02 09:00:00"))], closed=[], reopened=[],
        transactions=[(W.d("2024-01-03"), "A8", 1)],
    )
    landed = W.write_logs(more, new_run_dir(spark, "landed"))
    for name in ("account_created", "account_transactions"):
        for file in Path(landed, f"{name}.parquet").glob("part-*"):
            shutil.copy(file, Path(folder, f"{name}.parquet"))
    assert jobs.dim_account(spark, folder).count() == 6
    assert sum(r.daily_active_users for r in jobs.user_metrics_daily(spark, folder).collect()) == 6


def test_only_needed_logs_are_opened(spark):
    folder = W.write_logs({"account_created": W.raw_logs(spark)["account_created"]}, new_run_dir(spark, "one_log"))
    assert jobs.stage_created(spark, folder).count() == 4
