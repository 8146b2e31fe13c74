"""Streaming jobs: equal to batch once every load has landed, and restartable."""

from __future__ import annotations

import worked as W
from compare import same_rows
from pyspark.sql import functions as F

from ledgerspan import streaming as S
from ledgerspan.plans import jobs
from ledgerspan.session import new_run_dir


def land(spark, folder, logs):
    """Append one load (a file per log) to the log folders."""
    for name, df in logs.items():
        df.coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_restart_resumes_and_matches_batch(spark):
    folder = new_run_dir(spark, "stream_logs")
    root = new_run_dir(spark, "stream_state")
    first = W.raw_logs(spark, created=W.CREATED[:3], closed=W.CLOSED[:2], reopened=[],
                       transactions=W.TRANSACTIONS[:5])
    land(spark, folder, first)
    S.stream_stage_transactions(spark, folder, root)
    S.stream_stage_lifecycle(spark, folder, root)
    # A second load lands, repeating some rows and restating a count lower.
    second = W.raw_logs(spark, created=W.CREATED[2:], closed=W.CLOSED[1:], reopened=W.REOPENED,
                        transactions=W.TRANSACTIONS[4:] + [(W.d("2024-01-02"), "A1", 1)])
    land(spark, folder, second)
    staged = S.stream_stage_transactions(spark, folder, root)
    history = S.stream_stage_lifecycle(spark, folder, root)
    ok, msg = same_rows(rows(staged), rows(jobs.stage_transactions(spark, folder)))
    assert ok, msg
    ok, msg = same_rows(rows(history), rows(jobs.status_history(spark, folder)))
    assert ok, msg


def test_live_counts_match_batch(spark):
    folder = W.write_logs(W.raw_logs(spark), new_run_dir(spark, "stream_live"))
    dau = S.stream_daily_active_users(spark, folder)
    ok, msg = same_rows(rows(dau), rows(jobs.daily_active_users(spark, folder)))
    assert ok, msg
    state = {r.account_id_hashed: (r.is_open, r.open_since) for r in S.stream_account_state(spark, folder).collect()}
    assert state["A1"] == (True, W.ts("2024-01-01 09:00:00").replace(tzinfo=None))
    assert state["A2"] == (False, None)
    assert state["A3"] == (True, W.ts("2024-01-09 08:00:00").replace(tzinfo=None))
    events = {(r.event_date, r.account_status): r.events
              for r in S.stream_lifecycle_events_daily(spark, folder).collect()}
    assert events[(W.d("2024-01-04"), "closed")] == 2
    assert sum(events.values()) == 9


def test_all_jobs_resume_after_a_restart(spark):
    """An account whose creation lands after its counts gets its earlier activity."""
    folder, roots = new_run_dir(spark, "late_logs"), {}
    jobs_by_name = {
        "daily": S.stream_daily_active_users,
        "state": S.stream_account_state,
        "events": S.stream_lifecycle_events_daily,
    }
    first = W.raw_logs(spark, created=W.CREATED[:2], closed=W.CLOSED[:1], reopened=[], transactions=W.TRANSACTIONS)
    second = W.raw_logs(spark, created=W.CREATED[1:], closed=W.CLOSED, reopened=W.REOPENED, transactions=W.TRANSACTIONS[:3])
    results = {}
    for load in (first, second, None):
        if load:
            land(spark, folder, load)
        for name, job in jobs_by_name.items():
            roots.setdefault(name, new_run_dir(spark, name))
            results[name] = rows(job(spark, folder, roots[name]))
    ok, msg = same_rows(results["daily"], rows(jobs.daily_active_users(spark, folder)))
    assert ok, msg
    for name in ("state", "events"):
        ok, msg = same_rows(results[name], rows(jobs_by_name[name](spark, folder)))
        assert ok, msg


def test_landed_counts_are_folded_by_the_tasks_that_write_their_days(spark):
    """Every day of a staged copy lies in one file, so writing it by day moves nothing."""
    counts = [(W.d(f"2024-01-{n % 28 + 1:02d}"), f"A{n % 90}", n) for n in range(1000)]
    folder = W.write_logs(W.raw_logs(spark, transactions=counts), new_run_dir(spark, "stream_days"))
    root = new_run_dir(spark, "stream_days_state")
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")
    try:
        staged = S.stream_stage_transactions(spark, folder, root)
    finally:
        spark.conf.unset(setting)
    assert staged.count() == len({(day, account) for day, account, _ in counts})
    copy = spark.read.parquet(f"{root}/_staging/stage_transactions/*").withColumn("file", F.input_file_name())
    assert copy.select("file").distinct().count() > 1
    assert copy.groupBy("date").agg(F.count_distinct("file").alias("n")).where("n > 1").count() == 0
