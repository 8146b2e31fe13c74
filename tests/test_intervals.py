"""Interval operators against brute force over random intervals."""

from __future__ import annotations

import datetime as dt
import random
import re
from collections import defaultdict

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerspan.operators import (
    both_covered_changes,
    coverage_changes,
    disjoint_intervals,
    expand_days,
    running_segments,
    totals_on_days,
)

BASE = dt.date(2024, 1, 1)
SCHEMA = T.StructType(
    [
        T.StructField("entity", T.StringType()),
        T.StructField("grp", T.StringType()),
        T.StructField("start", T.DateType()),
        T.StructField("end", T.DateType()),
    ]
)


def random_intervals(seed: int, n: int, entities: int, span: int):
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        s = rng.randrange(span)
        length = rng.choice([0, 0, 1, 3, 6, 20, -2])
        start = BASE + dt.timedelta(days=s)
        end = start + dt.timedelta(days=length)
        if rng.random() < 0.05:
            start = None
        # A hot entity holds a large share of the rows.
        entity = "hot" if rng.random() < 0.3 else f"e{rng.randrange(entities)}"
        rows.append((entity, rng.choice(["a", "b"]), start, end))
    return rows


def brute_cover(rows, key=lambda r: r[0]):
    days = defaultdict(set)
    for r in rows:
        if r[2] is None or r[3] is None or r[2] > r[3]:
            continue
        d = r[2]
        while d <= r[3]:
            days[d].add(key(r))
            d += dt.timedelta(days=1)
    return days


def all_days(span):
    return [BASE + dt.timedelta(days=i) for i in range(-5, span + 30)]


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(seed=st.integers(0, 10_000))
def test_coverage_counts_match_brute_force(spark, seed):
    rows = random_intervals(seed, 300, 25, 60)
    df = spark.createDataFrame(rows, SCHEMA)
    days = spark.createDataFrame([(d,) for d in all_days(60)], "date_day date")
    changes = coverage_changes(df, ["entity"], "start", "end").withColumnRenamed("day", "date_day")
    got = {r.date_day: r.n for r in totals_on_days({"n": changes}, days, "date_day", running=["n"]).collect()}
    expect = brute_cover(rows)
    assert got == {d: len(expect.get(d, ())) for d in all_days(60)}


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(seed=st.integers(0, 10_000))
def test_disjoint_then_expand_gives_each_day_once(spark, seed):
    rows = random_intervals(seed, 300, 25, 60)
    df = spark.createDataFrame(rows, SCHEMA)
    out = expand_days(disjoint_intervals(df, ["entity"], "start", "end"), "start", "end", "day").select(
        "day", "entity"
    )
    got = [tuple(r) for r in out.collect()]
    assert len(got) == len(set(got))
    expect = {(d, e) for d, es in brute_cover(rows).items() for e in es}
    assert set(got) == expect


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(seed=st.integers(0, 10_000))
def test_both_covered_matches_brute_force(spark, seed):
    a_rows = random_intervals(seed, 200, 15, 50)
    b_rows = random_intervals(seed + 1, 200, 15, 50)
    a = spark.createDataFrame(a_rows, SCHEMA)
    b = spark.createDataFrame(b_rows, SCHEMA)
    days = spark.createDataFrame([(d,) for d in all_days(50)], "date_day date")
    changes = both_covered_changes(a, b, ["entity"], "start", "end").withColumnRenamed("day", "date_day")
    got = {r.date_day: r.n for r in totals_on_days({"n": changes}, days, "date_day", running=["n"]).collect()}
    ca, cb = brute_cover(a_rows), brute_cover(b_rows)
    assert got == {d: len(ca.get(d, set()) & cb.get(d, set())) for d in all_days(50)}


def test_both_covered_moves_intervals_once_and_uncut(spark):
    a = spark.createDataFrame([("u", BASE, BASE)], "entity string, start date, end date")
    plan = both_covered_changes(a, a, ["entity"], "start", "end", unique_starts=True)._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"hashpartitioning\(entity#\d+, day#\d+", plan)


def test_grouped_segments_match_brute_force(spark):
    rows = random_intervals(7, 400, 20, 60)
    df = spark.createDataFrame(rows, SCHEMA)
    changes = coverage_changes(df, ["entity"], "start", "end", group_by=["grp"])
    lo, hi = BASE + dt.timedelta(days=3), BASE + dt.timedelta(days=55)
    bounds = spark.range(1).select(F.lit(lo).alias("__lo"), F.lit(hi).alias("__hi"))
    got = {(r.date_day, r.grp): r.n for r in running_segments(changes, ["grp"], "n", bounds).collect()}
    expect = {}
    for g in ("a", "b"):
        cover = brute_cover([r for r in rows if r[1] == g])
        for d, es in cover.items():
            if lo <= d <= hi and es:
                expect[(d, g)] = len(es)
    assert got == expect


def test_duplicated_and_shuffled_input_changes_nothing(spark):
    rows = random_intervals(11, 200, 10, 40)
    noisy = rows + rows[:50]
    random.Random(3).shuffle(noisy)
    days = spark.createDataFrame([(d,) for d in all_days(40)], "date_day date")

    def counts(data):
        df = spark.createDataFrame(data, SCHEMA)
        ch = coverage_changes(df, ["entity"], "start", "end").withColumnRenamed("day", "date_day")
        return sorted(tuple(r) for r in totals_on_days({"n": ch}, days, "date_day", running=["n"]).collect())

    assert counts(rows) == counts(noisy)


@pytest.mark.parametrize("unique", [True, False])
def test_unique_starts_shortcut_agrees(spark, unique):
    rows = [(f"u{i % 7}", "a", BASE + dt.timedelta(days=i), BASE + dt.timedelta(days=i + 6)) for i in range(40)]
    df = spark.createDataFrame(rows, SCHEMA)
    out = disjoint_intervals(df, ["entity"], "start", "end", unique_starts=unique)
    days = expand_days(out, "start", "end", "day").select("day", "entity").collect()
    expect = {(d, e) for d, es in brute_cover(rows).items() for e in es}
    assert {tuple(r) for r in days} == expect and len(days) == len(expect)
