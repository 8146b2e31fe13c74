"""Days expanded in the tasks that write them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ledgerspan.operators.intervals import PIECE_DAYS, expand_days, expand_days_in_place
from ledgerspan.sources import deal_by_day


def test_days_are_expanded_where_they_are_written(spark, monkeypatch):
    """Every day is whole in one partition, and only pieces of intervals are shuffled."""
    stretches = spark.range(300).select(
        F.col("id").cast("string").alias("user"),
        F.date_add(F.lit(dt.date(1969, 11, 1)), F.col("id").cast("int")).alias("start"),
        F.date_add(F.lit(dt.date(1970, 3, 1)), (F.col("id") * 2).cast("int")).alias("end"),
    )
    days = expand_days_in_place(stretches, "start", "end", "day")
    assert sorted(days.collect()) == sorted(expand_days(stretches, "start", "end", "day").collect())
    spread = days.withColumn("task", F.spark_partition_id())
    assert spread.groupBy("day").agg(F.count_distinct("task").alias("n")).where("n > 1").count() == 0
    assert spread.select("task").distinct().count() > 4
    monkeypatch.setattr("ledgerspan.operators.intervals.TASK_PIECES", 50)
    split = expand_days_in_place(stretches, "start", "end", "day")
    assert sorted(split.collect()) == sorted(days.collect())
    assert split.rdd.getNumPartitions() > stretches.count() * 100 // PIECE_DAYS // 50


def test_repeated_rows_are_dropped_where_their_day_is_written(spark):
    rows = [(dt.date(2024, 1, n % 20 + 1), f"u{n % 7}") for n in range(400)] + [(None, "u1")] * 2 + [(dt.date(2024, 1, 1), None)] * 2
    pairs = spark.createDataFrame(rows, "date date, user string")
    dealt = deal_by_day(pairs, "date", "user")
    assert dealt._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
    assert sorted(map(str, dealt.collect())) == sorted(map(str, pairs.distinct().collect()))
