"""Calendar (date dimension) and report spines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspan.functions import calendar_columns


def date_dimension(spark: SparkSession, start: dt.date, end: dt.date, *, attributes: bool = True) -> DataFrame:
    """One row per day from ``start`` up to, but not including, ``end``.

    Built from ``spark.range`` (one row per day, a few thousand for a decade),
    so it never reads data.  With ``attributes`` the calendar columns of
    ``calendar_columns`` are added; otherwise only ``date_day``.
    """
    n = (end - start).days
    days = spark.range(max(n, 0)).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("date_day"))
    if not attributes:
        return days
    return days.select(*calendar_columns("date_day"))


def bounds_value(bounds: DataFrame):
    """The single row of a one-row ``bounds`` DataFrame (__lo, __hi) as a scalar subquery.

    Spark evaluates the subquery once and uses its value as a constant, so
    bounds such as the earliest activity day need neither a join nor a
    collect to the driver.
    """
    return bounds.select(F.struct("__lo", "__hi").alias("__b")).scalar()


def spine_from(calendar: DataFrame, bounds: DataFrame, day: str = "date_day") -> DataFrame:
    """Calendar days between the bounds of a one-row DataFrame, both inclusive.

    ``bounds`` holds columns ``__lo`` and ``__hi``, typically a global
    aggregate such as the earliest activity day; it is applied as a scalar
    subquery filter.  A NULL bound gives an empty spine.
    """
    b = bounds_value(bounds)
    return calendar.select(day).where((F.col(day) >= b["__lo"]) & (F.col(day) <= b["__hi"]))
