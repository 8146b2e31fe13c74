"""Calendar attributes of a date column.

``calendar_columns(d)`` returns the attribute columns of a date dimension, in
this order: the day and its neighbours, the same day a year and 52 weeks
earlier, the weekday, the Sunday-based and ISO weeks (and their versions 52
weeks earlier), the month (and its version a year earlier), the quarter and
the year.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _sunday_week_start(d: Column) -> Column:
    return F.date_sub(d, F.dayofweek(d) - 1)


def _sunday_week_of_year(d: Column) -> Column:
    # Weeks start on Sunday; days before the year's first Sunday are week 0.
    return F.floor((F.dayofyear(d) + 7 - F.dayofweek(d)) / 7).cast("int")


def calendar_columns(d: Column | str) -> list[Column]:
    """Attribute columns of the date ``d``, each aliased by its name."""
    d = F.col(d) if isinstance(d, str) else d
    year_ago = F.add_months(d, -12)
    weeks_ago = F.date_sub(d, 364)
    week_start = _sunday_week_start(d)
    iso_week_start = F.date_trunc("week", d).cast("date")
    prior_week_start = _sunday_week_start(weeks_ago)
    prior_iso_week_start = F.date_trunc("week", weeks_ago).cast("date")
    month_start = F.trunc(d, "month")
    prior_month_start = F.trunc(year_ago, "month")
    quarter_start = F.date_trunc("quarter", d).cast("date")
    year_start = F.trunc(d, "year")
    return [
        d.alias("date_day"),
        F.date_sub(d, 1).alias("prior_date_day"),
        F.date_add(d, 1).alias("next_date_day"),
        year_ago.alias("prior_year_date_day"),
        weeks_ago.alias("prior_year_over_year_date_day"),
        F.dayofweek(d).alias("day_of_week"),
        (F.weekday(d) + 1).alias("day_of_week_iso"),
        F.date_format(d, "EEEE").alias("day_of_week_name"),
        F.date_format(d, "EEE").alias("day_of_week_name_short"),
        F.dayofmonth(d).alias("day_of_month"),
        F.dayofyear(d).alias("day_of_year"),
        week_start.alias("week_start_date"),
        F.date_add(week_start, 6).alias("week_end_date"),
        prior_week_start.alias("prior_year_week_start_date"),
        F.date_add(prior_week_start, 6).alias("prior_year_week_end_date"),
        _sunday_week_of_year(d).alias("week_of_year"),
        iso_week_start.alias("iso_week_start_date"),
        F.date_add(iso_week_start, 6).alias("iso_week_end_date"),
        prior_iso_week_start.alias("prior_year_iso_week_start_date"),
        F.date_add(prior_iso_week_start, 6).alias("prior_year_iso_week_end_date"),
        F.weekofyear(d).alias("iso_week_of_year"),
        _sunday_week_of_year(weeks_ago).alias("prior_year_week_of_year"),
        F.weekofyear(weeks_ago).alias("prior_year_iso_week_of_year"),
        F.month(d).alias("month_of_year"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.date_format(d, "MMM").alias("month_name_short"),
        month_start.alias("month_start_date"),
        F.last_day(d).alias("month_end_date"),
        prior_month_start.alias("prior_year_month_start_date"),
        F.last_day(year_ago).alias("prior_year_month_end_date"),
        F.quarter(d).alias("quarter_of_year"),
        quarter_start.alias("quarter_start_date"),
        F.date_sub(F.add_months(quarter_start, 3), 1).alias("quarter_end_date"),
        F.year(d).alias("year_number"),
        year_start.alias("year_start_date"),
        F.date_sub(F.add_months(year_start, 12), 1).alias("year_end_date"),
    ]
