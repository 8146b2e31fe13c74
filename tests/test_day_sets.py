"""Checks and comparisons of day tables through sets of days."""

from __future__ import annotations

import datetime as dt

from ledgerspan.operators import checks as C
from ledgerspan.plans.analytics import open_users_drift

SCHEMA = "date_day date, user_id_hashed string"
DAY, USER = "date_day", ["user_id_hashed"]


def _rows(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def _stretch(user, first, days, step=1):
    return [(first + dt.timedelta(days=n), user) for n in range(0, days, step)]


def _tables(spark):
    """Made-up users with and without repeated rows, days before 1970, missing days and a missing user."""
    shared = _stretch("A", dt.date(2019, 12, 1), 200) + _stretch("B", dt.date(1969, 12, 20), 30) + [(None, "A"), (None, "A")]
    old = shared + _stretch("C", dt.date(2020, 1, 1), 90, 3) + [(dt.date(2020, 1, 1), "C")] * 2 + [(None, "D")]
    new = shared + _stretch("C", dt.date(2020, 1, 3), 90, 2) + [(dt.date(2020, 1, 3), None)] * 2
    return _rows(spark, old), _rows(spark, new)


def test_drift_lists_each_differing_day(spark):
    first = dt.date(2020, 1, 1)
    stored = _rows(spark, _stretch("A", first, 100) + _stretch("B", first, 3))
    rebuilt = _rows(spark, _stretch("A", first, 99) + _stretch("C", first, 1))
    assert sorted(map(tuple, open_users_drift(stored, rebuilt).collect())) == [
        (first, 1, 1), (dt.date(2020, 1, 2), 1, 0), (dt.date(2020, 1, 3), 1, 0), (dt.date(2020, 4, 9), 1, 0)
    ]
