"""A small hand-worked account history and its expected results.

All ids and rows are made up for the tests.  ``AS_OF`` is the reporting day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerspan.sources.schemas import (
    ACCOUNT_CLOSED,
    ACCOUNT_CREATED,
    ACCOUNT_REOPENED,
    ACCOUNT_TRANSACTIONS,
    with_loaded_at,
)

AS_OF = dt.date(2024, 1, 12)
LOADED = dt.datetime(2024, 1, 12, 6, 0, tzinfo=dt.timezone.utc)


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


CREATED = [
    ("A1", "U1", "uk_retail", ts("2024-01-01 09:00:00")),
    ("A1", "U1", "uk_retail", ts("2024-01-01 09:00:00")),
    ("A2", "U1", "uk_retail_pot", ts("2024-01-03 10:00:00.120")),
    ("A3", "U2", None, ts("2024-01-02 08:00:00")),
    ("A4", "U3", "uk_retail_joint", ts("2024-01-02 12:00:00.123456")),
]

CLOSED = [
    ("A2", ts("2024-01-05 10:00:00")),
    ("A3", ts("2024-01-04 18:00:00")),
    ("A3", ts("2024-01-04 18:00:00")),
    ("A3", ts("2024-01-04 19:00:00")),
    ("A4", ts("2024-01-06 07:00:00")),
]

REOPENED = [("A3", ts("2024-01-09 08:00:00"))]

TRANSACTIONS = [
    (d("2024-01-02"), "A1", 2),
    (d("2024-01-02"), "A1", 5),
    (d("2024-01-03"), "A1", 1),
    (d("2024-01-03"), "A2", 1),
    (d("2024-01-04"), "A3", 1),
    (d("2024-01-06"), "A3", 4),
    (d("2024-01-06"), "A4", 1),
    (d("2024-01-08"), "A1", 0),
    (d("2024-01-10"), "A3", 2),
    (d("2024-01-10"), "A9", 3),
]

# Expected dimension rows: account, user, type, from, to, is_current, key.
DIM = [
    ("A1", "U1", "uk_retail", ts("2024-01-01 09:00:00"), None, True, "3cd2ef7591545be317d58dc108289087"),
    ("A2", "U1", "uk_retail_pot", ts("2024-01-03 10:00:00.120"), ts("2024-01-05 10:00:00"), False,
     "b968106c380c5f9dbf218b7cd5ecfce0"),
    ("A3", "U2", "not_informed", ts("2024-01-02 08:00:00"), ts("2024-01-04 18:00:00"), False,
     "b76b8be214aa621748e217bd9e58cca9"),
    ("A3", "U2", "not_informed", ts("2024-01-09 08:00:00"), None, True, "c2055b7f3c2d7b82d8a5e4b53a8070b1"),
    ("A4", "U3", "uk_retail_joint", ts("2024-01-02 12:00:00.123456"), ts("2024-01-06 07:00:00"), False,
     "da1756a6c4e4dbf3ddc898255144bc05"),
]

ACTIVITY = {
    (d("2024-01-02"), "U1"),
    (d("2024-01-03"), "U1"),
    (d("2024-01-04"), "U2"),
    (d("2024-01-10"), "U2"),
    (d("2024-01-06"), "U3"),
}

# date_day -> (daily, seven_day, open, eligible seven_day)
METRICS = {
    d("2024-01-01"): (0, 0, 1, 0),
    d("2024-01-02"): (1, 1, 3, 1),
    d("2024-01-03"): (1, 1, 3, 1),
    d("2024-01-04"): (1, 2, 3, 2),
    d("2024-01-05"): (0, 2, 2, 1),
    d("2024-01-06"): (1, 3, 2, 2),
    d("2024-01-07"): (0, 3, 1, 1),
    d("2024-01-08"): (0, 3, 1, 1),
    d("2024-01-09"): (0, 3, 2, 2),
    d("2024-01-10"): (1, 2, 2, 1),
    d("2024-01-11"): (0, 2, 2, 1),
    d("2024-01-12"): (0, 2, 2, 1),
}
for _day in ("2023-12-27", "2023-12-28", "2023-12-29", "2023-12-30", "2023-12-31"):
    METRICS[d(_day)] = (0, 0, 0, 0)


def raw_logs(
    spark: SparkSession,
    created=CREATED,
    closed=CLOSED,
    reopened=REOPENED,
    transactions=TRANSACTIONS,
    loaded_at: dt.datetime = LOADED,
) -> dict[str, DataFrame]:
    """The four raw logs as DataFrames, each row loaded at ``loaded_at``."""

    def frame(rows, schema):
        full = with_loaded_at(schema)
        return spark.createDataFrame([tuple(r) + (loaded_at,) for r in rows], full)

    return {
        "account_created": frame(created, ACCOUNT_CREATED),
        "account_closed": frame(closed, ACCOUNT_CLOSED),
        "account_reopened": frame(reopened, ACCOUNT_REOPENED),
        "account_transactions": frame(transactions, ACCOUNT_TRANSACTIONS),
    }


def write_logs(logs: dict[str, DataFrame], folder: str) -> str:
    """Write the logs as one Parquet folder per log, the layout jobs read."""
    for name, df in logs.items():
        df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder
