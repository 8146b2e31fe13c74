"""Declared columns and types of the four raw account logs.

The logs are append-only; every row also carries ``loaded_at``, the instant
it landed, which is not part of the declared columns but is used to replay
what was loaded by a given moment.
"""

from __future__ import annotations

from pyspark.sql import types as T

LOADED_AT = "loaded_at"

ACCOUNT_CREATED = T.StructType(
    [
        T.StructField("account_id_hashed", T.StringType()),
        T.StructField("user_id_hashed", T.StringType()),
        T.StructField("account_type", T.StringType()),
        T.StructField("created_ts", T.TimestampType()),
    ]
)

ACCOUNT_CLOSED = T.StructType(
    [
        T.StructField("account_id_hashed", T.StringType()),
        T.StructField("closed_ts", T.TimestampType()),
    ]
)

ACCOUNT_REOPENED = T.StructType(
    [
        T.StructField("account_id_hashed", T.StringType()),
        T.StructField("reopened_ts", T.TimestampType()),
    ]
)

ACCOUNT_TRANSACTIONS = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("account_id_hashed", T.StringType()),
        T.StructField("transactions_num", T.LongType()),
    ]
)

# Source name -> declared schema.
SOURCES = {
    "account_created": ACCOUNT_CREATED,
    "account_closed": ACCOUNT_CLOSED,
    "account_reopened": ACCOUNT_REOPENED,
    "account_transactions": ACCOUNT_TRANSACTIONS,
}

# Source name -> the column holding the event's time (a timestamp, or a date
# for the daily counts).
EVENT_TIME = {
    "account_created": "created_ts",
    "account_closed": "closed_ts",
    "account_reopened": "reopened_ts",
    "account_transactions": "date",
}

# Declared not-null columns of each raw log; the daily counts declare none.
NOT_NULL = {
    "account_created": ["account_id_hashed", "user_id_hashed", "created_ts"],
    "account_closed": ["account_id_hashed", "closed_ts"],
    "account_reopened": ["account_id_hashed", "reopened_ts"],
    "account_transactions": [],
}


def with_loaded_at(schema: T.StructType) -> T.StructType:
    """The declared schema plus the load instant, for streaming reads."""
    return T.StructType(list(schema.fields) + [T.StructField(LOADED_AT, T.TimestampType())])
