"""Plain-SQL statements of what the jobs return, for checking them.

``sql/model.sql`` restates the account model over the raw logs as SQL common
table expressions, written from the definitions with direct joins and per-day
expansion rather than the interval sweeps the Spark jobs use.  Each other file
in ``sql/`` is the final query of one job over those expressions.  The SQL is
DuckDB's dialect; the raw logs are expected as views named after them.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

# Jobs whose result equals another job's, by definition.
SAME_RESULT = {
    "full_build": "user_metrics_daily",
    "table_roundtrip": "dim_account",
    "partitioned_roundtrip": "stage_transactions",
}


MODEL_TABLES = (
    "stage_created", "stage_closed", "stage_reopened", "stage_transactions", "status_history",
    "expected_periods", "period_starts", "periods", "creations", "dim_account", "dim_date",
    "user_activity_daily", "open_days", "open_users_daily", "bounds", "spine", "daily_counts",
    "seven_counts", "open_counts", "user_metrics_daily",
)
RAW_TABLES = ("account_created", "account_closed", "account_reopened", "account_transactions")
REPORT_DAY = "2025-12-31"

# Refresh statements: the model as stored on the state day (prefix s_) from the
# rows loaded by its end, and as rebuilt on the reporting day (prefix f_).
STATE_DAY = "2025-12-24"
STATE_CUTOFF = "2025-12-25 00:00:00+00"
REFRESH_QUERIES = {
    "open_users_incremental": "refresh_open_users_upsert",
    "open_users_replace_refresh": "refresh_open_users_replace",
    "user_metrics_incremental": "refresh_user_metrics",
    "daily_refresh": "refresh_user_metrics",
    "refresh_drift_report": "refresh_drift",
    "open_users_drift_report": "refresh_open_users_drift",
}


def model_ctes(prefix: str = "", as_of: str = REPORT_DAY, loaded_before: str | None = None) -> str:
    """The model's common table expressions (without ``WITH``), optionally renamed.

    ``prefix`` is put before every table name, ``as_of`` replaces the reporting
    day, and ``loaded_before`` keeps only raw rows loaded before that instant.
    """
    body = (SQL_DIR / "model.sql").read_text()
    body = body[body.index("WITH") + len("WITH"):].rstrip()
    body = body.replace(f"DATE '{REPORT_DAY}'", f"DATE '{as_of}'")
    if prefix:
        body = re.sub(r"\b(" + "|".join(MODEL_TABLES) + r")\b", lambda m: prefix + m.group(1), body)
    if loaded_before:
        for raw in RAW_TABLES:
            body = re.sub(
                rf"\bFROM {raw}\b",
                f"FROM (SELECT * FROM {raw} WHERE loaded_at < TIMESTAMPTZ '{loaded_before}')",
                body,
            )
    return body


def reference_sql(name: str) -> str:
    """The SQL stating job ``name``'s result."""
    if name in REFRESH_QUERIES:
        query = (SQL_DIR / f"{REFRESH_QUERIES[name]}.sql").read_text()
        return (
            "WITH"
            + model_ctes("s_", STATE_DAY, STATE_CUTOFF)
            + ",\n"
            + model_ctes("f_")
            + "\n"
            + query
        )
    query = (SQL_DIR / f"{SAME_RESULT.get(name, name)}.sql").read_text()
    return "WITH" + model_ctes() + "\n" + query


def reference_sql_all() -> dict[str, str]:
    """Every job that has a SQL statement, keyed by job name."""
    own = set(REFRESH_QUERIES.values()) | {"model"}
    names = sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem not in own)
    names += sorted(SAME_RESULT) + sorted(REFRESH_QUERIES)
    return {n: reference_sql(n) for n in names}
