"""Structured Streaming jobs over the append-only logs."""

from ledgerspan.streaming.jobs import (
    read_log_stream,
    stream_account_state,
    stream_daily_active_users,
    stream_lifecycle_events_daily,
    stream_stage_lifecycle,
    stream_stage_transactions,
)

__all__ = [
    "read_log_stream",
    "stream_account_state",
    "stream_daily_active_users",
    "stream_lifecycle_events_daily",
    "stream_stage_lifecycle",
    "stream_stage_transactions",
]
