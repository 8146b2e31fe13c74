"""Event timelines: several logs stacked into one row per event."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class EventLog:
    """One log feeding a timeline.

    ``attributes`` maps each timeline attribute to a column of this log, or
    to a literal for logs that do not carry it.
    """

    df: DataFrame
    ts: str
    status: str
    attributes: Mapping[str, Column] = field(default_factory=dict)


def event_timeline(
    logs: Sequence[EventLog],
    *,
    key: str,
    ts: str = "event_ts",
    status: str = "account_status",
    attributes: Sequence[str] = (),
) -> DataFrame:
    """Stack ``logs`` into (key, ts, status, *attributes), one row per input row.

    A plain ``UNION ALL``: no shuffle, and rows with NULL keys or times are
    kept.
    """
    parts = []
    for log in logs:
        cols = [F.col(key).alias(key), F.col(log.ts).alias(ts), F.lit(log.status).alias(status)]
        for name in attributes:
            cols.append(log.attributes.get(name, F.lit(None).cast("string")).alias(name))
        parts.append(log.df.select(*cols))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def status_rank(status: Column, order: Sequence[str]) -> Column:
    """Position of ``status`` in ``order`` (0-based), for breaking time ties."""
    expr = F.lit(len(order))
    for i, name in reversed(list(enumerate(order))):
        expr = F.when(status == F.lit(name), F.lit(i)).otherwise(expr)
    return expr
