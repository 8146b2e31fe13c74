"""Generic DataFrame operators; each takes column names as parameters."""

from ledgerspan.operators import checks
from ledgerspan.operators.calendar import bounds_value, date_dimension, spine_from
from ledgerspan.operators.dedupe import distinct_rows, first_per_key, max_per_key
from ledgerspan.operators.intervals import (
    both_covered_changes,
    coverage_changes,
    disjoint_intervals,
    expand_days,
    expand_days_in_place,
    running_segments,
    totals_on_days,
)
from ledgerspan.operators.periods import (
    next_end_after_start,
    period_starts,
    point_in_time_join,
    scd2_periods,
    within_period,
)
from ledgerspan.operators.timeline import EventLog, event_timeline, status_rank

__all__ = [
    "EventLog",
    "bounds_value",
    "both_covered_changes",
    "checks",
    "coverage_changes",
    "date_dimension",
    "disjoint_intervals",
    "distinct_rows",
    "event_timeline",
    "expand_days",
    "expand_days_in_place",
    "first_per_key",
    "max_per_key",
    "next_end_after_start",
    "period_starts",
    "point_in_time_join",
    "running_segments",
    "scd2_periods",
    "spine_from",
    "status_rank",
    "totals_on_days",
    "within_period",
]
