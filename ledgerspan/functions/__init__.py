"""Column expressions used across the model."""

from ledgerspan.functions.calendar import calendar_columns
from ledgerspan.functions.keys import packed_id, period_key, unpacked_id
from ledgerspan.functions.time import utc_date, utc_text

__all__ = ["calendar_columns", "packed_id", "period_key", "unpacked_id", "utc_date", "utc_text"]
