"""Sources and sinks: declared source reads and table writes."""

from ledgerspan.sources.reader import read_source, read_sources, select_declared, source_path
from ledgerspan.sources.schemas import (
    ACCOUNT_CLOSED,
    ACCOUNT_CREATED,
    ACCOUNT_REOPENED,
    ACCOUNT_TRANSACTIONS,
    SOURCES,
)
from ledgerspan.sources.tables import (
    deal_by_day,
    describe,
    described_schema,
    drop_pending,
    exists,
    fold_in,
    is_complete,
    overwrite_partitions,
    read_table,
    register_table,
    replace_partitions,
    stored,
    stored_descriptions,
    upsert,
    write_table,
)

__all__ = [
    "ACCOUNT_CLOSED",
    "ACCOUNT_CREATED",
    "ACCOUNT_REOPENED",
    "ACCOUNT_TRANSACTIONS",
    "SOURCES",
    "deal_by_day",
    "describe",
    "described_schema",
    "drop_pending",
    "exists",
    "fold_in",
    "is_complete",
    "overwrite_partitions",
    "read_source",
    "read_sources",
    "read_table",
    "register_table",
    "replace_partitions",
    "select_declared",
    "source_path",
    "stored",
    "stored_descriptions",
    "upsert",
    "write_table",
]
