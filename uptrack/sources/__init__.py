"""Sources (declared-schema reads) and sinks (appends, day overwrites, refreshes)."""

from uptrack.sources.sinks import (
    append_rows,
    incremental_append,
    incremental_rows,
    materialize,
    overwrite_days,
    read_snapshot,
    read_stored,
    refresh_snapshot,
)
from uptrack.sources.tables import SchemaMismatch, Sources, jdbc_events, read_table, source_scan

__all__ = [
    "SchemaMismatch",
    "Sources",
    "append_rows",
    "incremental_append",
    "incremental_rows",
    "jdbc_events",
    "materialize",
    "overwrite_days",
    "read_snapshot",
    "read_stored",
    "read_table",
    "refresh_snapshot",
    "source_scan",
]
