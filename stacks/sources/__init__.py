"""Reading, writing and loading library tables."""

from .tables import (distinct_commands, distinct_loans, distinct_requests, load_library,
                     load_report, read_table, write_tables)

__all__ = [
    "distinct_commands", "distinct_loans", "distinct_requests", "load_library",
    "load_report", "read_table", "write_tables",
]
