"""Scans of the raw sources and sinks of the marts."""

from paylens.sources.tables import SCHEMAS, Sources, read_source, read_table
from paylens.sources.sinks import materialize, write_table

__all__ = [
    "SCHEMAS",
    "Sources",
    "read_source",
    "read_table",
    "materialize",
    "write_table",
]
