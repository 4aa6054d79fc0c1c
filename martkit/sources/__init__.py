"""Sources and sinks: raw tables, CSV folders and the table store."""

from martkit.sources.tables import RawTables, read_raw
from martkit.sources.store import TableStore

__all__ = ["RawTables", "read_raw", "TableStore"]
