"""Reading input tables, parsing fetched payloads and pages, stored tables."""

from marketframe.sources.tables import read_table, register_tables, INPUT_TABLES
from marketframe.sources.store import loads, stored

__all__ = ["read_table", "register_tables", "INPUT_TABLES", "loads", "stored"]
