"""Table schemas, readers and writers."""

from mercato.sources.schemas import SCHEMAS, TABLE_KEYS, TABLE_NAMES
from mercato.sources.tables import MarketTables, read_tables

__all__ = ["SCHEMAS", "TABLE_KEYS", "TABLE_NAMES", "MarketTables", "read_tables"]
