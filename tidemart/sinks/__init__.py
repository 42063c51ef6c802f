"""Table writers: plain partitioned tables and an idempotent keyed upsert."""

from tidemart.sinks.tables import KeyedTable, path_exists, store_by_date, write_partitioned

__all__ = ["KeyedTable", "path_exists", "store_by_date", "write_partitioned"]
