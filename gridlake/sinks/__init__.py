"""Writing lake tables: staged overwrites, sized files, CSV extracts and versions."""

from gridlake.sinks.tables import WriteResult, write_table

__all__ = ["WriteResult", "write_table"]
