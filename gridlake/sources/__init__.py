"""Reading batch folders, lake tables and catalog tables."""

from gridlake.sources.batches import (
    BatchScan,
    batch_row_counts,
    drop_empty_batches,
    scan_batch,
    scan_batches,
    union_batches,
)
from gridlake.sources.object_store import object_store_conf
from gridlake.sources.tables import read_table, scan_named_table, scan_table

__all__ = [
    "BatchScan",
    "batch_row_counts",
    "drop_empty_batches",
    "object_store_conf",
    "read_table",
    "scan_batch",
    "scan_batches",
    "scan_named_table",
    "scan_table",
    "union_batches",
]
