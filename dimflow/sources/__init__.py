"""Sources and sinks: declared schemas, feed readers and versioned tables."""

from . import schemas
from .feeds import Batch, ordered_batches, read_named, table_path
from .tables import SnapshotTable, TableLocationError, as_utc, read_table, workspace, write_table

__all__ = [
    "Batch",
    "SnapshotTable",
    "TableLocationError",
    "as_utc",
    "ordered_batches",
    "read_named",
    "read_table",
    "schemas",
    "table_path",
    "workspace",
    "write_table",
]
