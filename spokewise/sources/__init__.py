"""Sources and sinks: landed-file scans, table reads and writes, incremental copies."""

from spokewise.sources.landing import bind_schema, read_landed, read_raw
from spokewise.sources.storage import (
    delta_available,
    publish,
    query,
    read_table,
    table_exists,
    write_table,
)

__all__ = [
    "bind_schema", "delta_available", "publish", "query", "read_landed", "read_raw", "read_table",
    "table_exists", "write_table",
]
