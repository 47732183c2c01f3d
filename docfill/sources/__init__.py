"""Sources: Parquet tables with declared schemas, and JDBC extracts."""

from docfill.sources.jdbc import (
    KeyBounds,
    cut_points,
    extract_table,
    jdbc_scan,
    key_bounds,
    partitioned_scan,
    ranged_scan,
)
from docfill.sources.tables import (
    SchemaMismatch,
    as_declared,
    check_schema,
    read_collection,
    read_source,
    read_table,
)

__all__ = [
    "KeyBounds",
    "SchemaMismatch",
    "as_declared",
    "check_schema",
    "cut_points",
    "extract_table",
    "jdbc_scan",
    "key_bounds",
    "partitioned_scan",
    "ranged_scan",
    "read_collection",
    "read_source",
    "read_table",
]
