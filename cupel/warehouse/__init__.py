"""Layered Parquet tables and idempotent write operations."""

from cupel.warehouse.lineage import with_lineage, without_lineage
from cupel.warehouse.merges import (
    insert_first,
    insert_new,
    merge,
    replace_matching,
    upsert,
)
from cupel.warehouse.tables import (
    Partitions,
    Replacement,
    SchemaConflict,
    Table,
    Warehouse,
)

__all__ = [
    "Partitions",
    "Replacement",
    "SchemaConflict",
    "Table",
    "Warehouse",
    "insert_first",
    "insert_new",
    "merge",
    "replace_matching",
    "upsert",
    "with_lineage",
    "without_lineage",
]
