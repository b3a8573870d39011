"""Reading sources and writing layer tables."""

from saleslake.sources.files import read_csv, read_source
from saleslake.sources.tables import Lake, SchemaConflictError, read_table, write_table

__all__ = ["Lake", "SchemaConflictError", "read_csv", "read_source", "read_table", "write_table"]
