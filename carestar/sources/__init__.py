"""Source and sink access: declared schemas, typed scans, ingest and stored tables."""

from carestar.sources.schemas import (FOREIGN_KEYS, MAX_LENGTHS, PRIMARY_KEYS,
                                      SOURCE_SCHEMAS, SOURCE_TABLES, UNIQUE_KEYS)
from carestar.sources.tables import (SchemaMismatch, clean_sources, distinct_rows,
                                     load_sources, read_source, table_path)

__all__ = [
    "FOREIGN_KEYS", "MAX_LENGTHS", "PRIMARY_KEYS", "SOURCE_SCHEMAS", "SOURCE_TABLES",
    "UNIQUE_KEYS", "SchemaMismatch", "clean_sources", "distinct_rows", "load_sources",
    "read_source", "table_path",
]
