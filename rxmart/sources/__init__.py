"""Source tables: declared schemas, readers and file ingest."""

from rxmart.sources.readers import Sources, SchemaMismatch, read_source
from rxmart.sources.schemas import NUMBERED_DOC_TYPES, SOURCE_SCHEMAS, SOURCE_TABLES

__all__ = ["NUMBERED_DOC_TYPES", "SOURCE_SCHEMAS", "SOURCE_TABLES", "SchemaMismatch", "Sources", "read_source"]
