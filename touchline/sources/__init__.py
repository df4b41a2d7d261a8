"""Source schemas, readers and table sinks."""

from touchline.sources.schemas import SOURCE_SCHEMAS
from touchline.sources.sinks import publish_view, read_table, replace_partitions, write_table
from touchline.sources.tables import Sources, empty_sources, read_source, read_sources

__all__ = [
    "SOURCE_SCHEMAS",
    "Sources",
    "empty_sources",
    "publish_view",
    "read_source",
    "read_sources",
    "read_table",
    "replace_partitions",
    "write_table",
]
