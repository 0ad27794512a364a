"""Typed reads of the source tables and the CSV / prediction sinks."""

from devicelens.sources.tables import (
    DECLARED_TYPES,
    Tables,
    read_table,
    with_file_order,
)
