"""Declared schemas, readers and writers for the engine's tables."""

from pricewise.sources.csv import read_csv, write_csv
from pricewise.sources.schemas import INPUT_SCHEMAS, DERIVED_SCHEMAS
from pricewise.sources.tables import InputTables, read_table, read_inputs
from pricewise.sources.files import conform, read_written, write_new_table

__all__ = [
    "INPUT_SCHEMAS",
    "DERIVED_SCHEMAS",
    "InputTables",
    "read_table",
    "read_inputs",
    "read_csv",
    "write_csv",
    "write_new_table",
    "conform",
    "read_written",
]
