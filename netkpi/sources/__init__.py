"""Readers and writers: Parquet tables with declared schemas, JSON records, JDBC."""

from netkpi.sources.records import read_records, write_records
from netkpi.sources.tables import (
    conform,
    load_availability,
    load_complaints,
    load_outages,
    load_sites,
    read_table,
)

__all__ = [
    "conform",
    "load_availability",
    "load_complaints",
    "load_outages",
    "load_sites",
    "read_records",
    "read_table",
    "write_records",
]
