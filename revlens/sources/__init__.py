"""Declared input schemas, table readers and the clickstream ingest job."""

from revlens.sources.schemas import SCHEMAS
from revlens.sources.tables import read_delimited, read_table

__all__ = ["SCHEMAS", "read_delimited", "read_table"]
