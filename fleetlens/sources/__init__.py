"""Inputs: declared schemas, table reading, latest state per object, snapshot ingestion."""

from fleetlens.sources.schemas import SCHEMAS
from fleetlens.sources.tables import latest, latest_sample, read_table, upto, with_as_of

__all__ = ["SCHEMAS", "latest", "latest_sample", "read_table", "upto", "with_as_of"]
