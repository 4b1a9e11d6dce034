"""Readers and writers: Parquet tables with declared schemas, CSV drops, GPX files, JSON geometries."""

from cairn.sources.tables import SCHEMAS, read_table, shared_dir

__all__ = ["SCHEMAS", "read_table", "shared_dir"]
