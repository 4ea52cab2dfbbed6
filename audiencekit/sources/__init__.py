"""Readers and writers: source tables, staging, versioned datasets, published scores."""

from audiencekit.sources.tables import RetailTables, load_tables, read_source

__all__ = ["RetailTables", "load_tables", "read_source"]
