"""Readers and writers: source tables, JSON feeds, the warehouse and job state."""

from touchline.sources.tables import read_table, read_pages, read_countries

__all__ = ["read_table", "read_pages", "read_countries"]
