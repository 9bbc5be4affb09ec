"""Readers and writers for the market tables."""

from tickwise.sources.readers import Tables, read_table

__all__ = ["Tables", "read_table"]
