"""Readers for stored tables, raw CSV export lines and landed weather replies."""

from aqframe.sources.tables import read_table

__all__ = ["read_table"]
