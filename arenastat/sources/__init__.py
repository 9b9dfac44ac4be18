"""Readers for the raw telemetry tables."""

from arenastat.sources.raw import RawTables, load_raw, read_table

__all__ = ["RawTables", "load_raw", "read_table"]
