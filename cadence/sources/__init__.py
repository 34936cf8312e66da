"""Readers: raw tables, JSON-lines files and object-store manifests."""

from cadence.sources.tables import read_table
from cadence.sources.json_lines import parse_json_lines

__all__ = ["parse_json_lines", "read_table"]
