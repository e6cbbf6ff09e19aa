"""Readers for the operational extracts: Parquet tables and delimited text files."""

from fleetlake.sources.extracts import read_extract, read_extracts, read_layer

__all__ = ["read_extract", "read_extracts", "read_layer"]
