"""Readers for the input tables, the landing-feed parser and the generator."""

from gridlake.sources.feed import parse_feed, unparsed_records
from gridlake.sources.tables import read_table

__all__ = ["parse_feed", "unparsed_records", "read_table"]
