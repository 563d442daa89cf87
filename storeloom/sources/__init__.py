"""Readers for the channel exports and writers for published tables."""

from .exports import SCHEMAS, read_export, scan_csv, scan_tsv
from .published import Tables

__all__ = [
    "SCHEMAS", "read_export", "scan_csv", "scan_tsv",
    "Tables",
]
