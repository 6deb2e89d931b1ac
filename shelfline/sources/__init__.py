"""Readers of raw inputs: landed tables, CSV folders, document exports, topics."""

from shelfline.sources.raw import RAW_TABLES, read_raw

__all__ = ["RAW_TABLES", "read_raw"]
