"""Readers of landed vendor files and writers of published tables."""

from tickerframe.sources.landed import LandedTables, read_landed, scan_prices
from tickerframe.sources.sinks import publish_views, replace_table, work_dir

__all__ = ["LandedTables", "publish_views", "read_landed", "replace_table", "scan_prices", "work_dir"]
