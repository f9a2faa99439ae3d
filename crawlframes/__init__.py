"""Web-archive analytics on Spark.

The package reads WARC, WET and WAT records and turns them into DataFrames with
one row per record, then offers ready-made Spark jobs over them: HTTP parsing,
page titles, text corpora, link graphs, capture indexes, statistics and
restartable loaders.  All heavy work runs as Spark expressions on executors.
"""

from crawlframes.schema import RAW_COLUMNS, HTTP_COLUMNS, COMMON_COLUMNS

__all__ = ["RAW_COLUMNS", "HTTP_COLUMNS", "COMMON_COLUMNS"]
