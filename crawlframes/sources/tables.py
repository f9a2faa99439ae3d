"""Record tables stored as Parquet, one folder of tables per dataset."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RECORD_TABLES = {"warc": "warc_records", "wet": "wet_records", "wat": "wat_records"}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A Parquet table ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_records(spark: SparkSession, root: str, kind: str = "warc") -> DataFrame:
    """Framed records of one archive kind: ``warc``, ``wet`` or ``wat``."""
    return read_table(spark, root, RECORD_TABLES[kind])


def read_listing(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "archive_files")


def crawl_of(path: Column) -> Column:
    """Value of the ``crawl=`` directory in a path; null when there is none."""
    v = F.regexp_extract(path, r"(?:^|/)crawl=([^/]*)/", 1)
    return F.when(path.rlike(r"(?:^|/)crawl=[^/]*/"), v)


def segment_of(path: Column) -> Column:
    """Value of the ``segment=`` directory read as an integer."""
    v = F.regexp_extract(path, r"(?:^|/)segment=([^/]*)/", 1)
    return F.when(v != "", F.try_to_number(v, F.lit("9999999999")).cast("int"))


def base_name(path: Column) -> Column:
    return F.substring_index(path, "/", -1)
