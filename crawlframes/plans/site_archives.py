"""Regroup archives by site: new WARC files per crawl and host, in the order of capture."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlframes.functions import urls
from crawlframes.functions.dates import utc_hour
from crawlframes.operators.records import KEY, scan
from crawlframes.operators.timeline import with_running_total
from crawlframes.plans.captures import record_size
from crawlframes.plans.loading import work_folder
from crawlframes.sources.tables import crawl_of, read_records
from crawlframes.sources.writer import write_archives

INDEX_COLUMNS = [*KEY, "crawl", "host", "position", "length", "out_file", "out_offset"]


def site_places(records: DataFrame, file_bytes: int = 1 << 30) -> DataFrame:
    """Where each valid record with an http(s) target goes: its file, and its position within crawl and host.

    A site's records are laid end to end, and a file takes those that begin
    within one stretch of ``file_bytes``; so a file that has reached that size
    takes no more, and tasks can place the records of one site side by side.
    """
    found = scan(records, ["warcTargetUri", "warcDate"], keep=[*KEY, record_size().cast("long").alias("length")])
    found = found.where(urls.is_http_url(F.col("warcTargetUri"))).dropDuplicates(KEY)
    host, crawl = urls.host(F.col("warcTargetUri")), crawl_of(F.col("file_path"))
    found = found.select(*KEY, "warcDate", "length", crawl.alias("crawl"), host.alias("host"))
    name = F.concat(F.lit("crawl="), F.coalesce("crawl", F.lit("__HIVE_DEFAULT_PARTITION__")), F.lit("/"),
                    F.left(F.regexp_replace("host", "[^a-z0-9.-]", "_"), F.lit(100)), F.lit("-"),
                    F.left(F.sha2("host", 256), F.lit(16)))
    placed = with_running_total(found.withColumn("site", name), ["site"], ["warcDate", *KEY], "length", utc_hour(F.col("warcDate")))
    number = F.floor(F.col("total_before") / F.lit(file_bytes)).cast("string")
    return placed.select(*KEY, "crawl", "host", F.col("number").cast("long").alias("position"), "length",
                         F.concat("site", F.lit("-"), F.lpad(number, 8, "0"), F.lit(".warc.gz")).alias("out_file"))


def regroup_by_site(records: DataFrame, target: str, file_bytes: int = 1 << 30) -> DataFrame:
    """Write the records to the folder ``target`` by crawl and host; returns the index of the new files."""
    content = records.select(*KEY, "warc_version", "header_lines", "block")
    return write_archives(content.join(site_places(records, file_bytes), KEY), target).select(*INDEX_COLUMNS)


def site_archives(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Regroup the WARC records of ``root``, by default into a new folder under the session's checkpoint folder."""
    return regroup_by_site(read_records(spark, root, "warc"), target or work_folder(spark, "site-archives"))
