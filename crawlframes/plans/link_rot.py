"""Link rot: what the archive knows of every link's target at the time of its page."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlframes.functions import urls
from crawlframes.functions.dates import parse_warc_date, utc_hour
from crawlframes.functions.headers import first_value, parse_lines
from crawlframes.functions.http import status_code
from crawlframes.operators.records import KEY
from crawlframes.operators.timeline import nearest_in_time
from crawlframes.plans.captures import capture_records
from crawlframes.plans.links import resolved_links
from crawlframes.sources.tables import read_records


def link_states(wat_records: DataFrame, warc_records: DataFrame) -> DataFrame:
    """One row per page and distinct link target, with the target's capture nearest in time.

    ``state`` is missing without a capture, ok, redirect, broken or unknown by
    the capture's HTTP status.  Targets are compared by their canonical key.
    """
    date = parse_warc_date(first_value(parse_lines(F.col("header_lines"))["fields"], "WARC-Date"))
    links = resolved_links(wat_records.withColumn("warcDate", date), keep=["warcDate"])
    links = links.groupBy(*KEY, "page", "warcDate", urls.surt(F.col("url")).alias("target")).agg(F.count("*").alias("links"))
    captures = capture_records(warc_records, ["warcTargetUri", "warcDate"], extra=[status_code(F.col("block")).alias("status")])
    captures = captures.select(*KEY, "warcDate", "status", urls.surt(F.col("warcTargetUri")).alias("target"))
    found = nearest_in_time(links, captures, "target", "warcDate", ["status"], KEY, utc_hour(F.col("warcDate")))
    status = F.col("nearest.status")
    state = (F.when(F.col("nearest").isNull(), "missing").when(status.between(200, 299) | (status == 304), "ok")
             .when(status.isin(301, 302, 303, 307, 308), "redirect").when(status.between(400, 599), "broken").otherwise("unknown"))
    return found.select(*KEY, F.col("page").alias("warcTargetUri"), "target", "links", F.col("nearest.warcDate").alias("captured_at"),
                        status.alias("status"), state.alias("state"))


def broken_links(spark: SparkSession, root: str) -> DataFrame:
    return link_states(read_records(spark, root, "wat"), read_records(spark, root, "warc"))
