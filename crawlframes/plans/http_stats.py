"""Statistics over HTTP responses: media types, status codes, server software,
payload sizes, duplicate payloads, redirects and title changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlframes.functions import urls
from crawlframes.functions.headers import map_first_ci
from crawlframes.functions.http import status_code
from crawlframes.operators.records import KEY, scan
from crawlframes.operators.timeline import with_previous
from crawlframes.plans.pipelines import extract_titles
from crawlframes.sources.tables import crawl_of, read_records

REDIRECT_CODES = (301, 302, 303, 307, 308)


def media_type(content_type: Column) -> Column:
    """Media type without parameters, trimmed and lower-cased."""
    return F.lower(F.btrim(F.substring_index(content_type, ";", 1), F.lit(" \t")))


def http_responses(records: DataFrame, columns=("warcTargetUri",), extra=()) -> DataFrame:
    """Valid responses declared as HTTP, one per record key, with ``crawl``."""
    cols = list(dict.fromkeys(["warcType", "warcContentType"] + list(columns)))
    df = scan(records, cols, keep=KEY + list(extra))
    df = df.where((F.col("warcType") == "response")
                  & F.lower(F.col("warcContentType")).startswith("application/http"))
    return df.dropDuplicates(KEY).withColumn("crawl", crawl_of(F.col("file_path")))


def _warc(spark, root):
    return read_records(spark, root, "warc")


def mime_stats(records: DataFrame) -> DataFrame:
    df = http_responses(records, ["httpContentType"], extra=[F.octet_length("block").alias("block_bytes")])
    return df.groupBy("crawl", media_type(F.col("httpContentType")).alias("mime")).agg(
        F.count(F.lit(1)).alias("responses"), F.sum("block_bytes").cast("long").alias("block_bytes"))


def mime_type_stats(spark: SparkSession, root: str) -> DataFrame:
    return mime_stats(_warc(spark, root))


def status_stats(records: DataFrame) -> DataFrame:
    df = http_responses(records, ["warcTargetUri"], extra=[status_code(F.col("block")).alias("status")])
    return df.groupBy("crawl", "status").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_distinct(urls.host(F.col("warcTargetUri"))).alias("hosts"))


def status_code_stats(spark: SparkSession, root: str) -> DataFrame:
    return status_stats(_warc(spark, root))


def server_stats(records: DataFrame) -> DataFrame:
    df = scan(records, ["warcTargetUri", "httpHeaders"], keep=KEY).where(F.col("httpHeaders").isNotNull())
    df = df.dropDuplicates(KEY)
    return df.groupBy(map_first_ci(F.col("httpHeaders"), "Server").alias("server")).agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_distinct(urls.host(F.col("warcTargetUri"))).alias("hosts"))


def server_software_stats(spark: SparkSession, root: str) -> DataFrame:
    return server_stats(_warc(spark, root))


def size_quantiles(records: DataFrame, accuracy: int = 100_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of block size per media type."""
    df = http_responses(records, ["httpContentType"], extra=[F.octet_length("block").alias("block_bytes")])
    q = F.percentile_approx("block_bytes", [0.5, 0.9, 0.99], accuracy)
    agg = df.groupBy(media_type(F.col("httpContentType")).alias("mime")).agg(
        F.count(F.lit(1)).alias("responses"), q.alias("q"))
    return agg.select("mime", "responses", *[F.col("q")[i].cast("long").alias(n)
                                             for i, n in enumerate(("p50", "p90", "p99"))])


def payload_size_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return size_quantiles(_warc(spark, root))


def digest_duplicates(records: DataFrame) -> DataFrame:
    """Payload digests held by at least two responses."""
    df = scan(records, ["warcType", "warcTargetUri", "warcDate", "warcHeaders"], keep=KEY)
    digest = map_first_ci(F.col("warcHeaders"), "WARC-Payload-Digest")
    df = df.where((F.col("warcType") == "response") & digest.isNotNull()) \
        .select(*KEY, "warcTargetUri", "warcDate", digest.alias("digest")).dropDuplicates(KEY)
    first = F.min(F.struct("warcDate", "file_path", "record_offset", "warcTargetUri"))
    agg = df.groupBy("digest").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("warcTargetUri").alias("distinct_urls"),
        F.count_distinct(urls.host(F.col("warcTargetUri"))).alias("hosts"),
        F.min("warcDate").alias("first_capture"),
        F.max("warcDate").alias("last_capture"),
        first["warcTargetUri"].alias("first_url"),
    )
    return agg.where(F.col("copies") >= 2)


def payload_digest_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return digest_duplicates(_warc(spark, root))


def captured_targets(records: DataFrame) -> DataFrame:
    """Distinct target URIs of valid responses and revisits."""
    df = scan(records, ["warcType", "warcTargetUri"])
    return df.where(F.col("warcType").isin("response", "revisit") & F.col("warcTargetUri").isNotNull()) \
        .select(F.col("warcTargetUri").alias("target")).distinct()


def redirects(records: DataFrame) -> DataFrame:
    """HTTP redirects resolved to absolute targets, flagged when the target was captured."""
    df = scan(records, ["warcType", "warcTargetUri", "httpHeaders"], keep=KEY + [
        status_code(F.col("block")).alias("status")])
    df = df.where(F.col("httpHeaders").isNotNull() & F.col("status").isin(*REDIRECT_CODES)).dropDuplicates(KEY)
    location = map_first_ci(F.col("httpHeaders"), "Location")
    df = df.select(*KEY, "warcTargetUri", "status", location.alias("location"))
    df = df.withColumn("target", urls.resolve(F.col("warcTargetUri"), F.col("location")))
    captured = captured_targets(records)
    joined = df.join(captured, df["target"] == captured["target"], "left")
    return joined.select(*[df[c] for c in KEY], df["warcTargetUri"], df["status"], df["location"], df["target"],
                         captured["target"].isNotNull().alias("target_captured"))


def redirect_targets(spark: SparkSession, root: str) -> DataFrame:
    return redirects(_warc(spark, root))


def title_changes(records: DataFrame) -> DataFrame:
    """Captures whose HTML title differs from the previous capture's title of the same URL."""
    df = extract_titles(records, keep=KEY).where(F.col("title").isNotNull()).dropDuplicates(KEY)
    df = with_previous(df, ["warcTargetUri"], ["warcDate", *KEY], ["warcDate", "title"], F.to_date("warcDate"))
    return df.where(F.col("before.title") != F.col("title")).select(
        *KEY, "warcTargetUri", "warcDate", F.col("before.warcDate").alias("prev_date"), F.col("before.title").alias("old_title"),
        F.col("title").alias("new_title"))


def title_changes_per_url(spark: SparkSession, root: str) -> DataFrame:
    return title_changes(_warc(spark, root))
