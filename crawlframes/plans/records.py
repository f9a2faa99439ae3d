"""Record-level reads: the three scans, per-column projections and filters.

Every job reads one record table and returns one row per record, repeats kept,
as the strict scan gives it.  Filters are ordinary DataFrame filters over the
scan; Catalyst pushes them under the column expressions so rejected records
never decode bodies, and selects only the stored columns each query needs.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crawlframes.functions.headers import map_values_ci, strip_brackets
from crawlframes.operators.records import KEY, scan
from crawlframes.schema import COMMON_COLUMNS, HTTP_COLUMNS, RAW_COLUMNS
from crawlframes.sources.tables import crawl_of, read_records, segment_of

IDENTITY = ["warcId", "warcType", "warcTargetUri", "warcDate"]


def _warc(spark: SparkSession, root: str) -> DataFrame:
    return read_records(spark, root, "warc")


def utc(text: str) -> datetime:
    """A timezone-aware instant from ISO text such as ``2024-08-12T00:00:00Z``."""
    return datetime.fromisoformat(text.replace("Z", "+00:00")).astimezone(timezone.utc)


# ---- scans -----------------------------------------------------------------

def warc_scan(spark: SparkSession, root: str) -> DataFrame:
    """Valid WARC records in the raw seven-column schema."""
    return scan(_warc(spark, root))


def wet_scan(spark: SparkSession, root: str) -> DataFrame:
    """Valid WET records (warcinfo and conversion) in the raw schema."""
    return scan(read_records(spark, root, "wet"))


def wat_scan(spark: SparkSession, root: str) -> DataFrame:
    """Valid WAT records in the raw schema; the JSON body is not parsed here."""
    return scan(read_records(spark, root, "wat"))


def http_parse(spark: SparkSession, root: str) -> DataFrame:
    """WARC records with the body replaced by HTTP content type, headers and payload."""
    return scan(_warc(spark, root), HTTP_COLUMNS)


def scan_column_pruning(spark: SparkSession, root: str) -> DataFrame:
    """Identity and time columns only: the block column is never read."""
    return scan(_warc(spark, root), IDENTITY)


def scan_lenient(spark: SparkSession, root: str) -> DataFrame:
    """Every record, conforming or not; what cannot be read is null."""
    return scan(_warc(spark, root), RAW_COLUMNS, lenient=True)


def scan_tolerant_profile(spark: SparkSession, root: str) -> DataFrame:
    """Lenient records plus HTTP columns for every HTTP record, requests included."""
    return scan(_warc(spark, root), HTTP_COLUMNS, profile="tolerant")


USER_SCHEMA = T.StructType([
    T.StructField("warcDate", T.TimestampType()),
    T.StructField("warcId", T.StringType()),
    T.StructField("pageId", T.StringType()),
    T.StructField("httpBody", T.StringType()),
    T.StructField("warcBody", T.StringType()),
])


def scan_user_schema(spark: SparkSession, root: str, schema: T.StructType = USER_SCHEMA) -> DataFrame:
    """Columns picked and ordered by a user schema; unknown names are null."""
    return scan(_warc(spark, root), schema)


def with_partition_columns(records: DataFrame) -> DataFrame:
    """Add ``crawl`` and ``segment`` from the Hive-style directories of ``file_path``."""
    return records.withColumn("crawl", crawl_of(F.col("file_path"))) \
        .withColumn("segment", segment_of(F.col("file_path")))


def scan_hive_partitions(spark: SparkSession, root: str) -> DataFrame:
    """Raw scan plus the crawl and segment directory values of each record's file."""
    return scan(with_partition_columns(_warc(spark, root)), RAW_COLUMNS, keep=["crawl", "segment"]) \
        .select(*RAW_COLUMNS, "crawl", "segment")


def scan_partition_pruning(spark: SparkSession, root: str, crawl: str = "crawl-2024-38", where: Column | None = None) -> DataFrame:
    """Hive-partition scan of one crawl's directories, by default of its segments below 50.

    The crawl is a plain prefix of ``file_path``, which the Parquet scan uses to
    pass over row groups; the condition on both values applies before any record is parsed.
    """
    inside = _warc(spark, root).where(F.col("file_path").startswith(f"crawl={crawl}/"))
    recs = with_partition_columns(inside).where(F.col("segment") < 50 if where is None else where)
    return scan(recs, RAW_COLUMNS, keep=["crawl", "segment"]).select(*RAW_COLUMNS, "crawl", "segment")


# ---- per-column projections ------------------------------------------------

def _column(spark: SparkSession, root: str, *cols: str) -> DataFrame:
    return scan(_warc(spark, root), list(cols), keep=KEY)


def record_id(spark, root):
    """Record identifier without angle brackets."""
    return _column(spark, root, "warcId")


def record_type(spark, root):
    return _column(spark, root, "warcType")


def record_target_uri(spark, root):
    return _column(spark, root, "warcTargetUri")


def record_date(spark, root):
    return _column(spark, root, "warcDate")


def record_content_type(spark, root):
    return _column(spark, root, "warcContentType")


def record_headers(spark, root):
    return _column(spark, root, "warcHeaders")


def record_body(spark, root):
    return _column(spark, root, "warcBody")


def http_content_type(spark, root):
    return _column(spark, root, "httpContentType")


def http_headers(spark, root):
    return _column(spark, root, "httpHeaders")


def http_body(spark, root):
    return _column(spark, root, "httpBody")


def headers_lowercase(spark, root):
    """Both header maps with lower-cased keys, names equal ignoring case merged."""
    return scan(_warc(spark, root), ["warcHeaders", "httpHeaders"], keep=KEY, lower_header_keys=True)


# ---- filters -------------------------------------------------------------

OUT = KEY + IDENTITY


def keep_where(records: DataFrame, predicate: Column, columns=IDENTITY) -> DataFrame:
    """Strict-scan rows satisfying a predicate over the scan's columns (SQL null rules)."""
    cols = list(columns)
    return scan(records, cols, keep=KEY).where(predicate)


def filter_is_null(spark, root):
    return keep_where(_warc(spark, root), F.col("warcTargetUri").isNull())


def filter_is_not_null(spark, root):
    return keep_where(_warc(spark, root), F.col("httpContentType").isNotNull(), IDENTITY + ["httpContentType"])


def filter_equals(spark, root, value: str = "response"):
    return keep_where(_warc(spark, root), F.col("warcType") == value)


def filter_starts_with(spark, root, prefix: str = "https://www."):
    return keep_where(_warc(spark, root), F.col("warcTargetUri").startswith(prefix))


def filter_ends_with(spark, root, suffix: str = ".pdf"):
    return keep_where(_warc(spark, root), F.col("warcTargetUri").endswith(suffix))


def filter_contains(spark, root, text: str = ".org"):
    return keep_where(_warc(spark, root), F.col("warcTargetUri").contains(text))


def filter_date_lt(spark, root, when: str = "2024-08-12T00:00:00Z"):
    return keep_where(_warc(spark, root), F.col("warcDate") < F.lit(utc(when)))


def filter_date_le(spark, root, when: str = "2024-08-19T00:00:00.000Z"):
    return keep_where(_warc(spark, root), F.col("warcDate") <= F.lit(utc(when)))


def filter_date_gt(spark, root, when: str = "2024-09-29T00:00:00Z"):
    return keep_where(_warc(spark, root), F.col("warcDate") > F.lit(utc(when)))


def filter_date_ge(spark, root, when: str = "2024-09-16T00:00:00Z"):
    return keep_where(_warc(spark, root), F.col("warcDate") >= F.lit(utc(when)))


def filter_date_eq(spark, root, when: str = "2024-08-12T00:00:00.000Z"):
    return keep_where(_warc(spark, root), F.col("warcDate") == F.lit(utc(when)))


def filter_and(spark, root, record_type: str = "response", media_prefix: str = "text/html"):
    """HTML responses: the type equals a literal and the HTTP content type has a prefix."""
    pred = (F.col("warcType") == record_type) & F.col("httpContentType").startswith(media_prefix)
    return keep_where(_warc(spark, root), pred, IDENTITY + ["httpContentType"])


def filter_or(spark, root, record_type: str = "revisit", suffix: str = "/robots.txt"):
    pred = (F.col("warcType") == record_type) | F.col("warcTargetUri").endswith(suffix)
    return keep_where(_warc(spark, root), pred)


def filter_not(spark, root, text: str = "talvoreki"):
    return keep_where(_warc(spark, root), ~F.col("warcTargetUri").contains(text))


def filter_residual(spark, root, types=("request", "metadata"), header: str = "WARC-Concurrent-To"):
    """Membership in a list of types plus a header lookup, with the header's first value."""
    values = map_values_ci(F.col("warcHeaders"), header)
    df = scan(_warc(spark, root), IDENTITY + ["warcHeaders"], keep=KEY)
    return (df.where(F.col("warcType").isin(*types) & (F.size(values) >= 1))
            .select(*OUT, strip_brackets(F.get(values, 0)).alias("concurrent_to")))
