"""Column names and types of the record schemas."""

import sys

from pyspark import cloudpickle
from pyspark.sql import types as T

cloudpickle.register_pickle_by_value(sys.modules[__name__])

HEADER_MAP = T.MapType(T.StringType(), T.ArrayType(T.StringType(), False), False)

COMMON_FIELDS = [
    T.StructField("warcId", T.StringType()),
    T.StructField("warcType", T.StringType()),
    T.StructField("warcTargetUri", T.StringType()),
    T.StructField("warcDate", T.TimestampType()),
    T.StructField("warcContentType", T.StringType()),
    T.StructField("warcHeaders", HEADER_MAP),
]
RAW_FIELDS = COMMON_FIELDS + [T.StructField("warcBody", T.StringType())]
HTTP_FIELDS = COMMON_FIELDS + [
    T.StructField("httpContentType", T.StringType()),
    T.StructField("httpHeaders", HEADER_MAP),
    T.StructField("httpBody", T.StringType()),
]

RAW_SCHEMA = T.StructType(RAW_FIELDS)
HTTP_SCHEMA = T.StructType(HTTP_FIELDS)

COMMON_COLUMNS = [f.name for f in COMMON_FIELDS]
RAW_COLUMNS = [f.name for f in RAW_FIELDS]
HTTP_COLUMNS = [f.name for f in HTTP_FIELDS]

# Every column a user schema may name, with its one accepted type.
KNOWN_TYPES = {f.name: f.dataType for f in RAW_FIELDS + HTTP_FIELDS}

# Framed records: one row per record as it sits in an archive file.
RECORD_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("record_offset", T.LongType()),
    T.StructField("warc_version", T.StringType()),
    T.StructField("header_lines", T.ArrayType(T.StringType())),
    T.StructField("block", T.BinaryType()),
])

LISTING_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("crawl", T.StringType()),
    T.StructField("segment", T.IntegerType()),
    T.StructField("kind", T.StringType()),
    T.StructField("codec", T.StringType()),
    T.StructField("gzip_members", T.StringType()),
    T.StructField("modified_at", T.TimestampType()),
])


def check_user_schema(schema: T.StructType) -> None:
    """Reject a user schema that names a known column with another type."""
    for f in schema.fields:
        known = KNOWN_TYPES.get(f.name)
        if known is not None and f.dataType != known:
            raise ValueError(
                f"column {f.name!r} must have type {known.simpleString()}, not {f.dataType.simpleString()}")
