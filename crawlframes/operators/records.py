"""Interpret framed records as the WARC record schema.

Input is any DataFrame with the framed-record columns ``file_path``,
``record_offset``, ``warc_version``, ``header_lines`` and ``block`` (see
``crawlframes.schema.RECORD_SCHEMA``), whether it comes from a Parquet record
table or from reading archive files.  Everything here is a Spark expression:
no row leaves the JVM except chunked HTTP payloads, and only columns a query
selects are computed, so a header-only query never reads or decodes a block.

Strict reading (the default) keeps records that pass validation and sends the
rest to ``quarantine``; lenient reading keeps every record and fills what
cannot be read with nulls.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crawlframes.functions import http
from crawlframes.functions.dates import parse_warc_date
from crawlframes.functions.headers import (first_value, group_fields, has_header, lower_keys,
                                           parse_lines, strip_brackets)
from crawlframes.functions.text import utf8_text
from crawlframes.schema import KNOWN_TYPES, RAW_COLUMNS, check_user_schema

VALID_VERSIONS = ("WARC/1.0", "WARC/1.1")
KEY = ["file_path", "record_offset"]

# Validation checks in the order they are reported.
REASONS = ("bad_version", "bad_header_line", "missing_id", "missing_type", "missing_date", "bad_date")

_H = "__hdr"
_M = "__http"


def record_fields() -> Column:
    return F.col(_H)["fields"]


def validation_reason() -> Column:
    """The first validation rule a record breaks, or null for a valid record."""
    fields = record_fields()
    return (
        F.when(~F.col("warc_version").isin(*VALID_VERSIONS), F.lit("bad_version"))
        .when(F.col(_H)["bad"], F.lit("bad_header_line"))
        .when(~has_header(fields, "WARC-Record-ID"), F.lit("missing_id"))
        .when(~has_header(fields, "WARC-Type"), F.lit("missing_type"))
        .when(~has_header(fields, "WARC-Date"), F.lit("missing_date"))
        .when(parse_warc_date(first_value(fields, "WARC-Date")).isNull(), F.lit("bad_date"))
    )


def bind(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add ``value`` as column ``name``, computed exactly once per row.

    A one-element generator keeps Catalyst from copying the expression into
    filters pushed below it, which would evaluate it twice.
    """
    return df.select("*", F.explode(F.array(value)).alias(name))


def with_parsed_headers(records: DataFrame) -> DataFrame:
    """Add the folded header lines once, so every column below reuses them."""
    return bind(records, _H, parse_lines(F.col("header_lines")))


def _http_applies(profile: str) -> Column:
    ctype = F.lower(first_value(record_fields(), "Content-Type"))
    is_http = ctype.startswith("application/http")
    if profile == "tolerant":
        return is_http
    return is_http & (first_value(record_fields(), "WARC-Type") == "response")


def _start_ok(profile: str) -> Column:
    start = F.col(_M)["start"]
    if profile == "tolerant":
        return start.rlike(http.RESPONSE_LINE) | start.rlike(http.REQUEST_LINE)
    return start.rlike(http.RESPONSE_LINE)


def _http_ok(profile: str) -> Column:
    return F.col(_M).isNotNull() & _start_ok(profile)


def column_exprs(profile: str = "strict", lower: bool = False) -> dict[str, Column]:
    """Expressions for every known column, over a frame from ``with_parsed_headers``.

    HTTP columns expect ``__http`` from ``_with_message``.
    """
    fields = record_fields()
    ctype = first_value(fields, "Content-Type")
    target = first_value(fields, "WARC-Target-URI")
    headers = group_fields(fields, lower_keys=lower)
    exprs = {
        "warcId": strip_brackets(first_value(fields, "WARC-Record-ID")),
        "warcType": first_value(fields, "WARC-Type"),
        "warcTargetUri": strip_brackets(target),
        "warcDate": parse_warc_date(first_value(fields, "WARC-Date")),
        "warcContentType": ctype,
        "warcHeaders": headers,
        "warcBody": utf8_text(F.col("block")),
    }
    ok = _http_ok(profile)
    msg = F.col(_M)
    exprs["httpContentType"] = F.when(ok, first_value(msg["fields"], "Content-Type"))
    exprs["httpHeaders"] = F.when(ok, group_fields(msg["fields"], lower_keys=lower))
    exprs["httpBody"] = F.when(ok, http.payload_text(msg))
    return exprs


def _with_message(df: DataFrame, profile: str, payload: bool) -> DataFrame:
    return bind(df, _M, F.when(_http_applies(profile), http.split_message(F.col("block"), payload)))


def _needs_http(columns: Iterable[str]) -> bool:
    return any(c in ("httpContentType", "httpHeaders", "httpBody") for c in columns)


def scan(
    records: DataFrame,
    columns: Sequence[str] | T.StructType = RAW_COLUMNS,
    *,
    keep: Sequence[str] = (),
    lenient: bool = False,
    profile: str = "strict",
    lower_header_keys: bool = False,
) -> DataFrame:
    """Records as rows of the WARC record schema.

    ``columns`` picks and orders columns by name, or is a user schema whose
    unknown names read as null.  ``keep`` carries input columns such as
    ``file_path`` in front.  ``lenient`` keeps invalid records; profile
    ``"tolerant"`` is lenient and fills HTTP columns for every HTTP record.

    Filters placed on the result are pushed by Catalyst below the column
    expressions, so rejected records never decode their bodies, and columns not
    selected are never computed or read from storage.
    """
    if profile not in ("strict", "tolerant"):
        raise ValueError(f"unknown profile {profile!r}")
    if profile == "tolerant":
        lenient = True
    if isinstance(columns, T.StructType):
        check_user_schema(columns)
        wanted = [(f.name, f.dataType) for f in columns.fields]
    else:
        wanted = [(c, KNOWN_TYPES[c]) for c in columns]
    df = with_parsed_headers(records)
    if not lenient:
        df = df.where(validation_reason().isNull())
    if _needs_http(n for n, _ in wanted):
        df = _with_message(df, profile, payload=any(n == "httpBody" for n, _ in wanted))
    exprs = column_exprs(profile, lower=lower_header_keys)
    out = [exprs[n].alias(n) if n in exprs else F.lit(None).cast(t).alias(n) for n, t in wanted]
    return df.select(*keep, *out)


def quarantine(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Invalid records with the first rule each breaks: file, offset, reason, version, and the input columns in ``keep``."""
    df = with_parsed_headers(records)
    reason = validation_reason()
    return (df.select("file_path", "record_offset", reason.alias("reason"), "warc_version", *keep)
            .where(F.col("reason").isNotNull()))


def malformed_http(records: DataFrame) -> DataFrame:
    """Records declared HTTP responses whose message cannot be parsed: file, offset, target, reason."""
    df = with_parsed_headers(records).where(validation_reason().isNull()).where(_http_applies("strict"))
    text = F.decode("block", "ISO-8859-1")
    reason = (F.when(F.octet_length("block") == 0, "empty_block")
              .when(~F.substring_index(text, "\r\n", 1).rlike(http.RESPONSE_LINE), "bad_status_line")
              .when(~text.contains("\r\n\r\n"), "no_header_end"))
    target = strip_brackets(first_value(record_fields(), "WARC-Target-URI"))
    return distinct_records(df.select(*KEY, target.alias("warcTargetUri"), reason.alias("reason"))
                            .where(F.col("reason").isNotNull()))


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per record key: identical repeated rows collapse to one."""
    return records.dropDuplicates(KEY)


def lowercase_headers(df: DataFrame) -> DataFrame:
    """Lower-case the keys of both header maps, merging names equal ignoring case."""
    out = df
    for c in ("warcHeaders", "httpHeaders"):
        if c in df.columns:
            out = out.withColumn(c, lower_keys(F.col(c)))
    return out

