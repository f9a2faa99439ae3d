"""WARC date parsing, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from crawlframes.functions.headers import let

ISO_UTC = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?Z$"


def parse_warc_date(text: Column) -> Column:
    """ISO 8601 UTC text (seconds or up to nine fraction digits) to a timestamp.

    The instant is truncated, not rounded, to milliseconds.  Anything else,
    including impossible calendar dates, gives null.
    """
    def parse(t: Column) -> Column:
        seconds = F.try_to_timestamp(F.concat(F.substr(t, F.lit(1), F.lit(19)), F.lit("+0000")),
                                     F.lit("yyyy-MM-dd'T'HH:mm:ssZ"))
        fraction = F.regexp_extract(t, r"\.([0-9]{1,9})Z$", 1)
        millis = F.substr(F.concat(fraction, F.lit("000")), F.lit(1), F.lit(3)).cast("long")
        return F.when(t.rlike(ISO_UTC), F.timestamp_millis(F.unix_millis(seconds) + millis))

    return let(text, parse)


def is_valid_warc_date(text: Column) -> Column:
    return parse_warc_date(text).isNotNull()


def utc_text(ts: Column, pattern: str) -> Column:
    """Format an instant as UTC wall-clock text, whatever the session time zone."""
    since = F.make_dt_interval(secs=(F.unix_micros(ts) / F.lit(1000000)).cast("decimal(18,6)"))
    return F.date_format(F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + since, pattern)


def utc_hour(ts: Column) -> Column:
    """The instant truncated to its UTC hour."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)
