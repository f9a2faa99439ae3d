"""HTTP message parsing over a record block.

The block is searched as Latin-1 text, which maps every byte to one character,
so positions found there are exact byte positions in the binary block.  Head
lines are decoded as UTF-8; the payload stays binary until the caller decodes
it.  Chunked framing is removed in Python, which sees chunked payloads only.
"""

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crawlframes.functions.headers import all_values, let, parse_lines
from crawlframes.functions.text import utf8_text

# Executors run the UDF below without this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RESPONSE_LINE = r"^HTTP/[0-9]\.[0-9] [0-9]{3}( [^\r\n]*)?$"
REQUEST_LINE = r"^[!#$%&'*+.^_`|~0-9A-Za-z-]+ [^ ]+ HTTP/[0-9]\.[0-9]$"
STATUS_PREFIX = r"^HTTP/[0-9]\.[0-9] ([0-9]{3})(?![0-9])"


def split_message(block: Column, payload: bool = True) -> Column:
    """``struct<start, fields, bad, payload>`` of an HTTP message, or null without a head end.

    start is the first line; fields the folded header lines after it; payload
    the bytes after the first empty line, left out unless asked for.
    """
    rest_of = lambda end: [block.substr(end + 4, F.octet_length(block)).alias("payload")] if payload else []

    def build(end: Column) -> Column:
        head = utf8_text(block.substr(F.lit(1), end - 1))

        def with_lines(lines: Column) -> Column:
            rest = F.slice(lines, 2, F.greatest(F.size(lines) - 1, F.lit(0)))
            return let(parse_lines(rest), lambda parsed: F.struct(
                F.get(lines, 0).alias("start"),
                parsed["fields"].alias("fields"),
                parsed["bad"].alias("bad"),
                *rest_of(end),
            ))

        return F.when(end > 0, let(F.split(head, "\r\n"), with_lines))

    return let(F.instr(F.decode(block, "ISO-8859-1"), "\r\n\r\n"), build)


def status_code(block: Column) -> Column:
    """Integer status from a block starting ``HTTP/d.d NNN``; null otherwise."""
    code = F.regexp_extract(F.decode(F.substr(block, F.lit(1), F.lit(16)), "ISO-8859-1"), STATUS_PREFIX, 1)
    return F.when(code != "", code.cast("int"))


def is_chunked(fields: Column) -> Column:
    return F.exists(all_values(fields, "Transfer-Encoding"), lambda v: F.lower(v).contains("chunked"))


def join_chunks(data: bytes) -> bytes:
    """The data of all chunks.  Data without a chunk size at its start is not framed and stays as it is;
    framing that breaks off later keeps the chunks before."""
    parts, at = [], 0
    while at < len(data):
        end = data.find(b"\r\n", at)
        size = data[at:end if end >= 0 else len(data)].split(b";")[0].strip(b" \t")
        if end < 0 or not size or size.strip(b"0123456789abcdefABCDEF"):
            if not at:
                return data
            break
        if not (count := int(size, 16)):
            break
        parts.append(data[end + 2:end + 2 + count])
        at = end + 2 + count + 2
    return b"".join(parts)


@F.pandas_udf(T.BinaryType())
def dechunk(payloads: pd.Series) -> pd.Series:
    return payloads.map(lambda data: None if data is None else join_chunks(bytes(data)))


def stored_payload(message: Column) -> Column:
    """Payload bytes without chunked framing, content coding kept."""
    raw = message["payload"]
    # Only chunked payloads are sent to Python.
    return F.coalesce(dechunk(F.when(is_chunked(message["fields"]), raw)), raw)


def payload_text(message: Column) -> Column:
    """Payload as UTF-8 text, chunked framing removed, content coding kept."""
    return utf8_text(stored_payload(message))
