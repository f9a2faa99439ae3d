"""Columns of one record, computed where its archive file is read, and tests on them.

``Record`` gives the same values as ``crawlframes.operators.records.scan`` does
with Spark expressions, but one by one and only when asked for, so a reader can
turn a record down before it reads the block.  ``field`` builds the tests::

    (field("warcType") == "response") & ~field("httpContentType").startswith("text/html")

They follow SQL: a test on a null is null, and only what is true is kept.
"""

from __future__ import annotations

import operator
import re
import sys
from collections.abc import Callable
from datetime import datetime, timedelta, timezone

from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

from crawlframes.functions.dates import ISO_UTC
from crawlframes.functions.headers import WHITESPACE
from crawlframes.functions.http import REQUEST_LINE, RESPONSE_LINE, join_chunks
from crawlframes.schema import KNOWN_TYPES

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Columns that need the head of an HTTP message, and those that need the whole block.
HEAD_COLUMNS = ("httpContentType", "httpHeaders")
BLOCK_COLUMNS = ("warcBody", "httpBody")
RESPONSE, REQUEST, DATE = (re.compile(x.strip("^$")) for x in (RESPONSE_LINE, REQUEST_LINE, ISO_UTC))


def fold(lines: list[str]) -> tuple[list[tuple[str, str]], bool]:
    """(name, value) of header lines, continuations joined, and whether a line is neither."""
    fields: list[tuple[str, str]] = []
    bad = False
    for line in lines:
        name, colon, value = line.partition(":")
        if line[:1] in (" ", "\t"):
            if fields:
                fields[-1] = fields[-1][0], f"{fields[-1][1]} {line.strip(WHITESPACE)}".strip(WHITESPACE)
            bad |= not fields
        elif colon and name.strip(WHITESPACE):
            fields.append((name.strip(WHITESPACE), value.strip(WHITESPACE)))
        else:
            bad = True
    return fields, bad


def first_value(fields: list[tuple[str, str]], name: str) -> str | None:
    return next((value for own, value in fields if own.lower() == name), None)


def group(fields: list[tuple[str, str]], lower: bool) -> dict[str, list[str]]:
    """All values of each name, whatever its case; under its first spelling or in lower case."""
    names: dict[str, str] = {}
    out: dict[str, list[str]] = {}
    for name, value in fields:
        out.setdefault(names.setdefault(name.lower(), name.lower() if lower else name), []).append(value)
    return out


def parse_date(text: str | None) -> datetime | None:
    """An instant cut to milliseconds; null for anything but ISO 8601 UTC text."""
    if text is None or not DATE.fullmatch(text):
        return None
    try:
        when = datetime.fromisoformat(text[:19]).replace(tzinfo=timezone.utc)
    except ValueError:
        return None
    return when + timedelta(milliseconds=int(text[20:-1].ljust(3, "0")[:3]) if "." in text else 0)


def without_brackets(text: str | None) -> str | None:
    return text[1:-1] if text and len(text) > 1 and text[0] == "<" and text[-1] == ">" else text


class Record:
    """Columns of a record by name.  ``block`` hands over as much of the block as a column needs."""

    def __init__(self, version: str, lines: list[str], block: Callable[[bool], bytes], tolerant: bool = False, lower: bool = False):
        self.version, self.block, self.tolerant, self.lower = version, block, tolerant, lower
        self.fields, self.bad = fold(lines)
        self.found: dict[str, object] = {}

    def __getitem__(self, column: str):
        if column not in self.found:
            self.found[column] = getattr(self, f"_{column}", lambda: None)()
        return self.found[column]

    def is_valid(self) -> bool:
        has = {name.lower() for name, _ in self.fields}
        return (self.version in ("WARC/1.0", "WARC/1.1") and not self.bad and {"warc-record-id", "warc-type"} <= has
                and self["warcDate"] is not None)

    def _warcId(self):
        return without_brackets(first_value(self.fields, "warc-record-id"))

    def _warcType(self):
        return first_value(self.fields, "warc-type")

    def _warcTargetUri(self):
        return without_brackets(first_value(self.fields, "warc-target-uri"))

    def _warcDate(self):
        return parse_date(first_value(self.fields, "warc-date"))

    def _warcContentType(self):
        return first_value(self.fields, "content-type")

    def _warcHeaders(self):
        return group(self.fields, self.lower)

    def _warcBody(self):
        return self.block(True).decode("utf-8", "replace")

    def _message(self):
        """Header fields of the HTTP message; null if the record has none that can be read."""
        if not (self["warcContentType"] or "").lower().startswith("application/http"):
            return None
        if not self.tolerant and self["warcType"] != "response":
            return None
        head, end, _ = self.block(False).partition(b"\r\n\r\n")
        start, *lines = head.decode("utf-8", "replace").split("\r\n")
        if end and (RESPONSE.fullmatch(start) or self.tolerant and REQUEST.fullmatch(start)):
            return fold(lines)[0]
        return None

    def _httpContentType(self):
        return None if self["message"] is None else first_value(self["message"], "content-type")

    def _httpHeaders(self):
        return None if self["message"] is None else group(self["message"], self.lower)

    def _httpBody(self):
        if self["message"] is None:
            return None
        payload = self.block(True).partition(b"\r\n\r\n")[2]
        if any(name.lower() == "transfer-encoding" and "chunked" in value.lower() for name, value in self["message"]):
            payload = join_chunks(payload)
        return payload.decode("utf-8", "replace")


class Test:
    """A condition on a record: null, true or false."""

    #: Whether the head of the HTTP message, or the whole block, may have to be read to tell.
    cost = 0

    def holds(self, record: Record) -> bool | None:
        raise NotImplementedError

    def column(self) -> Column:
        """The same condition on a DataFrame with the record's columns."""
        raise NotImplementedError

    def __and__(self, other: Test) -> Test:
        return Every([self, other])

    def __or__(self, other: Test) -> Test:
        return ~Every([~self, ~other])

    def __invert__(self) -> Test:
        return Not(self)


class Every(Test):
    """All tests hold.  Those that need no block come first, and one that fails ends it."""

    def __init__(self, tests: list[Test]):
        self.tests = sorted(tests, key=lambda test: test.cost)
        self.cost = self.tests[-1].cost

    def holds(self, record):
        out = True
        for test in self.tests:
            found = test.holds(record)
            if found is False:
                return False
            out = None if found is None else out
        return out

    def column(self):
        out = F.lit(True)
        for test in self.tests:
            out &= test.column()
        return out


class Not(Test):
    def __init__(self, test: Test):
        self.test, self.cost = test, test.cost

    def holds(self, record):
        found = self.test.holds(record)
        return None if found is None else not found

    def column(self):
        return ~self.test.column()


class Compare(Test):
    """``compare`` holds for a column's value and a constant; null if the value is."""

    def __init__(self, name: str, compare: Callable, constant):
        self.name, self.compare, self.constant = name, compare, constant
        self.cost = 2 if name in BLOCK_COLUMNS else int(name in HEAD_COLUMNS)

    def holds(self, record):
        value = record[self.name]
        return None if value is None else self.compare(value, self.constant)

    def column(self):
        if self.compare is operator.contains:
            return F.col(self.name).contains(self.constant)
        if self.compare in (str.startswith, str.endswith):
            return getattr(F.col(self.name), self.compare.__name__)(self.constant)
        return self.compare(F.col(self.name), F.lit(self.constant))


class IsNull(Compare):
    def __init__(self, name: str):
        super().__init__(name, operator.is_, None)

    def holds(self, record):
        return record[self.name] is None

    def column(self):
        return F.col(self.name).isNull()


class field:
    """A column to test: ``==``, ``!=``, ``<``, ``<=``, ``>``, ``>=``, ``startswith``, ``endswith``, ``contains``, ``is_null``.

    Header maps can only be tested for null.  Dates compare with aware datetimes.
    """

    def __init__(self, name: str):
        if name not in KNOWN_TYPES:
            raise ValueError(f"no column {name!r}; there are {', '.join(KNOWN_TYPES)}")
        self.name = name

    def _test(self, compare: Callable, constant) -> Test:
        kind = KNOWN_TYPES[self.name].simpleString()
        if kind == "timestamp" and not (isinstance(constant, datetime) and constant.tzinfo):
            raise ValueError(f"{self.name} compares with a datetime that has a time zone, not with {constant!r}")
        if kind != "timestamp" and not (kind == "string" and isinstance(constant, str)):
            raise ValueError(f"{self.name} ({kind}) does not compare with {constant!r}")
        return Compare(self.name, compare, constant)

    def __eq__(self, other):
        return self._test(operator.eq, other)

    def __ne__(self, other):
        return self._test(operator.ne, other)

    def __lt__(self, other):
        return self._test(operator.lt, other)

    def __le__(self, other):
        return self._test(operator.le, other)

    def __gt__(self, other):
        return self._test(operator.gt, other)

    def __ge__(self, other):
        return self._test(operator.ge, other)

    def startswith(self, text: str) -> Test:
        return self._test(str.startswith, text)

    def endswith(self, text: str) -> Test:
        return self._test(str.endswith, text)

    def contains(self, text: str) -> Test:
        return self._test(operator.contains, text)

    def is_null(self) -> Test:
        return IsNull(self.name)
