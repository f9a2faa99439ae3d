"""Filters and columns applied while archive files are read, and ranged reads from other stores."""

import os
import random
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from crawlframes.operators.records import KEY, scan
from crawlframes.schema import HTTP_COLUMNS, RAW_COLUMNS
from crawlframes.sources import archive
from crawlframes.sources.archive import Selection, read_archive_records
from crawlframes.sources.selective import read_selected
from crawlframes.sources.tables import read_records
from crawlframes.sources.values import Record, field


def test_values_equal_the_scan(records):
    """Row by row, what a reader sees is what Spark's expressions give, for valid and damaged records."""
    columns = list(dict.fromkeys([*RAW_COLUMNS, *HTTP_COLUMNS]))
    for profile in ("strict", "tolerant"):
        for lower in (False, True):
            expected = {tuple(r[k] for k in KEY): r for r in
                        scan(records, columns, keep=KEY, lenient=True, profile=profile, lower_header_keys=lower)
                        .withColumn("warcDate", F.unix_micros("warcDate")).collect()}
            for r in records.collect():
                own = Record(r.warc_version, r.header_lines, lambda whole: bytes(r.block), profile == "tolerant", lower)
                for c in columns:
                    value = own[c]
                    if c == "warcDate" and value:
                        value = round(value.timestamp() * 1e6)
                    assert value == expected[r.file_path, r.record_offset][c], c
    valid = {tuple(r) for r in scan(records, [], keep=KEY).collect()}
    assert {(r.file_path, r.record_offset) for r in records.collect()
            if Record(r.warc_version, r.header_lines, lambda whole: b"").is_valid()} == valid


def random_test(pick, depth=0):
    kind = pick.randrange(8 if depth < 3 else 5)
    if kind == 0:
        return field(pick.choice(HTTP_COLUMNS)).is_null()
    if kind == 1:
        when = datetime(2024, pick.choice([8, 9]), pick.randrange(1, 31), tzinfo=timezone.utc)
        return getattr(field("warcDate"), pick.choice(["__lt__", "__le__", "__gt__", "__ge__", "__eq__", "__ne__"]))(when)
    if kind == 2:
        return field("warcType") == pick.choice(["response", "request", "dns"])
    if kind in (3, 4):
        name, text = pick.choice([("warcTargetUri", ".nl"), ("httpContentType", "text/html"), ("httpContentType", "html"),
                                  ("warcContentType", "application/"), ("warcBody", "river")])
        return getattr(field(name), pick.choice(["startswith", "endswith", "contains", "__lt__"]))(text)
    if kind == 5:
        return ~random_test(pick, depth + 1)
    a, b = random_test(pick, depth + 1), random_test(pick, depth + 1)
    return a & b if kind == 6 else a | b


def test_selected_read_equals_a_filter_afterwards(spark, folder):
    pick = random.Random(6)
    tests = [random_test(pick) for _ in range(25)]
    columns = list(dict.fromkeys([*RAW_COLUMNS, *HTTP_COLUMNS]))
    whole = scan(read_archive_records(spark, folder, recursive=True), columns, keep=KEY).cache()
    counts = set()
    for test in tests:
        kept = {tuple(r) for r in whole.where(test.column()).select(*KEY, "warcId").collect()}
        found = read_selected(spark, folder, ["warcId"], test, keep=KEY, recursive=True)
        assert {tuple(r) for r in found.collect()} == kept
        counts.add(len(kept))
    assert len(counts) > 5
    # One path read twice with different conditions, and columns that the condition does not name.
    a = read_selected(spark, folder, ["httpBody"], field("warcType") == "response", keep=KEY, recursive=True)
    b = read_selected(spark, folder, ["httpBody"], field("warcType") == "request", keep=KEY, recursive=True)
    expected = whole.where("warcType in ('response', 'request')").select(*KEY, "httpBody")
    assert a.union(b).exceptAll(expected).isEmpty() and expected.exceptAll(a.union(b)).isEmpty()


def test_rejected_blocks_are_not_built(monkeypatch):
    """Made-up records with large blocks: only what a condition or a column needs is read."""
    def record(kind, target):
        block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n" + b"x" * 3_000_000
        return (f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Target-URI: {target}\r\nContent-Type: application/http\r\n"
                f"Content-Length: {len(block)}\r\n\r\n").encode() + block + b"\r\n\r\n"

    data = record("response", "http://a.nl/") + record("request", "http://b.nl/") + record("response", "http://c.com/")
    built = []
    read = archive._read_block
    monkeypatch.setattr(archive, "_read_block", lambda *x: built.append(len(out := read(*x))) or out)

    class Counted(archive.io.BytesIO):
        total = 0

        def read(self, size=-1):
            found = super().read(size)
            Counted.total += len(found)
            return found

    def targets(chosen):
        built.clear()
        Counted.total = 0
        return [r[2][1].split("//")[1] for r in archive._records(archive._plain(Counted(data)), None, False, chosen)]

    response, html = field("warcType") == "response", field("httpContentType").startswith("text/html")
    assert targets(Selection(response, "none")) == ["a.nl/", "c.com/"] and not built and Counted.total < 500_000
    assert targets(Selection(response & html, "none")) == ["a.nl/", "c.com/"] and max(built) < 100 and Counted.total < 500_000
    assert targets(Selection(response & (field("warcTargetUri").contains(".nl") | ~html))) == ["a.nl/"]
    assert sum(size > 100 for size in built) == 1 and Counted.total < 3_500_000


def test_fields_are_checked():
    with pytest.raises(ValueError, match="no column"):
        field("warcLength")
    with pytest.raises(ValueError, match="time zone"):
        field("warcDate") < datetime(2024, 1, 1)
    with pytest.raises(ValueError, match="does not compare"):
        field("warcHeaders") == "x"


def test_ranges_are_read_through_an_opener(spark, folder, tmp_path):
    """Files behind a path that only Spark lists are read range by range with the opener of its scheme."""
    log = str(tmp_path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    conf.set("fs.viewfs.mounttable.store.link./files", f"file://{folder}")

    def open_logged(path):
        local = open(folder + path.removeprefix("viewfs://store/files"), "rb")
        places = [0]

        class Logged:
            seek = local.seek

            def read(self, size):
                places[:1] = places[:1] if len(places) > 1 else [local.tell()]
                found = local.read(size)
                places.extend([local.tell() - len(found), local.tell()])
                return found

            def __enter__(self):
                return self

            def __exit__(self, *_):
                with open(f"{log}/{os.getpid()}-{id(self)}-{random.random()}", "w") as out:
                    out.write(str(max(places) - min(places)))
                local.close()

        return Logged()

    step = 1 << 16
    by_range = read_archive_records(spark, "viewfs://store/files", split_bytes=step, split_gzip=True, recursive=True, openers={"viewfs": open_logged})
    rows = lambda df: sorted((r.file_path.split("/")[-1], r.record_offset, bytes(r.block)) for r in df.collect())
    whole = rows(read_archive_records(spark, folder, recursive=True))
    assert rows(by_range) == whole
    sizes = [int(open(f"{log}/{name}").read()) for name in os.listdir(log)]
    files = [os.path.join(place, name) for place, _, names in os.walk(folder) for name in names]
    most = max(len(block) for _, _, block in whole)
    # Every opened file is read within its range and the records at its edges.
    assert len(sizes) > len(files) and max(sizes) < 3 * step + 2 * most + (1 << 17) < max(map(os.path.getsize, files))
    # Without an opener Spark reads the files itself.
    assert rows(read_archive_records(spark, "viewfs://store/files", recursive=True)) == whole
