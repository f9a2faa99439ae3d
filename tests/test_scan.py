"""The record scans against the plain-Python model, on whole tables."""

import operator
from collections import Counter
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import model
from crawlframes.operators.records import KEY, quarantine, scan
from crawlframes.plans import records
from crawlframes.schema import HTTP_COLUMNS, RAW_COLUMNS
from crawlframes.sources.archive import make_reader
from crawlframes.sources.tables import read_records


def _records(root, kind):
    return pq.read_table(f"{root}/{kind}_records.parquet").to_pylist()


def _spark_rows(df, cols):
    out = []
    for r in df.collect():
        d = r.asDict()
        out.append(tuple([d["file_path"], d["record_offset"]] + [_norm_spark(d[c]) for c in cols]))
    return Counter(out)


def _norm_spark(v):
    if isinstance(v, dict):
        return tuple(sorted((k, tuple(x)) for k, x in v.items()))
    return v


def _model_rows(recs, cols, **kw):
    out = []
    for rec in recs:
        row = model.scan_row(rec, **kw)
        if row is None:
            continue
        vals = []
        for c in cols:
            v = row[c]
            if isinstance(v, dict):
                v = tuple(sorted((k, tuple(x)) for k, x in v.items()))
            elif c == "warcDate" and v is not None:
                v = v.replace(tzinfo=None)
            vals.append(v)
        out.append(tuple([rec["file_path"], rec["record_offset"]] + vals))
    return Counter(out)


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("kind", ["warc", "wet", "wat"])
def test_raw_scan_matches_model(spark, request, which, kind):
    root = request.getfixturevalue(which)
    got = _spark_rows(scan(read_records(spark, root, kind), keep=KEY), RAW_COLUMNS)
    want = _model_rows(_records(root, kind), RAW_COLUMNS)
    assert got == want


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_http_scan_matches_model(spark, request, which):
    root = request.getfixturevalue(which)
    got = _spark_rows(scan(read_records(spark, root, "warc"), HTTP_COLUMNS, keep=KEY), HTTP_COLUMNS)
    want = _model_rows(_records(root, "warc"), HTTP_COLUMNS)
    assert got == want


def test_lenient_and_tolerant_keep_every_row(spark, sf001):
    recs = _records(sf001, "warc")
    df = read_records(spark, sf001, "warc")
    got = _spark_rows(scan(df, RAW_COLUMNS, keep=KEY, lenient=True), RAW_COLUMNS)
    assert got == _model_rows(recs, RAW_COLUMNS, lenient=True)
    assert sum(got.values()) == len(recs)
    got = _spark_rows(scan(df, HTTP_COLUMNS, keep=KEY, profile="tolerant"), HTTP_COLUMNS)
    assert got == _model_rows(recs, HTTP_COLUMNS, tolerant=True)


def test_quarantine_partitions_records(spark, sf001):
    recs = _records(sf001, "warc")
    df = read_records(spark, sf001, "warc")
    got = Counter(tuple(r) for r in quarantine(df).collect())
    want = Counter((r["file_path"], r["record_offset"], model.reason(r["warc_version"], r["header_lines"]),
                    r["warc_version"]) for r in recs
                   if model.reason(r["warc_version"], r["header_lines"]) is not None)
    assert got == want
    assert quarantine(df).count() + scan(df).count() == len(recs)


def test_pruned_directories_reach_the_scan(spark, odd, capfd):
    found = records.scan_partition_pruning(spark, odd)
    whole = records.scan_hive_partitions(spark, odd).where("crawl = 'crawl-2024-38' and segment < 50")
    rows = lambda df: sorted(str(r.asDict(recursive=True)) for r in df.collect())
    assert rows(found) == rows(whole)
    capfd.readouterr()
    found.explain()
    assert "StringStartsWith(file_path,crawl=crawl-2024-38/)" in capfd.readouterr().out


def test_payloads_are_left_out_unless_asked_for(spark, odd, capfd):
    table = read_records(spark, odd, "warc")
    for column, held in (("httpHeaders", False), ("httpBody", True)):
        scan(table, [column]).explain(True)
        assert ("payload" in capfd.readouterr().out) == held


@pytest.mark.parametrize("when", ["2024-08-19T00:00:00Z", None])
def test_date_filters(spark, odd, when):
    """The date filters against the same comparisons in Python; the second time is that of a record."""
    dates = sorted(r.warcDate.timestamp() for r in scan(read_records(spark, odd, "warc"), ["warcDate"]).collect())
    when = when or datetime.fromtimestamp(dates[len(dates) // 2], timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%fZ")
    limit = records.utc(when).timestamp()
    for name in ("lt", "le", "gt", "ge", "eq"):
        found = getattr(records, f"filter_date_{name}")(spark, odd, when).select("warcDate").collect()
        assert sorted(r.warcDate.timestamp() for r in found) == [d for d in dates if getattr(operator, name)(d, limit)], name


def test_batches_are_bounded_when_records_are_mostly_headers(tmp_path):
    # Records made up for the test: long headers and no block.
    record = b"WARC/1.0\r\n" + b"X-Made-Up: " + b"x" * 2000 + b"\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
    path = tmp_path / "headers.warc"
    path.write_bytes(record * 10000)
    split = {"path": str(path), "file_path": "headers.warc", "mode": "plain", "first": 0, "end": path.stat().st_size, "base": 0}
    batches = list(make_reader(False, False, False, [])([pa.RecordBatch.from_pylist([split])]))
    assert sum(b.num_rows for b in batches) == 10000
    assert max(b.nbytes for b in batches) < 8 << 20
