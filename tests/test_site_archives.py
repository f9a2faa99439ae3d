"""Archives regrouped by site, against the source records and a plain ordering of them."""

import os
import zlib
from collections import defaultdict
from urllib.parse import urlsplit

import pyarrow.parquet as pq
import pytest

import model
from model import framed
from crawlframes.operators.records import KEY
from crawlframes.plans.site_archives import regroup_by_site, site_archives
from crawlframes.sources.archive import read_archive_records
from crawlframes.sources.tables import read_records


def member_at(path, offset):
    with open(path.removeprefix("file:"), "rb") as f:
        f.seek(offset)
        return zlib.decompressobj(31).decompress(f.read())


def sites(root):
    """Rows of each crawl and host in their order, from the stored table."""
    found = defaultdict(dict)
    for rec in pq.read_table(f"{root}/warc_records.parquet").to_pylist():
        row = model.scan_row(rec)
        if row and (row["warcTargetUri"] or "").lower().startswith(("http://", "https://")):
            crawl = rec["file_path"].partition("crawl=")[2].partition("/")[0] or None
            host = (urlsplit(row["warcTargetUri"]).hostname or "").rstrip(".")
            found[crawl, host][row["warcDate"], rec["file_path"], rec["record_offset"]] = rec
    return {site: [rows[k] for k in sorted(rows)] for site, rows in found.items()}


@pytest.mark.parametrize("file_bytes", [1 << 30, 20_000])
def test_every_record_lies_at_its_place(spark, odd, tmp_path, file_bytes):
    index = regroup_by_site(read_records(spark, odd, "warc"), str(tmp_path), file_bytes).collect()
    content = {(r.file_path, r.record_offset): framed(r) for r in read_records(spark, odd, "warc").collect()}
    want = {(*site, i): (r["file_path"], r["record_offset"]) for site, rows in sites(odd).items() for i, r in enumerate(rows, 1)}
    assert {(r.crawl, r.host, r.position): (r.file_path, r.record_offset) for r in index} == want
    assert len(index) == len(want) > 0
    held, last = defaultdict(int), {}
    for r in sorted(index, key=lambda r: (r.crawl or "", r.host, r.position)):
        record = content[r.file_path, r.record_offset]
        assert member_at(r.out_file, r.out_offset) == record and r.length == len(record)
        assert held[r.out_file] < file_bytes  # a full file takes no more
        held[r.out_file] += r.length
        before = last.get((r.crawl, r.host), ("", 0))
        assert (r.out_file, r.out_offset) > before
        last[r.crawl, r.host] = r.out_file, r.out_offset
    assert len({(r.out_file, r.crawl, r.host) for r in index}) == len(held)
    assert (len(held) > len(last)) == (file_bytes < 1 << 30)


def test_files_hold_nothing_else(spark, odd, tmp_path):
    first = regroup_by_site(read_records(spark, odd, "warc"), str(tmp_path))
    again = regroup_by_site(read_records(spark, odd, "warc"), str(tmp_path))
    rows = sorted(map(tuple, first.collect()), key=str)
    assert rows == sorted(map(tuple, again.collect()), key=str)
    read = read_archive_records(spark, str(tmp_path), recursive=True, path_glob="*.warc.gz").collect()
    own = [r for r in read if "WARC-Type: warcinfo" in r.header_lines]
    assert len(own) == len({r.out_file for r in first.collect()}) and all(r.record_offset == 0 for r in own)
    assert len(read) - len(own) == len(rows)
    assert not [d for d in os.listdir(tmp_path) if d.startswith("_parts")]


def test_no_records(spark, odd, tmp_path):
    assert regroup_by_site(read_records(spark, odd, "warc").limit(0), str(tmp_path)).collect() == []


def test_whole_table(spark, sf001):
    found = site_archives(spark, sf001)
    assert found.count() == found.select(*KEY).distinct().count() == sum(map(len, sites(sf001).values()))
