"""URL keys and RFC 3986 resolution against Python's urllib."""

from urllib.parse import urlsplit

import pytest
from pyspark.sql import functions as F

from crawlframes.functions import urls

BASE = "http://a/b/c/d;p?q"
# Reference resolution examples of RFC 3986 section 5.4.
RFC_CASES = {
    "g:h": "g:h", "g": "http://a/b/c/g", "./g": "http://a/b/c/g", "g/": "http://a/b/c/g/",
    "/g": "http://a/g", "//g": "http://g", "?y": "http://a/b/c/d;p?y", "g?y": "http://a/b/c/g?y",
    "#s": "http://a/b/c/d;p?q#s", "g#s": "http://a/b/c/g#s", "g?y#s": "http://a/b/c/g?y#s",
    ";x": "http://a/b/c/;x", "g;x": "http://a/b/c/g;x", "": "http://a/b/c/d;p?q", ".": "http://a/b/c/",
    "./": "http://a/b/c/", "..": "http://a/b/", "../": "http://a/b/", "../g": "http://a/b/g",
    "../..": "http://a/", "../../": "http://a/", "../../g": "http://a/g", "../../../g": "http://a/g",
    "/./g": "http://a/g", "/../g": "http://a/g", "g.": "http://a/b/c/g.", ".g": "http://a/b/c/.g",
    "g..": "http://a/b/c/g..", "..g": "http://a/b/c/..g", "./../g": "http://a/b/g", "./g/.": "http://a/b/c/g/",
    "g/./h": "http://a/b/c/g/h", "g/../h": "http://a/b/c/h", "g;x=1/./y": "http://a/b/c/g;x=1/y",
    "g;x=1/../y": "http://a/b/c/y", "g?y/./x": "http://a/b/c/g?y/./x", "g#s/../x": "http://a/b/c/g#s/../x",
}


def test_rfc3986_examples(spark):
    rows = [(BASE, ref, want) for ref, want in RFC_CASES.items()]
    df = spark.createDataFrame(rows, "base string, ref string, want string")
    got = df.select("ref", "want", urls.resolve(F.col("base"), F.col("ref")).alias("got")).collect()
    bad = [(r.ref, r.want, r.got) for r in got if r.want != r.got]
    assert bad == []


def _py_surt(u):
    p = urlsplit(u)
    host = (p.hostname or "").rstrip(".")
    host = host[4:] if host.startswith("www.") else host
    out = ",".join(reversed(host.split(".")))
    default = {"http": 80, "https": 443}.get(p.scheme.lower())
    if p.port is not None and p.port != default:
        out += f":{p.port}"
    out += ")" + ((p.path or "/").lower())
    if p.query:
        out += "?" + "&".join(sorted(p.query.split("&"))).lower()
    return out


@pytest.mark.parametrize("url", [
    "http://www.Example.com/A/b?z=1&a=2#frag", "https://example.com:443/", "http://example.com:8080",
    "https://user:pw@WWW.example.co.uk./Path?B=1&a=2", "http://www.www.example.com/x?", "HTTP://Example.COM",
])
def test_surt_and_host(spark, url):
    df = spark.createDataFrame([(url,)], "u string")
    r = df.select(urls.surt(F.col("u")).alias("s"), urls.host(F.col("u")).alias("h")).first()
    assert r.s == _py_surt(url)
    assert r.h == (urlsplit(url).hostname or "").rstrip(".")
