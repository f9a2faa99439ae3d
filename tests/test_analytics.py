"""Aggregating jobs against brute-force Python over the same records."""

import math
import re
from collections import Counter, defaultdict
from urllib.parse import urlsplit

import numpy as np
import pyarrow.parquet as pq
import pytest

import model
from crawlframes.plans import http_stats, text


def _distinct_rows(root, kind, **kw):
    seen = {}
    for rec in pq.read_table(f"{root}/{kind}_records.parquet").to_pylist():
        key = (rec["file_path"], rec["record_offset"])
        if key in seen:
            continue
        row = model.scan_row(rec, **kw)
        if row is not None:
            row.update(file_path=rec["file_path"], record_offset=rec["record_offset"], block=bytes(rec["block"]))
            seen[key] = row
    return list(seen.values())


def _crawl(fp):
    m = re.search(r"(?:^|/)crawl=([^/]*)/", fp)
    return m.group(1) if m else None


def _host(u):
    return (urlsplit(u).hostname or "").rstrip(".")


def _captures(root):
    return [r for r in _distinct_rows(root, "warc") if r["warcType"] in ("response", "revisit")
            and r["warcTargetUri"] and r["warcTargetUri"].lower().startswith(("http://", "https://"))]


def test_status_code_stats(spark, odd):
    want = defaultdict(lambda: [0, set()])
    for r in _distinct_rows(odd, "warc"):
        if r["warcType"] == "response" and (r["warcContentType"] or "").lower().startswith("application/http"):
            m = re.match(rb"HTTP/\d\.\d (\d{3})(?!\d)", r["block"])
            s = want[(_crawl(r["file_path"]), int(m.group(1)) if m else None)]
            s[0] += 1
            if r["warcTargetUri"]:
                s[1].add(_host(r["warcTargetUri"]))
    got = {(r.crawl, r.status): (r.responses, r.hosts) for r in http_stats.status_code_stats(spark, odd).collect()}
    assert got == {k: (v[0], len(v[1])) for k, v in want.items()}


def test_word_counts(spark, sf001):
    import regex
    occ, docs = Counter(), Counter()
    for r in _distinct_rows(sf001, "wet"):
        if r["warcType"] != "conversion":
            continue
        words = regex.findall(r"[\p{L}\p{M}\p{Nd}]+", r["warcBody"].lower())
        occ.update(words)
        docs.update(set(words))
    got = {r.word: (r.occurrences, r.documents) for r in text.wet_word_counts(spark, sf001).collect()}
    assert sum(v[0] for v in got.values()) == sum(occ.values())
    common = [w for w, _ in occ.most_common(200)]
    assert all(got[w] == (occ[w], docs[w]) for w in common)


def test_word_counts_hold_no_table_of_words_by_text(spark, sf001):
    plan = text.wet_word_counts(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    keys = re.findall(r"Aggregate \[([^\]]*)\]", plan)
    assert any("word#" in k for k in keys) and not any("word#" in k and "record_offset#" in k for k in keys)


def test_payload_quantiles_are_observed_and_near_exact_rank(spark, sf001):
    sizes = defaultdict(list)
    for r in _distinct_rows(sf001, "warc"):
        if r["warcType"] == "response" and (r["warcContentType"] or "").lower().startswith("application/http"):
            ct = r["httpContentType"]
            mime = ct.split(";")[0].strip(" \t").lower() if ct is not None else None
            sizes[mime].append(len(r["block"]))
    for row in http_stats.payload_size_quantiles(spark, sf001).collect():
        vals = sorted(sizes[row.mime])
        assert row.responses == len(vals)
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            exact = max(1, math.ceil(q * len(vals)))
            tol = max(1, math.ceil(0.01 * len(vals)))
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(r - exact) for r in ranks) <= tol


def test_language_classifier_held_out_accuracy(spark, sf001):
    from pyspark.sql import functions as F
    from crawlframes.sources.tables import read_records
    labelled = text.labelled_texts(read_records(spark, sf001, "wet"))
    train, test = labelled.randomSplit([0.75, 0.25], seed=7)
    model_ = text.train_language_model(train)
    scored = model_.transform(test.where(F.col("language").isin(
        [r[0] for r in train.select("language").distinct().collect()])))
    acc = scored.select(F.avg((F.col("predicted_language") == F.col("language")).cast("double"))).first()[0]
    assert acc is not None and acc >= 0.8


def test_gram_counts_equal_hashed_terms(spark):
    from pyspark.ml.feature import HashingTF
    from crawlframes.functions.grams import GramCounts
    texts = ["", "a", "ab", "the cat and the hat", "\u00e9t\u00e9 \u6f22\u5b57\u6f22\u5b57 \u0436"]
    terms = [[" ".join(t[i:i + n]) for n in (1, 2, 3) for i in range(len(t) - n + 1)] for t in texts]
    rows = spark.createDataFrame(list(zip(texts, terms)), "text string, terms array<string>")
    rows = HashingTF(inputCol="terms", outputCol="want", numFeatures=1000).transform(rows)
    found = GramCounts(inputCol="text", outputCol="got", numFeatures=1000).transform(rows).collect()
    assert len(found) == len(texts) and all(r.got == r.want for r in found)
