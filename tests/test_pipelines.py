"""Pipelines and projections against plain-Python expectations."""

import json

import pyarrow.parquet as pq

import model
from crawlframes.plans import records


def _recs(root, kind):
    return pq.read_table(f"{root}/{kind}_records.parquet").to_pylist()


def test_filters_follow_sql_null_rules(spark, sf001):
    scanned = records.warc_scan(spark, sf001)
    n_null = scanned.where("warcTargetUri is null").count()
    contains = records.filter_contains(spark, sf001, "talvoreki").count()
    negated = records.filter_not(spark, sf001, "talvoreki").count()
    assert contains + negated + n_null == scanned.count()
    assert records.filter_or(spark, sf001).count() == scanned.where(
        "warcType = 'revisit' or warcTargetUri like '%/robots.txt'").count()


def test_filters_survive_reuse_of_loaded_data(spark, sf001):
    df = records.warc_scan(spark, sf001)
    total = df.count()
    responses = df.where("warcType = 'response'").count()
    assert df.count() == total
    assert records.filter_equals(spark, sf001).count() == responses


def test_user_schema_binds_by_name(spark, sf001):
    from pyspark.sql import types as T
    import pytest
    df = records.scan_user_schema(spark, sf001)
    assert df.columns == ["warcDate", "warcId", "pageId", "httpBody", "warcBody"]
    assert df.where("pageId is not null").count() == 0
    bad = T.StructType([T.StructField("warcDate", T.StringType())])
    with pytest.raises(ValueError):
        records.scan_user_schema(spark, sf001, bad)
