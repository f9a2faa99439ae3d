"""The batch loader where there is little or nothing to load, and where there are many crawls."""

import pytest
from pyspark.sql import functions as F

from crawlframes.operators.records import KEY
from crawlframes.plans import loading
from crawlframes.plans.loading import KINDS, TABLE_COLUMNS, load_archives, quarantined, table_rows
from crawlframes.sources.tables import read_listing, read_records


def test_loads_without_rows_and_then_the_rest(spark, odd, tmp_path):
    listing = read_listing(spark, odd)
    kinds = {k: read_records(spark, odd, k) for k in KINDS}
    paths = f"{tmp_path}/table", f"{tmp_path}/quarantine"
    empty = load_archives(spark, listing.limit(0), kinds, *paths)
    assert empty.count() == 0 and empty.columns == TABLE_COLUMNS
    # Files whose records are all invalid leave an empty table and a full quarantine.
    invalid = {k: df.withColumn("warc_version", F.lit("WARC/0.17")) for k, df in kinds.items()}
    bad = load_archives(spark, listing, invalid, f"{tmp_path}/bad", f"{tmp_path}/bad-quarantine")
    assert bad.count() == 0 and spark.read.parquet(f"{tmp_path}/bad-quarantine").count() > 0
    loaded = load_archives(spark, listing, kinds, *paths)
    assert loaded.dtypes == empty.dtypes and loaded.count() == loaded.select(*KEY).distinct().count() > 0


def test_many_crawls_are_written_in_few_files(spark, tmp_path):
    # Records made up for the test: one file with 40 of them for each of 30 crawls.
    head = F.array(*map(F.lit, ("WARC-Record-ID: <urn:made:up>", "WARC-Type: resource", "WARC-Date: 2024-08-19T00:00:00Z")))
    path = F.format_string("crawl=%02d/part.warc", F.col("id") % 30)
    records = spark.range(1200).select(path.alias("file_path"), F.col("id").alias("record_offset"), F.lit("WARC/1.0").alias("warc_version"),
                                       head.alias("header_lines"), F.lit(b"made up").alias("block"), F.lit("warc").alias("kind"))
    files = spark.range(30).select(path.alias("file_path"), F.lit("warc").alias("kind"), F.col("id").cast("string").alias("crawl"),
                                   F.lit(0).alias("segment"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        table_rows(records, files).write.partitionBy("crawl").parquet(f"{tmp_path}/table")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert spark.read.parquet(f"{tmp_path}/table").count() == 1200
    assert len(list(tmp_path.glob("table/crawl=*/*.parquet"))) <= 30 + 8


def made_up_records(spark, rows):
    """WARC records made up for the test, from rows of file path, offset and version."""
    head = F.array(F.lit("WARC-Record-ID: <urn:made:up>"), F.lit("WARC-Type: resource"), F.lit("WARC-Date: 2024-08-19T00:00:00Z"))
    return spark.createDataFrame(rows, "file_path string, record_offset long, warc_version string").select(
        "*", head.alias("header_lines"), F.lit(b"made up").alias("block"))


def test_quarantine_is_found_in_one_pass(spark, tmp_path):
    rows = [("a", 0, "WARC/1.0"), ("a", 7, "WARC/9"), ("a", 7, "WARC/9"), ("a", None, "WARC/9"), (None, 7, "WARC/9"), ("a", 8, None),
            ("b", 7, "WARC/8"), ("unlisted", 7, "WARC/9")]
    made_up_records(spark, rows).withColumn("kind", F.lit("warc")).write.parquet(f"{tmp_path}/records")
    files = spark.createDataFrame([("a", "warc", 1), ("b", "warc", 2), ("empty", "warc", 3)], "file_path string, kind string, load_bucket int")
    found = quarantined(spark.read.parquet(f"{tmp_path}/records"), files, extra=["load_bucket"])
    assert found.columns == [*KEY, "reason", "warc_version", "load_bucket"]
    # A missing version is no wrong version, and records without a key can't be listed.
    assert sorted(map(tuple, found.collect())) == [("a", 7, "bad_version", "WARC/9", 1), ("b", 7, "bad_version", "WARC/8", 2)]
    assert found._jdf.queryExecution().optimizedPlan().toString().count("parquet") == 1


def test_one_quarantine_pass_serves_all_waves_also_after_a_stop(spark, tmp_path, monkeypatch):
    rows = [(f"file-{i}", at, version) for i in range(6) for at, version in ((0, "WARC/1.0"), (7, "WARC/9"))]
    records = made_up_records(spark, rows)
    listing = spark.createDataFrame([(f"file-{i}", "warc", "one", 0) for i in range(6)], "file_path string, kind string, crawl string, segment int")
    passes, waves, find, write = [], [], loading.quarantined, loading.table_rows

    def stopping(*args, **more):
        waves.append(args)
        if len(waves) == 2:
            raise InterruptedError
        return write(*args, **more)

    monkeypatch.setattr(loading, "quarantined", lambda *args, **more: passes.append(args) or find(*args, **more))
    monkeypatch.setattr(loading, "table_rows", stopping)
    load = lambda: load_archives(spark, listing, {"warc": records}, f"{tmp_path}/table", f"{tmp_path}/quarantine", buckets_per_wave=2)
    with pytest.raises(InterruptedError):
        load()
    loaded = load()
    assert sorted(map(tuple, loaded.select(*KEY).collect())) == [(f"file-{i}", 0) for i in range(6)]
    bad = spark.read.parquet(f"{tmp_path}/quarantine").select(*KEY)
    assert sorted(map(tuple, bad.collect())) == [(f"file-{i}", 7) for i in range(6)]
    assert len(passes) == 2 < len(waves)  # one for each call
