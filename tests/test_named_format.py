"""The format ``warc`` and SQL views over it, against the scan of the same records in a table."""

import pytest

from crawlframes.operators.records import scan
from crawlframes.plans.records import with_partition_columns
from crawlframes.schema import HTTP_COLUMNS, RAW_COLUMNS
from crawlframes.sources.datasource import read_options, register


@pytest.fixture(scope="module")
def reader(spark):
    register(spark)
    return lambda **options: spark.read.format("warc").options(**options)


def rows(df):
    return sorted((str(r.asDict(recursive=True)) for r in df.collect()))


def test_format_and_view_equal_the_table(spark, records, folder, reader):
    expected = scan(with_partition_columns(records), RAW_COLUMNS, keep=["crawl", "segment"]).select(*RAW_COLUMNS, "crawl", "segment")
    found = reader().load(folder)
    assert found.dtypes == expected.dtypes and rows(found) == rows(expected)
    spark.sql(f"CREATE OR REPLACE TEMP VIEW archived USING warc OPTIONS (path '{folder}')")
    assert rows(spark.table("archived")) == rows(expected)


@pytest.mark.parametrize("options, how", [
    ({"parseHTTP": "TRUE"}, {}),
    ({"PARSEHTTP": "true", "headersToLowerCase": "true"}, {"lower_header_keys": True}),
    ({"parseHttp": "true", "lenient": "true"}, {"lenient": True}),
    ({"parser": "tolerant"}, {"profile": "tolerant"}),
    ({"parseHTTP": "true", "splitGzip": "true", "splitBytes": "65536"}, {}),
])
def test_options(records, folder, reader, options, how):
    assert rows(reader(**options).load(folder).drop("crawl", "segment")) == rows(scan(records, HTTP_COLUMNS, **how))


def test_user_schema(records, folder, reader):
    found = reader().schema("segment int, httpContentType string, invented long, warcId string").load(folder)
    expected = scan(with_partition_columns(records), ["httpContentType", "warcId"], keep=["segment"])
    assert rows(found) == rows(expected.selectExpr("segment", "httpContentType", "cast(null as long) invented", "warcId"))
    with pytest.raises(Exception, match="warcDate"):
        reader().schema("warcDate string").load(folder).count()


@pytest.mark.parametrize("option", [{"lenient": "yes"}, {"parseHTTP": "1"}, {"parser": "fast"}, {"splitBytes": "0"}, {"splitGzip": ""}])
def test_wrong_values_are_refused(option, folder, reader):
    with pytest.raises(ValueError, match=list(option)[0].lower() if "split" not in str(option).lower() else "split"):
        read_options({"path": folder, **option})
    with pytest.raises(Exception, match="option"):
        reader(**option).load(folder).count()
