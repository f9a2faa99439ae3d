import gzip
import os
import sys
import tempfile
from itertools import groupby

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from model import framed
from crawlframes.operators.records import KEY
from crawlframes.sources.tables import read_records


@pytest.fixture(scope="session")
def data_dir():
    root = os.environ["TEST_DATA_DIR"]
    return root


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[*]")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.driver.memory", "6g")
               .config("spark.sql.session.timeZone", "UTC")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def sf001(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_dir):
    return os.path.join(data_dir, "odd")


@pytest.fixture(scope="session")
def records(spark, odd):
    """Distinct WARC records of the small table with damaged rows."""
    return read_records(spark, odd, "warc").dropDuplicates(KEY).cache()


@pytest.fixture(scope="session")
def folder(records, tmp_path_factory):
    """These records in archive files below crawl= and segment= folders, every other one compressed record by record."""
    root = tmp_path_factory.mktemp("archives")
    rows = sorted(records.collect(), key=lambda r: (r.file_path, r.record_offset))
    for i, (path, own) in enumerate(groupby(rows, key=lambda r: r.file_path)):
        file = root / os.path.dirname(path) / (f"{i}.warc.gz" if i % 2 else f"{i}.warc")
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_bytes(b"".join(gzip.compress(framed(r), mtime=0) if i % 2 else framed(r) for r in own))
    return str(root)
