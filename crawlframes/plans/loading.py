"""Restartable loaders: archive records into a partitioned table, and an
upsert of records keyed by record identifier.

Both write only through Spark's writers.  The batch loader assigns every
listed file to a hash bucket.  It first lists the invalid records of all buckets
to load, then rewrites whole buckets with dynamic partition overwrite and
records their files in a ledger; a restart skips buckets whose files are all in
the ledger and rewrites any other bucket completely, so a stop at any point
leaves no row twice and none missing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crawlframes.operators.records import KEY, quarantine, scan
from crawlframes.schema import RAW_COLUMNS, RAW_FIELDS
from crawlframes.session import require_checkpoint_dir
from crawlframes.sources.tables import read_listing, read_records

KINDS = ("warc", "wet", "wat")
TABLE_SCHEMA = T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("crawl", T.StringType()), T.StructField("segment", T.IntegerType()),
    T.StructField("file_path", T.StringType()), T.StructField("record_offset", T.LongType()), *RAW_FIELDS])
TABLE_COLUMNS = TABLE_SCHEMA.names


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def work_folder(spark: SparkSession, name: str) -> str:
    """A new folder under the session's shared checkpoint folder."""
    import uuid
    base = require_checkpoint_dir(spark).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex[:12]}"


def tagged_records(records_by_kind: dict[str, DataFrame]) -> DataFrame:
    parts = [df.withColumn("kind", F.lit(kind)) for kind, df in records_by_kind.items()]
    return reduce(DataFrame.unionByName, parts)


def table_rows(records: DataFrame, files: DataFrame, extra=()) -> DataFrame:
    """Valid records of the given files, one per record key, with the files' listing columns.

    Tasks hold neighbouring records, not some of every file, so that a table partitioned
    by listing columns is written in few files, however many partitions it has.
    """
    recs = records.join(files, ["file_path", "kind"], "inner").repartitionByRange(*KEY)
    rows = scan(recs, RAW_COLUMNS, keep=["kind", "crawl", "segment", "file_path", "record_offset", *extra])
    return rows.dropDuplicates(KEY)


def quarantined(records: DataFrame, files: DataFrame, extra=()) -> DataFrame:
    """Invalid records of the given files, one per record key, with the ``extra`` columns of their files."""
    recs = records.join(files, ["file_path", "kind"], "inner").where(F.col("record_offset").isNotNull())
    return quarantine(recs, keep=extra).dropDuplicates(KEY)


def load_archives(spark: SparkSession, listing: DataFrame, records_by_kind: dict[str, DataFrame],
                  table_path: str, quarantine_path: str, *, buckets: int = 64,
                  buckets_per_wave: int = 16) -> DataFrame:
    """Load all listed WARC, WET and WAT files into ``table_path``, partitioned by crawl and kind."""
    ledger_path = table_path.rstrip("/") + "_ledger"
    files = listing.where(F.col("kind").isin(*KINDS)).select("file_path", "kind", "crawl", "segment") \
        .withColumn("load_bucket", F.pmod(F.xxhash64("file_path"), F.lit(buckets)).cast("int"))
    if path_exists(spark, ledger_path):
        # With its schema given, a ledger folder without files yet reads as empty.
        done = spark.read.schema("file_path string, load_bucket int").parquet(ledger_path).select("file_path").distinct()
        pending = files.join(done, "file_path", "left_anti")
    else:
        pending = files
    todo = sorted(r[0] for r in pending.select("load_bucket").distinct().collect())
    records = tagged_records(records_by_kind)
    if todo:
        # Headers alone tell which records are invalid, so one pass serves all waves. A restart lists those of its own buckets again.
        quarantined(records, files.where(F.col("load_bucket").isin(*todo)), extra=["load_bucket"]).write.mode("overwrite") \
            .option("partitionOverwriteMode", "dynamic").partitionBy("load_bucket").parquet(quarantine_path)
    for i in range(0, len(todo), buckets_per_wave):
        wave = todo[i:i + buckets_per_wave]
        wave_files = files.where(F.col("load_bucket").isin(*wave))
        rows = table_rows(records, wave_files, extra=["load_bucket"])
        rows.select(*TABLE_COLUMNS, "load_bucket").write.mode("overwrite") \
            .option("partitionOverwriteMode", "dynamic").partitionBy("crawl", "kind", "load_bucket") \
            .parquet(table_path)
        wave_files.select("file_path", "load_bucket").write.mode("append").parquet(ledger_path)
    return read_loaded(spark, table_path)


def read_loaded(spark: SparkSession, table_path: str) -> DataFrame:
    """The loaded table; it has its columns even while it has no rows or folder."""
    if not path_exists(spark, table_path):
        return spark.createDataFrame([], TABLE_SCHEMA)
    return spark.read.schema(TABLE_SCHEMA).parquet(table_path).select(*TABLE_COLUMNS)


def archive_to_table(spark: SparkSession, root: str, table_path: str | None = None,
                     quarantine_path: str | None = None) -> DataFrame:
    """Load the listed archives of ``root`` into a records table (by default a new folder
    under the session's checkpoint folder) and return the table."""
    table_path = table_path or work_folder(spark, "records")
    quarantine_path = quarantine_path or table_path.rstrip("/") + "_quarantine"
    kinds = {k: read_records(spark, root, k) for k in KINDS}
    return load_archives(spark, read_listing(spark, root), kinds, table_path, quarantine_path)


# ---- upsert by record identifier ------------------------------------------

UPSERT_COLUMNS = ["warcId", "warcType", "warcTargetUri", "warcDate", "file_path", "record_offset"]


def _committed_versions(spark: SparkSession, table_path: str) -> list[int]:
    marks = f"{table_path}/_commits"
    if not path_exists(spark, marks):
        return []
    return sorted(r[0] for r in spark.read.schema("version int").parquet(marks).select("version").collect())


def upsert_records(spark: SparkSession, listing: DataFrame, warc_records: DataFrame, table_path: str) -> DataFrame:
    """Merge WARC records into a table keyed by warcId; later files replace earlier ones.

    Files merge in (modified_at, file_path) order and records within a file by
    offset, so the row kept per identifier is the greatest (modified_at,
    file_path, record_offset).  All files that are not in the table yet merge at
    once, since the order does not matter to a maximum.  A run writes a new table
    version and then a commit mark; a stop before the mark leaves the previous version current,
    and merging a file again changes nothing because the merge is a maximum.
    """
    versions = _committed_versions(spark, table_path)
    current = spark.read.parquet(f"{table_path}/v={versions[-1]}") if versions else None
    merged = spark.read.parquet(f"{table_path}/files_v={versions[-1]}") if versions else None
    files = listing.where(F.col("kind") == "warc").select("file_path", "modified_at")
    pending = files if merged is None else files.join(merged, "file_path", "left_anti")
    if not pending.isEmpty():
        rows = scan(warc_records.join(pending, "file_path"), ["warcId", "warcType", "warcTargetUri", "warcDate"],
                    keep=["file_path", "record_offset", "modified_at"])
        latest = F.struct("modified_at", "file_path", "record_offset", "warcType", "warcTargetUri", "warcDate").alias("r")
        rows = rows.select("warcId", latest)
        if current is not None:
            rows = rows.unionByName(current.select("warcId", latest))
        version = versions[-1] + 1 if versions else 1
        rows.groupBy("warcId").agg(F.max("r").alias("r")).select("warcId", "r.*").write.mode("overwrite").parquet(
            f"{table_path}/v={version}")
        done = pending.select("file_path")
        (done if merged is None else done.union(merged)).write.mode("overwrite").parquet(f"{table_path}/files_v={version}")
        spark.createDataFrame([(version,)], "version int").write.mode("append").parquet(f"{table_path}/_commits")
        current = spark.read.parquet(f"{table_path}/v={version}")
    if current is None:
        return spark.createDataFrame([], "warcId string, warcType string, warcTargetUri string, "
                                         "warcDate timestamp, file_path string, record_offset bigint")
    return current.select(*UPSERT_COLUMNS)


def record_upsert(spark: SparkSession, root: str, table_path: str | None = None) -> DataFrame:
    """Merge the listed WARC files of ``root`` into a record-ID-keyed table."""
    table_path = table_path or work_folder(spark, "upsert")
    return upsert_records(spark, read_listing(spark, root), read_records(spark, root, "warc"), table_path)
