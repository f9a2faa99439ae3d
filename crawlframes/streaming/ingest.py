"""Streaming ingest of archive files into the records table, and streaming
hourly capture counts.

The stream's source is a folder where listing rows of newly landed archive
files arrive as Parquet files; Spark's file source takes them in arrival
(modification-time) order and its checkpoint remembers which are done.  Each
micro-batch joins its files' records and writes them with dynamic partition
overwrite under a partition named by the batch id, so a batch re-run after a
stop replaces its own output exactly: every file is ingested once.

Each batch reads the record tables and commits, whatever it holds.  To catch up
with many landed files, let ``files_per_trigger`` grow with their number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crawlframes.functions import urls
from crawlframes.operators.records import KEY, scan
from crawlframes.plans.loading import TABLE_COLUMNS, quarantined, table_rows, tagged_records
from crawlframes.schema import LISTING_SCHEMA


def listing_stream(spark: SparkSession, landing_path: str, files_per_trigger: int = 1) -> DataFrame:
    return spark.readStream.schema(LISTING_SCHEMA).option("maxFilesPerTrigger", files_per_trigger) \
        .parquet(landing_path)


def start_ingest(spark: SparkSession, landing_path: str, records_by_kind: dict[str, DataFrame],
                 table_path: str, quarantine_path: str, checkpoint_path: str, *,
                 files_per_trigger: int = 1, available_now: bool = True) -> StreamingQuery:
    """Start the ingest stream; with ``available_now`` it stops once all landed files are done."""
    records = tagged_records(records_by_kind)

    def ingest(batch: DataFrame, batch_id: int) -> None:
        files = batch.where(F.col("kind").isin(*records_by_kind)).select("file_path", "kind", "crawl", "segment") \
            .withColumn("ingest_batch", F.lit(batch_id).cast("long")).persist()
        # The bounds reach the scan, which passes over row groups of other files; the join is exact.
        low, high = files.agg(F.min("file_path"), F.max("file_path")).first()
        if low is None:
            files.unpersist()
            return
        arrived = records.where(F.col("file_path").between(low, high))
        rows = table_rows(arrived, files, extra=["ingest_batch"])
        rows.select(*TABLE_COLUMNS, "ingest_batch").write.mode("overwrite") \
            .option("partitionOverwriteMode", "dynamic").partitionBy("crawl", "kind", "ingest_batch") \
            .parquet(table_path)
        quarantined(arrived, files, extra=["ingest_batch"]).write.mode("overwrite") \
            .option("partitionOverwriteMode", "dynamic").partitionBy("ingest_batch").parquet(quarantine_path)
        files.unpersist()

    writer = listing_stream(spark, landing_path, files_per_trigger).writeStream.foreachBatch(ingest) \
        .option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def hourly_host_captures(spark: SparkSession, landing_path: str, warc_records: DataFrame, *,
                         late_after: str = "30 days", files_per_trigger: int = 1) -> DataFrame:
    """Streaming DataFrame of capture counts per UTC hour and host.

    Records whose capture time is more than ``late_after`` behind the latest
    capture seen are dropped by the watermark.  Every archive file spans its
    whole crawl, so the delay has to be longer than a crawl takes.
    """
    files = listing_stream(spark, landing_path, files_per_trigger).where(F.col("kind") == "warc") \
        .select("file_path")
    recs = warc_records.join(files, "file_path")
    caps = scan(recs, ["warcType", "warcTargetUri", "warcDate"], keep=KEY)
    caps = caps.where(F.col("warcType").isin("response", "revisit") & urls.is_http_url(F.col("warcTargetUri")))
    caps = caps.withWatermark("warcDate", late_after).dropDuplicatesWithinWatermark(KEY)
    counts = caps.groupBy(F.window("warcDate", "1 hour").alias("w"), urls.host(F.col("warcTargetUri")).alias("host")) \
        .agg(F.count(F.lit(1)).alias("captures"))
    return counts.select(F.col("w.start").alias("hour"), "host", "captures")


def start_hourly_counts(counts: DataFrame, table_path: str, checkpoint_path: str, *,
                        available_now: bool = True) -> StreamingQuery:
    """Write the counts of ``hourly_host_captures`` as they change, open hours included.

    A batch that runs again after a stop appends the same counts again, which
    ``read_hourly_counts`` takes once.  Every partition of the state writes a
    file per batch, so a new stream has at most two for each core; one that goes
    on after a stop keeps those it has.
    """
    writer = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint_path) \
        .foreachBatch(lambda batch, _: batch.write.mode("append").parquet(table_path))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    spark, name = counts.sparkSession, "spark.sql.shuffle.partitions"
    given = spark.conf.get(name)
    spark.conf.set(name, min(int(given), 2 * spark.sparkContext.defaultParallelism))
    try:
        return writer.start()  # the stream copies the session's settings here
    finally:
        spark.conf.set(name, given)


def read_hourly_counts(spark: SparkSession, table_path: str) -> DataFrame:
    """The latest count per hour and host; counts only grow, so it is the greatest."""
    changes = spark.read.schema("hour timestamp, host string, captures long").parquet(table_path)
    return changes.groupBy("hour", "host").agg(F.max("captures").alias("captures"))
