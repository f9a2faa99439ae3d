"""Write records to gzip WARC files, one member per record, with an index of where each record went.

Tasks write under names of their own, so that a task that runs twice harms
nothing.  The index, which Spark commits, says which of these files count; they
are then moved to their places.  A last mark makes the archive valid.
"""

from __future__ import annotations

import gzip
import posixpath
import re
import sys
import uuid
from datetime import datetime, timezone

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from crawlframes.sources.archive import STORES

# Executors run the writers below without this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def frame_record(version: str, header_lines: list[str], block: bytes) -> bytes:
    """A record as it stands in an uncompressed file."""
    head = "".join(f"{line}\r\n" for line in (version, *header_lines))
    return b"".join([head.encode(), b"\r\n", block, b"\r\n\r\n"])


def file_information(name: str) -> bytes:
    """The warcinfo record that a file starts with."""
    block = f"software: crawlframes\r\nformat: WARC File Format 1.1\r\nisPartOf: {posixpath.dirname(name)}\r\n".encode()
    now = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    return frame_record("WARC/1.1", ["WARC-Type: warcinfo", f"WARC-Record-ID: <urn:uuid:{uuid.uuid4()}>", f"WARC-Date: {now}",
                                     f"WARC-Filename: {posixpath.basename(name)}", "Content-Type: application/warc-fields",
                                     f"Content-Length: {len(block)}"], block)


def open_store(path: str):
    """The file system of a path, and the path within it."""
    from pyarrow.fs import FileSystem, LocalFileSystem
    scheme = path.partition(":")[0] if re.match("[A-Za-z][A-Za-z0-9+.-]*:", path) else "file"
    if scheme == "file":  # Spark writes its paths without escapes
        return LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return FileSystem.from_uri(STORES[scheme] + path[len(scheme):])


def _write_files(folder: str, keep: pa.Schema):
    """Write rows, sorted by out_file and position, to files in `folder`; gives their `keep` columns and places."""
    schema = keep.append(pa.field("written", pa.string())).append(pa.field("out_offset", pa.int64()))

    def run(batches):
        store, inside = open_store(folder)
        store.create_dir(inside, recursive=True)
        name = position = out = written = None
        try:
            for batch in batches:
                kept, places = [], []
                columns = [batch.column(c) for c in ("out_file", "position", "warc_version", "header_lines", "block")]
                for i in range(batch.num_rows):
                    own, place, version, lines, block = (c[i].as_py() for c in columns)
                    if own != name:
                        if out:
                            out.close()
                        name, position, written = own, None, f"{uuid.uuid4().hex}.warc.gz"
                        out = store.open_output_stream(f"{inside}/{written}", compression=None)
                        out.write(gzip.compress(file_information(name)))
                    if place == position:  # a repeated row
                        continue
                    position = place
                    kept.append(i)
                    places.append((written, out.tell()))
                    out.write(gzip.compress(frame_record(version, lines, block)))
                rows = batch.select(keep.names).take(pa.array(kept, pa.int64()))
                files, offsets = zip(*places) if places else ((), ())
                yield pa.RecordBatch.from_arrays([*(c.cast(f.type) for c, f in zip(rows.columns, keep)), pa.array(files, pa.string()),
                                                  pa.array(offsets, pa.int64())], schema=schema)
        finally:
            if out:
                out.close()

    return run


def _move_files(source: str, target: str):
    def run(batches):
        (store, old), (_, new) = open_store(source), open_store(target)
        for batch in batches:
            for written, name in zip(batch.column("written").to_pylist(), batch.column("out_file").to_pylist()):
                store.create_dir(posixpath.dirname(f"{new}/{name}"), recursive=True)
                # Without its source, the file was moved by an earlier attempt of this task.
                if store.get_file_info(f"{old}/{written}").is_file:
                    store.move(f"{old}/{written}", f"{new}/{name}")
                if not store.get_file_info(f"{new}/{name}").is_file:
                    raise FileNotFoundError(f"{new}/{name}")
            yield batch.select(["out_file"])

    return run


def _hadoop(spark: SparkSession, path: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def read_index(spark: SparkSession, target: str) -> DataFrame | None:
    """The index of a finished archive, with whole paths in ``out_file``; None if there is none."""
    store, marks = _hadoop(spark, f"{target}/_finished")
    if not store.exists(marks):
        return None
    run = spark.read.schema("run string").parquet(f"{target}/_finished").agg(F.min("run")).first()[0]
    if run is None:
        return None
    return spark.read.parquet(f"{target}/index-{run}").drop("written").withColumn(
        "out_file", F.concat(F.lit(f"{target}/files-{run}/"), "out_file"))


def write_archives(placed: DataFrame, target: str) -> DataFrame:
    """Write framed records to the files that ``out_file`` names, in the order of ``position``; returns the index.

    ``placed`` has the columns of record tables, ``out_file`` (a relative path)
    and ``position``.  Rows that repeat a position of a file are written once.
    The index has all columns but the record's content, and ``out_offset``, the
    first compressed byte of the record's member.  A finished archive in
    ``target`` is left as it is and its index returned; what a stopped run left
    there is not read.
    """
    spark, target = placed.sparkSession, target.rstrip("/")
    found = read_index(spark, target)
    if found is not None:
        return found
    run = uuid.uuid4().hex[:12]
    parts, files, index = f"{target}/_parts-{run}", f"{target}/files-{run}", f"{target}/index-{run}"
    keep = placed.drop("warc_version", "header_lines", "block")
    schema = keep.schema.simpleString()[len("struct<"):-1]
    rows = placed.repartition("out_file").sortWithinPartitions("out_file", "position")
    rows.mapInArrow(_write_files(parts, to_arrow_schema(keep.schema)), f"{schema},written:string,out_offset:bigint").write.parquet(index)
    moves = spark.read.parquet(index).select("written", "out_file").distinct()
    moves.mapInArrow(_move_files(parts, files), "out_file string").write.format("noop").mode("overwrite").save()
    store, left = _hadoop(spark, parts)
    store.delete(left, True)  # made by this run; holds only files of tasks that ran twice
    spark.createDataFrame([(run,)], "run string").write.mode("append").parquet(f"{target}/_finished")
    return read_index(spark, target)
