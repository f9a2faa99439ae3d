"""Read WARC, WET and WAT archive files into framed records.

``read_archive_records`` lists files with Spark's ``binaryFile`` source without
loading their content, so globs, recursive lookup, modification-time filters
and ``key=value`` partition discovery come from Spark.  Partition predicates
are applied to that listing, so files in excluded directories are never
opened.  Splittable files are cut into byte ranges; each range is read by one
task in ``mapInArrow``, and archive bytes never pass through the driver.

A record belongs to the range holding its first byte (for member-split gzip:
the first byte of its gzip member).  A first pass reads only record headers
(or inflates members) to find where each range's records start and where its
last record ends; a Spark window then checks that every range starts exactly
where the previous one's records end, and files in which one does not are gone
through in order.  That pass also yields each range's
uncompressed offset, so records keep their position in the uncompressed file.

The output has the framed-record columns of ``crawlframes.schema.RECORD_SCHEMA``
plus any partition columns, and feeds ``crawlframes.operators.records.scan``.
"""

from __future__ import annotations

import bz2
import io
import re
import sys
import zlib
from collections.abc import Callable, Mapping
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crawlframes.sources.values import Record, Test

# Executors run the readers below without this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CODECS = {".gz": "gzip", ".bz2": "bzip2", ".deflate": "deflate", ".zst": "zstd", ".zstd": "zstd"}
SCAN_SIZE = 1 << 16
#: A record head that goes on for longer is taken for damage.
MOST_HEAD = 1 << 24

RECORD_FIELDS = [
    ("file_path", pa.string()), ("record_offset", pa.int64()), ("warc_version", pa.string()),
    ("header_lines", pa.list_(pa.string())), ("block", pa.binary()),
]
RECORD_SPARK = "file_path string, record_offset bigint, warc_version string, header_lines array<string>, block binary"
BOUNDARY_SPARK = "split_id bigint, first bigint, chain_end bigint, inflated bigint, error string"
SKIPPED_SPARK = "file_path string, records bigint, reason string"


class ArchiveError(Exception):
    pass


def codec_of(path: str) -> str:
    for ext, codec in CODECS.items():
        if path.lower().endswith(ext):
            return codec
    return "none"


#: Stores that tasks read ranges from with ``pyarrow.fs``, and its names for them.
STORES = {"s3": "s3", "s3a": "s3", "s3n": "s3", "gs": "gs", "abfs": "abfs", "abfss": "abfss", "hdfs": "hdfs"}
#: Bytes of one request to a store.
REQUEST_SIZE = 1 << 20


def open_archive(path: str, openers: Mapping[str, Callable]):
    """A seekable file: from the opener of its scheme, from the local file system, or from a store."""
    scheme = path.partition(":")[0] if re.match("[A-Za-z][A-Za-z0-9+.-]*:", path) else "file"
    if opener := openers.get(scheme):
        return opener(path)
    if scheme == "file":  # Spark writes its paths without escapes
        return open("/" + path.removeprefix("file:").lstrip("/"), "rb")
    from pyarrow.fs import FileSystem
    store, inner = FileSystem.from_uri(STORES[scheme] + path[len(scheme):])
    return io.BufferedReader(store.open_input_file(inner), REQUEST_SIZE)


class Selection(NamedTuple):
    """Which records are built, and how much of their blocks: "whole", the "head" of an HTTP message, or "none"."""

    where: Test | None = None
    blocks: str = "whole"
    tolerant: bool = False


class _Bytes:
    """Bytes of a file in reading order, holding little more than the record at hand.

    ``read`` returns the next piece, empty at the end.  An error met while
    reading waits until the bytes before it have been used.
    """

    def __init__(self, read, seek=None, at: int = 0):
        self.read, self.seek, self.at = read, seek, at
        self.data, self.ended, self.error = b"", False, None

    def fill(self, count: int) -> bool:
        """Have ``count`` bytes at hand, if there are as many."""
        pieces, have = [self.data], len(self.data)
        while have < count and not self.ended:
            try:
                piece = self.read()
            except Exception as exc:
                piece, self.error = b"", exc
            self.ended = not piece
            pieces.append(piece)
            have += len(piece)
        self.data = b"".join(pieces)
        return have >= count

    def take(self, count: int) -> bytes:
        out, self.data = self.data[:count], self.data[count:]
        self.at += len(out)
        return out

    def skip(self, count: int) -> None:
        if count <= len(self.data):
            self.data = self.data[count:]
            self.at += count
            return
        if self.seek and count > len(self.data):
            self.at += count
            self.data = b""
            self.seek(self.at)
            return
        while count and (self.data or self.fill(1)):
            count -= len(self.take(count))

    def to_version_line(self) -> bool:
        """Move to the next line that starts like a record; False if there is none."""
        fresh = True
        while self.fill(6):
            found = 0 if fresh and self.data.startswith(b"WARC/") else self.data.find(b"\nWARC/") + 1
            if found or fresh and self.data.startswith(b"WARC/"):
                self.take(found)
                return True
            self.take(max(1, len(self.data) - 5))
            fresh = False
            self.fill(SCAN_SIZE)
        return False


def _plain(f, start: int = 0) -> _Bytes:
    f.seek(start)
    return _Bytes(lambda: f.read(SCAN_SIZE), f.seek, start)


def _head(data: bytes, lenient: bool):
    """(version, header lines, Content-Length, bytes used) of a record head; None if it is not complete."""
    if not data.startswith(b"WARC/"[:len(data)]):
        raise ArchiveError("no record starts here")
    end = data.find(b"\r\n\r\n")
    used = end + 4
    if lenient and 0 <= (bare := data.find(b"\n\n")) and (end < 0 or bare < end):
        end, used = bare, bare + 2
    if end < 0:
        if len(data) > MOST_HEAD:
            raise ArchiveError("the record head does not end")
        return None
    lines = data[:end].split(b"\n")
    if not lenient and any(not line.endswith(b"\r") for line in lines[:-1]):
        raise ArchiveError("a header line does not end in CRLF")
    version, *lines = (line.removesuffix(b"\r").decode("utf-8", "replace") for line in lines)
    for line in lines:
        name, colon, value = line.partition(":")
        if colon and name.strip().lower() == "content-length" and value.strip().isdecimal():
            return version, lines, int(value), used
    raise ArchiveError("the record has no usable Content-Length")


def _read_block(src: _Bytes, length: int, whole: bool) -> bytes:
    """The block at hand, or as much of it as holds the head of an HTTP message; it stays to be skipped."""
    if whole:
        if not src.fill(length):
            raise src.error or ArchiveError("the last record is cut off")
        return src.data[:length]
    size = min(length, 1 << 12)
    while True:
        src.fill(size)
        end = src.data.find(b"\r\n\r\n", 0, size)
        if end >= 0 or size == length or src.ended:
            return src.data[:end + 4 if end >= 0 else size]
        size = min(length, 4 * size)


def _next_record(src: _Bytes, lenient: bool, chosen: Selection | None):
    """(offset, version, header lines, block) of the record at hand; None at the end of the data.

    Without a selection blocks are passed over.  A record that is not selected gives an empty tuple.
    """
    while (found := _head(src.data, lenient) if src.fill(1) else None) is None:
        if not src.fill(len(src.data) + SCAN_SIZE) and src.ended:
            if not src.data:
                if src.error:
                    raise src.error
                return None
            if (found := _head(src.data, lenient)) is None:
                raise src.error or ArchiveError("the last record is cut off")
            break
    version, lines, length, used = found
    offset = src.at
    src.take(used)
    out = offset, version, lines, None
    if chosen:
        block = partial(_read_block, src, length)
        if chosen.where and not chosen.where.holds(Record(version, lines, block, chosen.tolerant)):
            out = ()
        elif chosen.blocks != "none":
            out = offset, version, lines, block(chosen.blocks == "whole")
    src.skip(length)
    if src.fill(4) and src.data.startswith(b"\r\n\r\n"):
        src.take(4)
    elif not lenient:
        raise src.error or ArchiveError("the block is longer or shorter than its Content-Length")
    elif not src.to_version_line():
        src.take(len(src.data))
    return out


def _records(src: _Bytes, end: int | None, lenient: bool, chosen: Selection | None):
    """Selected records that start before ``end``."""
    while end is None or src.at < end:
        try:
            record = _next_record(src, lenient, chosen)
        except ArchiveError as exc:
            raise ArchiveError(f"{exc}, at offset {src.at}") from exc
        if record is None:
            return
        if record:
            yield record


def _first_record(f, start: int, end: int, lenient: bool) -> int | None:
    """Offset of the first line in [start, end) that starts a record which another one or the end follows."""
    src = _plain(f, max(0, start - 1))
    if start:
        src.fill(1)
        if src.take(1) != b"\n" and not _next_line(src):
            return None
    while src.to_version_line() and src.at < end:
        at = src.at
        trial = _plain(f, at)
        try:
            _next_record(trial, lenient, None)
            if not trial.fill(5) and not trial.data or trial.data.startswith(b"WARC/"):
                return at
        except ArchiveError:
            pass
        src = _plain(f, at)
        src.fill(5)
        src.take(5)
        if not _next_line(src):
            return None
    return None


def _next_line(src: _Bytes) -> bool:
    while src.fill(1):
        found = src.data.find(b"\n")
        src.take(found + 1 if found >= 0 else len(src.data))
        if found >= 0:
            return True
    return False


def _inflate(inflater, data: bytes) -> tuple[bytes, Exception | None]:
    """What ``data`` inflates to; before damage, byte by byte."""
    saved = inflater.copy()
    try:
        return inflater.decompress(data), None
    except zlib.error as exc:
        out = []
        try:
            for i in range(len(data)):
                out.append(saved.decompress(data[i:i + 1]))
        except zlib.error:
            pass
        return b"".join(out), exc


class _Member:
    """One gzip member from ``start`` on; ``end`` is known once it is read."""

    def __init__(self, f, start: int):
        self.f, self.end, self.at, self.size = f, None, start, 0
        self.inflater, self.error = zlib.decompressobj(31), None

    def read(self) -> bytes:
        while self.end is None:
            if self.error:
                raise self.error
            self.f.seek(self.at)
            data = self.f.read(SCAN_SIZE)
            if not data:
                raise EOFError("the gzip member is cut off")
            piece, self.error = _inflate(self.inflater, data)
            self.at += len(data)
            if self.inflater.eof:
                self.end = self.at - len(self.inflater.unused_data)
            if piece:
                self.size += len(piece)
                return piece
        return b""


def _member_starts(f, start: int, end: int):
    """Places in [start, end) where a gzip member with a record may start."""
    at = start
    while at < end:
        f.seek(at)
        data = f.read(SCAN_SIZE + 2)
        found = data.find(b"\x1f\x8b\x08")
        if found < 0 or at + found >= end:
            if found >= 0 or len(data) <= 2:
                return
            at += len(data) - 2
            continue
        at += found
        trial = _Bytes(_Member(f, at).read)
        if trial.fill(5) and trial.data.startswith(b"WARC/"):
            yield at
        at += 1


def _members(f, start: int, end: int):
    """Members that start in [start, end), one after the other; each is to be read before the next."""
    while start < end:
        f.seek(start)
        if not f.read(1):
            return
        member = _Member(f, start)
        yield member
        while member.read():
            pass
        start = member.end


def _decoded(f, codec: str):
    """Pieces of a compressed file; what comes before damage is handed on first."""
    if codec == "gzip":
        for member in _members(f, 0, sys.maxsize):
            while piece := member.read():
                yield piece
    elif codec == "deflate":
        inflater = zlib.decompressobj()
        while data := f.read(SCAN_SIZE):
            piece, error = _inflate(inflater, data)
            yield piece
            if error:
                raise error
        if not inflater.eof:
            raise EOFError("the deflate data is cut off")
    else:
        if codec == "zstd":
            import zstandard
            stream = zstandard.ZstdDecompressor().stream_reader(f, read_across_frames=True)
        else:
            stream = bz2.BZ2File(f)
        while piece := stream.read(SCAN_SIZE):
            yield piece


def _stream(f, codec: str) -> _Bytes:
    pieces = (piece for piece in _decoded(f, codec) if piece)
    return _Bytes(lambda: next(pieces, b""))


def _records_of(split: dict, lenient: bool, chosen: Selection | None, openers: Mapping[str, Callable]):
    """The split's records: (offset in the uncompressed file, version, header lines, block)."""
    content = split.get("content")
    with io.BytesIO(content) if content is not None else open_archive(split["path"], openers) as f:
        if split["mode"] == "plain":
            if split["first"] is not None:
                src = _plain(f, split["first"])
                if split["first"] or src.to_version_line():
                    yield from _records(src, split["end"], lenient, chosen)
        elif split["mode"] == "members":
            base = split["base"]
            for member in _members(f, split["first"], split["end"]) if split["first"] is not None else ():
                for at, *record in _records(_Bytes(member.read), None, lenient, chosen):
                    yield base + at, *record
                base += member.size
        else:
            src = _stream(f, split["mode"])
            if src.to_version_line():
                yield from _records(src, None, lenient, chosen)
            elif src.error:
                raise src.error


def _skip(exc: Exception, ignore_corrupt: bool, ignore_missing: bool) -> bool:
    if isinstance(exc, FileNotFoundError):
        return ignore_missing
    damaged = isinstance(exc, (ArchiveError, OSError, EOFError, zlib.error, ValueError)) or type(exc).__name__ == "ZstdError"
    return ignore_corrupt and damaged


def make_reader(lenient: bool, ignore_corrupt: bool, ignore_missing: bool, extra: list, chosen: Selection = Selection(),
                openers: Mapping[str, Callable] = {}, batch_bytes: int = 4 << 20):
    """The mapInArrow function reading split rows into framed records.

    ``extra`` lists (name, arrow type) of split columns copied onto each record,
    such as partition values.  Batches are flushed by size, not row count.
    """
    fields = RECORD_FIELDS + list(extra)
    schema = pa.schema(fields)

    def read(batches):
        rows, size = [], 0
        for batch in batches:
            for split in batch.to_pylist():
                more = {name: split[name] for name, _ in extra}
                try:
                    for pos, version, lines, block in _records_of(split, lenient, chosen, openers):
                        rows.append({"file_path": split["file_path"], "record_offset": pos, "warc_version": version,
                                     "header_lines": lines, "block": block} | more)
                        size += len(block or b"") + 64 * len(lines) + sum(map(len, lines)) + 512
                        if size >= batch_bytes:
                            yield pa.RecordBatch.from_pylist(rows, schema=schema)
                            rows, size = [], 0
                except Exception as exc:
                    if not _skip(exc, ignore_corrupt, ignore_missing):
                        raise ArchiveError(f"cannot read {split['path']}: {exc}") from exc
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema=schema)

    return read


def make_damage_report(lenient: bool, openers: Mapping[str, Callable] = {}):
    """The mapInArrow function naming each split that cannot be read to its end, and why."""

    def read(batches):
        for batch in batches:
            for split in batch.to_pylist():
                count = 0
                try:
                    for _ in _records_of(split, lenient, None, openers):
                        count += 1
                except Exception as exc:
                    if not _skip(exc, True, True):
                        raise
                    yield pa.RecordBatch.from_pydict({"file_path": [split["file_path"]], "records": [count],
                                                      "reason": [str(exc)]})

    return read


def _bounds(f, split: dict, lenient: bool, first: int | None) -> dict:
    """Where a range's first record (or member) starts, where its last one ends, and its inflated size."""
    if first is None:
        return {"first": None, "chain_end": None, "inflated": 0}
    if split["mode"] == "plain":
        src = _plain(f, first)
        for _ in _records(src, split["end"], lenient, None) if first or src.to_version_line() else ():
            pass
        return {"first": first, "chain_end": src.at, "inflated": 0}
    end, size = first, 0
    for member in _members(f, first, split["end"]):
        while member.read():
            pass
        end, size = member.end, size + member.size
    return {"first": first, "chain_end": end, "inflated": size}


def make_boundary_scan(lenient: bool, ignore_corrupt: bool, ignore_missing: bool,
                       openers: Mapping[str, Callable] = {}, in_order: bool = False):
    """The mapInArrow function finding each range's bounds.

    Ranges are looked at on their own; with ``in_order`` a row holds all ranges
    of a file, and each starts where the records of the one before end.
    """
    schema = pa.schema([("split_id", pa.int64()), ("first", pa.int64()), ("chain_end", pa.int64()),
                        ("inflated", pa.int64()), ("error", pa.string())])

    def scan(batches):
        for row in (row for batch in batches for row in batch.to_pylist()):
            end = 0
            for split in row["splits"] if in_order else [row]:
                try:
                    with open_archive(split["path"], openers) as f:
                        if in_order:
                            first = end if end < split["end"] else None
                        elif split["start"] == 0:
                            first = 0
                        elif split["mode"] == "plain":
                            first = _first_record(f, split["start"], split["end"], lenient)
                        else:
                            first = next(_member_starts(f, split["start"], split["end"]), None)
                        found = _bounds(f, split, lenient, first) | {"error": None}
                        end = found["chain_end"] or end
                except Exception as exc:
                    # A range that starts at a false record is mended by the scan in order.
                    if in_order and not _skip(exc, ignore_corrupt, ignore_missing):
                        raise ArchiveError(f"cannot read {split['path']}: {exc}") from exc
                    found = {"first": first if in_order else None, "chain_end": None, "inflated": 0, "error": str(exc)}
                    end = sys.maxsize
                yield pa.RecordBatch.from_pylist([{"split_id": split["split_id"]} | found], schema=schema)

    return scan


def _session_wall_time(spark: SparkSession, when) -> str:
    """An instant as wall-clock text in the session time zone, the form Spark's file filters take."""
    from datetime import datetime
    from zoneinfo import ZoneInfo
    if isinstance(when, str):
        if not when.endswith("Z") and "+" not in when[10:]:
            return when
        when = datetime.fromisoformat(when.replace("Z", "+00:00"))
    tz = ZoneInfo(spark.conf.get("spark.sql.session.timeZone"))
    return when.astimezone(tz).strftime("%Y-%m-%dT%H:%M:%S")


def list_archives(spark: SparkSession, paths, *, path_glob: str | None = None, recursive: bool = False,
                  modified_before=None, modified_after=None, ignore_missing: bool = False,
                  content: bool = False) -> DataFrame:
    """File listing (path, length, modificationTime, partition columns), without file content unless asked for.

    Modification-time bounds may be aware datetimes or ISO text ending in Z.
    """
    reader = spark.read.format("binaryFile")
    if path_glob:
        reader = reader.option("pathGlobFilter", path_glob)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    if modified_before:
        reader = reader.option("modifiedBefore", _session_wall_time(spark, modified_before))
    if modified_after:
        reader = reader.option("modifiedAfter", _session_wall_time(spark, modified_after))
    if ignore_missing:
        reader = reader.option("ignoreMissingFiles", "true")
    if isinstance(paths, str):
        paths = [paths]
    listing = reader.load(list(dict.fromkeys(paths)))
    return listing if content else listing.drop("content").dropDuplicates(["path"])


def read_archive_records(
    spark: SparkSession,
    paths,
    *,
    split_bytes: int | None = None,
    split_gzip: bool = False,
    lenient: bool = False,
    where: Test | None = None,
    blocks: str = "whole",
    tolerant: bool = False,
    openers: Mapping[str, Callable] | None = None,
    ignore_corrupt_files: bool = False,
    ignore_missing_files: bool = False,
    partition_where: Column | None = None,
    path_glob: str | None = None,
    recursive: bool = False,
    modified_before=None,
    modified_after=None,
    relative_to: str | None = None,
    listing: DataFrame | None = None,
    report_damage: bool = False,
) -> DataFrame:
    """Framed records of archive files, one row per record.

    ``split_bytes`` cuts uncompressed files (and, with ``split_gzip``, files of
    concatenated gzip members) into ranges; it defaults to
    ``spark.sql.files.maxPartitionBytes`` and 0 reads every file whole.
    ``where`` (see ``crawlframes.sources.values``) is tested on each record's head
    before its block is read; ``tolerant`` says which records have HTTP columns
    in it.  ``blocks`` may be "head", to read only as far as the head of an HTTP
    message goes, or "none", which leaves blocks null; what is not needed is skipped.
    ``relative_to`` turns ``file_path`` into a path relative to that root.
    ``listing`` may supply a file listing made earlier by ``list_archives``.
    ``report_damage`` returns, instead of records, a row for each file that is
    missing or damaged: file_path, the records before the damage, and the reason.

    Tasks open the files and read only their ranges: local ones, those in the
    stores of ``STORES``, and those of a scheme for which ``openers`` has a
    function from a path to a seekable binary file.  Stores take their access
    keys from the environment of the executors.  Files of other schemes, and of
    those whose opener is None, are read whole by Spark itself.
    """
    if split_bytes is None:
        size = spark.conf.get("spark.sql.files.maxPartitionBytes")
        split_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(size)
    select = dict(path_glob=path_glob, recursive=recursive, modified_before=modified_before,
                  modified_after=modified_after, ignore_missing=ignore_missing_files)
    if listing is None:
        listing = list_archives(spark, paths, **select)
        opened = {"file", *STORES, *(openers or {})} - {scheme for scheme, opener in (openers or {}).items() if opener is None}
        if not listing.where(~F.substring_index("path", ":", 1).isin(*opened)).isEmpty():
            listing, split_bytes = list_archives(spark, paths, content=True, **select), 0
    if partition_where is not None:
        listing = listing.where(partition_where)
    stored = [c for c in listing.columns if c == "content"]
    part_cols = [c for c in listing.columns if c not in ("path", "modificationTime", "length", "content")]
    low = F.lower(F.col("path"))
    codec = F.lit("none")
    for ending, name in CODECS.items():
        codec = F.when(low.endswith(ending), name).otherwise(codec)
    can_split = (codec == "none") | (codec == "gzip") & F.lit(bool(split_gzip))
    step = max(int(split_bytes), 1)
    cut = can_split & F.lit(split_bytes > 0) & (F.col("length") > step)
    zero = F.lit(0).cast("long")
    starts = F.when(cut, F.sequence(zero, F.col("length") - 1, F.lit(step).cast("long"))).otherwise(F.array(zero))
    file_path = F.col("path")
    if relative_to is not None:
        root = relative_to.rstrip("/") + "/"
        if root.startswith("/"):
            root = "file:" + root
        file_path = F.regexp_replace(F.col("path"), "^" + _regex_quote(root), "")
    splits = listing.select("path", file_path.alias("file_path"), "length", *stored, *part_cols, cut.alias("cut"),
                            F.when(codec == "none", "plain").when(cut, "members").otherwise(codec).alias("mode"),
                            F.explode(starts).alias("start"))
    splits = splits.withColumns({"end": F.when(F.col("cut"), F.least(F.col("start") + step, F.col("length")))
                                .otherwise(F.col("length")), "split_id": F.xxhash64("path", "start")})
    openers = openers or {}
    if stored:
        splits = splits.withColumns({"first": zero, "base": zero})
    else:
        # A number of partitions that is asked for stays: the byte ranges are few rows but much work.
        ranges, data = splits.agg(F.count("*"), F.coalesce(F.sum(F.col("end") - F.col("start")), zero)).first()
        tasks = max(1, min(ranges, max(data // (128 << 20) + 1, 4 * spark.sparkContext.defaultParallelism)))
        options = lenient, ignore_corrupt_files or report_damage, ignore_missing_files or report_damage, openers
        bounds = _confirmed_bounds(splits.where("cut"), tasks, *options) if split_bytes else None
        if bounds is None:
            splits = splits.withColumns({"first": zero, "base": zero})
        else:
            splits = splits.join(bounds, "split_id", "left").withColumns(
                {"first": F.when(F.col("cut"), F.col("first")).otherwise(zero), "base": F.coalesce("base", zero)})
        splits = splits.repartition(tasks, "split_id")
    if report_damage:
        return splits.mapInArrow(make_damage_report(lenient, openers), SKIPPED_SPARK)
    extra = [(name, _arrow_type(listing.schema[name].dataType)) for name in part_cols]
    ddl = [f"`{name}` {listing.schema[name].dataType.simpleString()}" for name in part_cols]
    reader = make_reader(lenient, ignore_corrupt_files, ignore_missing_files, extra, Selection(where, blocks, tolerant),
                         openers)
    return splits.mapInArrow(reader, ", ".join([RECORD_SPARK] + ddl))


def _confirmed_bounds(ranges: DataFrame, tasks: int, *options) -> DataFrame | None:
    """(split_id, first, base) of the ranges of cut files; None without such files.

    Every range must start where the records of those before it end.  Files in
    which one does not, because a block holds what looks like a record, are gone
    through again in order.
    """
    ranges = ranges.select("split_id", "path", "mode", "start", "end")
    if ranges.isEmpty():
        return None
    found = ranges.repartition(tasks, "split_id").mapInArrow(make_boundary_scan(*options), BOUNDARY_SPARK).cache()
    before = Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    due = F.coalesce(F.max("chain_end").over(before), F.lit(0))
    ok = F.col("error").isNull() & F.when(due >= F.col("end"), F.col("first").isNull()).otherwise(
        F.coalesce(F.col("first") == due, F.lit(False)))
    doubted = ranges.join(found, "split_id").withColumn("ok", ok).where("not ok").select("path").distinct()
    files = ranges.join(doubted, "path").groupBy("path").agg(
        F.sort_array(F.collect_list(F.struct("start", "end", "split_id", "path", "mode"))).alias("splits"))
    mended = files.mapInArrow(make_boundary_scan(*options, in_order=True), BOUNDARY_SPARK).cache()
    bounds = found.join(mended.select("split_id"), "split_id", "left_anti").union(mended)
    return ranges.join(bounds, "split_id").select(
        "split_id", "first", F.coalesce(F.sum("inflated").over(before), F.lit(0)).alias("base"))


def _arrow_type(dtype: T.DataType):
    from pyspark.sql.pandas.types import to_arrow_type
    return to_arrow_type(dtype)


def _regex_quote(text: str) -> str:
    return re.escape(text)
