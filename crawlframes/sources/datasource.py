"""``spark.read.format("warc")`` and ``CREATE VIEW ... USING warc``: archive files as rows of the record schema.

Options, in any case: ``parseHTTP`` splits responses into the HTTP columns,
``headersToLowerCase`` lowers the keys of header maps, ``lenient`` keeps invalid
records, ``splitGzip`` cuts files of one gzip member per record into ranges (all
true or false, false by default), ``parser`` is strict or tolerant, and
``splitBytes`` is the size of a range.  A user schema picks, orders and invents
columns.  ``key=value`` directories become columns at the end.

The format has no pushed filters: Spark 4.1 hands those of one query to others
that use the same DataFrame.  ``read_selected`` filters during the read, and
``read_archive_records`` also picks files by time and goes on past damaged ones.
A range starts at the first record in it that another one, or the end, follows.
Only where records' blocks hold whole archive files of their own can that be a
wrong one; ``read_archive_records`` finds out and mends it.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from crawlframes.schema import HTTP_FIELDS, KNOWN_TYPES, RAW_FIELDS, check_user_schema
from crawlframes.sources import archive
from crawlframes.sources.values import Record

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SWITCHES = ("parsehttp", "headerstolowercase", "lenient", "splitgzip")
BATCH_BYTES = 16 << 20


def read_options(options: dict[str, str]) -> dict:
    """Checked values of the read options; other values are errors."""
    given = {name.lower(): str(value) for name, value in options.items()}
    out = {}
    for name in SWITCHES:
        value = given.get(name, "false").lower()
        if value not in ("true", "false"):
            raise ValueError(f"option {name} must be true or false, not {given[name]!r}")
        out[name] = value == "true"
    out["parser"] = given.get("parser", "strict").lower()
    if out["parser"] not in ("strict", "tolerant"):
        raise ValueError(f"option parser must be strict or tolerant, not {given['parser']!r}")
    size = given.get("splitbytes", str(128 << 20))
    if not size.isdecimal() or not int(size):
        raise ValueError(f"option splitBytes must be a number of bytes, not {size!r}")
    out["splitbytes"] = int(size)
    out["paths"] = json.loads(given["paths"]) if "paths" in given else [given["path"]] if "path" in given else []
    if not out["paths"]:
        raise ValueError("the format warc needs a path")
    return out


def list_files(paths: list[str]) -> list[tuple[str, int, dict[str, str]]]:
    """(path, size, values of key=value directories) of all files below the paths, hidden ones left out."""
    from pyarrow.fs import FileSelector, FileSystem, FileType

    found = {}
    for path in paths:
        scheme, colon, rest = path.partition("://")
        known = f"{archive.STORES.get(scheme, scheme)}://{rest}" if colon else f"file:///{path.removeprefix('file:').lstrip('/')}"
        store, root = FileSystem.from_uri(known)
        info = store.get_file_info(root)
        if info.type == FileType.NotFound:
            raise FileNotFoundError(path)
        files = [info] if info.type == FileType.File else store.get_file_info(FileSelector(root, recursive=True))
        for file in files:
            below = file.path[len(root):].strip("/").split("/")
            if file.type == FileType.File and file.size and not any(x.startswith(("_", ".")) for x in below):
                keys = dict(x.split("=", 1) for x in below[:-1] if "=" in x)
                found[f"{scheme}://{file.path}" if colon and scheme != "file" else file.path] = file.size, keys
    return [(path, *found[path]) for path in sorted(found)]


def directory_fields(files: list[tuple[str, int, dict[str, str]]]) -> list[T.StructField]:
    """Columns of the key=value directories: whole numbers, or text."""
    names = list(dict.fromkeys(name for _, _, keys in files for name in keys))
    whole = lambda name: all(keys.get(name, "0").isdecimal() and len(keys.get(name, "0")) < 10 for _, _, keys in files)
    return [T.StructField(name, T.IntegerType() if whole(name) else T.StringType()) for name in names]


class FileRange(InputPartition):
    def __init__(self, path: str, mode: str, start: int, end: int, keys: dict[str, str]):
        super().__init__(path)
        self.path, self.mode, self.start, self.end, self.keys = path, mode, start, end, keys


class WarcReader(DataSourceReader):
    def __init__(self, options: dict, schema: T.StructType):
        self.options, self.schema = options, schema

    def partitions(self) -> list[FileRange]:
        out, step = [], self.options["splitbytes"]
        for path, size, keys in list_files(self.options["paths"]):
            codec = archive.codec_of(path)
            cut = size > step and (codec == "none" or codec == "gzip" and self.options["splitgzip"])
            mode = "plain" if codec == "none" else "members" if cut else codec
            out += [FileRange(path, mode, at, min(size, at + step) if cut else size, keys) for at in range(0, size if cut else 1, step)]
        return out

    def records(self, part: FileRange, lenient: bool) -> Iterator[tuple]:
        first = part.start
        if first:
            with archive.open_archive(part.path, {}) as f:
                first = (archive._first_record(f, first, part.end, lenient) if part.mode == "plain"
                         else next(archive._member_starts(f, first, part.end), None))
        split = {"path": part.path, "mode": part.mode, "first": first, "end": part.end, "base": 0}
        needs = {f.name for f in self.schema} & {"warcBody", "httpBody"}, {f.name for f in self.schema} & {"httpContentType", "httpHeaders"}
        chosen = archive.Selection(blocks="whole" if needs[0] else "head" if needs[1] else "none")
        return archive._records_of(split, lenient, chosen, {})

    def read(self, partition: FileRange) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        tolerant, lower = self.options["parser"] == "tolerant", self.options["headerstolowercase"]
        lenient = tolerant or self.options["lenient"]
        fields = to_arrow_schema(self.schema)
        fixed = {f.name: int(partition.keys[f.name]) if isinstance(f.dataType, (T.IntegerType, T.LongType)) else partition.keys[f.name]
                 for f in self.schema if f.name in partition.keys}
        rows, size = [], 0
        for _, version, lines, block in self.records(partition, lenient):
            record = Record(version, lines, lambda whole, block=block: block, tolerant, lower)
            if lenient or record.is_valid():
                rows.append([fixed[f.name] if f.name in fixed else record[f.name] if f.name in KNOWN_TYPES else None for f in self.schema])
                size += len(block or b"") + 512
                if size > BATCH_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array(list(c), f.type) for c, f in zip(zip(*rows), fields)], schema=fields)
                    rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(list(c), f.type) for c, f in zip(zip(*rows), fields)], schema=fields)


class WarcDataSource(DataSource):
    """Archive files as rows of the record schema."""

    @classmethod
    def name(cls):
        return "warc"

    def schema(self):
        options = read_options(self.options)
        own = HTTP_FIELDS if options["parsehttp"] or options["parser"] == "tolerant" else RAW_FIELDS
        return T.StructType(own + directory_fields(list_files(options["paths"])))

    def reader(self, schema):
        options = read_options(self.options)
        check_user_schema(schema)
        return WarcReader(options, schema)


def register(spark: SparkSession) -> None:
    """Make the format ``warc`` available in this session."""
    spark.dataSource.register(WarcDataSource)


def register_warc_view(spark: SparkSession, name: str, records: DataFrame, **scan_options) -> None:
    """Publish the record-schema scan of framed records as a temporary SQL view."""
    from crawlframes.operators.records import scan
    scan(records, **scan_options).createOrReplaceTempView(name)
