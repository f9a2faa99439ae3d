"""Helpers that several corpus operators use: words, hashes, saved tables and components."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlframes.session import require_checkpoint_dir

#: Rows of one block when a large group is compared block by block: at least, at most.
BLOCK_ROWS = (128, 2048)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def split_words(text: str | None, lower: bool = True) -> list[bytes]:
    """Words of a text as UTF-8: runs without ASCII white space, A-Z lower-cased on request."""
    data = (text or "").encode("utf-8", "replace")
    return (data.lower() if lower else data).split()


def hash_words(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def hash_windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Order-dependent hash of every run of `size` words; empty with fewer words."""
    n = len(hashes) - size + 1
    if n <= 0:
        return hashes[:0]
    out = np.zeros(n, np.uint64)
    for i in range(size):
        out = mix(out + hashes[i : i + n])
    return out


def map_rows(df: DataFrame, schema: str, make: Callable[..., Iterator[tuple]]) -> DataFrame:
    """`make` takes one list per column for each batch and yields output rows."""
    types = df.sparkSession.createDataFrame([], schema).schema

    def run(batches):
        from pyspark.sql.pandas.types import to_arrow_schema

        fields = to_arrow_schema(types)
        for batch in batches:
            rows = list(make(*(column.to_pylist() for column in batch.columns)))
            columns = zip(*rows) if rows else [[] for _ in fields]
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(c), f.type) for c, f in zip(columns, fields)], schema=fields)

    return df.mapInArrow(run, schema)


def map_stream(df: DataFrame, schema: str, make: Callable[[Iterator[tuple]], Iterator[tuple]], batch_rows: int = 10000) -> DataFrame:
    """`make` takes all rows of a task, one after the other, and yields output rows."""
    types = df.sparkSession.createDataFrame([], schema).schema

    def run(batches):
        from pyspark.sql.pandas.types import to_arrow_schema

        fields = to_arrow_schema(types)
        found = make(row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        while rows := list(islice(found, batch_rows)):
            yield pa.RecordBatch.from_arrays([pa.array(list(c), f.type) for c, f in zip(zip(*rows), fields)], schema=fields)

    return df.mapInArrow(run, schema)


class Scratch:
    """Tables written to the shared checkpoint folder, so that a lost executor repeats little work."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = f"{require_checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"

    def save(self, df: DataFrame, table: str) -> DataFrame:
        df.write.parquet(f"{self.root}/{table}")
        return self.spark.read.schema(df.schema).parquet(f"{self.root}/{table}")

    def drop(self, table: str) -> None:
        """Delete a table that this object wrote."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{table}")
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


def connected_components(edges: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """Smallest reachable vertex for each vertex of `edges` (a long, b long).

    Labels spread to neighbours and then jump along the labels themselves, so the
    number of rounds follows the logarithm of a component's width.  Every round
    is a table in the shared folder; nothing is gathered on the driver.
    """
    edges = edges.where("a != b")
    both = scratch.save(edges.select("a", "b").union(edges.select("b", "a")).distinct(), f"{name}-edges")
    labels = scratch.save(both.groupBy(F.col("a").alias("id")).agg(F.min(F.least("a", "b")).alias("component")),
                          f"{name}-0")
    step = 0
    while True:
        near = (both.join(labels, both.b == labels.id).groupBy("a").agg(F.min("component").alias("near")))
        moved = (labels.join(near, labels.id == near.a)
                 .select("id", F.col("component").alias("old"), F.least("component", "near").alias("next")))
        jump = labels.select(F.col("id").alias("next"), F.col("component").alias("far"))
        step += 1
        found = scratch.save(moved.join(jump, "next").select("id", "old", F.least("next", "far").alias("component")),
                             f"{name}-{step}")
        scratch.drop(f"{name}-{step - 1}")
        labels = found.select("id", "component")
        if found.where("component != old").isEmpty():
            scratch.drop(f"{name}-edges")
            return labels


def name_components(classes: DataFrame, components: DataFrame, scratch: Scratch) -> DataFrame:
    """(digest, component_id): the smallest row id of a component, for classes of equal rows
    (digest, first_id, copies).  Classes of one row that link with nothing are left out."""
    of_class = classes.join(components, F.col("digest") == F.col("id"), "left").select(
        "digest", "first_id", "copies", F.coalesce("component", "digest").alias("component"))
    names = scratch.save(of_class.groupBy("component").agg(F.min("first_id").alias("component_id"),
                                                           F.count("*").alias("n")), "names")
    named = scratch.save(of_class.join(names, "component").where("copies > 1 or n > 1")
                         .select("digest", "component_id"), "named")
    scratch.drop("names")
    return named


def spanning_links(linked: np.ndarray) -> list[tuple[int, int]]:
    """Links of a forest with the same components as a symmetric boolean matrix."""
    out, free = [], np.ones(len(linked), bool)
    for start in range(len(linked)):
        if not free[start]:
            continue
        free[start] = False
        edge = [start]
        while edge:
            at = edge.pop()
            reached = np.flatnonzero(linked[at] & free)
            free[reached] = False
            out += [(at, int(x)) for x in reached]
            edge += reached.tolist()
    return out


def blocks_of(rows: Column, least: int = BLOCK_ROWS[0]) -> Column:
    """Number of blocks for a group: one up to `least` rows; then blocks grow as the root of the
    group, so that copies of a row per block pair and rows per block both stay moderate."""
    size = F.least(F.lit(float(BLOCK_ROWS[1])), F.greatest(F.lit(float(least)), 2.7 * F.sqrt(rows)))
    return F.ceil(rows / size).cast("int")


def to_block_pairs(df: DataFrame, key: Column, blocks: Column) -> DataFrame:
    """Copy each row to all pairs (low, high) of blocks that hold its own block."""
    df = df.withColumn("block", F.pmod(F.xxhash64(key, F.lit(7)), blocks).cast("int"))
    other = F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other")
    return (df.select("*", other).withColumn("low", F.least("block", "other"))
            .withColumn("high", F.greatest("block", "other")).drop("other"))


def centres(rows: np.ndarray, count: int, rounds: int = 8) -> np.ndarray:
    """Cluster centres by k-means; centres that lose all rows stay where they are."""
    found = rows[np.linspace(0, len(rows) - 1, min(count, len(rows))).astype(int)].copy()
    for _ in range(rounds):
        near = square_distances(rows, found).argmin(1)
        times = np.bincount(near, minlength=len(found))
        sums = np.zeros_like(found)
        np.add.at(sums, near, rows)
        found[times > 0] = sums[times > 0] / times[times > 0, None]
    return found


def square_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1)[None, :] - 2 * a @ b.T, 0)


class KeyFilter:
    """A fixed number of bits that marks keys: it lets all marked keys pass, and few others.

    It saves sending rows through a join that would drop them.  Its size never
    grows; with more keys it only lets more pass, so an exact join must follow.
    """

    BITS = 1 << 24

    def __init__(self, keys: DataFrame):
        """keys: one long column."""
        bit = F.pmod(F.col(keys.columns[0]), F.lit(self.BITS))
        mark = F.call_function("shiftleft", F.lit(1).cast("long"), (bit % 32).cast("int"))
        words = keys.dropna().select(F.floor(bit / 32).alias("word"), mark.alias("bit"))
        found = words.groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
        self.words = np.zeros(self.BITS // 32, np.uint32)
        self.words[found["word"].to_numpy()] = found["bits"].to_numpy().astype(np.uint32)

    def passes(self, keys: np.ndarray) -> np.ndarray:
        bit = np.mod(keys.astype(np.int64), self.BITS)
        return (self.words[bit // 32] >> (bit % 32).astype(np.uint32)) & 1 > 0


def free_name(df: DataFrame, name: str) -> str:
    """The name, or the name with underscores added until no column of `df` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
