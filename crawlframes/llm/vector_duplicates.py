"""Near-duplicate vectors: product quantisation proposes links, exact cosines confirm them."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlframes.llm.shared import (Scratch, blocks_of, centres, connected_components, map_rows, name_components,
                                    read_table, spanning_links, square_distances, to_block_pairs)


@dataclass
class Quantiser:
    """Coarse cells, and one small codebook for each slice of what a cell's centre leaves over."""

    cells: np.ndarray
    slices: list[slice]
    books: list[np.ndarray]

    @classmethod
    def fit(cls, sample: np.ndarray, cells: int, slices: int = 8, codes: int = 64) -> Quantiser:
        coarse = centres(sample, cells)
        rest = sample - coarse[square_distances(sample, coarse).argmin(1)]
        edges = np.linspace(0, sample.shape[1], min(slices, sample.shape[1]) + 1).astype(int)
        parts = [slice(a, b) for a, b in zip(edges, edges[1:])]
        return cls(coarse, parts, [centres(rest[:, part], codes) for part in parts])

    def encode(self, vectors: np.ndarray, home: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes of each vector, and how far the coded vector lies from the true one."""
        rest = vectors - self.cells[home]
        codes = np.stack([square_distances(rest[:, part], book).argmin(1) for part, book in zip(self.slices, self.books)], 1)
        coded = np.concatenate([book[codes[:, i]] for i, book in enumerate(self.books)], 1)
        return codes.astype(np.uint8), np.sqrt(((rest - coded) ** 2).sum(1))

    def distances(self, queries: np.ndarray, codes: np.ndarray, cell: int) -> np.ndarray:
        """Distances from plain queries to coded vectors of a cell, added up from lookup tables."""
        rest, total = queries - self.cells[cell], 0
        for i, (part, book) in enumerate(zip(self.slices, self.books)):
            total = total + square_distances(rest[:, part], book)[:, codes[:, i]]
        return np.sqrt(total)


def unit_vector(values: list | None) -> np.ndarray | None:
    """The vector at length 1 in double precision; None if it has no direction."""
    if not values or any(x is None for x in values):
        return None
    vector = np.array(values, np.float64)
    if not np.isfinite(vector).all() or not vector.any():
        return None
    vector = vector / np.abs(vector).max()
    return vector / np.sqrt(vector @ vector)


def _links_in_cell(cell: int, apart: bool, table: pa.Table, quantiser: Quantiser, cosine: float) -> pa.Table:
    """Count links between a cell's own vectors and all that look into the cell.

    `apart`: the rows come from two blocks, and pairs within one block are another task's.
    """
    ids, copies = table["digest"].to_numpy(), table["copies"].to_numpy()
    block, visits = table["block"].to_numpy(), table["place"].to_numpy() > 0
    vectors = np.frombuffer(b"".join(table["vector"].to_pylist())).reshape(len(ids), -1)
    looks = np.array(table["cells"].to_pylist())
    own = np.flatnonzero(~visits)
    codes = np.frombuffer(b"".join(table["codes"].to_pylist()), np.uint8).reshape(len(ids), -1)
    radius = np.sqrt(2 - 2 * cosine) + 1e-9
    # A coded vector is off by a known distance, so this test never loses a true link.
    near = quantiser.distances(vectors, codes[own], cell) <= radius + table["error"].to_numpy()[own]
    near &= visits[:, None] | (np.arange(len(ids))[:, None] < own[None, :])
    if apart:
        near &= block[:, None] != block[own][None, :]
    a, b = np.nonzero(near)
    b = own[b]
    exact = np.concatenate([np.einsum("ij,ij->i", vectors[a[i : i + 65536]], vectors[b[i : i + 65536]])
                            for i in range(0, len(a), 65536)] or [np.zeros(0)])
    a, b = a[exact >= cosine], b[exact >= cosine]
    # Two vectors that look into each other's cells meet twice; the lower cell counts them.
    home = looks[a, 0]
    twice = visits[a] & (looks[b] == home[:, None]).any(1) & (home < cell)
    a, b = a[~twice], b[~twice]
    links = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
    linked = np.zeros((len(ids), len(ids)), bool)
    linked[a, b] = linked[b, a] = True
    forest, some = spanning_links(linked), np.flatnonzero(links)
    return pa.table({
        "a": pa.array([*ids[some].tolist(), *(int(ids[i]) for i, _ in forest)], pa.int64()),
        "b": pa.array([*[None] * len(some), *(int(ids[j]) for _, j in forest)], pa.int64()),
        "links": pa.array([*links[some].astype(int).tolist(), *[0] * len(forest)], pa.int64())})


def _find_links(classes: DataFrame, width: int, scratch: Scratch, cosine: float, probes: int, sample_rows: int) -> DataFrame:
    """Links between different vectors that all have `width` bytes."""
    count = classes.count()
    sample = classes.orderBy(F.xxhash64("digest"), "digest").limit(sample_rows).select("vector").toArrow()
    quantiser = Quantiser.fit(np.frombuffer(b"".join(sample["vector"].to_pylist())).reshape(sample.num_rows, -1),
                              cells=min(int(count**0.5) + 1, sample_rows // 16))

    def place(digests, copies, data):
        found = np.frombuffer(b"".join(data)).reshape(len(data), -1)
        away = square_distances(found, quantiser.cells)
        cells = np.argsort(away, 1, kind="stable")[:, :probes]
        codes, errors = quantiser.encode(found, cells[:, 0])
        for row in zip(digests, copies, data, cells.tolist(), (x.tobytes() for x in codes), errors.tolist()):
            yield row

    placed = scratch.save(map_rows(classes.select("digest", "copies", "vector"), "digest long, copies long, "
                                   "vector binary, cells array<int>, codes binary, error double", place), f"placed-{width}")
    looks = placed.select("*", F.posexplode("cells").alias("place", "cell"))
    sizes = scratch.save(placed.select(F.explode("cells").alias("cell")).groupBy("cell").agg(
        blocks_of(F.count("*"), least=2048).alias("blocks")), f"sizes-{width}")
    pairs = to_block_pairs(looks.join(sizes, "cell"), F.col("digest"), F.col("blocks"))

    def search(key, table):
        return _links_in_cell(key[0].as_py(), key[1].as_py() != key[2].as_py(), table, quantiser, cosine)

    found = scratch.save(pairs.groupBy("cell", "low", "high").applyInArrow(search, "a long, b long, links long"),
                         f"links-{width}")
    scratch.drop(f"placed-{width}")
    scratch.drop(f"sizes-{width}")
    return found


def vector_duplicates(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                      cosine: float = 0.9, probes: int = 12, sample_rows: int = 16384) -> DataFrame:
    """Link vectors whose cosine is at least `cosine`, and group them by links.

    Returns one row per input row: the id, n_links (other rows linked directly),
    component_id (the smallest id reachable by links) and kept (whether that is
    the row's own).

    The quantiser is fitted on `sample_rows` vectors at most; every vector is
    indexed in its nearest cell and looks for links in its `probes` nearest ones.
    Equal vectors are searched for once.  Large cells are compared block by block.

    Vectors that are null, empty or zero, or that hold a null or non-finite
    component, link with nothing.  Vectors are compared with those of their own
    length, one length after the other.  Rows that repeat an id stay separate rows.
    """
    spark = vectors.sparkSession
    scratch = Scratch(spark, "vector-duplicates")

    def units(ids, values):
        for i, value in zip(ids, values):
            unit = unit_vector(value)
            data = None if unit is None else unit.tobytes()
            yield i, None if data is None else xxhash.xxh3_64_intdigest(data) - 2**63, data

    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"))
    ready = scratch.save(map_rows(rows, "id long, digest long, vector binary", units), "units")
    plain = ready.select("id", "digest").withColumnRenamed("id", id_column)
    widths = sorted(r[0] for r in ready.where("vector is not null").select(F.length("vector")).distinct().collect())
    if not widths:
        return plain.select(id_column, F.lit(0).cast("long").alias("n_links"), F.col(id_column).alias("component_id"),
                            F.lit(True).alias("kept"))
    classes = scratch.save(ready.where("vector is not null").groupBy("digest").agg(
        F.min("id").alias("first_id"), F.count("*").alias("copies"), F.first("vector").alias("vector")), "classes")
    found = reduce(DataFrame.unionByName, (
        _find_links(classes.where(F.length("vector") == width), width, scratch, cosine, probes, sample_rows) for width in widths))
    linked = connected_components(found.where("b is not null").select("a", "b"), scratch, "linked")
    named = name_components(classes.select("digest", "first_id", "copies"), linked, scratch)
    counts = classes.select("digest", "copies").join(
        found.groupBy(F.col("a").alias("digest")).agg(F.sum("links").alias("links")), "digest", "left")
    of_class = scratch.save(counts.join(named, "digest").select(
        "digest", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")), "found")
    for table in (*(f"links-{width}" for width in widths), "named"):
        scratch.drop(table)
    return plain.join(of_class, "digest", "left").select(
        id_column, F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", id_column).alias("component_id")).withColumn(
        "kept", F.coalesce(F.col(id_column) == F.col("component_id"), F.lit(True)))


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of the embeddings table at a cosine of 0.9."""
    return vector_duplicates(read_table(spark, root, "embeddings"))
