"""Near-duplicate documents by MinHash sketches, banding and an exact check of every link."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlframes.llm.shared import (KeyFilter, Scratch, blocks_of, connected_components, hash_windows, hash_words,
                                    map_rows, mix, name_components, read_table, spanning_links, split_words, to_block_pairs)

#: 42 bands of 6 coordinates miss a pair of similarity 0.8 about 3 times in a million.
BANDS, BAND_ROWS = 42, 6
COORDINATES = BANDS * BAND_ROWS


def shingles(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of `words` words; a shorter text is one shingle."""
    found = split_words(text)
    if 0 < len(found) < words:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(found))], np.uint64)
    return np.unique(hash_windows(hash_words(found), words))


def sketch(items: np.ndarray, size: int = COORDINATES) -> np.ndarray:
    """MinHash coordinates of a set by rounds of hashed placement.

    Each round throws every item into one bin with a value that starts with the
    round's number, and a bin keeps its smallest value.  Rounds go on until all
    bins are filled; from round `size` on, a round fills one given bin, so that
    2 * `size` rounds always suffice.  Two sets agree in a coordinate with a
    probability equal to their Jaccard similarity.
    """
    out = np.full(size, np.iinfo(np.uint64).max, np.uint64)
    at, step = 0, max(1, 2 * size // len(items))
    while at < 2 * size and out.max() == np.iinfo(np.uint64).max:
        rounds = np.arange(at, min(at + step, 2 * size), dtype=np.uint64)[:, None]
        thrown = mix(items[None, :] + mix(rounds + np.uint64(1)))
        bins = np.where(rounds < size, ((thrown >> np.uint64(32)) * np.uint64(size)) >> np.uint64(32),
                        rounds - np.uint64(size) * (rounds >= size))
        np.minimum.at(out, bins.ravel().astype(np.intp), (rounds << np.uint64(32) | thrown & np.uint64(0xFFFFFFFF)).ravel())
        at += step
    return out


def band_keys(coordinates: np.ndarray) -> np.ndarray:
    keys = np.arange(BANDS, dtype=np.uint64)
    for column in coordinates.reshape(BANDS, BAND_ROWS).T:
        keys = mix(keys + column)
    return keys.view(np.int64)


def _linked_sets(table: pa.Table, percent: int) -> pa.Table:
    """Links between the sets of one block pair, thinned to a forest with the same components."""
    sets = [np.frombuffer(x, np.uint64) for x in table["items"].to_pylist()]
    ids, sizes = table["id"].to_numpy(), np.array([len(x) for x in sets])
    _, item, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    place = np.cumsum(times > 1) - 1
    row, common = np.repeat(np.arange(len(sets)), sizes), times[item] > 1
    row, column = row[common], place[item[common]]
    shared = np.zeros((len(sets), len(sets)), np.float32)  # exact for whole numbers below 2**24
    step = max(256, 2**23 // len(sets))
    for start in range(0, column.max(initial=-1) + 1, step):
        part = (column >= start) & (column < start + step)
        hits = np.zeros((len(sets), step), np.float32)
        hits[row[part], column[part] - start] = 1
        shared += hits @ hits.T
    linked = 100 * shared >= percent * (sizes[:, None] + sizes[None, :] - shared)
    links = spanning_links(linked)
    return pa.table({"a": pa.array([ids[i] for i, _ in links], pa.int64()),
                     "b": pa.array([ids[j] for _, j in links], pa.int64())})


def near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = 5,
                    percent: int = 80) -> DataFrame:
    """Group documents whose sets of word shingles have a Jaccard similarity of `percent` % or more.

    Words are runs without ASCII white space with A-Z lower-cased.  Returns one
    row per input row: the id, n_shingles, component_id (the smallest id
    reachable by links) and kept (whether it is the row's own).

    Documents with the same set become one vertex.  Bands of equal sketch
    coordinates propose groups; all sets of a group are then compared in full,
    block by block, and only a spanning forest of the links leaves a task.

    Texts that are null or have no word get 0 shingles and link with nothing.
    Rows that repeat an id stay separate rows.  Rows without an id are kept;
    they join groups but never name them.  Other columns are ignored.
    """
    spark = documents.sparkSession
    scratch = Scratch(spark, "near-duplicates")
    rows = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))

    def sketches(ids, texts):
        for i, text in zip(ids, texts):
            items = shingles(text, words)
            if len(items):
                digest = xxhash.xxh3_64_intdigest(items.tobytes()) - 2**63
                yield i, len(items), digest, band_keys(sketch(items)).tolist()
            else:
                yield i, 0, None, None

    sketched = scratch.save(
        map_rows(rows, "id long, n_shingles long, digest long, bands array<long>", sketches), "sketches")
    # One vertex for all documents with the same set.
    sets = scratch.save(sketched.where("digest is not null").groupBy("digest").agg(
        F.min("id").alias("first_id"), F.first("bands").alias("bands"), F.count("*").alias("copies")), "sets")
    banded = sets.select("digest", F.explode("bands").alias("band"))
    roots = scratch.save(banded.groupBy("band").agg(F.min("digest").alias("root"), F.count("*").alias("n"))
                         .where("n > 1").drop("n"), "roots")
    # A set links with the smallest of its roots, and so do its other roots; most sets of a group say the same of them.
    rooted = scratch.save(banded.join(roots, "band").groupBy("digest").agg(
        F.min("root").alias("b"), F.collect_set("root").alias("others")), "rooted")
    proposed = rooted.select(F.col("digest").alias("a"), "b").union(
        rooted.select(F.explode("others").alias("a"), "b").distinct())
    groups = connected_components(proposed, scratch, "proposed")

    sizes = groups.groupBy("component").agg(F.count("*").alias("n"))
    members = scratch.save(groups.join(sizes, "component").join(sets.select("digest", "first_id"), F.col("id") == F.col("digest"))
                           .select("digest", "first_id", "component", blocks_of(F.col("n")).alias("blocks")), "members")

    grouped = KeyFilter(members.select("first_id"))

    def full_sets(ids, texts):
        for i, text in zip(ids, texts):
            if i is not None and not grouped.passes(np.array([i]))[0]:
                continue
            items = shingles(text, words).tobytes()
            if items:
                yield xxhash.xxh3_64_intdigest(items) - 2**63, items

    full = map_rows(rows, "id long, items binary", full_sets).dropDuplicates(["id"])
    compared = to_block_pairs(full.join(members, full.id == members.digest), F.col("id"), F.col("blocks"))
    links = scratch.save(compared.select("component", "low", "high", "id", "items").groupBy("component", "low", "high")
                         .applyInArrow(lambda table: _linked_sets(table, percent), "a long, b long"), "links")
    linked = connected_components(links, scratch, "linked")

    of_set = name_components(sets.select("digest", "first_id", "copies"), linked, scratch)
    result = sketched.drop("bands").join(of_set, "digest", "left").select(
        F.col("id").alias(id_column), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))
    for table in ("roots", "rooted", "members", "links", "sets"):
        scratch.drop(table)
    return result.withColumn("kept", F.coalesce(F.col(id_column) == F.col("component_id"), F.lit(True)))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of the documents table, on shingles of four words."""
    return near_duplicates(read_table(spark, root, "documents"), words=4)
