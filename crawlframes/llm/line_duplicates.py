"""Remove lines that repeat, exactly or with one word changed, across a corpus."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlframes.llm.shared import KeyFilter, Scratch, free_name, hash_words, map_rows, mix, read_table, split_words

#: Shorter lines are never removed; those below the second bound only if equal.
LEAST_WORDS, LEAST_WORDS_NEAR = 5, 8
STEP = np.uint64(0x9E3779B97F4A7C15)


def placed_hashes(hashes: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Hash of each word at its place; a run of words hashes to the sum."""
    return mix(hashes + (places.astype(np.uint64) + np.uint64(1)) * STEP)


def line_keys(text: str | None) -> list[tuple[int, int, int, list[int] | None]]:
    """(line number, words, digest, half keys) of the lines that may be removed.

    If lines of at most q words are one word edit apart, their first or their
    last (q - 1) // 2 words agree.  The half keys hash both halves for q equal to
    the line's own length and to one more, so lines that share none can be left out.
    """
    lines = [split_words(line) for line in (text or "").split("\n")]
    sizes = np.array([len(x) for x in lines])
    hashes = hash_words([w for line in lines for w in line])
    ends = np.cumsum(sizes)
    starts = ends - sizes
    place = np.arange(len(hashes)) - np.repeat(starts, sizes)
    forward = np.concatenate([np.zeros(1, np.uint64), np.cumsum(placed_hashes(hashes, place))])
    back = np.concatenate([np.zeros(1, np.uint64), np.cumsum(placed_hashes(hashes, np.repeat(sizes, sizes) - 1 - place))])
    digests = forward[ends] - forward[starts]
    halves = []
    for longest in (sizes, sizes + 1):
        half = np.maximum(longest - 1, 0) // 2
        tag = longest.astype(np.uint64) * np.uint64(2)
        halves += [mix(forward[starts + half] - forward[starts] + tag), mix(back[ends] - back[ends - half] + tag + np.uint64(1))]
    halves = np.stack(halves, 1).view(np.int64)
    return [(int(i), int(sizes[i]), int(digests[i].view(np.int64)), halves[i].tolist() if sizes[i] >= LEAST_WORDS_NEAR else None)
            for i in np.flatnonzero(sizes >= LEAST_WORDS)]


def deletions(words: list[bytes]) -> np.ndarray:
    """Digest of the line without its first word, without its second, and so on."""
    hashes, place = hash_words(words), np.arange(len(words))
    before = np.cumsum(placed_hashes(hashes, place))
    moved = np.cumsum(placed_hashes(hashes, place - 1))
    return (np.concatenate([np.zeros(1, np.uint64), before[:-1]]) + moved[-1] - moved).view(np.int64)


def one_edit_apart(a: list[bytes], b: list[bytes]) -> bool:
    """Whether one word replaced, added or left out turns a into b."""
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return len(b) - len(a) <= 1 and a[same + (len(a) == len(b)) :] == b[same + 1 :]


def _near_lines(rows: DataFrame, first: DataFrame, scratch: Scratch) -> DataFrame:
    """Digests of lines for which an earlier line is one word edit away."""
    halves = first.where("halves is not null").select("digest", F.explode("halves").alias("half"))
    shared = halves.groupBy("half").agg(F.count("*").alias("n")).where("n > 1").select("half")
    close = scratch.save(halves.join(scratch.save(shared, "halves"), "half").select("digest").distinct(), "close")
    marked = KeyFilter(close)
    # A line is read where it occurs first, so other texts are not parsed again.
    holders = KeyFilter(first.join(close, "digest").select("row"))

    def read(keys, texts):
        for held, text in zip(holders.passes(np.array(keys, np.int64)).tolist(), texts):
            if not held:
                continue
            found = line_keys(text)
            some = marked.passes(np.array([x[2] for x in found], np.int64))
            if some.any():
                lines = text.split("\n")
                for i in np.flatnonzero(some):
                    yield found[i][2], lines[found[i][0]]

    texts = map_rows(rows.select("row", "text"), "digest long, line string", read).dropDuplicates(["digest"])
    # The rank follows the first occurrence.
    ranked = scratch.save(texts.join(close, "digest").join(first.select("digest", "id", "number"), "digest")
                          .orderBy("id", "number", "digest").select("digest", "line")
                          .withColumn("rank", F.monotonically_increasing_id()), "ranked")

    def without_one(ranks, lines):
        for rank, line in zip(ranks, lines):
            for at, key in enumerate(deletions(split_words(line)).tolist()):
                yield rank, at, key

    variants = scratch.save(map_rows(ranked.select("rank", "line"), "rank long, at int, key long", without_one), "variants")
    # One word replaced: both lines give the same variant at the same place.
    earliest = scratch.save(variants.groupBy("key", "at").agg(F.min("rank").alias("earlier"), F.count("*").alias("n"))
                            .where("n > 1").drop("n"), "earliest")
    replaced = variants.join(earliest, ["key", "at"]).where("earlier < rank").select("rank", "earlier")
    # One word added: a variant of the longer line is the shorter line.
    shorter = ranked.select(F.col("digest").alias("key"), F.col("rank").alias("other"))
    added = variants.join(shorter, "key").where("rank != other").select(
        F.greatest("rank", "other").alias("rank"), F.least("rank", "other").alias("earlier"))
    pairs = replaced.union(added).groupBy("rank").agg(F.min("earlier").alias("earlier"))
    other = ranked.select(F.col("rank").alias("earlier"), F.col("line").alias("earlier_line"))

    def verify(digests, lines, earlier):
        for digest, a, b in zip(digests, lines, earlier):
            if one_edit_apart(split_words(a), split_words(b)):
                yield (digest,)

    compared = scratch.save(pairs.join(ranked, "rank"), "pairs").join(other, "earlier").select("digest", "line", "earlier_line")
    return scratch.save(map_rows(compared, "digest long", verify), "near")


def remove_repeated_lines(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                          removed_column: str = "removed_lines") -> DataFrame:
    """The documents without lines that an earlier line repeats; `removed_column`
    (with underscores added if the name is taken) lists their numbers.

    Lines are compared by their words, with A-Z lower-cased.  A line goes if an
    earlier one is equal or, from eight words on, differs by one word; earlier
    means a smaller id, then a smaller line number.  Lines below five words stay.

    All other columns are kept, and so are null texts.  Rows that repeat an id
    and text count as one document.  Rows without an id come first.
    """
    spark = documents.sparkSession
    scratch = Scratch(spark, "lines")
    removed_column, row_column = free_name(documents, removed_column), free_name(documents, "line_row")
    key = F.xxhash64(F.col(id_column), F.col(text_column))
    rows = documents.select(key.alias("row"), F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))

    def read(keys, ids, texts):
        for row, i, text in zip(keys, ids, texts):
            for number, _, digest, halves in line_keys(text):
                yield row, i, number, digest, halves

    lines = scratch.save(map_rows(rows, "row long, id long, number int, digest long, halves array<long>", read), "lines")
    first = scratch.save(lines.groupBy("digest").agg(F.min(F.struct("id", "number", "row", "halves")).alias("first"))
                         .select("digest", "first.*"), "first")
    near = _near_lines(rows, first, scratch)
    kept = scratch.save(first.select("digest", F.col("row").alias("kept_row"), F.col("number").alias("kept_number"))
                        .join(near.withColumn("near", F.lit(True)), "digest", "left"), "kept")
    gone = lines.select("row", "number", "digest").join(kept, "digest").where(
        "near or row != kept_row or number != kept_number")
    removed = gone.groupBy("row").agg(F.sort_array(F.collect_set("number")).alias(removed_column))
    removed = scratch.save(removed.withColumnRenamed("row", row_column), "removed")
    for table in ("lines", "first", "halves", "close", "ranked", "variants", "earliest", "pairs"):
        scratch.drop(table)
    left = F.filter(F.split(F.col(text_column), "\n", -1), lambda _, i: ~F.array_contains(removed_column, i))
    text = F.when(F.col(removed_column).isNull(), F.col(text_column)).otherwise(F.array_join(left, "\n"))
    # Only documents that lose lines go through the join with their text.
    marked = KeyFilter(removed.select(row_column))

    @F.pandas_udf("boolean")
    def may_lose(keys: pd.Series) -> pd.Series:
        return pd.Series(marked.passes(keys.to_numpy()))

    touched = may_lose(key)
    shorter = documents.where(touched).join(removed, key == F.col(row_column), "left").drop(row_column).withColumn(text_column, text)
    whole = documents.where(~touched).withColumn(removed_column, F.lit(None).cast("array<int>"))
    return whole.unionByName(shorter)


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text without repeated lines, and the numbers of the removed lines."""
    return remove_repeated_lines(read_table(spark, root, "documents").select("doc_id", "text"))
