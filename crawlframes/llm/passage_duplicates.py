"""Find passages that occurred before, in an earlier document or the same one, with their places in the text."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crawlframes.llm.shared import Scratch, hash_windows, hash_words, map_rows, read_table, split_words

#: A unit is a run of WORDS words; of every GUARD units in a row at least one is looked up.
#: So no passage of WORDS + GUARD - 1 = 50 words or more is missed, wherever it starts.
WORDS, GUARD = 30, 21
#: Neighbouring units start at most GUARD words apart, and those that are kept less than GUARD + STRETCH.
STRETCH = WORDS - GUARD
SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))


def word_places(text: str) -> tuple[np.ndarray, np.ndarray]:
    """First character of each word, and the one after its last."""
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    inside = np.concatenate([[False], ~SPACE[data], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    return characters[edges[::2]], characters[edges[1::2]]


def chosen_units(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Number of the first word, and digest, of the units that are looked up.

    The smallest digest among GUARD neighbours is chosen, so equal passages
    choose equal units.  Where a word or line repeats, equal units follow each
    other; those kept start less than WORDS words apart, so that their spans join.
    """
    digests = hash_windows(hash_words(split_words(text)), WORDS)
    if len(digests) < GUARD:
        at = np.array([digests.argmin()] if len(digests) else [], np.int64)
    else:
        near = np.lib.stride_tricks.sliding_window_view(digests, GUARD)
        at = np.unique(near.argmin(1) + np.arange(len(near)))
        # Of each run of equal units: the first in every stretch of STRETCH words, and the last.
        opens = np.concatenate([[True], digests[at[1:]] != digests[at[:-1]]])
        stretch = (at - at[np.maximum.accumulate(np.where(opens, np.arange(len(at)), 0))]) // STRETCH
        at = at[opens | np.append(opens[1:], True) | np.concatenate([[True], stretch[1:] != stretch[:-1]])]
    return at, digests[at].view(np.int64)


def repeated_passages(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Spans of text that occurred before: in a document with a smaller id, or earlier in the same one.

    Returns one row per span: the id, start and end (in characters of the
    original text, end excluded) and first_id, a document that has the passage
    and keeps it; that is the same document if the passage repeats within it.
    Occurrences that overlap the first one are not reported.  Words are compared with A-Z lower-cased and white space
    ignored.  All passages of 50 words or more are found, and none below 30.

    Null texts and rows without an id have no spans.  Rows that share an id
    count as one document.
    """
    scratch = Scratch(documents.sparkSession, "passages")

    def units(ids, texts):
        for i, text in zip(ids, texts):
            if i is not None and text:
                at, digests = chosen_units(text)
                if len(at):
                    starts, ends = word_places(text)
                    yield from zip([i] * len(at), digests.tolist(), starts[at].tolist(), ends[at + WORDS - 1].tolist())

    rows = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    found = scratch.save(map_rows(rows, "id long, digest long, start int, end int", units), "units")
    place = F.struct("id", "start", "end")
    repeated = scratch.save(found.groupBy("digest").agg(F.min(place).alias("first"), F.max(place).alias("last"))
                            .where("last.id > first.id or last.start >= first.end")
                            .select("digest", F.col("first.id").alias("first_id"), F.col("first.end").alias("first_end")), "repeated")
    later = found.join(repeated, "digest").where("id > first_id or start >= first_end").select("id", "start", "end", "first_id")
    before = Window.partitionBy("id").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    opens = F.coalesce(F.col("start") > F.max("end").over(before), F.lit(True)).cast("int")
    spans = later.withColumn("opens", opens).withColumn(
        "span", F.sum("opens").over(Window.partitionBy("id").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, 0)))
    return spans.groupBy("id", "span").agg(F.min("start").alias("start"), F.max("end").alias("end"),
                                           F.min("first_id").alias("first_id")).drop("span").withColumnRenamed("id", id_column)


def document_passages(spark: SparkSession, root: str) -> DataFrame:
    """Repeated passages of the documents table."""
    return repeated_passages(read_table(spark, root, "documents"))
