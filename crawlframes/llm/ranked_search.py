"""Ranked lexical search: the best documents for each query, term by term with a limited number of accumulators."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crawlframes.llm.shared import Scratch, map_rows, read_table

#: Terms are runs of ASCII letters and digits and of all other characters beyond ASCII; A-Z become lower-case.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def split_terms(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(TERM_BYTES).split()


@dataclass
class Queries:
    """Some queries, each with its terms from the rarest to the most frequent, and what scores depend on."""

    items: list[int | None]
    terms: list[np.ndarray]
    weights: np.ndarray
    documents: int
    tokens: int

    def worth(self, term: np.ndarray, times: np.ndarray, length: np.ndarray) -> np.ndarray:
        """What a term adds to the score of a document of so many terms."""
        norm = 10 + 90 * length * self.documents // self.tokens
        return self.weights[term] * (1_000_000_000 * times // (1000 * times + 8 * norm))


def best_of_shard(queries: Queries, ids: np.ndarray, lengths: np.ndarray, terms: np.ndarray, times: np.ndarray,
                  rows: np.ndarray, top: int) -> Iterator[tuple[int, int, int]]:
    """(query, document, score) of the best documents of a shard for every query.

    `terms`, `times` and `rows` are the postings.  A query goes through its terms,
    rarest first.  Every document met gets an accumulator, until what the other
    terms can still add is less than the score that rank `top` has by then.
    From there on only documents with an accumulator are updated, so their
    scores are exact.
    """
    order = np.argsort(terms, kind="stable")
    terms, rows = terms[order], rows[order]
    worth = queries.worth(terms, times[order], lengths[rows])
    present, starts = np.unique(terms, return_index=True)
    most = np.zeros(len(queries.weights), np.int64)
    most[present] = np.maximum.reduceat(worth, starts) if len(starts) else 0
    edges = np.searchsorted(terms, np.arange(len(queries.weights) + 1))
    for query, own in enumerate(queries.terms):
        own = own[most[own] > 0]
        ahead = np.cumsum(most[own][::-1])[::-1].tolist()
        scores, limited = np.zeros(len(ids), np.int64), False
        for term, rest in zip(own.tolist(), ahead):
            part = slice(edges[term], edges[term + 1])
            met, more = rows[part], worth[part]
            if not limited and len(ids) > top and rest < scores.max():
                limited = rest < np.partition(scores, -top)[-top]
            if limited:
                held = scores[met] > 0
                met, more = met[held], more[held]
            scores[met] += more  # a document has one posting for a term
        found = np.flatnonzero(scores)
        if len(found) > top:
            found = found[scores[found] >= np.partition(scores[found], -top)[-top]]
        for row in found[np.lexsort((ids[found], -scores[found]))][:top].tolist():
            yield query, int(ids[row]), int(scores[row])


def _query_blocks(queries: DataFrame, scratch: Scratch, item_column: str, text_column: str, block_terms: int):
    """The queries' terms, in blocks that are small enough to be handed to every task."""
    def read(items, texts):
        for item, text in zip(items, texts):
            yield from zip(repeat(item), set(split_terms(text)))

    pairs = scratch.save(map_rows(queries.select(F.col(item_column).cast("long"), text_column), "item long, term binary", read)
                         .distinct(), "queries")
    blocks = -(-pairs.count() // block_terms)
    for block in range(blocks):
        found = defaultdict(list)
        for item, term in pairs.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).toLocalIterator():
            found[item].append(bytes(term))
        if found:
            yield found


def rank_documents(documents: DataFrame, queries: DataFrame, top: int = 10, id_column: str = "doc_id",
                   text_column: str = "text", item_column: str = "item_id", query_column: str = "text",
                   shard_rows: int = 1 << 15, block_terms: int = 1 << 18) -> DataFrame:
    """The `top` documents with the highest scores above 0 for each query: item, rank, document and score.

    A term weighs more the fewer documents hold it, and counts more the more
    often it occurs and the shorter the document is; scores are whole numbers.
    Equal scores rank by ascending id.  Statistics cover all documents.

    One pass over the texts keeps the queries' terms of each document.  These are
    searched in shards of `shard_rows` documents, so a frequent term never makes
    a longer list than that, and the best of all shards are ranked.  More than
    about `block_terms` query terms take a pass for each block of queries.

    Null and empty texts have no terms.  Queries of one id are one query with
    the terms of all; a null id counts as an id.  Documents that repeat an id are ranked
    on their own; those without one count in the statistics but are not listed.
    """
    spark = documents.sparkSession
    scratch = Scratch(spark, "ranked-search")
    schema = "item long, doc long, score long"
    best = spark.createDataFrame([], schema)
    texts = documents.select(F.col(id_column).cast("long"), text_column)
    for number, block in enumerate(_query_blocks(queries, scratch, item_column, query_column, block_terms)):
        vocabulary = {term: i for i, term in enumerate(sorted({term for terms in block.values() for term in terms}))}
        known = spark.sparkContext.broadcast(vocabulary)

        def index(batches, known=known):
            get = known.value.get
            for batch in batches:
                lengths, ends, terms, times = [], [0], [], []
                for text in batch.column(1):
                    words = split_terms(text.as_py())
                    found = np.fromiter(map(get, words, repeat(-1)), np.int32, len(words))
                    term, count = np.unique(found[found >= 0], return_counts=True)
                    terms.append(term)
                    times.append(count)
                    lengths.append(len(words))
                    ends.append(ends[-1] + len(term))
                lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int32), *x]).astype(np.int32)))
                         for x in (terms, times)]
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(lengths, pa.int64()), *lists],
                                                 ["doc", "length", "terms", "times"])

        indexed = scratch.save(texts.mapInArrow(index, "doc long, length long, terms array<int>, times array<int>").where("length > 0"),
                               f"index-{number}")

        def count(batches, size=len(vocabulary)):
            total = np.zeros(size, np.int64)
            for batch in batches:
                total += np.bincount(batch.column(0).flatten().to_numpy(), minlength=size)
            held = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["term", "n"])

        size, tokens = indexed.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
        spread = np.zeros(len(vocabulary), np.int64)
        for term, n in indexed.select("terms").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect():
            spread[term] = n
        weights = np.array([math.floor(1000 * math.log((2 * size + 2) / (2 * n + 1))) for n in spread.tolist()])
        own = [np.array([vocabulary[term] for term in terms]) for terms in block.values()]
        asked = spark.sparkContext.broadcast(
            Queries(list(block), [terms[np.argsort(spread[terms], kind="stable")] for terms in own], weights, size, tokens))

        def search(batches, asked=asked):
            def shard(held):
                table = pa.Table.from_batches(held).combine_chunks()
                lists = table["terms"].combine_chunks()
                rows = np.repeat(np.arange(table.num_rows), lists.value_lengths().to_numpy())
                found = list(best_of_shard(asked.value, table["doc"].to_numpy(), table["length"].to_numpy(), lists.flatten().to_numpy(),
                                           table["times"].combine_chunks().flatten().to_numpy().astype(np.int64), rows, top))
                items = [asked.value.items[query] for query, _, _ in found]
                return pa.RecordBatch.from_arrays([pa.array(items, pa.int64()), *(pa.array([x[i] for x in found], pa.int64()) for i in (1, 2))],
                                                  ["item", "doc", "score"])

            held, rows = [], 0
            for batch in batches:
                held.append(batch)
                rows += batch.num_rows
                if rows >= shard_rows:
                    yield shard(held)
                    held, rows = [], 0
            if rows:
                yield shard(held)

        best = best.union(indexed.where("doc is not null").mapInArrow(search, schema))
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select(F.col("item").alias(item_column), "rank", F.col("doc").alias(id_column), "score")


def documents_for_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return rank_documents(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
