"""Ranked search against scores computed for every document."""

import math
import random
import re

import numpy as np
import pytest

from crawlframes.llm.ranked_search import Queries, best_of_shard, documents_for_benchmark, rank_documents, split_terms

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def terms_of(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), term) for term in TERM.findall(text or "")]


def brute_force(documents, queries, top=10):
    texts = [(doc, terms_of(text)) for doc, text in documents]
    texts = [(doc, terms) for doc, terms in texts if terms]
    size, tokens = len(texts), sum(len(terms) for _, terms in texts)
    asked = {}
    for item, text in queries:
        asked.setdefault(item, set()).update(terms_of(text))
    weight = {}
    for term in set().union(*asked.values()):
        spread = sum(term in terms for _, terms in texts)
        weight[term] = math.floor(1000 * math.log((2 * size + 2) / (2 * spread + 1)))
    out = []
    for item, terms in asked.items():
        scores = []
        for doc, own in texts:
            norm = 100 - 90 + 90 * len(own) * size // tokens
            score = sum(weight[t] * (10**9 * own.count(t) // (1000 * own.count(t) + 8 * norm)) for t in terms)
            if score > 0 and doc is not None:
                scores.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:top], 1)]
    return sorted(out, key=str)


def test_terms():
    text = "It's É-a_b 12\x00K\x7fé　x ÀZ\n"
    assert [t.decode() for t in split_terms(text)] == terms_of(text) == ["it", "s", "É", "a", "b", "12", "k", "é　x", "Àz"]
    assert split_terms(None) == split_terms(" .\n") == []


@pytest.mark.parametrize("shard_rows, block_terms", [(1 << 15, 1 << 18), (50, 12)])
def test_equals_brute_force(spark, shard_rows, block_terms):
    pick = random.Random(2)
    words = [f"w{i}" for i in range(60)]
    sentence = lambda n: " ".join(words[int(60 * pick.random() ** 3)] for _ in range(n))  # the first words are frequent
    documents = [(i, sentence(pick.randrange(40)), "x") for i in range(700)]
    documents += [(1000 + i, "w50 w51 w1", "x") for i in range(40)] + [(5, "w50", "x"), (None, "w50 w51", "x"), (2000, None, "x")]
    queries = [(i, sentence(8)) for i in range(20)] + [(50, "w50 W51 w51 w0"), (51, None), (52, ""), (53, "unknown"), (0, "w58"), (None, "w59"), (50, "w0")]
    found = rank_documents(spark.createDataFrame(documents, "doc_id long, text string, score string"),
                           spark.createDataFrame(queries, "item_id long, text string"), shard_rows=shard_rows, block_terms=block_terms)
    assert sorted(map(tuple, found.collect()), key=str) == brute_force([d[:2] for d in documents], queries)


def test_accumulators_are_limited():
    """Frequent terms do not bring documents in once they cannot reach the top, and the scores stay exact."""
    make = np.random.default_rng(4)
    count = 3000
    lengths = np.full(count, 20)
    held = [make.choice(count, n, replace=False) for n in (15, 40, 2500, 2900)]
    queries = Queries([1], [np.arange(4)], np.array([5000, 4000, 150, 30]), count, 20 * count)
    terms, rows = np.repeat(np.arange(4), [len(x) for x in held]), np.concatenate(held)
    times = make.integers(1, 4, len(rows))
    scores = np.zeros(count, np.int64)
    np.add.at(scores, rows, queries.worth(terms, times, lengths[rows]))
    best = np.lexsort((np.arange(count), -scores))[:10]
    found = list(best_of_shard(queries, np.arange(count), lengths, terms, times, rows, 10))
    assert found == [(0, int(i), int(scores[i])) for i in best]


def test_without_rows(spark):
    documents, queries = spark.createDataFrame([(1, "a")], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert rank_documents(documents.limit(0), queries).count() == rank_documents(documents, queries.limit(0)).count() == 0


def test_whole_table(spark, data_dir):
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text").collect()
    queries = spark.read.parquet(f"{data_dir}/benchmark.parquet").select("item_id", "text").collect()
    assert sorted(map(tuple, documents_for_benchmark(spark, data_dir).collect()), key=str) == brute_force(documents, queries)
