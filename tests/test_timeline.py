"""Windows that are split by time, the link report and the word index, each against a plain version."""

import math
import random
from collections import Counter
from datetime import datetime, timezone

from pyspark.sql import functions as F
from crawlframes.operators.records import KEY
from crawlframes.plans import search
from crawlframes.plans.search import search_index, words_of, write_word_index
from crawlframes.plans.text import corpus, with_words, words_by_text
from crawlframes.sources.tables import read_records

START = datetime(2024, 8, 12, tzinfo=timezone.utc)


def test_search_equals_scores_of_all_texts(spark, odd, tmp_path):
    wet = read_records(spark, odd, "wet")
    write_word_index(wet, f"{tmp_path}/index")
    texts = corpus(wet).select(*KEY, words_of(F.col("text")).alias("words")).collect()
    mean = sum(len(r.words) for r in texts) / len(texts)
    spread = Counter(word for r in texts for word in set(r.words))
    common = [word for word, _ in spread.most_common(3)]
    for queries in (["brug markt", "RIVER market river", "Brücke über"], [" ".join(common), "nowhere-to-be-found", ""]):
        expected = set()
        for query in queries:
            scores = []
            for r in texts:
                own = Counter(r.words)
                score = sum(math.log(1 + (len(texts) - spread[w] + 0.5) / (spread[w] + 0.5)) * own[w] * 2.2
                            / (own[w] + 1.2 * (0.25 + 0.75 * len(r.words) / mean))
                            for w in set(query.lower().replace("-", " ").split()) if own[w])
                if score:
                    scores.append((-round(score, 6), r.file_path, r.record_offset))
            expected |= {(query, rank, path, offset, -score) for rank, (score, path, offset) in enumerate(sorted(scores)[:10], 1)}
        # The same index answers all queries.
        assert {(r.query, r.rank, r.file_path, r.record_offset, r.score) for r in search_index(spark, f"{tmp_path}/index", queries).collect()} == expected


def test_more_words_are_listed_by_more_tasks(spark, tmp_path, monkeypatch):
    # Texts made up for the test: 400 of 20 words each, every one stored twice, and one without words.
    head = F.array(*map(F.lit, ("WARC-Record-ID: <urn:made:up>", "WARC-Type: conversion", "WARC-Date: 2024-08-19T00:00:00Z")))
    text = F.when(F.col("id") < 400, " ".join(f"word{i}" for i in range(20))).otherwise("")
    wet = spark.range(802).withColumn("id", (F.col("id") / 2).cast("long")).select(
        F.format_string("%d.wet", F.col("id") % 3).alias("file_path"), F.col("id").alias("record_offset"), F.lit("WARC/1.0").alias("warc_version"),
        head.alias("header_lines"), text.cast("binary").alias("block"))
    for name, value in (("WORD_FOLDERS", 2), ("FILES", 1), ("WORDS_PER_TASK", 1000)):
        monkeypatch.setattr(search, name, value, raising=False)
    write_word_index(wet, f"{tmp_path}/index")
    lists = spark.read.parquet(f"{tmp_path}/index/words")
    assert lists.count() == lists.select("word", *KEY).distinct().count() == 8000
    assert spark.read.parquet(f"{tmp_path}/index/documents").count() == 401
    assert lists.groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0] <= 2000
    assert corpus(wet, tasks=8).select(F.spark_partition_id()).distinct().count() == 8


def test_words_are_counted_within_their_text(spark):
    texts = spark.createDataFrame([(1, "b a B, a-b"), (2, "a"), (3, ""), (4, None), (2, "a")], "id int, text string")
    lists = words_by_text(with_words(texts), "id")
    assert sorted(map(tuple, lists.collect())) == [(1, "a", 2), (1, "b", 3), (2, "a", 1), (2, "a", 1)]
    assert "Aggregate" not in lists._jdf.queryExecution().optimizedPlan().toString()
