"""Full-text search: a stored word index of extracted texts, and BM25 ranking over it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crawlframes.operators.records import KEY
from crawlframes.plans.loading import work_folder
from crawlframes.plans.text import WORD, corpus, simple_lower, with_words, words_by_text
from crawlframes.sources.tables import read_records

#: Folders of words in an index, and the fewest files in each, so that a frequent word's list is written by many tasks.
WORD_FOLDERS, FILES = 32, 8
#: Words of the texts that one task lists, on average; a word of a text takes some 150 bytes there, however often the text repeats it.
WORDS_PER_TASK = 1_000_000
SAMPLE_QUERIES = ("brug markt", "river market", "maison café", "Brücke über")


def words_of(text: F.Column) -> F.Column:
    return F.regexp_extract_all(simple_lower(text), F.lit(WORD), 0)


def word_folder(word: F.Column) -> F.Column:
    return F.pmod(F.xxhash64(word), F.lit(WORD_FOLDERS)).cast("int")


def write_word_index(wet_records: DataFrame, path: str) -> None:
    """Write an index of all conversion records to a new folder.

    ``documents`` has each text's key, URI and number of words; ``words`` lists,
    for every word, the texts that hold it and how often.  It is sorted by word
    within folders of words, so a query reads little more than its own words' lists.
    A text's list takes several times its own size, so the number of words sets the number of tasks.
    """
    def texts(tasks: int | None = None) -> DataFrame:
        return with_words(corpus(wet_records, tasks=tasks)).withColumn("length", F.size("words"))

    texts().select(*KEY, "warcTargetUri", "length").write.parquet(f"{path}/documents")
    words = wet_records.sparkSession.read.parquet(f"{path}/documents").agg(F.sum("length")).first()[0] or 0
    tasks = max(1, -(-words // WORDS_PER_TASK))
    files = max(FILES, -(-tasks // WORD_FOLDERS))
    lists = words_by_text(texts(tasks), *KEY, "length").withColumn("folder", word_folder(F.col("word")))
    (lists.repartitionById(WORD_FOLDERS * files, (F.col("folder") * files + F.pmod(F.xxhash64(*KEY), F.lit(files))).cast("int"))
     .sortWithinPartitions("folder", "word").write.partitionBy("folder").parquet(f"{path}/words"))


def search_index(spark: SparkSession, path: str, queries: Sequence[str], top: int = 10) -> DataFrame:
    """The ``top`` texts of each query by BM25 (k1 = 1.2, b = 0.75); scores are rounded to six decimals, ties go by key."""
    docs = spark.read.parquet(f"{path}/documents")
    size, mean = docs.agg(F.count("*"), F.coalesce(F.avg("length"), F.lit(0.0))).first()
    asked = spark.createDataFrame([(q,) for q in dict.fromkeys(queries)], "query string").select(
        "query", F.explode(F.array_distinct(words_of(F.col("query")))).alias("word")).withColumn("folder", word_folder(F.col("word")))
    terms = asked.collect()  # the queries' own words
    lists = spark.read.schema(f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in docs.schema if f.name in KEY)}, length int, "
                              "word string, times long, folder int").parquet(f"{path}/words")
    lists = lists.where(F.col("folder").isin(*{t.folder for t in terms}) & F.col("word").isin(*{t.word for t in terms}))
    spread = lists.groupBy("word").agg(F.count("*").alias("n"))
    rarity = F.log(1 + (size - F.col("n") + 0.5) / (F.col("n") + 0.5))
    norm = 1.2 * (0.25 + 0.75 * F.col("length") / F.lit(mean))
    scored = (lists.join(F.broadcast(asked.drop("folder").join(spread, "word")), "word")  # one row for each word of a query
              .groupBy("query", *KEY).agg(F.round(F.sum(rarity * F.col("times") * 2.2 / (F.col("times") + norm)), 6).alias("score")))
    order = Window.partitionBy("query").orderBy(F.desc("score"), *KEY)
    best = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return best.join(docs, KEY).select("query", "rank", *KEY, "warcTargetUri", "score")


def archive_search(spark: SparkSession, root: str, queries: Sequence[str] = SAMPLE_QUERIES) -> DataFrame:
    """Index all extracted texts, then rank the best ten for each query."""
    path = f"{work_folder(spark, 'word-index')}/index"
    write_word_index(read_records(spark, root, "wet"), path)
    return search_index(spark, path, queries)
