"""Extracted-text analytics: word counts, language statistics and a language
classifier learned from WET texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlframes.functions.headers import map_first_ci
from crawlframes.operators.records import KEY, bind, scan
from crawlframes.sources.tables import read_records

# Word characters: letters, combining marks and decimal digits.
WORD = r"[\p{L}\p{M}\p{Nd}]+"


def corpus(wet_records: DataFrame, extra=(), tasks: int | None = None) -> DataFrame:
    """Conversion records, one per record key, as ``(file_path, record_offset, warcTargetUri, text)``.

    Spark deals texts to few tasks, by their size alone; give the number of ``tasks`` where much more is made of each text.
    """
    df = scan(wet_records, ["warcType", "warcTargetUri", "warcBody"] + list(extra), keep=KEY)
    df = df.where(F.col("warcType") == "conversion")
    if tasks:
        df = df.repartition(tasks, *KEY)
    return df.dropDuplicates(KEY).withColumnRenamed("warcBody", "text")


def simple_lower(text: F.Column) -> F.Column:
    """Lower case letter by letter; Spark's own mapping treats these two by their context."""
    return F.lower(F.translate(text, "\u0130\u03a3", "i\u03c3"))


def with_words(docs: DataFrame) -> DataFrame:
    """Add ``words``, the sorted lower-cased words of each text with repeats."""
    return bind(docs, "words", F.sort_array(F.regexp_extract_all(simple_lower(F.col("text")), F.lit(WORD), 0)))


def words_by_text(docs: DataFrame, *keep: str) -> DataFrame:
    """One row per text and word, with its ``times`` in the text, from rows of ``with_words``.

    Words are counted within their row, so a task holds one text's words at a time.
    """
    words, starts = F.col("words"), F.col("starts")
    first = F.transform(words, lambda word, i: F.when((i == 0) | (word != F.get(words, i - 1)), i))
    docs = bind(docs.select(*keep, "words"), "starts", F.array_compact(first))
    counted = F.transform(starts, lambda at, i: F.struct(
        F.get(words, at).alias("word"), (F.coalesce(F.get(starts, i + 1), F.size(words)) - at).cast("long").alias("times")))
    return docs.select(*keep, F.inline(counted))


def word_counts(wet_records: DataFrame) -> DataFrame:
    """Occurrences and document frequency of every lower-cased word.

    Words are counted per document first, so each word ships one row per
    document, then summed with map-side partial aggregation.
    """
    return words_by_text(with_words(corpus(wet_records))).groupBy("word").agg(
        F.sum("times").alias("occurrences"), F.count(F.lit(1)).alias("documents"))


def wet_word_counts(spark: SparkSession, root: str) -> DataFrame:
    return word_counts(read_records(spark, root, "wet"))


def primary_language(headers) -> F.Column:
    langs = map_first_ci(headers, "WARC-Identified-Content-Language")
    first = F.lower(F.btrim(F.substring_index(langs, ",", 1), F.lit(" \t")))
    return F.when(first != "", first)


def language_stats(wet_records: DataFrame) -> DataFrame:
    docs = corpus(wet_records, extra=["warcHeaders"])
    langs = map_first_ci(F.col("warcHeaders"), "WARC-Identified-Content-Language")
    df = docs.select(primary_language(F.col("warcHeaders")).alias("language"),
                     F.char_length("text").alias("chars"),
                     (F.col("text") == "").alias("empty"),
                     (F.size(F.filter(F.split(F.coalesce(langs, F.lit("")), ","),
                                      lambda c: F.btrim(c, F.lit(" \t")) != "")) > 1).alias("multi"))
    return df.groupBy("language").agg(
        F.count(F.lit(1)).alias("documents"),
        F.sum("chars").cast("long").alias("chars"),
        F.sum(F.col("empty").cast("long")).alias("empty_docs"),
        F.sum(F.col("multi").cast("long")).alias("multi"))


def wet_language_stats(spark: SparkSession, root: str) -> DataFrame:
    return language_stats(read_records(spark, root, "wet"))


# ---- language classifier ---------------------------------------------------

def _char_features(text_col: str, out: str, num_features: int):
    """Pipeline stages turning text into hashed character 1-3-gram counts."""
    from pyspark.ml.feature import SQLTransformer

    from crawlframes.functions.grams import GramCounts
    clean = SQLTransformer(statement=(
        f"SELECT *, lower(regexp_replace({text_col}, '[^\\\\p{{L}}]+', ' ')) AS __t FROM __THIS__"))
    return [clean, GramCounts(inputCol="__t", outputCol=out, numFeatures=num_features)]


def labelled_texts(wet_records: DataFrame) -> DataFrame:
    """WET texts labelled by the first code of their identified-language header."""
    docs = corpus(wet_records, extra=["warcHeaders"])
    return docs.select(*KEY, "text", primary_language(F.col("warcHeaders")).alias("language")) \
        .where(F.col("language").isNotNull() & (F.col("text") != ""))


def train_language_model(labelled: DataFrame, num_features: int = 1 << 16, smoothing: float = 0.5):
    """Fit a multinomial naive Bayes model over character n-grams."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import NaiveBayes
    from pyspark.ml.feature import IndexToString, StringIndexer
    indexer = StringIndexer(inputCol="language", outputCol="label", handleInvalid="skip").fit(labelled)
    labelled = indexer.transform(labelled)
    stages = _char_features("text", "features", num_features) + [
        NaiveBayes(featuresCol="features", labelCol="label", smoothing=smoothing, modelType="multinomial"),
        IndexToString(inputCol="prediction", outputCol="predicted_language", labels=indexer.labels),
    ]
    return Pipeline(stages=stages).fit(labelled)


def page_text(html_col) -> F.Column:
    """Visible text of an HTML payload: scripts, styles, comments and tags removed."""
    no_code = F.regexp_replace(html_col, r"(?is)<script\b.*?(?:</script\s*>|\z)|<style\b.*?(?:</style\s*>|\z)"
                                         r"|<!--.*?(?:-->|\z)", " ")
    return F.regexp_replace(no_code, r"(?s)<[^>]*>", " ")


def pages_without_text(warc_records: DataFrame, wet_records: DataFrame) -> DataFrame:
    """HTML responses that no WET conversion record refers to."""
    resp = scan(warc_records, ["warcId", "warcType", "warcTargetUri", "httpContentType", "httpBody"], keep=KEY)
    resp = resp.where((F.col("warcType") == "response")
                      & F.lower(F.col("httpContentType")).startswith("text/html")).dropDuplicates(KEY)
    refs = scan(wet_records, ["warcType", "warcHeaders"]).where(F.col("warcType") == "conversion").select(
        F.regexp_replace(map_first_ci(F.col("warcHeaders"), "WARC-Refers-To"), r"^<(.*)>$", "$1").alias("warcId"))
    return resp.join(refs.distinct(), "warcId", "left_anti") \
        .select(*KEY, "warcId", "warcTargetUri", page_text(F.col("httpBody")).alias("text"))


def classify_languages(warc_records: DataFrame, wet_records: DataFrame) -> DataFrame:
    model = train_language_model(labelled_texts(wet_records))
    pages = pages_without_text(warc_records, wet_records)
    scored = model.transform(pages)
    from pyspark.ml.functions import vector_to_array
    return scored.select(*KEY, "warcId", "warcTargetUri", "predicted_language",
                         F.array_max(vector_to_array(F.col("probability"))).alias("confidence"))


def html_language_classifier(spark: SparkSession, root: str) -> DataFrame:
    return classify_languages(read_records(spark, root, "warc"), read_records(spark, root, "wet"))
