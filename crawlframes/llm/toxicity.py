"""Toxicity scores: a linear classifier on character n-grams scaled by naive Bayes log-count ratios."""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlframes.llm.shared import map_rows, read_table

#: Lengths of the n-grams, and bits of the hash that numbers them.
SIZES, BITS = (3, 4, 5, 6), 20


def gram_numbers(text: str | None) -> list[np.ndarray]:
    """Hashed number of each character n-gram of the lower-cased text, one array per size."""
    codes = np.frombuffer(f" {(text or '').lower()} ".encode("utf-32-le", "replace"), np.uint32)
    rolled, out = codes, []
    for size in range(2, SIZES[-1] + 1):
        if len(codes) < size:
            break
        rolled = rolled[:-1] * np.uint32(0x01000193) + codes[size - 1 :]
        if size in SIZES:
            out.append(((rolled + np.uint32(size)) * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS))
    return out


def _found(text: str | None, feature: np.ndarray) -> np.ndarray:
    """Features present in the text; `feature` maps a hashed n-gram to its feature or -1."""
    hits = [(x := feature[grams])[x >= 0] for grams in gram_numbers(text)]
    return np.unique(np.concatenate(hits)) if hits else np.zeros(0, np.int32)


@dataclass
class ToxicityModel:
    feature: np.ndarray
    weight: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.bias + self.weight[_found(text, self.feature)].sum(), -500, 500))))


def _fit_linear(rows: np.ndarray, columns: np.ndarray, ratio: np.ndarray, label: np.ndarray, penalty: float = 1e-4,
                rounds: int = 300) -> tuple[np.ndarray, float]:
    """Logistic regression by Adam on rows whose present features have the value `ratio`."""
    weight, bias = np.zeros(len(ratio)), float(np.log((label.sum() + 1) / (len(label) - label.sum() + 1)))
    first, second = np.zeros(len(ratio) + 1), np.zeros(len(ratio) + 1)
    # A block at a time, so that the steps need little memory beside the rows themselves.
    blocks = [slice(i, i + (1 << 20)) for i in range(0, len(rows), 1 << 20)]
    for step in range(1, rounds + 1):
        scaled = weight * ratio
        total = sum((np.bincount(rows[b], scaled[columns[b]], len(label)) for b in blocks), np.full(len(label), bias))
        off = (1 / (1 + np.exp(-np.clip(total, -500, 500))) - label) / len(label)
        held = sum((np.bincount(columns[b], off[rows[b]], len(ratio)) for b in blocks), np.zeros(len(ratio)))
        slope = np.append(held * ratio + penalty * weight, off.sum())
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        move = 0.03 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-9)
        weight, bias = weight - move[:-1], bias - float(move[-1])
    return weight * ratio, bias


def fit_toxicity(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 label_column: str = "toxic", sample_rows: int = 20000, features: int = 20000) -> ToxicityModel:
    """Learn from at most `sample_rows` labelled documents, chosen by a hash of their id.

    The log-count ratio of an n-gram compares the shares of toxic and other
    documents that hold it.  The `features` n-grams whose shares differ most
    surely take part.
    """
    chosen = labels.where(F.col(label_column).isNotNull() & F.col(id_column).isNotNull()).groupBy(id_column).agg(
        F.max(label_column).alias("label")).orderBy(F.xxhash64(id_column), id_column).limit(sample_rows)
    label = {row[0]: int(row[1]) for row in chosen.collect()}
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def count(batches):
        times = np.zeros((2, 1 << BITS), np.int64)
        for batch in batches:
            for i, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                if i in label:
                    times[label[i], np.unique(np.concatenate(gram_numbers(text.as_py()) or [np.zeros(0, int)]))] += 1
        some = np.flatnonzero(times.any(0))
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(times[0, some]), pa.array(times[1, some])],
                                         ["gram", "clean", "toxic"])

    times = rows.mapInArrow(count, "gram long, clean long, toxic long").groupBy("gram").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).toArrow().sort_by("gram")
    gram, clean, toxic = (times[c].to_numpy() for c in ("gram", "clean", "toxic"))
    sizes = np.bincount(list(label.values()), minlength=2)
    p, q = (toxic + 1) / (sizes[1] + 2), (clean + 1) / (sizes[0] + 2)
    spread = (toxic + clean + 1) / (sizes.sum() + 2)
    sure = np.abs(p - q) / np.sqrt(spread * (1 - spread) * (1 / (sizes[0] + 2) + 1 / (sizes[1] + 2)))
    best = np.sort(np.argsort(-sure, kind="stable")[:features])
    feature = np.full(1 << BITS, -1, np.int32)
    feature[gram[best]] = np.arange(len(best))

    def present(ids, texts):
        for i, text in zip(ids, texts):
            if i in label:
                yield i, _found(text, feature).tolist()

    found = map_rows(rows, "id long, found array<int>", present).toArrow().sort_by("id")
    lists = found["found"].combine_chunks()
    marks = np.array([label[i] for i in found["id"].to_pylist()], float)
    weight, bias = _fit_linear(np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy()),
                               lists.flatten().to_numpy().astype(np.int64), np.log(p / q)[best], marks)
    return ToxicityModel(feature, weight, bias)


def is_held_out(i: int | None, folds: int) -> bool:
    return zlib.crc32(str(i).encode()) % folds == 0


def score_toxicity(documents: DataFrame, model: ToxicityModel, id_column: str = "doc_id",
                   text_column: str = "text", folds: int = 5) -> DataFrame:
    """A score between 0 and 1 for every document; null texts are scored as empty ones."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(ids, texts):
        for i, text in zip(ids, texts):
            found = shared.value.score(text)
            yield i, is_held_out(i, folds), found, int(found >= 0.5)

    return map_rows(documents.select(F.col(id_column), F.col(text_column)),
                    f"{id_column} long, held_out boolean, score double, predicted int", score)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones."""
    documents, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    training = labels.where(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 != 0)
    return score_toxicity(documents, fit_toxicity(documents, training))
