"""Quality rules: text statistics, and a decision list learned from labelled documents."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlframes.llm.shared import free_name, hash_windows, hash_words, read_table, split_words

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_distinct_words", "n_lines",
          "n_capitals", "n_digits", "n_marks")
WINDOW = 8

#: What rules may test: one count divided by another, so that rules hold for texts of any length.
FEATURES = {
    "mean_word_chars": ("word_chars", "n_words"),
    "symbol_share": ("n_symbols", "word_chars"),
    "repeated_line_share": ("n_dup_lines", "n_lines"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "mark_share": ("n_marks", "word_chars"),
}


def text_counts(text: str | None) -> tuple[int, ...]:
    """The values of COUNTS for a whole text; a null text counts as empty."""
    text = text or ""
    data = text.encode("utf-8", "replace")
    words = split_words(text, lower=False)
    without = lambda chars: len(data) - len(data.translate(None, chars))
    seen, repeated, lines = set(), 0, 0
    for line in text.split("\n"):
        if line.encode("utf-8", "replace").strip():
            lines += 1
            repeated += line in seen
            seen.add(line)
    hashes = hash_words(words)
    covered = 0
    if len(words) > WINDOW:
        _, which, times = np.unique(hash_windows(hashes, WINDOW), return_inverse=True, return_counts=True)
        starts = np.flatnonzero(times[which] > 1)
        edges = np.bincount(starts, minlength=len(words) + 1) - np.bincount(starts + WINDOW, minlength=len(words) + 1)
        covered = int(np.count_nonzero(np.cumsum(edges)))
    return (len(words), len(text) - without(b" \t\n\v\f\r"), without(b"#*$%&|<>"), repeated, covered,
            len(np.unique(hashes)), lines, without(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"), without(b"0123456789"),
            without(b"!?.,;:"))


def with_counts(documents: DataFrame, text_column: str = "text") -> tuple[DataFrame, str]:
    """The documents with a struct of COUNTS added, and the name of that column."""
    name = free_name(documents, "text_counts")
    at = documents.columns.index(text_column)
    fields = ", ".join(f"{c}: bigint" for c in COUNTS)
    schema = documents.withColumn(name, F.lit(None).cast(f"struct<{fields}>")).schema

    def count(batches):
        for batch in batches:
            found = np.array([text_counts(x) for x in batch.column(at).to_pylist()], np.int64).reshape(-1, len(COUNTS))
            counts = pa.StructArray.from_arrays([pa.array(c) for c in found.T], list(COUNTS))
            yield pa.RecordBatch.from_arrays([*batch.columns, counts], [*batch.schema.names, name])

    return documents.mapInArrow(count, schema), name


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    bound: float

    def holds(self, values: np.ndarray) -> np.ndarray:
        return values >= self.bound if self.above else values <= self.bound

    def __str__(self) -> str:
        return f"{self.feature} {'>=' if self.above else '<='} {self.bound:.6g}"


Rule = tuple[Condition, ...]


def _covers(rule: Rule, values: dict[str, np.ndarray]) -> np.ndarray:
    out = np.ones(len(next(iter(values.values()))), bool)
    for condition in rule:
        out &= condition.holds(values[condition.feature])
    return out


def _grow(values: dict[str, np.ndarray], bad: np.ndarray) -> Rule:
    """Add the condition of greatest information gain until only bad documents are covered."""
    rule, covered = (), np.ones(len(bad), bool)
    while (~bad & covered).any() and len(rule) < 6:
        base = np.log2(max(bad[covered].mean(), 1e-9))
        best, gain = None, 1e-6
        for feature, column in values.items():
            bounds = np.unique(np.quantile(column[covered & bad], np.linspace(0, 1, 65)))
            for above in (True, False):
                for bound in bounds:
                    condition = Condition(feature, above, float(bound))
                    hit = condition.holds(column) & covered
                    good = np.count_nonzero(hit & bad)
                    if good and (found := good * (np.log2(good / np.count_nonzero(hit)) - base)) > gain:
                        best, gain = condition, found
        if best is None:
            break
        rule += (best,)
        covered &= best.holds(values[best.feature])
    return rule


def learn_rules(values: dict[str, np.ndarray], bad: np.ndarray, precision: float = 0.9) -> list[Rule]:
    """Ordered rules for bad documents by sequential covering.

    Each rule is grown on two thirds of the rows that no rule covers yet and
    pruned from its end on the other third.  Learning stops when a pruned rule
    is right less often than `precision` or covers nothing new.
    """
    rules: list[Rule] = []
    left = np.ones(len(bad), bool)
    part = np.arange(len(bad)) % 3 > 0
    while (bad & left & part).any():
        rule = _grow({k: v[left & part] for k, v in values.items()}, bad[left & part])
        held = {k: v[left & ~part] for k, v in values.items()}, bad[left & ~part]
        best, worth = (), -1.0
        for size in range(len(rule), 0, -1):
            hit = _covers(rule[:size], held[0])
            right = np.count_nonzero(hit & held[1])
            score = (2 * right - hit.sum()) / max(1, hit.sum())
            if score > worth:
                best, worth = rule[:size], score
        if not best or (1 + worth) / 2 < precision:
            break
        # Of several bounds on one side of a feature, the last is the tightest.
        rules.append(tuple({(c.feature, c.above): c for c in best}.values()))
        left &= ~_covers(best, values)
    return rules


def rule_expression(rules: list[Rule], counts: str) -> Column:
    """The first rule that a document meets, as text; null if it meets none, as texts without words do."""
    feature = {k: F.try_divide(F.col(f"{counts}.{a}").cast("double"), F.col(f"{counts}.{b}").cast("double"))
               for k, (a, b) in FEATURES.items()}
    out = F.lit(None).cast("string")
    for rule in reversed(rules):
        test = F.col(f"{counts}.n_words") > 0
        for c in rule:
            test &= feature[c.feature] >= c.bound if c.above else feature[c.feature] <= c.bound
        out = F.when(test, " and ".join(map(str, rule))).otherwise(out)
    return out


def fit_rules(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
              label_column: str = "quality", sample_rows: int = 20000) -> list[Rule]:
    """Learn rules from at most `sample_rows` labelled documents (label 0: bad), chosen by a hash of their id."""
    chosen = labels.where(F.col(label_column).isNotNull() & F.col(id_column).isNotNull()).groupBy(id_column).agg(
        F.min(label_column).alias("label")).orderBy(F.xxhash64(id_column), id_column).limit(sample_rows)
    label = {row[0]: row[1] for row in chosen.collect()}
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def count(batches):
        for batch in batches:
            for i, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                if i in label and (found := text_counts(text.as_py()))[0]:
                    yield pa.RecordBatch.from_pydict({"id": [i], "bad": [label[i] == 0], "counts": [list(found)]})

    found = rows.mapInArrow(count, "id long, bad boolean, counts array<long>").toArrow().sort_by("id")
    if not found.num_rows:
        return []
    counts = dict(zip(COUNTS, np.array(found["counts"].to_pylist(), float).T))
    with np.errstate(all="ignore"):
        values = {k: counts[a] / counts[b] for k, (a, b) in FEATURES.items()}
    return learn_rules(values, found["bad"].to_numpy())


def judge_quality(documents: DataFrame, rules: list[Rule], text_column: str = "text") -> tuple[DataFrame, str]:
    """The documents with a struct: COUNTS, base_failed, rule (the one it broke) and kept; and its name.

    A document fails the base test with fewer than 20 words, or when over 30 %
    of its words lie in runs of eight words that the text holds twice or more.
    """
    counted, name = with_counts(documents, text_column)
    words, repeated = F.col(f"{name}.n_words"), F.col(f"{name}.n_repeat_words")
    failed = (words < 20) | (100 * repeated > 30 * words)
    rule = rule_expression(rules, name)
    return counted.withColumn(name, F.struct(f"{name}.*", failed.alias("base_failed"), rule.alias("rule"),
                                             (~failed & rule.isNull()).alias("kept"))), name


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Text counts and the verdict of base test and learned rules for every document."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    judged, name = judge_quality(documents, fit_rules(documents, read_table(spark, root, "labels")))
    return judged.select("doc_id", *(f"{name}.{c}" for c in COUNTS[:5]), f"{name}.base_failed", f"{name}.kept",
                         f"{name}.rule")
