"""Quality rules, toxicity and language-model scores."""

import math
import random

import numpy as np
from pyspark.sql import functions as F
from crawlframes.llm.quality import FEATURES, Condition, judge_quality, learn_rules, text_counts
from crawlframes.llm.toxicity import fit_toxicity, score_toxicity

# All texts below are made up for the tests.
WORDS = "the of river stone green walk house light under over seven table window garden paper winter".split()


def sentence(seed, words=40, extra=()):
    pick = random.Random(seed)
    found = [pick.choice(WORDS) for _ in range(words)]
    for word in extra:
        found.insert(pick.randrange(len(found)), word)
    return " ".join(found)


def test_text_counts():
    assert text_counts(None)[:5] == text_counts("")[:5] == (0, 0, 0, 0, 0)
    assert text_counts("é a#\n a\n\na\n a")[:5] == (5, 6, 1, 1, 0)
    eight = "a b c d e f g h"
    assert text_counts(f"{eight} x {eight}")[:5] == (17, 17, 0, 0, 16)
    assert text_counts("a " * 9)[4] == 9 and text_counts("a " * 8)[4] == 0


def test_rules_separate_what_thresholds_can(spark):
    make = np.random.default_rng(1)
    values = {k: make.random(3000) for k in FEATURES}
    bad = (values["symbol_share"] > 0.8) | (values["digit_share"] < 0.1) & (values["mark_share"] > 0.5)
    rules = learn_rules(values, bad)
    told = np.zeros(3000, bool)
    for rule in rules:
        told |= np.logical_and.reduce([c.holds(values[c.feature]) for c in rule])
    assert np.mean(told == bad) > 0.97
    assert learn_rules(values, np.zeros(3000, bool)) == []


def test_quality_keeps_all_columns(spark):
    rows = [(1, sentence(1), 7), (2, None, 7), (3, "short", 7), (4, "a b c d e f g h " * 9, 7)]
    judged, name = judge_quality(spark.createDataFrame(rows, "doc_id long, text string, text_counts int"), [])
    assert name == "text_counts_"
    assert {r.doc_id: (r.text_counts, r[name].kept) for r in judged.collect()} == {
        1: (7, True), 2: (7, False), 3: (7, False), 4: (7, False)}


def test_rules_pass_over_texts_without_words(spark):
    rule = (Condition("symbol_share", True, 0.1), Condition("symbol_share", False, 0.9), Condition("mark_share", False, 0.5))
    rows = [(1, None), (2, ""), (3, " \n\t "), (4, sentence(4)), (5, "#### $$ %% " * 9 + sentence(5)), (5, "#### $$ %% " * 9 + sentence(5))]
    judged, name = judge_quality(spark.createDataFrame(rows, "doc_id long, text string"), [rule])
    found = sorted((r.doc_id, r[name].kept, r[name].rule is None) for r in judged.collect())
    assert found == [(1, False, True), (2, False, True), (3, False, True), (4, True, True), (5, False, False), (5, False, False)]


def test_toxicity_on_held_out_texts(spark):
    rows = [(i, sentence(i, extra=["zugrak"] if i % 4 == 0 else []), int(i % 4 == 0)) for i in range(400)]
    documents = spark.createDataFrame([r[:2] for r in rows] + [(900, None), (901, ""), (902, "x")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, t) for i, _, t in rows[:300]] + [(5, None), (None, 1)], "doc_id long, toxic int")
    found = {r.doc_id: r for r in score_toxicity(documents, fit_toxicity(documents, labels)).collect()}
    assert all(found[i].predicted == t for i, _, t in rows[300:])
    assert all(found[i].predicted == 0 and 0 <= found[i].score <= 1 for i in (900, 901, 902))
