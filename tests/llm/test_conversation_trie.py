"""The trie of conversations against one that is built turn by turn."""

import hashlib
import random
from collections import defaultdict

import pytest

from crawlframes.llm.conversation_trie import conversation_trie

SCHEMA = "conv_id long, turn int, role string, text string, depth string"


def brute_force(talks):
    """Rows of the trie of {conversation: [(role, text)]}."""
    members, ended = defaultdict(set), defaultdict(list)
    for conv, turns in talks.items():
        ended[tuple(turns)].append(conv)
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].add(conv)
    rows = {}
    for node in sorted(members, key=len, reverse=True):
        below = [rows[x] for x in members if len(x) == len(node) + 1 and x[:-1] == node]
        saved = (len(members[node]) - 1) * len(node[-1][1].encode().split()) if node else 0
        rows[node] = (min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), len(below),
                      sum(x[5] for x in below) or 1, saved + sum(x[6] for x in below),
                      hashlib.sha256(",".join(map(str, sorted(ended[node]))).encode()).hexdigest())
    return sorted(rows.values(), key=str)


def found(trie):
    return sorted(map(tuple, trie.collect()), key=str)


@pytest.mark.parametrize("stretch", [1 << 19, 60, 7])
def test_equals_brute_force(spark, stretch):
    pick = random.Random(5)
    # Made-up turns: few different ones, so that conversations of all lengths begin alike.
    talks = {i * 1000 - 3000: [(pick.choice(["user", ""]), pick.choice(["a b", "c", ""])) for _ in range(pick.choice([0, 1, 3, 4, 9]))]
             for i in range(150)}
    talks |= {10**6 + i: [("user", "river stone")] * 3 for i in range(50)}
    talks |= {10**7 + i: [("user", "x y z")] * 60 + [("user", "end")] * i for i in range(4)}
    rows = [(conv, i, role or None, text or None, "x") for conv, turns in talks.items() for i, (role, text) in enumerate(turns)]
    pick.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "no id", "x")], SCHEMA)
    ids = spark.createDataFrame([(i,) for i in talks], "id long")
    assert found(conversation_trie(turns, ids, stretch_turns=stretch)) == brute_force(talks)


def test_order_of_turns_and_repeated_rows(spark):
    rows = [(1, 2, "user", "b", None), (1, None, "user", "a", None), (2, 0, "user", "a", None), (2, 5, "user", "b", None),
            (3, 1, "user", "a", None), (3, 1, "user", "a", None)]
    a, b = ("user", "a"), ("user", "b")
    assert found(conversation_trie(spark.createDataFrame(rows, SCHEMA))) == brute_force({1: [a, b], 2: [a, b], 3: [a, a]})


def test_without_conversations(spark):
    assert conversation_trie(spark.createDataFrame([], SCHEMA)).count() == 0


def test_many_equal_conversations(spark):
    """Ids of a large group are gathered range by range."""
    turns = spark.range(-9000, 30000).selectExpr("id conv_id", "1 turn", "'user' role", "'a b' text")
    root, leaf = sorted(conversation_trie(turns).collect(), key=lambda r: r.depth)
    ids = ",".join(map(str, range(-9000, 30000)))
    assert leaf.ends_sha256 == hashlib.sha256(ids.encode()).hexdigest() and leaf.saved_tokens == root.saved_tokens == 2 * 38999
