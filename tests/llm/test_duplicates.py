"""Near duplicates, repeated lines and repeated passages against brute force."""

import random
from itertools import combinations

import numpy as np
import pytest

from crawlframes.llm.line_duplicates import one_edit_apart, remove_repeated_lines
from crawlframes.llm.near_duplicates import near_duplicates, sketch
from crawlframes.llm.passage_duplicates import chosen_units, repeated_passages
from crawlframes.llm.shared import connected_components, Scratch, split_words
from crawlframes.llm.vector_duplicates import unit_vector, vector_duplicates

# All texts below are made up for the tests: random words, and copies of them with changes.
WORDS = [a + b for a in ("ba", "ke", "li", "mo", "nu", "ra", "se", "ti") for b in ("bo", "da", "fe", "gi", "ku", "lo", "mi", "ne")]


def text(seed, words=80):
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) for _ in range(words))


def changed(base, seed, times):
    words, pick = base.split(), random.Random(seed)
    for _ in range(times):
        words[pick.randrange(len(words))] = "new%d" % pick.randrange(10**6)
    return " ".join(words)


def components(ids, linked):
    name = {i: i for i in ids}
    moved = True
    while moved:
        moved = False
        for a, b in linked:
            low = min(name[a], name[b])
            if name[a] != low or name[b] != low:
                name[a] = name[b] = low
                moved = True
    return name


def frame(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, n_shingles int, digest string, block string")


@pytest.fixture(scope="module")
def texts():
    base = text(1)
    rows = [(10 + i, changed(base, i, i % 9)) for i in range(150)] + [(200 + i, text(i + 5)) for i in range(20)]
    return rows + [(300, None), (301, ""), (302, " \n\t"), (303, "two words"), (304, "TWO\nwords"), (305, text(9, 30000)),
                   (306, text(9, 30000) + " end"), (9, base.upper())]


@pytest.mark.parametrize("words", [4, 5])
def test_near_duplicates_equal_brute_force(spark, texts, words):
    def shingles(t):
        w = split_words(t)
        return {tuple(w)} if 0 < len(w) < words else {tuple(w[i:i + words]) for i in range(len(w) - words + 1)}

    sets = {i: shingles(t) for i, t in texts}
    linked = [(a, b) for a, b in combinations(sets, 2)
              if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    expected = components(sets, linked)
    found = near_duplicates(frame(spark, [(i, t, 0, "x", "y") for i, t in texts]), words=words).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {
        i: (len(sets[i]), expected[i], expected[i] == i) for i in sets}


def test_near_duplicates_of_odd_rows(spark):
    assert near_duplicates(frame(spark, [])).count() == 0
    twice = near_duplicates(frame(spark, [(1, "a b c d e f", 0, "", "")] * 2 + [(None, "a b c d e f", 0, "", ""), (None, None, 0, "", "")]))
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in twice.collect()) == [
        (0, 0, True), (0, 1, True), (1, 1, True), (1, 1, True)]


def test_sketch_estimates_similarity():
    make = np.random.default_rng(3)
    both, a, b = (make.integers(0, 2**63, n, dtype=np.uint64) for n in (600, 200, 200))
    agree = np.mean(sketch(np.concatenate([both, a]), 2048) == sketch(np.concatenate([both, b]), 2048))
    assert abs(agree - 0.6) < 0.06
    one = sketch(np.array([5], np.uint64), 64)
    assert one.max() < np.iinfo(np.uint64).max


def test_components_of_a_long_chain(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (101, 100), (7, 7)], "a long, b long")
    found = {r.id: r.component for r in connected_components(chain, Scratch(spark, "test"), "chain").collect()}
    assert found == {i: 0 for i in range(61)} | {100: 100, 101: 100}


def test_vectors_equal_brute_force(spark):
    make = np.random.default_rng(5)
    centre = make.normal(size=(12, 16))
    rows = [(i, (centre[i % 12] + make.normal(size=16) * 0.2).tolist()) for i in range(300)]
    rows += [(1000 + i, rows[0][1]) for i in range(5)]
    odd = [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2003, [None] + [1.0] * 15), (2004, [1.0])]
    units = np.array([unit_vector(v) for _, v in rows])
    near = units @ units.T >= 0.9
    np.fill_diagonal(near, False)
    ids = [i for i, _ in rows]
    expected = components(ids, [(ids[a], ids[b]) for a, b in zip(*np.nonzero(near))])
    found = vector_duplicates(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")).collect()
    links = dict(zip(ids, near.sum(1).tolist()))
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found}
    right = sum(got[i][0] for i in ids)
    assert 0.9 * sum(links.values()) <= right <= sum(links.values())
    assert np.mean([got[i][1] == expected[i] for i in ids]) > 0.95
    assert all(got[i] == (0, i, True) for i, _ in odd)
    assert vector_duplicates(spark.createDataFrame([], "vec_id long, embedding array<double>")).count() == 0


def test_vectors_of_several_lengths(spark):
    rows = [(i, [1.0, i / 100, 0.0]) for i in range(4)] + [(i, [1.0, 0.0]) for i in (10, 11)] + [(12, [0.0, 1.0]), (13, [2.0, 0.1])]
    found = vector_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == {
        **{i: (3, 0) for i in range(4)}, 10: (2, 10), 11: (2, 10), 12: (0, 12), 13: (2, 10)}


def test_repeated_lines_equal_brute_force(spark):
    lines = [text(i, 4 + i % 9) for i in range(40)]
    pick = random.Random(2)
    rows = []
    for i in range(60):
        some = [pick.choice(lines) for _ in range(5)]
        some[0] = changed(some[0], i, 1)
        rows.append((i, "\n".join(some)))
    rows += [(90, None), (91, ""), (92, "\n\n")]
    seen, expected = [], {i: set() for i, _ in rows}
    for i, t in rows:
        for n, line in enumerate((t or "").split("\n")):
            words = split_words(line)
            if len(words) >= 5:
                if any(words == x or len(words) >= 8 and len(x) >= 8 and one_edit_apart(words, x) for x in seen):
                    expected[i].add(n)
                seen.append(words)
    documents = spark.createDataFrame([(i, t, 5) for i, t in rows], "doc_id long, text string, removed_lines int")
    found = {r.doc_id: r for r in remove_repeated_lines(documents).collect()}
    assert {i: set(r["removed_lines_"] or []) for i, r in found.items()} == expected
    for i, t in rows:
        left = None if t is None else "\n".join(x for n, x in enumerate(t.split("\n")) if n not in expected[i])
        assert found[i].text == left and found[i].removed_lines == 5
    assert remove_repeated_lines(documents.limit(0)).count() == 0


def test_one_edit():
    a = "a b c d".split()
    assert all(one_edit_apart(a, x.split()) for x in ("a b c d", "a x c d", "b c d", "a b c d e", "a b c"))
    assert not any(one_edit_apart(a, x.split()) for x in ("b c d e", "a b", "x b c y", "d c b a"))


def test_passages_are_found_wherever_they_start(spark):
    shared = text(77, 55)
    rows = [(i, f"{text(1000 + i, 37)} {shared}\n{text(2000 + i, 20)}") for i in range(1, 12)]
    rows += [(50, text(78, 300)), (51, None), (52, ""), (None, shared), (53, "é " + shared)]
    found = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id for r in found} == set(range(2, 12)) | {53}
    whole = dict(rows)
    for r in found:
        part = whole[r.doc_id][r.start:r.end]
        assert r.first_id == 1 and part in shared and len(part.split()) >= 30


@pytest.mark.parametrize("period", [1, 2, 7, 10, 14, 20, 21, 25])
def test_passages_of_one_repeated_line(period):
    block = "\n".join([text(300 + period, period)] * (600 // period))
    first, second = (chosen_units(f"{text(a, 43)} {block} {text(b, 60)}") for a, b in ((301, 302), (303, 304)))
    shared = second[0][np.isin(second[1], first[1])]
    covered = np.zeros(800, bool)
    for at in shared:
        covered[at:at + 30] = True
    assert covered[43 + 20:43 + len(block.split()) - 20].all()
    assert np.diff(shared).max() < 30  # the spans join


def test_passages_that_repeat_within_a_document(spark):
    shared = text(400, 80)
    first, second, third = text(401, 50), text(402, 70), text(403, 45)
    rows = [(1, f"{first} {shared} {second} {shared} {third} {shared}"), (2, text(404, 200)), (3, shared)]
    found = sorted(repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert [(r.doc_id, r.first_id) for r in found] == [(1, 1), (1, 1), (3, 1)]
    whole = dict(rows)
    starts = [len(f"{first} {shared} {second} "), len(f"{first} {shared} {second} {shared} {third} "), 0]
    for r, start in zip(found, starts):
        assert start <= r.start < r.end <= start + len(shared) and len(whole[r.doc_id][r.start:r.end].split()) >= 40
