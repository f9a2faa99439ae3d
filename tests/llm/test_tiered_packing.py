"""Packing into windows of several context sizes."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from crawlframes.llm.tiered_packing import (PLACES, Piece, WordIds, balance, binary_windows, pack_by_length, pack_tiers,
                                            packed_documents_by_length, read_vocabulary)


@pytest.fixture(scope="module")
def tokenizer():
    found = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    found.encode_special_tokens = True
    return found


def test_words_encode_like_the_text(tokenizer):
    words, pick = WordIds(read_vocabulary()), random.Random(8)
    # Made-up texts with marks that combine, odd white space and special tokens' strings.
    letters = "aB é́'sS\n\t12ſΣσİ漢🙂., 　\xa0\x1c\x85<|endoftext|>ﬁKI\u0307,!;)\u0338"
    texts = ["".join(pick.choice(letters) for _ in range(pick.randrange(200))) for _ in range(2000)]
    for text in [*texts, "", " " * 300_000 + "a", "it's <|endoftext|>", "a" * 5000]:
        assert np.frombuffer(words.encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text


def check_places(rows, ids_of):
    """Every id lies in one piece, every sequence is gapless, and its size is its context."""
    documents, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        documents[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for doc, own in documents.items():
        at, ids = 0, ids_of[doc]
        for r in sorted(own, key=lambda r: r.start):
            assert r.start == at and r.doc_tokens == len(ids)
            at += r.length
            assert r.ids_crc32 == zlib.crc32(np.array(ids[r.start : at], "<u4").tobytes())
        assert at == len(ids)
    assert documents.keys() == ids_of.keys()
    for own in sequences.values():
        at = 0
        for r in sorted(own, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at == own[0].context and at & (at - 1) == 0 and len({(r.context, r.step) for r in own}) == 1
    return sequences


def test_all_windows_are_full(spark, tokenizer):
    pick = random.Random(3)
    rows = [(i, None if i == 5 else "river Stone " * pick.choice([0, 1, 9, 80, 300, 900, 5000]), 0) for i in range(400)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, start int").repartition(3)
    found = pack_by_length(documents, read_vocabulary(), buffer_tokens=100_000, step_tokens=8192).collect()
    ids = {i: tokenizer.encode(text or "", add_special_tokens=False).ids + [1] for i, text, _ in rows}
    sequences = check_places(found, ids)
    assert max(r.context for r in found) == 2048
    # All steps but the last ones of each task hold the same number of ids.
    steps = defaultdict(int)
    for own in sequences.values():
        steps[own[0].step] += own[0].context
    assert max(steps.values()) == 8192 and sum(size < 8192 for size in steps.values()) <= 3 * 11


@pytest.mark.parametrize("sizes", [[1500] * 40, [2048], [1], [3] * 900, [1025, 513, 257, 1], [700, 900] * 30, []])
def test_tiers_leave_less_than_a_window(sizes):
    pieces = [Piece(i, memoryview(bytes(4 * n)), 0, n, n) for i, n in enumerate(sizes)]
    full, left = pack_tiers(pieces)
    assert all(sum(p.length for p in window) == size for size, window in full)
    rest = sum(p.length for p in left)
    assert rest < 2048 and rest + sum(size for size, _ in full) == sum(sizes)
    last = list(binary_windows(left))
    assert sum(size for size, _ in last) == rest and len(last) == rest.bit_count()
    cuts = sum(len(window) for _, window in full + last) - len(sizes)
    assert cuts <= len(full) + len(last)


def test_groups_are_balanced():
    pick = random.Random(1)
    windows = [[Piece(0, memoryview(b""), 0, 1 << pick.randrange(11), 1)] for _ in range(400)]
    groups = balance(windows, 10)
    costs = [sum(p.length**2 for w in group for p in w) for group in groups]
    assert {len(group) for group in groups} == {40} and max(costs) < 1.2 * min(costs)


def test_repeated_and_missing_ids(spark):
    documents = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "c"), (None, None)], "doc_id long, text string").coalesce(1)
    found = pack_by_length(documents, read_vocabulary()).collect()
    assert sum(r.length for r in found if r.doc_id == 1) == 6 and sum(r.length for r in found if r.doc_id is None) == 3
    empty = pack_by_length(documents.limit(0), read_vocabulary())
    assert empty.count() == 0 and ", ".join(f"{n} {t}" for n, t in empty.dtypes) == PLACES.replace("long", "bigint")


def test_whole_table(spark, data_dir, tokenizer):
    rows = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text").collect()
    check_places(packed_documents_by_length(spark, data_dir).collect(),
                 {i: tokenizer.encode(text or "", add_special_tokens=False).ids + [1] for i, text in rows})
