"""Packing, source mixing and licence scans."""

import os
import random
import textwrap
import zlib
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from crawlframes.llm.licences import LICENCES, TEXTS, find_licences, scan_licences, templates
from crawlframes.llm.packing import best_fit, cut, encode_text, encoder, fewest_bins, pack_pieces, read_ranks, tokenize_pieces
from crawlframes.llm.source_mix import mix_sources, spread_blocks, timetable, turns


def test_cut():
    assert cut(1, 8) == [(0, 1)] and cut(8, 8) == [(0, 8)] and cut(19, 8) == [(0, 3), (3, 8), (11, 8)]


def test_packing_is_a_round_trip(spark):
    pick = random.Random(4)
    # Made-up texts with rare letters, marks and white space.
    texts = ["".join(pick.choice("ab é\n\t 12'ſ漢🙂.,  s") for _ in range(pick.randrange(600))) for _ in range(150)]
    rows = list(enumerate([None, "", "a b " * 3000, *texts]))
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    pieces = tokenize_pieces(spark.createDataFrame(rows, "doc_id long, text string"), read_ranks(), 256, keep_ids=True)
    found = pack_pieces(pieces, 256, group_rows=40).collect()
    for i, text in rows:
        own = sorted((r for r in found if r.doc_id == i), key=lambda r: r.piece)
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert [x for r in own for x in r.ids] == ids
        assert all(zlib.crc32(np.array(r.ids, "<u4").tobytes()) == r.ids_crc32 and r.length == len(r.ids) for r in own)
        assert [(r.start, r.length) for r in own] == cut(len(ids), 256)
    at = {}
    for r in sorted(found, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == at.get(r.sequence_id, 0)
        at[r.sequence_id] = r.offset + r.length
    # Many small partitions together do as well as one that sees all pieces.
    alone, _ = best_fit(np.array([r.length for r in found]), 256)
    assert max(at.values()) <= 256 and len(at) <= alone.max() + 2
    assert pack_pieces(pieces.limit(0), 256).count() == 0


def test_long_white_space_is_encoded(spark):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    many = 700_000
    texts = [" " * many, "a" + " " * many + "b", "a b\n" + "\n \t" * many + "é  c" + "\u3000" * many + ".", "x" + " " * many]
    found = [encode_text(encoder(read_ranks()), text) for text in texts]
    assert found == [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]


@pytest.mark.parametrize("low, high, rows, placed", [(3, 4, 40001, False), (100, 300, 40000, True), (1, 2, 30000, True)])
def test_packing_ends(spark, low, high, rows, placed):
    size = F.floor(F.rand(3) * (high - low) + low).cast("long").alias("length")
    pieces = spark.range(rows).select("id", size, F.col("id").alias("at"))
    packed = pack_pieces(pieces, group_rows=2000, position_column="at" if placed else None)
    found = packed.groupBy("sequence_id").agg(F.sum("length").alias("filled"), F.max(F.col("offset") + F.col("length")).alias("end"),
                                              F.count("*").alias("n")).collect()
    assert sum(r.n for r in found) == rows and all(r.filled == r.end <= 2048 for r in found)
    assert len(found) <= 1.02 * sum(r.filled for r in found) / 2048 + 2


def test_bound_never_exceeds_a_packing():
    make = np.random.default_rng(1)
    for _ in range(200):
        sizes = make.integers(1, make.integers(2, 101), make.integers(1, 60))
        bins, _ = best_fit(sizes, 100)
        assert -(-sizes.sum() // 100) <= fewest_bins(sizes, 100) <= bins.max() + 1
    assert fewest_bins(np.array([51] * 7), 100) == 7


def test_turns_stay_within_one_block():
    for weights in ([1], [3, 2, 1], [7, 1, 1, 0, 4], [50, 49, 1], [1] * 9):
        slots, period = turns(weights), sum(weights)
        assert sorted(s for lane in slots for s in lane) == list(range(period))
        for weight, lane in zip(weights, slots):
            for t in range(period + 1):
                assert abs(sum(s < t for s in lane) - Fraction(weight * t, period)) < 1


def test_timetable_places_every_block_once():
    blocks = [40, 3, 0, 17]
    seen = set()
    for lane, _, first, end, start, period, slots in timetable([5, 3, 2, 1], blocks):
        for b in range(first, end):
            turn = b - first
            seen.add((start + turn // len(slots) * period + slots[turn % len(slots)], lane, b))
    assert sorted(s for s, _, _ in seen) == list(range(sum(blocks)))
    assert all(sum(lane == i for _, lane, _ in seen) == n for i, n in enumerate(blocks))


def test_mix_keeps_every_row(spark):
    rows = [(i, "s%d" % (i % 7 if i % 3 else 0), "x" * (i % 50 * 10), i) for i in range(900)]
    rows += [(950, None, None, 1), (950, None, None, 1), (951, "s1", None, 2)]
    documents = spark.createDataFrame(rows, "doc_id long, source string, text string, mix int")
    for weights in (None, {"s0": 3, "s1": 1}):
        mixed, name = mix_sources(documents, weights, block_chars=2000)
        found = mixed.collect()
        assert name == "mix_" and sorted(r.doc_id for r in found) == sorted(r[0] for r in rows)
        lanes = {}
        for r in found:
            lane = r.source if weights is None or r.source in weights else None
            assert lanes.setdefault(r[name].slot, lane) == lane
    assert mix_sources(documents.limit(0))[0].count() == 0


def test_licences(spark):
    known = templates()
    for name, text in LICENCES.items():
        wrapped = "\n".join(text[i:i + 70] for i in range(0, len(text), 70)).replace("-\n", "-")
        assert [x[0] for x in find_licences("Some code.\n\n" + text.upper() + "\n\nMore.", known, 0.8)] == [name], wrapped
    text = "É a. Released under the MIT License. More text.\nAll rights reserved.\nThe licence of the river."
    found = find_licences(text, known, 0.8)
    assert [(n, text[a:b].strip()) for n, _, a, b in found] == [
        ("MIT", "Released under the MIT License."), ("All-rights-reserved", "All rights reserved.")]
    rows = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")
    assert {r.doc_id: len(r.licences) for r in scan_licences(rows).collect()} == {1: 2, 2: 0, 3: 0}


def test_licences_in_their_published_layout():
    known = templates()
    breaks = {"MIT": ["The above copyright", "THE SOFTWARE IS"], "ISC": ["THE SOFTWARE IS"],
              "Zlib": ["Permission is", "1. The", "2. Altered", "3. This"]}
    texts = {path.stem: path.read_text("utf-8") for path in TEXTS.glob("*.txt")}
    for name, starts in breaks.items():
        parts = LICENCES[name]
        for start in starts:
            parts = parts.replace(start, "\n\n" + start)
        texts[name] = "\n\n".join(textwrap.fill(part, 78) for part in parts.split("\n\n"))
    assert {"BSD-2-Clause", "BSD-3-Clause", "Apache-2.0", "GPL-2.0", "GPL-3.0", "AGPL-3.0"} < set(texts)
    other = "The river runs under the old bridge.\nNobody has counted the stones in it.\n\n" * 40
    for name, text in texts.items():
        whole = f"{other}{text}\n\n{other}"
        (found,) = find_licences(whole, known, 0.8)
        assert found[0] == name and found[1] > 0.97
        assert abs(found[2] - len(other)) < 100 and abs(found[3] - len(other) - len(text)) < 100


def test_every_source_follows_its_weight(spark):
    make = np.random.default_rng(5)
    weights, blocks = make.integers(1, 40, 500).astype(float), make.integers(0, 60, 500)
    slots = spread_blocks(weights, blocks)
    assert sorted(slots) == list(range(blocks.sum()))
    owner = np.repeat(np.arange(500), blocks)[np.argsort(slots)]
    for count in (100, 900, 4000, 9000):
        low, high = 0.0, 1e3
        for _ in range(60):  # when the ideal has filled so many slots
            time = (low + high) / 2
            low, high = (time, high) if np.minimum(weights * time, blocks).sum() < count else (low, time)
        assert np.abs(np.bincount(owner[:count], minlength=500) - np.minimum(weights * low, blocks)).max() < 1.001

    # The smallest of 260 sources has the largest weight.
    rows = [(i, f"s{i % 260}", "x" * (99 if i % 260 else 49)) for i in range(260 * 40)]
    documents = spark.createDataFrame(rows, "doc_id long, source string, text string")
    mixed, name = mix_sources(documents, {f"s{i}": 1 if i else 65 for i in range(260)}, block_chars=100)
    found = mixed.collect()
    assert len(found) == len(rows)
    first = {r[name].slot for r in found if r.source == "s0"}
    assert len(first) == 20 and max(first) < 20 * (259 + 65) / 65 + 5
    assert mix_sources(documents, block_chars=1000)[0].count() == len(rows)
