"""Pack tokenised documents into as few training sequences of a fixed length as possible."""

from __future__ import annotations

import base64
import os
import re
import zlib
from bisect import bisect_left, insort
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlframes.llm.shared import Scratch, map_rows, read_table

#: How the byte-level vocabulary splits text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space that the pattern's backtracking could not get through; only texts that long are searched.
LONG_SPACE = 1 << 16
SPACES = re.compile("[\\t-\\r \\x85\\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{%d,}" % LONG_SPACE)
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


@lru_cache(maxsize=2)
def encoder(ranks: bytes):
    """A byte-level BPE encoder from the content of a rank file (base64 token and id on each line)."""
    import tiktoken

    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})


def encode_text(encoding, text: str) -> list[int]:
    """Ids of a text.  All but the last character of a long run of white space are one piece to merge,
    as the pattern has it, and are handed over as such."""
    if len(text) < LONG_SPACE:
        return encoding.encode_ordinary(text)
    ids, at = [], 0
    for run in SPACES.finditer(text):
        end = run.end() - (run.end() < len(text))
        ids += encoding.encode_ordinary(text[at : run.start()]) + encoding._encode_single_piece(text[run.start() : end])
        at = end
    return ids + encoding.encode_ordinary(text[at:])


def cut(count: int, length: int) -> list[tuple[int, int]]:
    """(start, length) of the pieces of `count` tokens: all full but the first."""
    first = count % length or min(count, length)
    return [(0, first), *((at, length) for at in range(first, count, length))]


def tokenize_pieces(documents: DataFrame, ranks: bytes, length: int = 2048, end_id: int = 0,
                    id_column: str = "doc_id", text_column: str = "text", keep_ids: bool = False,
                    position: Column | None = None) -> DataFrame:
    """Token pieces of every document; each document ends with `end_id`.

    Only documents of more than `length` tokens are cut.  A null text is an
    empty one.  `ids_crc32` is the checksum of the piece's ids as little-endian
    32-bit numbers; `keep_ids` adds the ids themselves.  `position` adds a column
    of that name, the same whole number for all pieces of a document.
    """
    shared = documents.sparkSession.sparkContext.broadcast(ranks)

    def pieces(docs, texts, *positions):
        encoding = encoder(shared.value)
        for doc, text, *where in zip(docs, texts, *positions):
            ids = np.array([*encode_text(encoding, text or ""), end_id], "<u4")
            for number, (start, size) in enumerate(cut(len(ids), length)):
                part = ids[start : start + size]
                yield (doc, number, start, size, zlib.crc32(part.tobytes()), *([part.tolist()] if keep_ids else []), *where)

    placed = position is not None
    rows = documents.select(F.col(id_column).cast("long"), F.col(text_column),
                            *([position.cast("long").alias("position")] if placed else []))
    return map_rows(rows, PIECES + ", ids array<int>" * keep_ids + ", position long" * placed, pieces)


def fewest_bins(sizes: np.ndarray, capacity: int) -> int:
    """A lower bound on the bins that the sizes need, from dual feasible functions.

    Such a function maps sizes so that whatever fits one bin still adds up to
    one bin at most; the mapped total is therefore a bound.  Two families are
    tried: large sizes count whole while small ones vanish, and sizes rounded
    down to steps of 1/k.
    """
    times = np.bincount(sizes, minlength=capacity + 1)
    weight = times * np.arange(capacity + 1)
    total, count = np.cumsum(weight), np.cumsum(times)
    small = np.arange(0, capacity // 2 + 1)
    whole = count[-1] - count[capacity - small]
    best = (whole * capacity + total[capacity - small] - np.where(small > 0, total[np.maximum(small - 1, 0)], 0)).max()
    steps = np.arange(capacity + 1)
    for k in range(1, 33):
        up = (k + 1) * steps
        mapped = np.where(up % capacity == 0, steps * k, up // capacity * capacity)
        best = max(best, -(-int((times * mapped).sum()) // k))
    return -(-int(best) // capacity)


def best_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Best-fit decreasing: bin and offset of every size."""
    bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    levels: list[int] = []  # free room of open bins, each value once
    at_level: dict[int, list[int]] = {}
    made = 0
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        where = bisect_left(levels, size)
        if where < len(levels):
            room = levels[where]
            target = at_level[room].pop()
            if not at_level[room]:
                del at_level[room], levels[where]
        else:
            room, target = capacity, made
            made += 1
        bins[i], offsets[i] = target, capacity - room
        if room := room - size:
            if room not in at_level:
                at_level[room] = []
                insort(levels, room)
            at_level[room].append(target)
    return bins, offsets


def _packer(capacity: int, step: int, last: bool):
    def pack(key: tuple, table: pa.Table) -> pa.Table:
        return _pack_group(table, capacity, step, last)

    return pack


def _pack_group(table: pa.Table, capacity: int, step: int, last: bool) -> pa.Table:
    """Pack one partition and decide which of its sequences are final.

    The bound certifies how many sequences too many there may be.  The emptiest
    sequences whose free room adds up to one more than that go back to be packed
    with those of other partitions, but no more than a quarter of all (one at
    least); the others stay.  A sequence gets its number by the place of its
    largest piece.
    """
    sizes = table["length"].to_numpy()
    bins, offsets = best_fit(sizes, capacity)
    room = capacity - np.bincount(bins, sizes).astype(np.int64)
    order = np.argsort(-room, kind="stable")
    gap = len(room) - fewest_bins(sizes, capacity)
    freed = np.cumsum(room[order])
    back = np.zeros(len(room), bool)
    if not last:
        most = max(1, len(room) // 4)
        back[order[: min(most, np.searchsorted(freed, (gap + 1) * capacity) + 1)]] = True
        back &= room > 0
    largest = np.argsort(-sizes, kind="stable")
    place = table["place"].to_numpy()[largest[np.unique(bins[largest], return_index=True)[1]]]
    order = np.argsort(place, kind="stable")
    turn = np.zeros(len(place), np.int64)  # among the sequences of the same place
    turn[order] = np.arange(len(place)) - np.searchsorted(place[order], place[order])
    number = (place << 30) + (step << 24) + turn
    table = table.drop_columns(["part", "place"])
    return (table.append_column("sequence_id", pa.array(number[bins])).append_column("offset", pa.array(offsets))
            .append_column("final", pa.array(~back[bins])))


def pack_pieces(pieces: DataFrame, capacity: int = 2048, group_rows: int = 20000,
                position_column: str | None = None) -> DataFrame:
    """Add sequence_id and offset to rows that have a `length` of 1 to `capacity`.

    Rows are dealt evenly to partitions of about `group_rows` rows, whatever
    their document or source.  Partitions that may hold sequences too many pass
    their emptiest ones on; these are mixed and packed again in at most half as
    many partitions, until one is left.  Other columns are kept.

    With a `position_column` (whole numbers from 0 on) partitions are consecutive
    stretches of it instead, and the sequences in the order of their ids follow it.
    """
    scratch = Scratch(pieces.sparkSession, "packing")
    left, done, step = scratch.save(pieces, "pieces"), None, 0
    names, parts = left.columns, None
    while True:
        rows = -(-left.count() // max(group_rows, capacity))
        parts = max(1, rows if parts is None else min(rows, parts // 2))
        if position_column:
            place = F.col(position_column)
            end = (left.agg(F.max(place)).first()[0] or 0) + 1
            part = F.floor(place * parts / end)
        else:
            place = part = F.pmod(F.xxhash64(F.lit(step), *names), F.lit(parts))
        dealt = left.withColumns({"part": part.cast("long"), "place": place.cast("long")})
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in left.schema)
        packed = scratch.save(dealt.groupBy("part").applyInArrow(
            _packer(capacity, step, parts == 1), f"{schema}, sequence_id long, offset long, final boolean"), f"packed-{step}")
        final = packed.where("final").drop("final")
        done = final if done is None else done.union(final)
        if parts == 1:
            return done
        left, step = packed.where("not final").select(*names), step + 1


def read_ranks(path: str | None = None) -> bytes:
    """Content of a rank file; by default the 50k byte-level vocabulary in the folder $TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Place of every document's tokens in sequences of 2048."""
    return pack_pieces(tokenize_pieces(read_table(spark, root, "documents"), read_ranks()))
