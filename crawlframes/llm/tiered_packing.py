"""Pack tokenised documents into windows of several context sizes, without padding."""

from __future__ import annotations

import json
import os
import struct
import zlib
from bisect import bisect_right, insort
from collections.abc import Iterator
from functools import lru_cache
from operator import attrgetter
from unicodedata import is_normalized

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlframes.llm.packing import best_fit
from crawlframes.llm.shared import map_stream, read_table

#: Context sizes, from long to short; each is a power of two.
TIERS = (2048, 1024, 512, 256)
PLACES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, "
          "context int, step long")
#: Ids of so many words are remembered in a worker, and of as many before them.
KNOWN_WORDS = 1 << 19


#: Marks that may end a word; they never merge with letters before them.
MARKS = b"!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"


DOT_ABOVE = "\u0307".encode()


def word_merger(vocabulary: str):
    """A fast encoder for words of letters, each followed by a space.

    The vocabulary writes bytes as letters (printable bytes as themselves, the
    others in order from 256 on) and marks the end of a word; here a space does.
    """
    import tiktoken

    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(plain)))}
    model = json.loads(vocabulary)["model"]
    end = model["end_of_word_suffix"]
    ranks = {bytes(map(letters.get, token.removesuffix(end))) + b" " * token.endswith(end): i for token, i in model["vocab"].items()}
    return tiktoken.Encoding("words", pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={})


class WordIds(dict):
    """Ids of a word as little-endian 32-bit numbers, found when first asked for.

    The vocabulary ignores case, drops white space and merges within words only,
    so the ids of a text are those of its words one after the other.
    """

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.encode_special_tokens = True
        self.merger = word_merger(vocabulary)
        self.older: dict[bytes, bytes] = {}

    def __missing__(self, word: bytes) -> bytes:
        if word[-1] in MARKS and (core := word.rstrip(MARKS)) and (core[-1:].isalpha() or core.decode("utf-8").lower()[-1:].isalpha()):
            return self[core] + self[word[len(core) :]]
        found = self.older.get(word)
        if found is None:
            text = word.decode("utf-8")
            lower = text.lower()
            if lower.isalpha() and "\u03a3" not in text and is_normalized("NFC", text):  # a last sigma has two lower cases
                ids = self.merger.encode_ordinary(lower + " ")
            else:
                ids = self.tokenizer.encode(text, add_special_tokens=False).ids
            found = struct.pack(f"<{len(ids)}I", *ids)
        if len(word) < 64:
            if len(self) >= KNOWN_WORDS:
                self.older = dict(self)
                self.clear()
            self[word] = found
        return found

    def encode(self, text: str) -> bytes:
        data = text.encode("utf-8", "replace")
        if DOT_ABOVE not in data:  # which makes another letter of I than of i
            data = data.lower()
        return b"".join(map(self.__getitem__, data.split()))


@lru_cache(maxsize=1)
def word_ids(vocabulary: str) -> WordIds:
    """The words that this worker knows, from one task to the next."""
    return WordIds(vocabulary)


class Piece:
    """Some neighbouring ids of a document."""

    __slots__ = ("doc", "ids", "start", "length", "total")

    def __init__(self, doc: int | None, ids: memoryview, start: int, length: int, total: int):
        self.doc, self.ids, self.start, self.length, self.total = doc, ids, start, length, total

    def split(self, length: int) -> tuple[Piece, Piece]:
        return (Piece(self.doc, self.ids, self.start, length, self.total),
                Piece(self.doc, self.ids, self.start + length, self.length - length, self.total))

    def __lt__(self, other: Piece) -> bool:
        return self.length < other.length

    def place(self) -> tuple:
        part = self.ids[4 * self.start : 4 * (self.start + self.length)]
        return self.doc, self.start, self.length, zlib.crc32(part), self.total


def fill_gap(window: list[Piece], gap: int, shorter: list[Piece]) -> int:
    """Fill a window from the pieces of shorter tiers (sorted by length); returns the gap that is left.

    The longest piece that fits goes in whole.  When none does, the longest one is cut.
    """
    while gap and shorter:
        at = bisect_right(shorter, gap, key=attrgetter("length"))
        if at:
            piece = shorter.pop(at - 1)
        else:
            piece, rest = shorter.pop().split(gap)
            insort(shorter, rest)
        window.append(piece)
        gap -= piece.length
    return gap


def pack_tiers(pieces: list[Piece], tiers: tuple[int, ...] = TIERS) -> tuple[list[tuple[int, list[Piece]]], list[Piece]]:
    """Full windows (context size, pieces), and the pieces left over, which do not fill one more.

    Every piece is routed to the shortest context that holds it, and each tier
    is packed by best-fit decreasing.  From the longest tier on, gaps are then
    filled from the shorter ones.  Once these are used up, the emptiest window
    of the tier is taken apart to fill the others.
    """
    full, pool = [], sorted(pieces)
    for size, below in zip(tiers, [*tiers[1:], 0]):
        # Cut pieces may be longer than the next tier; they are packed in another pass.
        while (at := bisect_right(pool, below, key=attrgetter("length"))) < len(pool):
            own, pool = pool[at:], pool[:at]
            bins, _ = best_fit(np.array([piece.length for piece in own]), size)
            windows: list[list[Piece]] = [[] for _ in range(bins.max() + 1)]
            for piece, target in zip(own, bins.tolist()):
                windows[target].append(piece)
            windows.sort(key=lambda window: sum(piece.length for piece in window))
            emptiest = 0
            while len(windows) > emptiest:
                window = windows.pop()
                gap = size - sum(piece.length for piece in window)
                while gap := fill_gap(window, gap, pool):
                    if len(windows) == emptiest:
                        return full, window
                    pool = sorted(windows[emptiest])
                    emptiest += 1
                full.append((size, window))
    return full, []


def balance(windows: list[list[Piece]], groups: int) -> list[list[list[Piece]]]:
    """Deal windows to groups of equal size, so that their attention cost is close to equal as well."""
    cost = {id(window): sum(piece.length**2 for piece in window) for window in windows}
    ranked = sorted(windows, key=lambda window: -cost[id(window)])
    out: list[list[list[Piece]]] = [[] for _ in range(groups)]
    totals = [0] * groups
    for start in range(0, len(ranked), groups):  # in each turn, the cheapest group gets the dearest window
        for target, window in zip(sorted(range(groups), key=totals.__getitem__), ranked[start : start + groups]):
            out[target].append(window)
            totals[target] += cost[id(window)]
    return out


class Packer:
    """Packs the documents of one task as they come, `buffer_tokens` or so at a time."""

    def __init__(self, tiers: tuple[int, ...], step_tokens: int, buffer_tokens: int, first_number: int):
        self.tiers, self.step_tokens, self.buffer_tokens = tiers, step_tokens, buffer_tokens
        self.pieces: list[Piece] = []
        self.held = 0
        self.waiting: dict[int, list[list[Piece]]] = {}
        self.number = self.step = first_number

    def add(self, doc: int | None, ids: bytes) -> Iterator[tuple]:
        """Take a document: all of it but the first `count % longest` ids fills whole windows at once."""
        view, count, longest = memoryview(ids), len(ids) // 4, self.tiers[0]
        first = count % longest
        for start in range(first, count, longest):
            self.waiting.setdefault(longest, []).append([Piece(doc, view, start, longest, count)])
            self.held += longest
        if first:
            self.pieces.append(Piece(doc, view, 0, first, count))
            self.held += first
        if self.held >= self.buffer_tokens:
            yield from self.flush()

    def flush(self, last: bool = False) -> Iterator[tuple]:
        """Pack what is held and hand out whole steps; at the end, all of it."""
        full, self.pieces = pack_tiers(self.pieces, self.tiers)
        for size, window in full:
            self.waiting.setdefault(size, []).append(window)
        if last:
            for size, window in binary_windows(self.pieces):
                self.waiting.setdefault(size, []).append(window)
            self.pieces = []
        for size, windows in self.waiting.items():
            each = max(1, self.step_tokens // size)
            groups = len(windows) // each
            for group in balance(windows[: groups * each], groups) if groups else ():
                yield from self.hand_out(size, group)
            del windows[: groups * each]
            if last and windows:
                yield from self.hand_out(size, windows)
        self.held = sum(p.length for p in self.pieces)

    def hand_out(self, size: int, group: list[list[Piece]]) -> Iterator[tuple]:
        for window in group:
            offset = 0
            for piece in window:
                yield *piece.place(), self.number, offset, size, self.step
                offset += piece.length
            self.number += 1
        self.step += 1


def binary_windows(pieces: list[Piece]) -> Iterator[tuple[int, list[Piece]]]:
    """Cut the last pieces of a task into windows whose sizes are powers of two, so that none needs padding."""
    left, total = pieces[::-1], sum(piece.length for piece in pieces)
    while total:
        gap = size = 1 << total.bit_length() - 1
        window = []
        while gap:
            piece = left.pop()
            if piece.length > gap:
                piece, rest = piece.split(gap)
                left.append(rest)
            window.append(piece)
            gap -= piece.length
        yield size, window
        total -= size


def pack_by_length(documents: DataFrame, vocabulary: str, tiers: tuple[int, ...] = TIERS, end_id: int = 1,
                   step_tokens: int = 1 << 16, buffer_tokens: int = 1 << 20, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """Places of all documents' ids in full windows of several context sizes.

    `vocabulary` is the content of a tokenizer file whose tokens never span
    white space.  Every document ends with `end_id`.  Each task packs its own
    documents in one pass, about `buffer_tokens` at a time, so nothing is
    shuffled and memory stays bounded.  Windows are full: a document is cut where
    that closes a gap, and the last few ids of a task lie in windows whose sizes
    are smaller powers of two.

    `step` groups windows of one `context` size that hold `step_tokens` together,
    with attention costs (sums of squared piece lengths) close to each other's.
    The last step of a size in each task may be smaller.

    One row per piece: the id, start, length and checksum of its ids, the ids of
    the whole document with the end, sequence_id, offset, context and step.
    Null texts are empty: they consist of `end_id`.  Rows that repeat an id, or
    have none, are documents of their own.  Other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)
    end = np.array([end_id], "<u4").tobytes()
    rows = documents.select(F.col(id_column).cast("long"), F.col(text_column))

    def pack(rows):
        words = word_ids(shared.value)
        packer = Packer(tiers, step_tokens, buffer_tokens, TaskContext.get().partitionId() << 36)
        for doc, text in rows:
            yield from packer.add(doc, words.encode(text or "") + end)
        yield from packer.flush(last=True)

    return map_stream(rows, PLACES, pack)


def read_vocabulary(path: str | None = None) -> str:
    """Content of a tokenizer file; by default the 49k vocabulary of words in the folder $TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def packed_documents_by_length(spark: SparkSession, root: str) -> DataFrame:
    """Place of every document's ids in windows of 2048, 1024, 512 and 256."""
    return pack_by_length(read_table(spark, root, "documents"), read_vocabulary())
