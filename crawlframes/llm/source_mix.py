"""Interleave sources so that every stretch of the corpus follows target weights."""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crawlframes.llm.shared import Scratch, free_name, read_table

#: Up to so many sources a periodic timetable is shortest; with more, every block gets its slot in a list.
MOST_LANES = 200


def turns(weights: list[int]) -> list[list[int]]:
    """The slots of each lane in one period of sum(weights) slots.

    The k-th block of a lane with share w may run from slot k / w on and is due
    by (k + 1) / w.  Of the blocks that may run, the one due first gets the slot,
    so a lane is never a whole block ahead of or behind its share.
    """
    period, out = sum(weights), [[] for _ in weights]
    ready: list[tuple[int, int]] = []
    waiting = [(0, lane) for lane, weight in enumerate(weights) if weight]
    heapq.heapify(waiting)
    for slot in range(period):
        while waiting and waiting[0][0] <= slot:
            _, lane = heapq.heappop(waiting)
            heapq.heappush(ready, (-(-(len(out[lane]) + 1) * period // weights[lane]), lane))
        _, lane = heapq.heappop(ready)
        out[lane].append(slot)
        if len(out[lane]) < weights[lane]:
            heapq.heappush(waiting, (len(out[lane]) * period // weights[lane], lane))
    return out


def timetable(weights: list[int], blocks: list[int]) -> list[tuple]:
    """(lane, phase, first block, end block, first slot, period, slots) until every block has a slot.

    A phase ends when a lane runs out; the others then share its slots by their weights.
    """
    done, start, phase, out = [0] * len(weights), 0, 0, []
    while any(d < n for d, n in zip(done, blocks)):
        active = [w if d < n else 0 for w, d, n in zip(weights, done, blocks)]
        slots, period = turns(active), sum(active)
        last = min((n - d - 1) // len(s) * period + s[(n - d - 1) % len(s)]
                   for s, d, n in zip(slots, done, blocks) if s)
        for lane, mine in enumerate(slots):
            if mine:
                count = (last + 1) // period * len(mine) + sum(s < (last + 1) % period for s in mine)
                out.append((lane, phase, done[lane], done[lane] + count, start, period, mine))
                done[lane] += count
        start, phase = start + last + 1, phase + 1
    return out


def spread_blocks(weights: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    """The slot of every block, source by source, for any number of sources.

    If blocks could be split, all sources would run at once, each by its weight,
    and share the slots of those that have run out.  A block may start when this
    ideal starts it and is due when the ideal ends it; of those that may start,
    the one due first gets the slot.  So no source is ever a whole block ahead
    of or behind the ideal.
    """
    ends = blocks / weights
    order = np.argsort(ends, kind="stable")
    done = np.concatenate([[0], np.cumsum(blocks[order])])
    left = np.append(np.cumsum(weights[order][::-1])[::-1], 0)

    def slots_until(time: np.ndarray) -> np.ndarray:
        out = np.searchsorted(ends[order], time)
        return done[out] + time * left[out]

    number = np.arange(blocks.sum()) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    weight = np.repeat(weights, blocks)
    opens = np.floor(slots_until(number / weight) + 1e-6)
    due = slots_until((number + 1) / weight)
    coming, at, ready = np.argsort(opens, kind="stable"), 0, []
    found = np.zeros(len(number), np.int64)
    for slot in range(len(number)):
        while at < len(coming) and (opens[coming[at]] <= slot or not ready):
            heapq.heappush(ready, (due[coming[at]], int(coming[at])))
            at += 1
        found[heapq.heappop(ready)[1]] = slot
    return found


def mix_sources(documents: DataFrame, weights: dict[str, int] | None = None, source_column: str = "source",
                text_column: str = "text", block_chars: int = 65536) -> tuple[DataFrame, str]:
    """The documents with a struct column that says where each belongs in the mix, and its name.

    The struct holds phase, slot (order by it, then by place), block (of the
    source) and place (characters of the source before the document).  Each slot
    takes one block of one source.  In every phase each source stays within one
    block of its share; phase 0 lasts until the first source runs out.  With more than
    MOST_LANES sources all phases are numbered 0, and the bound holds across them.

    weights: whole numbers by source.  Without them a source weighs as the root
    of its characters, so that small sources come more often than their size
    says.  Sources without a weight, null among them, share one lane.  No
    document is dropped or repeated; null texts count as empty.
    """
    spark = documents.sparkSession
    scratch = Scratch(spark, "mix")
    size = F.coalesce(F.char_length(text_column), F.lit(0)) + 1
    totals = documents.select(F.col(source_column).cast("string").alias("source"), size.alias("size")).groupBy("source").agg(
        F.sum("size").alias("chars"), F.count("*").alias("rows"))
    totals = scratch.save(totals, "totals")
    known = totals.where(F.col("source").isNotNull())
    if weights is not None:
        known = known.where(F.col("source").isin([s for s, w in weights.items() if w > 0]))
    lanes = known.orderBy(F.desc("chars"), "source").select("source", "chars").toArrow()
    names, sizes = lanes["source"].to_pylist(), lanes["chars"].to_pylist()
    rows, chars = totals.agg(F.coalesce(F.sum("rows"), F.lit(0)), F.coalesce(F.sum("chars"), F.lit(0))).first()
    sizes.append(chars - sum(sizes))
    blocks = [-(-x // block_chars) for x in sizes]
    listed = len(names) > MOST_LANES
    if weights is not None:
        shares = [*(weights[source] for source in names), 1]
    elif listed:
        shares = [max(1, x) ** 0.5 for x in sizes]
    else:
        roots = [x**0.5 for x in sizes]
        shares = [max(1, round(1000 * x / sum(roots))) for x in roots] if chars else [1]
    plan = timetable([1], [sum(blocks)]) if listed else timetable(shares, blocks)

    # The tables follow the number of sources and, if there are many, 4 bytes for each block.
    numbers = spark.createDataFrame(pa.table({"mix_source": pa.array(names, pa.string()),
                                             "lane": pa.array(range(len(names)), pa.int32())}))
    slots = spark.createDataFrame(plan, "plan_lane int, phase int, first long, end long, start long, period long, slots array<int>")

    # Places within a source are running totals in buckets of it, plus the buckets before.
    name = free_name(documents, "mix")
    inner = [free_name(documents, c) for c in ("mix_size", "mix_bucket", "mix_order")]
    buckets = max(1, int(rows**0.5))
    mixed = F.xxhash64(*(F.col(f"`{c}`") for c, kind in documents.dtypes if not kind.startswith("map")))
    dealt = documents.withColumns({inner[0]: size.cast("long"), inner[2]: mixed}).withColumn(
        inner[1], F.pmod(inner[2], F.lit(buckets)))
    dealt = dealt.join(F.broadcast(numbers), F.col(source_column).cast("string") == F.col("mix_source"), "left").withColumn(
        name, F.coalesce("lane", F.lit(len(names)))).drop("mix_source", "lane")
    bucket_sizes = dealt.groupBy(F.col(name).alias("of_lane"), F.col(inner[1]).alias("of_bucket")).agg(F.sum(inner[0]).alias("chars"))
    ahead = Window.partitionBy("of_lane").orderBy("of_bucket").rowsBetween(Window.unboundedPreceding, 0)
    offsets = scratch.save(bucket_sizes.select("of_lane", "of_bucket", (F.sum("chars").over(ahead) - F.col("chars")).alias("offset")),
                           "offsets")
    before = Window.partitionBy(name, inner[1]).orderBy(inner[2]).rowsBetween(Window.unboundedPreceding, 0)
    placed = dealt.withColumn(inner[2], F.sum(inner[0]).over(before) - F.col(inner[0])).join(
        offsets, (F.col(name) == F.col("of_lane")) & (F.col(inner[1]) == F.col("of_bucket")))
    place = F.col(inner[2]) + F.col("offset")
    placed = placed.withColumn(inner[2], place).withColumn(inner[1], F.floor(F.col(inner[2]) / block_chars))
    block, lane, count = F.col(inner[1]), F.col(name), F.size("slots")
    turn = block
    if listed:
        found = spread_blocks(np.array(shares, float), np.array(blocks))
        edges = np.concatenate([[0], np.cumsum(blocks)]).astype(np.int32)
        lists = spark.createDataFrame(pa.table({"list_lane": pa.array(range(len(blocks)), pa.int32()),
                                                "turns": pa.ListArray.from_arrays(edges, found.astype(np.int32))}))
        placed = placed.join(F.broadcast(lists), lane == F.col("list_lane"))
        lane, turn = F.lit(0), F.element_at("turns", (block + 1).cast("int")).cast("long")
    held = (turn >= F.col("first")) & (turn < F.col("end"))
    turn = turn - F.col("first")
    slot = F.col("start") + F.floor(turn / count) * F.col("period") + F.element_at("slots", (turn % count + 1).cast("int"))
    found = placed.join(F.broadcast(slots), (lane == F.col("plan_lane")) & held)
    struct = F.struct("phase", slot.alias("slot"), block.alias("block"), F.col(inner[2]).alias("place"))
    return found.select(*(F.col(f"`{c}`") for c in documents.columns), struct.alias(name)), name


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Place of every document in a mix that weighs sources by the root of their size."""
    documents = read_table(spark, root, "documents").select("doc_id", "source", "text")
    mixed, name = mix_sources(documents)
    return mixed.select("doc_id", "source", f"{name}.*")
