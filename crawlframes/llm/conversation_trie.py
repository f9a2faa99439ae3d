"""The trie of all conversations' beginnings: how many share them, and what sharing them saves."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crawlframes.llm.shared import Scratch, map_stream

#: Bytes of one turn in a path.
TURN = 16
#: Ids of a group of equal conversations that are gathered at once.
ID_RANGE = 8192
NODES = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
         "ends_sha256 string, node binary, parent binary")
SUMS = ("n_convs", "n_children", "n_leaves", "saved_tokens")


def shared_turns(a: bytes, b: bytes) -> int:
    """Number of turns at the start of two paths that are equal."""
    size = min(len(a), len(b))
    differ = int.from_bytes(a[:size]) ^ int.from_bytes(b[:size])
    return (8 * size - differ.bit_length()) // (8 * TURN)


def edge_keys(path: bytes, depth: int) -> list[bytes]:
    """Digests of a path's first 0, 1, ... `depth` turns."""
    running, out = hashlib.md5(), []
    for at in range(depth + 1):
        out.append(running.digest())
        running.update(path[at * TURN : (at + 1) * TURN])
    return out


def peel(paths: list[bytes], words: list[np.ndarray], copies: np.ndarray, convs: np.ndarray, ends: list[str],
         before: bytes | None, after: bytes | None) -> Iterator[pa.RecordBatch]:
    """Nodes of a stretch of distinct conversations in the order of their paths.

    Peeling starts with the longest conversations.  At each depth the nodes that
    survive from below meet the conversations that end here; neighbours with the
    same turns so far merge into one node, which loses its last turn and goes on
    to the next depth.  Every node is made and summed up once.

    `before` and `after` are the paths next to the stretch.  Nodes that they
    share are partial: they carry a key, and their sums add up to the whole
    node's, since what several stretches hold counts in the first of them only.
    """
    sizes = np.array([len(path) // TURN for path in paths])
    common = np.array([-1 if before is None else shared_turns(before, paths[0]), *map(shared_turns, paths, paths[1:]),
                       -1 if after is None else shared_turns(paths[-1], after)])
    first_keys, last_keys = edge_keys(paths[0], common[0]), edge_keys(paths[-1], common[-1])
    flat, starts = np.concatenate([*words, np.zeros(1, np.int64)]), np.concatenate([[0], np.cumsum(sizes)])
    ending = np.argsort(-sizes, kind="stable")
    ends_from = np.searchsorted(-sizes[ending], -np.arange(sizes.max() + 2))  # of depth d: ends_from[d] to where d - 1 starts
    fields = ("first", "count", "conv", "leaves", "saved", "owned")
    below = {name: np.zeros(0, np.int64) for name in (*fields, "children", "ended")}
    below_keys: dict[int, bytes] = {}

    def batch(nodes: dict, depth: int, parent: np.ndarray | None, keys: dict, parent_keys: dict) -> pa.RecordBatch:
        """The nodes of one depth; `parent` holds the ids of whole parents, below 0 positions of partial ones."""
        count = len(nodes["first"])
        own, up = [None] * count, [None] * count
        for i, key in keys.items():
            own[i] = key
        for i, key in parent_keys.items():
            up[i] = key
        missing = np.array([x is not None for x in up]) if depth else np.ones(count, bool)
        return pa.RecordBatch.from_arrays([
            pa.array(nodes["conv"]), pa.array(np.full(count, depth)), pa.array(parent, mask=missing), pa.array(nodes["count"]),
            pa.array(nodes["children"]), pa.array(nodes["leaves"]), pa.array(nodes["saved"]),
            pa.array([ends[i] if i >= 0 else None for i in nodes["ended"].tolist()], pa.string()),
            pa.array(own, pa.binary()), pa.array(up, pa.binary())], names=[f.split()[0] for f in NODES.split(", ")])

    for depth in range(sizes.max(), -1, -1):
        new = ending[ends_from[depth] : ends_from[depth - 1] if depth else len(ending)]
        zero = np.zeros(len(new), np.int64)
        items = {"first": new, "count": copies[new], "conv": convs[new], "leaves": zero, "saved": zero, "owned": zero}
        items = {name: np.concatenate([below[name], items[name]]) for name in fields}
        ended = np.concatenate([np.full(len(below["first"]), -1), new])
        order = np.argsort(items["first"], kind="stable")
        items, ended = {name: column[order] for name, column in items.items()}, ended[order]
        fresh = common[items["first"]] < depth
        fresh[0] = True
        at = np.flatnonzero(fresh)
        nodes = {name: np.add.reduceat(items[name], at) for name in ("count", "leaves", "saved")}
        nodes |= {"first": items["first"][at], "conv": np.minimum.reduceat(items["conv"], at),
                  "children": np.add.reduceat(items["owned"], at), "ended": np.maximum.reduceat(ended, at)}
        keys = {}
        if common[0] >= depth:
            keys[0] = first_keys[depth]
        if common[-1] >= depth:
            keys[len(at) - 1] = last_keys[depth]
        childless = np.add.reduceat((ended < 0).astype(np.int64), at) == 0
        childless[-1] &= common[-1] < depth
        nodes["leaves"] = nodes["leaves"] + childless
        nodes["owned"] = np.ones(len(at), np.int64)
        nodes["owned"][0] = common[0] < depth
        if depth:
            nodes["saved"] = nodes["saved"] + (nodes["count"] - nodes["owned"]) * flat[starts[nodes["first"]] + depth - 1]
        if len(below["first"]):
            parent = (np.cumsum(fresh) - 1)[np.argsort(order, kind="stable")[: len(below["first"])]]
            up = {i: keys[node] for node in keys for i in np.flatnonzero(parent == node).tolist()}
            yield batch(below, depth + 1, nodes["conv"][parent], below_keys, up)
        below, below_keys = nodes, keys
    yield batch(below, 0, below["conv"], below_keys, {})


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, id_column: str = "conv_id",
                      turn_column: str = "turn", role_column: str = "role", text_column: str = "text",
                      stretch_turns: int = 1 << 19) -> DataFrame:
    """One row for each distinct beginning of the conversations, the empty one included.

    A beginning is a sequence of turns (role and text); nulls count as empty.
    Turns follow `turn_column`, null first; equal numbers follow a fixed order of
    their content.  Repeated rows are repeated turns.  Rows without an id are
    left out.  `conversations` may list ids in its first column; those without
    turns then belong to the root alone.  Without any conversation there is no node.

    Columns: conv_id (the smallest of the conversations that start so), depth,
    parent_conv_id, n_convs, n_children, n_leaves (childless nodes in the subtree,
    which includes its top), saved_tokens (over the subtree: words of a node's last
    text, once for each conversation but one) and ends_sha256 (digest of the ids of
    the conversations that end here, in ascending order with commas).

    Equal conversations become one row.  These are sorted by their turns and cut
    into stretches of about `stretch_turns` turns; each task peels one, however
    many conversations begin alike, and nodes across the edges are added up.
    A single conversation is held as 20 bytes a turn.
    """
    scratch = Scratch(turns.sparkSession, "conversation-trie")
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role_column, text_column))
    rows = turns.select(F.col(id_column).cast("long").alias("conv"), F.col(turn_column).alias("turn"),
                        F.md5(F.concat(F.char_length(role), F.lit(":"), role, text)).alias("digest"),
                        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).alias("words"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col(conversations.columns[0]).cast("long").alias("conv")),
                                allowMissingColumns=True)
    told = F.filter(F.sort_array(F.collect_list(F.struct("turn", "digest", "words"))), lambda x: x.digest.isNotNull())
    whole = rows.where("conv is not null").groupBy("conv").agg(told.alias("turns")).select(
        "conv", F.unhex(F.array_join("turns.digest", "")).alias("path"), F.col("turns.words").alias("words"))
    ids = F.sort_array(F.collect_list("conv"))
    members = scratch.save(whole.groupBy("path", F.floor(F.col("conv") / ID_RANGE).alias("part_of_ids")).agg(
        F.first("words").alias("words"), F.count("*").alias("copies"), F.min("conv").alias("conv"),
        F.array_join(ids.cast("array<string>"), ",").alias("ids")), "members")
    total = members.agg(F.sum(F.size("words") + 1)).first()[0] or 0

    def merge(found):
        """One row for each path, from rows with a range of its ids each."""
        for (stretch, path), rows in groupby(found, key=lambda row: row[:2]):
            digest, copies, least = hashlib.sha256(), 0, None
            for _, _, _, words, count, conv, text in rows:
                digest.update(f"{',' if copies else ''}{text}".encode())
                copies, least = copies + count, conv if least is None else min(least, conv)
            yield stretch, path, words, copies, least, digest.hexdigest()

    ranged = members.repartitionByRange(-(-total // stretch_turns) or 1, "path").sortWithinPartitions("path", "part_of_ids")
    classes = scratch.save(map_stream(
        ranged.select(F.spark_partition_id().alias("stretch"), "path", "part_of_ids", "words", "copies", "conv", "ids"),
        "stretch int, path binary, words array<int>, copies long, conv long, ends string", merge), "classes")
    # Every stretch also gets the paths next to it, as rows without conversations; there are two rows to a stretch.
    edges = classes.groupBy("stretch").agg(F.min("path").alias("low"), F.max("path").alias("high"))
    order = Window.orderBy("stretch")
    near = edges.select("stretch", F.array(F.lag("high").over(order), F.lead("low").over(order)).alias("paths"))
    near = scratch.save(near.select("stretch", F.explode("paths").alias("path")).where("path is not null"), "edges")

    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches).sort_by("path")
        held = np.flatnonzero(table["copies"].is_valid().to_numpy())
        paths = table["path"].to_pylist()
        own = table.slice(held[0], len(held))
        yield from peel(paths[held[0] : held[-1] + 1], [np.array(x, np.int64) for x in own["words"].to_pylist()],
                        own["copies"].to_numpy(), own["conv"].to_numpy(), own["ends"].to_pylist(),
                        paths[0] if held[0] else None, paths[-1] if held[-1] + 1 < len(paths) else None)

    peeled = scratch.save(classes.unionByName(near, allowMissingColumns=True).groupBy("stretch").applyInArrow(nodes, NODES), "nodes")
    # Nodes of several stretches: few, at most two for each turn of the paths at the edges.
    joined = scratch.save(peeled.where("node is not null").groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), *(F.sum(c).alias(c) for c in SUMS), F.first("depth").alias("depth"),
        F.max("ends_sha256").alias("ends_sha256"), F.first("parent").alias("parent")), "joined")
    names = joined.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    columns = ["conv_id", "depth", "parent_conv_id", *SUMS, "ends_sha256"]
    alone = peeled.where("node is null")
    named = alone.where("parent is not null").drop("parent_conv_id").unionByName(joined).join(names, "parent", "left")
    for table in ("members", "classes", "edges"):
        scratch.drop(table)
    return alone.where("parent is null").select(columns).union(named.select(columns)).fillna(
        hashlib.sha256().hexdigest(), "ends_sha256")
