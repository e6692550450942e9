"""A trie of conversation openings: which turns conversations share, and what sharing saves.

A node stands for one sequence of first turns. Conversations are sorted by
the digests of their turns and cut into shards, so that a subtree is one
stretch of the order. Each shard lays its part of the trie out as balanced
parentheses, where a node opens before its subtree and closes behind it.
Finding a node's closing parenthesis delimits the subtree; counts of leaf
pairs and sums along the order then give each node's figures at once.

Nodes on the path between two shards, the spine, occur in both. All figures
are counted so that they add up over shards, and a last grouping merges them.

Defined results: a null role or text is empty; turns are ordered by number,
null first, equal numbers by their contents; rows without a conversation id
are ignored; without conversations there is no node. A conversation is held
in one row of about 24 bytes a turn.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmetrics.llm.storage import broadcast_if_small, stored

# Turns of the conversations that one task lays out together.
SHARD_TURNS = 1 << 17
_DIGEST = 16
_BLOCK = 64
_NODE = ("node binary, parent binary, shard int, conv_id long, depth long, parent_conv_id long, "
         "n_convs long, n_children long, n_leaves long, saved_tokens long, ends string")


class Parentheses:
    """Balanced parentheses with the least excess of each block, and of each block of blocks."""

    def __init__(self, opening: np.ndarray):
        self.opening = opening
        self.excess = np.cumsum(np.where(opening, 1, -1))
        self.lows = [self.excess]
        while len(self.lows[-1]) > 1:
            below = self.lows[-1]
            self.lows.append(np.minimum.reduceat(below, np.arange(0, len(below), _BLOCK)))

    def closing(self, opens: np.ndarray) -> np.ndarray:
        """Where each of the given opening parentheses closes."""
        wanted = self.excess[opens] - 1
        at, level = opens + 1, np.zeros(len(opens), dtype=np.int64)
        found = np.zeros(len(opens), dtype=np.int64)
        todo = np.arange(len(opens))
        while len(todo):
            moved = []
            for step, low in enumerate(self.lows):
                here = todo[level[todo] == step]
                if not len(here):
                    continue
                hit = low[at[here]] <= wanted[here]
                inside, beyond = here[hit], here[~hit]
                if step:  # the wanted place lies in this block: look at its parts
                    at[inside] *= _BLOCK
                    level[inside] -= 1
                    moved.append(inside)
                else:
                    found[inside] = at[inside]
                at[beyond] += 1
                # At a block's edge the next whole block can be passed over at once.
                edge = beyond[(at[beyond] % _BLOCK == 0) & (step + 1 < len(self.lows))]
                at[edge] //= _BLOCK
                level[edge] += 1
                moved.append(beyond)
            todo = np.concatenate(moved)
        return found


def _least(values: np.ndarray, firsts: np.ndarray, lasts: np.ndarray) -> np.ndarray:
    """The least of ``values[first:last]`` for each non-empty range."""
    tables, width = [values], 1
    while 2 * width <= len(values):
        tables.append(np.minimum(tables[-1][:-width], tables[-1][width:]))
        width *= 2
    level = np.frexp((lasts - firsts).astype(np.float64))[1] - 1
    out = np.empty(len(firsts), dtype=values.dtype)
    for step in np.unique(level):
        at = level == step
        out[at] = np.minimum(tables[step][firsts[at]], tables[step][lasts[at] - (1 << step)])
    return out


def _shared_turns(digests: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """How many first turns each conversation shares with the one before it."""
    most = np.minimum(sizes[1:], sizes[:-1])
    pair = np.repeat(np.arange(len(most)), most)
    turn = np.arange(len(pair)) - np.repeat(np.cumsum(most) - most, most)
    same = (digests[starts[1:][pair] + turn] == digests[starts[:-1][pair] + turn]).all(axis=1)
    shared = most.copy()
    np.minimum.at(shared, pair[~same], turn[~same])
    return shared


def _opening_keys(path: bytes, depth: int) -> list[bytes]:
    """A digest of each opening of a path, from no turn to ``depth`` turns."""
    state, keys = hashlib.md5(), []
    for d in range(depth + 1):
        state.update(path[(d - 1) * _DIGEST:d * _DIGEST] if d else b"")
        keys.append(state.digest())
    return keys


def shard_nodes(table: pa.Table) -> pa.Table:
    """All nodes of one shard, given its sorted conversations and the shards' neighbouring paths.

    Columns: shard, place (0; -1 and 1 mark the last path before and the
    first behind the shard), path, conv_id, words.
    """
    table = table.sort_by([("place", "ascending"), ("path", "ascending"), ("conv_id", "ascending")])
    place = table["place"].to_numpy()
    paths = table["path"].combine_chunks().cast(pa.large_binary())
    sizes = np.diff(np.frombuffer(paths.buffers()[1], dtype=np.int64)[
        paths.offset:paths.offset + len(paths) + 1]) // _DIGEST
    flat = np.frombuffer(b"".join(paths.to_pylist()), dtype=np.uint64).reshape(-1, 2)
    shared = _shared_turns(flat, np.cumsum(sizes) - sizes, sizes)

    first, last = int((place == -1).sum()), int((place < 1).sum())
    rows = last - first
    before = int(shared[0]) if first else -1
    behind = int(shared[last - 1]) if last < len(place) else -1
    sizes, convs = sizes[first:last], table["conv_id"].slice(first, rows).to_numpy()
    shared = np.concatenate([[-1], shared[first:last - 1]])
    words = table["words"].slice(first, rows).combine_chunks().flatten().to_numpy()

    # The conversation in which each node appears first, and the node's depth.
    new = sizes - shared
    row = np.repeat(np.arange(rows), new)
    nodes = np.arange(len(row))
    depth = nodes - np.repeat(np.cumsum(new) - new, new) + shared[row] + 1
    shut = np.append(np.concatenate([[0], sizes[:-1] - shared[1:]]), sizes[-1] + 1)
    counts = np.stack([shut, np.append(new, 0)], axis=1).reshape(-1)
    brackets = Parentheses(np.repeat(np.tile([False, True], rows + 1), counts))

    opens = np.flatnonzero(brackets.opening)
    closes = brackets.closing(opens)
    behind_subtree = nodes + (closes - opens + 1) // 2
    row_behind = np.append(row, rows)[behind_subtree]
    members = row_behind - row
    least = _least(convs, row, row_behind)

    on_left = (row == 0) & (depth <= before)
    on_right = (row_behind == rows) & (depth <= behind)
    leaf = brackets.opening[:-1] & ~brackets.opening[1:]
    if behind == sizes[-1]:  # the next shard goes on from the last conversation's end
        leaf[opens[-1]] = False
    leaves = np.concatenate([[0], np.cumsum(leaf), [leaf.sum()]])

    order = np.argsort(depth, kind="stable")
    level = depth[order] * len(nodes) + order
    parent = order[np.maximum(np.searchsorted(level, (depth - 1) * len(nodes) + nodes) - 1, 0)]
    has_parent = depth > 0
    children = np.bincount(parent[has_parent & ~on_left], minlength=len(nodes))

    turn = (np.cumsum(sizes) - sizes)[row] + depth - 1
    tokens = np.where(has_parent, np.append(words, 0)[turn], 0)
    saved = np.concatenate([[0], np.cumsum((members - ~on_left) * tokens)])

    # Conversations that end in a node follow one another, smallest id first.
    last_node = np.maximum.accumulate(np.where(new > 0, np.cumsum(new) - 1, 0))
    ends = np.full(len(nodes), "", dtype=object)
    cuts = np.flatnonzero(np.diff(last_node, prepend=-1))
    names = convs.astype(str).tolist()
    for a, b in zip(cuts.tolist(), np.append(cuts[1:], rows).tolist()):
        ends[last_node[a]] = ",".join(names[a:b])

    spine = on_left | on_right
    keys = np.full(len(nodes), None, dtype=object)
    for side, which, deep in ((on_left, first, before), (on_right, last - 1, behind)):
        if deep >= 0:
            digests = _opening_keys(paths[which].as_py(), deep)
            for node in np.flatnonzero(side).tolist():
                keys[node] = digests[depth[node]]
    under_spine = has_parent & spine[parent]
    return pa.table({
        "node": pa.array(keys, pa.binary()),
        "parent": pa.array(np.where(under_spine, keys[parent], None), pa.binary()),
        "shard": pa.array(np.full(len(nodes), table["shard"][0].as_py(), dtype=np.int32)),
        "conv_id": least, "depth": depth,
        "parent_conv_id": pa.array(least[parent], mask=~has_parent | under_spine),
        "n_convs": members, "n_children": children, "n_leaves": leaves[closes] - leaves[opens],
        "saved_tokens": saved[behind_subtree] - saved[nodes], "ends": pa.array(ends, pa.string())})


def _paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """One row per conversation: the digests of its turns in a row, and each turn's words."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    rows = turns.filter("conv_id IS NOT NULL").select("conv_id", F.struct(
        F.col("turn"), F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)
                             .cast("binary")).alias("digest"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words")).alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.filter("conv_id IS NOT NULL").select(
            F.col("conv_id").cast(rows.schema["conv_id"].dataType)), allowMissingColumns=True)
    ordered = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return ordered.select(F.unhex(F.array_join("turns.digest", "")).alias("path"),
                          F.col("conv_id").cast("long").alias("conv_id"),
                          F.col("turns.words").alias("words"))


def openings(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every opening that conversations start with, as one row per node of their trie.

    ``turns`` holds (conv_id, turn, role, text); ``conversations`` may name
    further conv_ids, which have no turn. Returns conv_id (the smallest
    member), depth (turns), parent_conv_id, n_convs (members), n_children,
    n_leaves (openings in the subtree that no conversation goes on from),
    saved_tokens (words that storing shared turns once saves in the subtree)
    and ends_sha256 (of the ids of members that end here, ascending, joined by commas).
    """
    paths = stored(_paths(turns, conversations), "conversations")
    size = paths.agg(F.sum(F.size("words") + 1)).first()[0] or 0
    shards = stored(
        paths.repartitionByRange(max(1, -(-size // SHARD_TURNS)), "path", "conv_id")
        .withColumn("shard", F.spark_partition_id()), "shards").withColumn("place", F.lit(0))
    # One row for each shard, whose ends its neighbours need to see.
    by_shard = Window.orderBy("shard")
    ends = shards.groupBy("shard").agg(F.min("path").alias("low"), F.max("path").alias("high"))
    ends = ends.select("shard", F.lag("high").over(by_shard).alias("last"),
                       F.lead("low").over(by_shard).alias("next"))
    for column, place in (("last", -1), ("next", 1)):
        shards = shards.unionByName(ends.filter(F.col(column).isNotNull()).select(
            "shard", F.col(column).alias("path"), F.lit(place).alias("place")),
            allowMissingColumns=True)
    nodes = stored(shards.groupBy("shard").applyInArrow(shard_nodes, _NODE), "trie")
    return _merged(nodes)


def _merged(nodes: DataFrame) -> DataFrame:
    """Put the parts of nodes on the spine together; all others are complete."""
    figures = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
    parts = nodes.filter("node IS NOT NULL")
    spine = stored(parts.groupBy("node").agg(
        F.first("parent").alias("parent"), F.min("conv_id").alias("conv_id"),
        F.first("depth").alias("depth"), *(F.sum(c).alias(c) for c in figures))
        .join(_joined_ends(parts), "node", "left"), "spine")
    whole = nodes.filter("node IS NULL").withColumn("ends_sha256", F.sha2("ends", 256)).unionByName(
        spine.withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256))),
        allowMissingColumns=True)
    above = broadcast_if_small(spine.select(F.col("node").alias("parent"),
                                            F.col("conv_id").alias("_above")), 64)
    return whole.join(above, "parent", "left").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "_above").alias("parent_conv_id"),
        *figures, "ends_sha256")


def _joined_ends(parts: DataFrame) -> DataFrame:
    """Digest of the ids that end in each spine node, read shard by shard, never held as one text."""
    def digest(batches):
        node, state = None, None
        for batch in batches:
            done = []
            for key, ends in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if key == node:
                    state.update(b"," + ends.encode())
                else:
                    done += [(node, state.hexdigest())] if state else []
                    node, state = key, hashlib.sha256(ends.encode())
            yield _digests(done)
        if state:
            yield _digests([(node, state.hexdigest())])

    return (parts.filter("ends <> ''").repartition("node").sortWithinPartitions("node", "shard")
            .select("node", "ends").mapInArrow(digest, "node binary, ends_sha256 string"))


def _digests(rows: list[tuple[bytes, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.binary()),
                                       pa.array([r[1] for r in rows], pa.string())],
                                      names=["node", "ends_sha256"])
