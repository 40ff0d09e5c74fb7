"""The prefix trie of a set of conversations: every distinct opening, who shares it and what sharing it saves.

A node stands for the conversations that start with the same turns. Turns become
128-bit ids, equal conversations are counted once, and the distinct ones are
dealt by range, so that a task holds neighbours. There numpy sorts a padded matrix
of turn ids, marks where a column or one before it changes (a node starts), and
sums between the marks at every depth. Only the nodes on the edge of a range can
continue in the next one: two paths a range, which one small task puts together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.shared import SPACES, broadcast_up_to, stored

ID_BYTES = 16
WIDTH = 32  # columns of a matrix; longer conversations take several
TURNS_PER_TASK = 2_000_000
MAX_BROADCAST_EDGES = 1_000_000
NOTHING = hashlib.sha256().hexdigest()
NO_ID = np.iinfo(np.int64).max

NODES = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
         "ends_sha256 string, edge long")
EDGES = "path binary, words array<int>, parts array<array<long>>, ends array<string>"


def conversation_turns(rows: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, turns (in order; each with the id of its role and text, and its number of words).

    ``rows`` has conv_id, turn, role and text. A NULL role or text counts as empty, a NULL turn comes first, and turns
    with the same number are taken in the order of their ids. Rows without a conv_id are left out. A conversation's ids
    meet in one row; its texts don't.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    # The role's length keeps the end of the role apart from the start of the text.
    digest = F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(" "), role, text), 256), 1, 2 * ID_BYTES)
    n_words = F.size(F.array_remove(F.split(text, SPACES), ""))
    turn = F.struct("turn", digest.alias("id"), n_words.alias("words"))
    turns = rows.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return turns.select("conv_id", F.transform("turns", lambda t: F.struct(t["id"].alias("id"), t["words"].alias("words"))).alias("turns"))


def distinct_conversations(conversations: DataFrame) -> DataFrame:
    """Equal conversations as one row for each range of 4,096 ids: path, words, n, low (their least conv_id), ids (ascending text)."""
    rows = conversations.select(
        "conv_id", F.unhex(F.array_join("turns.id", "")).alias("path"), F.col("turns.words").alias("words"))
    ids = F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",")
    found = rows.groupBy("path", "words", F.shiftright("conv_id", 12).alias("range"))
    return found.agg(F.count("*").alias("n"), F.min("conv_id").alias("low"), ids.alias("ids")).drop("range")


@dataclass
class Parts:
    """What is known of single nodes: the row whose path leads there, the depth, and sums that leave out deeper parts."""

    row: np.ndarray
    depth: np.ndarray
    n: np.ndarray
    low: np.ndarray
    leaves: np.ndarray
    saved: np.ndarray
    children: np.ndarray
    edge: np.ndarray
    ends: np.ndarray

    def at(self, depth: int) -> Parts:
        """The parts of one depth. Parts are kept in the order of depth."""
        span = slice(*np.searchsorted(self.depth, [depth, depth + 1]))
        return Parts(*(values[span] for values in vars(self).values()))


def _sorted_paths(ids: np.ndarray, offsets: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, list]:
    """Sort rows by their turn ids. Returns the order and, for each block of columns, its first column, places and change marks."""
    order, group, blocks = np.arange(len(lengths)), np.zeros(len(lengths), np.int64), []
    for first in range(0, int(lengths.max(initial=0)), WIDTH):
        places = np.flatnonzero(lengths[order] > first)
        rows = order[places]
        columns = first + np.arange(min(WIDTH, int(lengths[rows].max()) - first))
        inside = columns < lengths[rows][:, None]
        matrix = np.full(inside.shape, -1, np.int64)
        matrix[inside] = ids[(offsets[rows][:, None] + columns)[inside]]
        by = np.lexsort([*matrix.T[::-1], group[places]])
        order[places], matrix = rows[by], matrix[by]
        changed = np.ones(inside.shape, dtype=bool)
        changed[1:] = matrix[1:] != matrix[:-1]
        changed[1:, 0] |= np.diff(group[places]) != 0
        changed = np.logical_or.accumulate(changed, axis=1)
        group[places] = np.cumsum(changed[:, -1])
        blocks.append((first, places, changed))
    return order, blocks


def _levels(blocks: list, size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Depth, places of the rows concerned and where nodes start among them, from the deepest level to the root."""
    for first, places, changed in reversed(blocks):
        for column in range(changed.shape[1] - 1, -1, -1):
            yield first + column + 1, places, np.flatnonzero(changed[:, column])
    yield 0, np.arange(size), np.zeros(1, np.int64)


def trie_nodes(paths: list[bytes], words: list, parts: Parts, shard: int | None) -> tuple[dict, dict, tuple | None]:
    """All nodes over ``paths``, as columns.

    With a shard number, the nodes that hold its first or last path stay unfinished: they are returned as parts for a
    later call, and nodes right below them name their edge instead of a parent. Also returned are the final conv_ids of
    the edges among ``parts``.
    """
    lengths = np.array([len(p) // ID_BYTES for p in paths], dtype=np.int64)
    offsets = np.cumsum(lengths) - lengths
    ids = np.unique(np.frombuffer(b"".join(paths), dtype=f"S{ID_BYTES}"), return_inverse=True)[1]
    flat_words = np.concatenate([np.asarray(w, dtype=np.int64) for w in words]) if words else np.zeros(0, np.int64)
    order, blocks = _sorted_paths(ids, offsets, lengths)
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    size = len(order)
    n, saved, leaves, below = (np.zeros(size, np.int64) for _ in range(4))
    low = np.full(size, NO_ID)
    found: list[dict] = []
    edges: dict[int, int] = {}
    unfinished: list[tuple] = []
    pending: dict | None = None
    for depth, places, starts in _levels(blocks, size):
        first = places[starts]
        new = parts.at(depth)
        where = place[new.row]
        np.add.at(n, where, new.n)
        np.add.at(saved, where, new.saved)
        np.add.at(leaves, where, new.leaves)
        np.minimum.at(low, where, new.low)
        node = np.searchsorted(first, where, "right") - 1
        total, spared, ending, children = (np.add.reduceat(x[places], starts) for x in (n, saved, leaves, below))
        least = np.minimum.reduceat(low[places], starts)
        np.add.at(children, node, new.children)
        ends = np.full(len(starts), NOTHING, dtype=object)
        closed_ends = new.ends != NOTHING
        ends[node[closed_ends]] = new.ends[closed_ends]
        edges.update((int(e), int(least[i])) for e, i in zip(new.edge, node, strict=True) if e >= 0)

        real = lengths[order[first]] >= depth
        edge = np.full(len(starts), -1, np.int64)
        if shard is not None:
            for chain, i in ((0, 0), (1, len(starts) - 1)):
                if real[i] and edge[i] < 0 and places[starts[i] if chain == 0 else -1] == chain * (size - 1):
                    edge[i] = (shard << 32) + 2 * depth + chain
                    unfinished.append((chain, [depth, *(int(x[i]) for x in (total, least, ending, spared, children, edge))], ends[i]))
                    inner = places[starts[i]:starts[i + 1] if i + 1 < len(starts) else None]
                    n[inner] = saved[inner] = leaves[inner] = 0
        if pending:
            parent = np.searchsorted(first, pending.pop("first"), "right") - 1
            found.append(pending | {"parent_conv_id": least[parent], "edge": edge[parent]})
        below[:] = 0
        done = real & (edge < 0)
        last = flat_words[offsets[order[first[done]]] + depth - 1] if depth else 0
        own, leaf = (total[done] - 1) * last, children[done] == 0
        saved[first[done]] += own
        leaves[first[done]] += leaf
        below[first[done]] = 1
        pending = {"first": first[done], "conv_id": least[done], "depth": np.full(done.sum(), depth), "n_convs": total[done],
                   "n_children": children[done], "n_leaves": ending[done] + leaf, "saved_tokens": spared[done] + own, "ends_sha256": ends[done]}
    if shard is None:
        root = {k: v for k, v in pending.items() if k != "first"}
        found.append(root | {"parent_conv_id": np.full(1, NO_ID), "edge": np.full(1, -1)})
    chains = tuple((order[-chain], [u[1:] for u in unfinished if u[0] == chain]) for chain in (0, 1)) if shard is not None else None
    return {k: np.concatenate([f[k] for f in found]) for k in found[0]} if found else {}, edges, chains


def _node_batch(nodes: dict, schema: pa.Schema) -> pa.RecordBatch:
    """Nodes as Arrow columns; others are NULL."""
    rows = len(nodes["depth"])
    columns = []
    for field in schema:
        values = nodes.get(field.name)
        if values is None:
            columns.append(pa.nulls(rows, field.type))
        elif field.name in ("parent_conv_id", "edge"):
            columns.append(pa.array(values, field.type, mask=(nodes["edge"] >= 0) | (values == NO_ID) if field.name != "edge" else values < 0))
        else:
            columns.append(pa.array(values, field.type))
    return pa.RecordBatch.from_arrays(columns, schema=schema)


ARROW_NODES = pa.schema([(c.split()[0], pa.string() if c.endswith("string") else pa.int64()) for c in NODES.split(", ")])
ARROW_EDGES = pa.schema([("path", pa.binary()), ("words", pa.list_(pa.int32())), ("parts", pa.list_(pa.list_(pa.int64()))), ("ends", pa.list_(pa.string()))])


def _range_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes and unfinished edges of one range of distinct conversations, which come sorted by path and least id."""
    schema = pa.schema([*ARROW_NODES, *ARROW_EDGES])
    paths, words, n, low, ends, shard = [], [], [], [], [], 0
    digest = None
    for batch in batches:
        columns = [batch.column(c).to_pylist() for c in ("path", "words", "n", "low", "ids", "shard")]
        for path, w, count, least, ids, shard in zip(*columns, strict=True):
            if digest and path == paths[-1]:
                n[-1] += count
                digest.update(b",")
            else:
                if digest:
                    ends.append(digest.hexdigest())
                digest = hashlib.sha256()
                paths.append(path)
                words.append(w)
                n.append(count)
                low.append(least)
            digest.update(ids.encode())
    if not digest:
        return
    ends.append(digest.hexdigest())
    depth = np.array([len(p) // ID_BYTES for p in paths])
    by, none = np.argsort(depth, kind="stable"), np.zeros(len(paths), np.int64)
    parts = Parts(by, depth[by], np.array(n)[by], np.array(low)[by], none, none, none, none - 1, np.array(ends, dtype=object)[by])
    nodes, _, chains = trie_nodes(paths, words, parts, shard)
    if nodes:
        yield _node_batch(nodes, schema)
    rows = [{"path": paths[row], "words": words[row], "parts": [p for p, _ in known], "ends": [e for _, e in known]} for row, known in chains]
    yield pa.RecordBatch.from_pylist(rows, schema=schema)


def _edge_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The finished nodes on the edges of all ranges, and the conv_id of every edge (rows without a depth)."""
    rows = [row for batch in batches for row in batch.to_pylist()]
    if not rows:
        return
    known = [(row, *part, end) for row, r in enumerate(rows) for part, end in zip(r["parts"], r["ends"], strict=True)]
    known.sort(key=lambda k: k[1])
    row, depth, n, low, leaves, saved, children, edge = (np.array(c, dtype=np.int64) for c in list(zip(*known, strict=True))[:8])
    ends = np.array([k[-1] for k in known], dtype=object)
    parts = Parts(row, depth, n, low, leaves, saved, children, edge, ends)
    nodes, edges, _ = trie_nodes([r["path"] for r in rows], [r["words"] for r in rows], parts, None)
    yield _node_batch(nodes, ARROW_NODES)
    yield pa.RecordBatch.from_pylist([{"edge": e, "conv_id": c} for e, c in edges.items()], schema=ARROW_NODES)


def prefix_trie(conversations: DataFrame, turns_per_task: int = TURNS_PER_TASK) -> DataFrame:
    """One row per node of the trie over ``conversations`` (see :func:`conversation_turns`; no turns is an empty array).

    A node at depth d stands for all conversations with the same first d turns, the root (depth 0) for all. Columns:
    conv_id (the least of its conversations), depth, parent_conv_id (the parent's conv_id; NULL for the root), n_convs,
    n_children, n_leaves (childless nodes at or below it), saved_tokens (words not repeated if every shared turn is
    stored once, at or below it) and ends_sha256 (of the conversations that end there: their ids in ascending order,
    joined by commas). No conversations give no nodes. conv_id must not repeat.

    The edges of all ranges meet in one task: twice as many paths as there are ranges, whatever the ranges hold.
    """
    rows = stored(distinct_conversations(conversations), "conversations")
    turns = rows.agg(F.sum(F.size("words") + 1)).first()[0] or 0
    ranges = rows.repartitionByRange(-(-turns // turns_per_task) or 1, "path").sortWithinPartitions("path", "low")
    found = stored(ranges.withColumn("shard", F.spark_partition_id().cast("long")).mapInArrow(_range_nodes, f"{NODES}, {EDGES}"), "nodes")
    edges = found.where("path IS NOT NULL").select("path", "words", "parts", "ends").coalesce(1).mapInArrow(_edge_nodes, NODES)
    edges = stored(edges, "edges")
    parents = broadcast_up_to(edges.where("depth IS NULL").select("edge", F.col("conv_id").alias("_parent")), MAX_BROADCAST_EDGES)
    inner = found.where("depth IS NOT NULL").drop("path", "words", "parts", "ends").join(parents, "edge", "left")
    inner = inner.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "_parent")).drop("_parent")
    return inner.unionByName(edges.where("depth IS NOT NULL")).drop("edge")
