"""Conversations as a trie of shared beginnings, with what a cache of common prefixes would save.

Every distinct run of first turns is a node, from the root without turns to whole conversations.

1. Equal conversations become one sequence of turn digests. Their ids are hashed as they stream past in
   order, so a conversation with very many copies needs no memory for them. (A digest over one list is
   one task's work by nature.)
2. Sequences are sorted over all partitions. Neighbours that begin alike are linked by an edge as deep
   as their common prefix. In each partition, union-find takes the edges from the deepest to the
   shallowest; every merge of two components makes a branching node, or adds a child to the one at that
   depth.
3. A node that goes on in the neighbouring partition is contracted to one row of sums. Rows of the same
   node are merged across the boundaries; there are as many as the boundaries' common prefixes are deep.

Only two numbers for each partition reach the driver. A table without conversations has no nodes;
conversations without turns are members of the root. Conversations without id are left out, repeated
ones are members each.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from starmetrics.llm.components import saved
from starmetrics.llm.shingles import SPACE

SEQUENCES = "keys array<binary>, words array<int>, copies long, conv_id long, ends_sha256 string"
NODES = (
    "node binary, above binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
    "n_leaves long, saved_tokens long, ends_sha256 string"
)
#: Nodes handed on at once.
ROWS = 20_000


def turn_digest(turn: Column) -> Column:
    return F.unhex(F.md5(F.concat(F.octet_length(turn.role), F.lit(":"), turn.role, turn.text)))


def sequences(conversations: DataFrame) -> DataFrame:
    """One row for each distinct conversation: its turns' digests and words, its copies, their least id and digest."""
    blank = F.lit("")
    turns = F.transform(
        F.coalesce("turns", F.array().cast("array<struct<role: string, text: string>>")),
        lambda t: F.struct(F.coalesce(t.role, blank).alias("role"), F.coalesce(t.text, blank).alias("text")),
    )
    count = lambda t: F.size(F.array_remove(F.split(t.text, f"{SPACE}+"), ""))
    known = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long"), turns.alias("turns"))
    keyed = known.select("conv_id", F.transform("turns", turn_digest).alias("keys"), F.transform("turns", count).alias("words"))
    whole = F.md5(F.array_join(F.transform("keys", F.hex), ""))
    ordered = keyed.withColumn("whole", whole).repartition("whole").sortWithinPartitions("whole", "conv_id")
    schema = T.StructType.fromDDL(SEQUENCES)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, made = None, []
        for batch in batches:
            ids, wholes = batch["conv_id"].to_pylist(), batch["whole"].to_pylist()
            for whole, found in groupby(range(len(ids)), wholes.__getitem__):
                rows = list(found)
                run = [str(ids[i]) for i in rows]
                if current and current["whole"] == whole:
                    current["digest"].update(("," + ",".join(run)).encode())
                    current["copies"] += len(run)
                    continue
                if current:
                    made.append(current | {"ends_sha256": current["digest"].hexdigest()})
                held = {name: batch[name][rows[0]].as_py() for name in ("keys", "words", "conv_id")}
                current = held | {"whole": whole, "copies": len(run), "digest": sha256(",".join(run).encode())}
            yield pa.RecordBatch.from_pylist(made, to_arrow_schema(schema))
            made = []
        if current:
            yield pa.RecordBatch.from_pylist([current | {"ends_sha256": current["digest"].hexdigest()}], to_arrow_schema(schema))

    return ordered.mapInArrow(gather, schema)


def common_prefixes(turns: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Number of first turns that each sequence but the first shares with the one before it."""
    shared = np.zeros(max(len(lengths) - 1, 0), np.int64)
    least, open_ = np.minimum(lengths[:-1], lengths[1:]), np.arange(len(shared))
    while len(open_ := open_[least[open_] > shared[open_]]):
        depth = shared[open_]
        open_ = open_[(turns[starts[open_] + depth] == turns[starts[open_ + 1] + depth]).all(1)]
        shared[open_] += 1
    return shared


def branching_nodes(lengths: np.ndarray, shared: np.ndarray) -> tuple[list[int], list[int], list[int], list[int]]:
    """``depth``, ``parent``, first and last sequence of the trie's ends and branching nodes.

    The first nodes are the sequences themselves. Edges are taken from the deepest to the shallowest,
    equal ones from left to right, so that only the left component can have its top at the edge's depth.
    """
    size = len(lengths)
    depth, parent = lengths.tolist(), [-1] * size
    low, high = list(range(size)), list(range(size))
    leader, top = list(range(size)), list(range(size))

    def find(row: int) -> int:
        while leader[row] != row:
            leader[row] = row = leader[leader[row]]
        return row

    for edge in np.argsort(-shared, kind="stable").tolist():
        level, left, right = int(shared[edge]), find(edge), find(edge + 1)
        node = top[left]
        if depth[node] != level:
            parent[node] = len(depth)
            low.append(low[node])
            node = len(depth)
            depth.append(level)
            parent.append(-1)
            high.append(-1)
        parent[top[right]], high[node] = node, high[top[right]]
        leader[right], top[left] = left, node
    last = top[find(0)]
    if depth[last]:
        parent[last] = len(depth)
        depth, parent, low, high = [*depth, 0], [*parent, -1], [*low, 0], [*high, size - 1]
    return depth, parent, low, high


def prefix_ids(turns: np.ndarray, depth: int) -> list[bytes]:
    """Names of the nodes on the way to a sequence, down to ``depth``."""
    state, ids = blake2b(digest_size=16), []
    for level in range(depth + 1):
        ids.append(state.digest())
        if level < depth:
            state.update(turns[level].tobytes())
    return ids


def local_nodes(data: pa.Table, before: int, after: int) -> Iterator[tuple]:
    """Nodes of one partition's sorted sequences, as rows of ``NODES``.

    ``before`` and ``after`` are the common prefixes with the neighbouring partitions, -1 without one.
    Nodes no deeper than these go on there. A node counts where it starts, so sums over its rows are right.
    """
    keys = data["keys"].combine_chunks()
    lengths = np.diff(keys.offsets.to_numpy()).astype(np.int64)
    starts = np.concatenate([[0], np.cumsum(lengths)[:-1]]).astype(np.int64)
    turns = np.frombuffer(b"".join(keys.flatten().to_pylist()), np.uint64).reshape(-1, 2)
    words = data["words"].combine_chunks().flatten().to_numpy()
    ends, copies, firsts = data["ends_sha256"].to_pylist(), data["copies"].to_numpy(), data["conv_id"].to_pylist()
    depth, parent, low, high = branching_nodes(lengths, common_prefixes(turns, starts, lengths))
    size, nodes = len(lengths), range(len(depth))
    held = np.concatenate([[0], np.cumsum(copies)]).tolist()
    left, right = prefix_ids(turns[: lengths[0]], before), prefix_ids(turns[starts[-1] :], after)

    order = sorted(nodes, key=depth.__getitem__, reverse=True)
    first = firsts + [None] * (len(depth) - size)
    for node in order:
        if (up := parent[node]) >= 0:
            first[up] = first[node] if first[up] is None else min(first[up], first[node])

    def name(node: int, level: int) -> bytes | None:
        """The name of a node that goes on in another partition."""
        if low[node] == 0 and level <= before:
            return left[level]
        return right[level] if high[node] == size - 1 and level <= after else None

    children, leaves, saved_words = ([0] * len(depth) for _ in range(3))
    for node in order:
        up, row = parent[node], low[node]
        members = held[high[node] + 1] - held[row]
        if node < size and high[node] == node and not (node == size - 1 and after >= depth[node]):
            leaves[node] = 1
        n_children, total = children[node], saved_words[node]
        for level in range(depth[node], depth[up] if up >= 0 else -1, -1):
            starts_here = row > 0 or level > before
            if level:
                total += (members - starts_here) * int(words[starts[row] + level - 1])
            holder = up if up >= 0 and level - 1 == depth[up] else node
            above = name(holder, level - 1) if level else None
            end = ends[node] if node < size and level == depth[node] else None
            over = first[holder] if level and above is None else None
            yield name(node, level), above, first[node], level, over, members, n_children, leaves[node], total, end
            n_children = int(starts_here)
        if up >= 0:
            children[up] += n_children
            leaves[up] += leaves[node]
            saved_words[up] += total


def boundaries(ordered: DataFrame) -> dict[int, tuple[int, int]]:
    """For each partition with rows, the common prefixes with the last sequence before and the first one after it."""

    def common(one: Column, other: Column) -> Column:
        same = F.zip_with(one, other, lambda x, y: x.eqNullSafe(y))
        found = F.array_position(same, F.lit(False))
        return F.when(other.isNull(), -1).when(found == 0, F.size(one)).otherwise(found - 1)

    ends = ordered.groupBy("part").agg(F.min("keys").alias("low"), F.max("keys").alias("high"))
    along = Window.orderBy("part")
    near = ends.select("part", common(F.col("low"), F.lag("high").over(along)), common(F.col("high"), F.lead("low").over(along)))
    return {part: (before, after) for part, before, after in near.collect()}


def trie(conversations: DataFrame) -> DataFrame:
    """Nodes of the trie over ``conversations``: ``conv_id`` and ``turns``, a list of (role, text).

    A node is named by its least member and its ``depth``; ``parent_conv_id`` is the parent's least member.
    ``saved_tokens`` are the words of its subtree that need no second reading when prefixes are shared.
    """
    ordered = saved(saved(sequences(conversations)).orderBy("keys")).withColumn("part", F.spark_partition_id())
    near, schema = boundaries(ordered), T.StructType.fromDDL(NODES)

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [batch for batch in batches if batch.num_rows]
        if not held:
            return
        rows, kind = [], to_arrow_schema(schema)
        data = pa.Table.from_batches(held)
        for row in local_nodes(data, *near[data["part"][0].as_py()]):
            rows.append(row)
            if len(rows) == ROWS:
                yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows), kind)], schema=kind)
                rows = []
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows), kind)], schema=kind)

    nodes = saved(ordered.mapInArrow(grow, schema))
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    merged = saved(
        nodes.where("node is not null")
        .groupBy("node", "depth")
        .agg(F.first("above").alias("above"), F.min("conv_id").alias("conv_id"), F.max("ends_sha256").alias("ends_sha256"), *sums)
    )
    whole = nodes.where("node is null").unionByName(merged.withColumn("parent_conv_id", F.lit(None).cast("long")))
    over = merged.select(F.col("node").alias("above"), F.col("conv_id").alias("parent"))
    hung = whole.where("above is not null").join(over, "above").withColumn("parent_conv_id", F.col("parent")).drop("parent")
    named = whole.where("above is null").unionByName(hung).drop("node", "above")
    return named.withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)))
