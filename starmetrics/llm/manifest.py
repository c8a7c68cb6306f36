"""A Merkle manifest of a dataset: one digest names all rows, and short proofs tie each row to it.

Rows are leaves. Within a group (a language, say) leaves stand in key order, and every ``ARITY``
neighbours are hashed into a parent until one node is left; the tops of the groups are joined in the
same way into the root.

The tree is stored by content: a record leads from a node's digest to the nodes below it, down to its
descendants ``SPAN`` levels lower. A request for a leaf starts at the root and goes down record by
record. The digits of the leaf's rank tell which child to take; the children not taken are the proof,
and as they are collected from the top, the path is turned round at the end. Requests that share the
upper part of their way go there as one, so no record meets more requests than it has children.

Ranks come from a distributed sort and the row counts of its partitions; no group meets in one task.
Repeated rows are leaves of their own, next to each other. A null group comes first. Null values have
a digest of their own. A dataset without rows has no root.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmetrics.llm.components import saved

ARITY = 2
#: Levels of the tree in one stored record.
SPAN = 6
CHILDREN = ARITY**SPAN
POWERS = [ARITY**n for n in range(63) if ARITY**n < 2**62]
#: Columns of a document that its leaf covers, in order.
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def row_digest(*values: Column) -> Column:
    """SHA-256 of a row: each value as its length in bytes, a colon and its text; ``-`` for null."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def numbered(data: DataFrame, *order: str) -> DataFrame:
    """``data`` with ``index``, the place of each row in the order of all rows."""
    rows = saved(data.orderBy(*order)).withColumn("_id", F.monotonically_increasing_id())
    part = F.shiftrightunsigned("_id", 33)
    earlier = F.sum("count").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    counts = rows.groupBy(part.alias("_part")).count().select("_part", F.coalesce(earlier, F.lit(0)).alias("_before"))
    # One row for each partition, so small enough to send whatever the size of the data.
    placed = rows.join(F.broadcast(counts), part == F.col("_part"))
    return placed.withColumn("index", F.col("_id").bitwiseAND(F.lit(2**33 - 1)) + F.col("_before")).drop("_id", "_part", "_before")


def parents(nodes: Column) -> Column:
    """Digests of each ``ARITY`` neighbours."""
    runs = F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / ARITY).cast("int"))
    return F.transform(runs, lambda i: F.sha2(F.array_join(F.slice(nodes, i * ARITY + 1, F.lit(ARITY)), ""), 256))


def siblings(levels: Column, digit: Column) -> Column:
    """For each level of a record from its top, the digests before and after the node on the way to child ``digit``."""

    def around(nodes: Column, level: Column) -> Column:
        place = F.floor(digit / F.element_at(F.lit(POWERS[: SPAN + 1]), level + 1)).cast("int")
        start = place - place % ARITY
        before = F.slice(nodes, start + 1, place - start)
        after = F.slice(nodes, place + 2, start + (ARITY - 1) - place)
        return F.struct(F.array_join(before, "").alias("before"), F.array_join(after, "").alias("after"))

    return F.reverse(F.transform(F.slice(levels, F.lit(1), F.size(levels) - 1), around))


@dataclass(frozen=True)
class Tree:
    """Records of one or more trees by floor, the lowest first, and the ``top`` digest of each ``tree``."""

    floors: list[DataFrame]
    tops: DataFrame

    def descend(self, paths: DataFrame, wanted: DataFrame | None = None) -> DataFrame:
        """Nodes of the lowest floor's records under the tops in ``paths`` (``tree``, ``rank`` 0, ``digest``, ``path``).

        ``wanted`` (``tree``, ``rank``) names the leaves to reach; without it all are.
        """
        for floor in range(len(self.floors) - 1, 0, -1):
            paths = children_of(paths, self.floors[floor])
            if wanted is not None:
                above = F.floor(F.col("rank") / CHILDREN**floor).alias("rank")
                paths = paths.join(wanted.select("tree", above).distinct(), ["tree", "rank"], "left_semi")
        return paths


def children_of(paths: DataFrame, records: DataFrame) -> DataFrame:
    """One step down: every child in the records that the ``digest`` of ``paths`` leads to."""
    found = paths.join(records, "digest").select("tree", "rank", "path", "levels", F.posexplode(F.col("levels")[0]).alias("digit", "digest"))
    path = F.concat("path", siblings(F.col("levels"), F.col("digit")))
    return found.select("tree", (F.col("rank") * CHILDREN + F.col("digit")).alias("rank"), "digest", path.alias("path"))


def build(nodes: DataFrame) -> Tree:
    """Trees over ``nodes``: ``tree``, ``rank`` in it, ``size`` of it in leaves, and ``digest``."""
    nodes = nodes.withColumn("height", F.size(F.filter(F.lit(POWERS), lambda p: p < F.col("size")))).drop("size")
    highest, floors = nodes.agg(F.max("height")).first()[0] or 0, []
    while not floors or len(floors) * SPAN < highest:
        rise = F.least(F.greatest(F.col("height") - len(floors) * SPAN, F.lit(0)), F.lit(SPAN))
        child = F.struct((F.col("rank") % CHILDREN).alias("digit"), "digest")
        blocks = nodes.groupBy("tree", "height", F.floor(F.col("rank") / CHILDREN).alias("rank")).agg(F.sort_array(F.collect_list(child)).digest.alias("children"))
        grown = F.aggregate(
            F.slice(F.lit(POWERS[:SPAN]), F.lit(1), rise),
            F.array("children"),
            lambda levels, _: F.concat(levels, F.array(parents(F.element_at(levels, -1)))),
        )
        blocks = saved(blocks.select("tree", "height", "rank", grown.alias("levels")).withColumn("digest", F.element_at("levels", -1)[0]))
        # Equal content has one record, wherever in the dataset it stands.
        floors.append(blocks.groupBy("digest").agg(F.first("levels").alias("levels")))
        nodes = blocks.drop("levels")
    return Tree(floors, nodes.select("tree", "digest"))


def with_proofs(leaves: DataFrame, group: str, key: str) -> DataFrame:
    """``leaves`` with ``subroot``, ``root`` and ``path``, the digests around each one's way up to the root.

    ``leaves`` holds a digest ``leaf`` for each row, its ``group`` and its ``key``, by which it is ordered there.
    """
    rows = numbered(saved(leaves), group, key, "leaf")
    groups = saved(rows.groupBy(F.col(group).alias("_group")).agg(F.min("index").alias("tree"), F.count("*").alias("size")))
    same = F.col(group).eqNullSafe(F.col("_group"))
    placed = saved(rows.join(groups, same).withColumn("rank", F.col("index") - F.col("tree")).drop("index", "_group"))
    lower = build(placed.select("tree", "rank", "size", F.col("leaf").alias("digest")))

    tops = numbered(lower.tops, "tree")
    upper = build(tops.select(F.lit(-1).cast("long").alias("tree"), F.col("index").alias("rank"), F.lit(tops.count()).alias("size"), "digest"))
    none = F.array().cast("array<struct<before: string, after: string>>")
    start = upper.tops.select("tree", F.lit(0).cast("long").alias("rank"), "digest", none.alias("path"))
    subroots = children_of(upper.descend(start), upper.floors[0]).select(F.col("rank").alias("index"), "path")
    entries = tops.join(subroots, "index").select("tree", F.lit(0).cast("long").alias("rank"), "digest", "path")

    blocks = lower.descend(entries, placed.select("tree", "rank")).join(lower.floors[0], "digest")
    blocks = blocks.select(F.col("tree").alias("_tree"), F.col("rank").alias("_block"), "path", "levels")
    met = placed.join(blocks, (F.col("tree") == F.col("_tree")) & (F.floor(F.col("rank") / CHILDREN) == F.col("_block")))
    path = F.reverse(F.concat("path", siblings(F.col("levels"), (F.col("rank") % CHILDREN).cast("int"))))
    named = met.withColumn("path", path).join(tops.select("tree", F.col("digest").alias("subroot")), "tree")
    root = upper.tops.first()
    return named.withColumn("root", F.lit(root and root["digest"])).drop("_tree", "_block", "levels", "tree", "rank", "size")


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf and the digests around its way lead to."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step.before, node, step.after), 256))


def proof_report(documents: DataFrame, received: Mapping[str, Column]) -> DataFrame:
    """Every document's proof, and whether a received copy of it still leads to the root.

    ``received`` gives the columns that may differ in the received copy.
    """
    leaves = documents.select(
        "doc_id",
        "lang",
        row_digest(*map(F.col, FIELDS)).alias("leaf"),
        row_digest(*(received.get(name, F.col(name)) for name in FIELDS)).alias("received"),
    )
    proven = with_proofs(leaves, "lang", "doc_id")
    around = F.array_join(F.transform("path", lambda step: F.concat(step.before, step.after)), "")
    report = proven.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(around, 256).alias("proof_sha256"), folded(F.col("received"), F.col("path")).alias("folded_root")
    )
    return report.withColumn("verified", F.col("folded_root") == F.col("root"))
