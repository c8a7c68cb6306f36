"""Proofs of a dataset's rows, against a tree built level by level."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from starmetrics.llm import manifest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars int, path string"


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row: tuple) -> str:
    doc_id, text, lang, source, n_chars, _ = row
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)))


def levels(nodes: list[str]) -> list[list[str]]:
    made = [nodes]
    while len(made[-1]) > 1:
        made.append([digest(*made[-1][i : i + 2]) for i in range(0, len(made[-1]), 2)])
    return made


def around(tree: list[list[str]], place: int) -> list[str]:
    found = []
    for nodes in tree[:-1]:
        found += nodes[place ^ 1 : (place ^ 1) + 1]
        place //= 2
    return found


@pytest.fixture(scope="module")
def rows():
    """Groups of one row, of a full record, of one more, and a null one; repeated and null values among them."""
    sizes = {None: 3, "a": 1, "b": 64, "c": 65, "é": 200, "": 2}
    made = [(i, None if i % 7 == 0 else f"text {i % 9}é", lang, "s", i, "x") for lang, n in sizes.items() for i in range(n)]
    return made + [made[5]] * 130


def test_proofs_equal_a_tree_built_by_hand(spark, rows):
    changed = F.when(F.col("doc_id") % 5 == 0, F.col("n_chars") + 1).otherwise(F.col("n_chars"))
    found = manifest.proof_report(spark.createDataFrame(rows, COLUMNS).repartition(7), {"n_chars": changed}).collect()
    groups: dict = {}
    for row in rows:
        groups.setdefault(row[2], []).append((row[0], leaf(row)))
    order = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = [levels([x for _, x in sorted(groups[lang])]) for lang in order]
    top = levels([tree[-1][0] for tree in trees])
    wanted = [
        (doc_id, made, tree[-1][0], top[-1][0], digest(*around(tree, i), *around(top, k)), doc_id % 5 != 0)
        for k, (lang, tree) in enumerate(zip(order, trees))
        for i, (doc_id, made) in enumerate(sorted(groups[lang]))
    ]
    assert sorted((r.doc_id, r.leaf, r.subroot, r.root, r.proof_sha256, r.verified) for r in found) == sorted(wanted)
    assert all((r.folded_root == r.root) == r.verified for r in found)


def test_one_row_is_its_own_root_and_no_rows_have_none(spark, rows):
    one = manifest.proof_report(spark.createDataFrame(rows[:1], COLUMNS), {}).first()
    assert one.root == one.subroot == one.leaf == leaf(rows[0]) and one.verified
    assert manifest.proof_report(spark.createDataFrame([], COLUMNS), {}).count() == 0


def test_only_wanted_leaves_are_reached(spark):
    nodes = spark.range(5000).select(F.lit(0).cast("long").alias("tree"), F.col("id").alias("rank"), F.lit(5000).alias("size"), F.sha2(F.col("id").cast("string"), 256).alias("digest"))
    tree = manifest.build(nodes)
    start = tree.tops.select("tree", F.lit(0).cast("long").alias("rank"), "digest", F.array().cast("array<struct<before: string, after: string>>").alias("path"))
    wanted = nodes.where("rank in (3, 70, 4999)").select("tree", "rank")
    assert {r["rank"] for r in tree.descend(start, wanted).collect()} == {0, 1, 78}
