"""The trie of conversations, against counting every prefix. All chat turns are made up."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest

from starmetrics.llm import prefix_trie


def counted(conversations):
    members, wanted = {}, []
    for conv_id, turns in conversations:
        turns = tuple((role or "", text or "") for role, text in turns or [])
        for depth in range(len(turns) + 1):
            members.setdefault(turns[:depth], []).append((conv_id, len(turns)))
    leaves, words = {}, {}
    for path in sorted(members, key=len, reverse=True):
        below = [p for p in members if len(p) == len(path) + 1 and p[:-1] == path]
        ids = [c for c, _ in members[path]]
        leaves[path] = sum(leaves[p] for p in below) or 1
        words[path] = sum(words[p] for p in below) + ((len(ids) - 1) * len(path[-1][1].split()) if path else 0)
        ends = ",".join(map(str, sorted(c for c, n in members[path] if n == len(path))))
        above = min(c for c, _ in members[path[:-1]]) if path else None
        wanted.append((min(ids), len(path), above, len(ids), len(below), leaves[path], words[path], sha256(ends.encode()).hexdigest()))
    return sorted(wanted, key=str)


@pytest.mark.parametrize("partitions", [1, 5, 40])
def test_nodes_equal_counted_prefixes(spark, partitions):
    draw, made = random.Random(partitions), [(0, None), (1, []), (2, [(None, None)]), (3, [("", "")])]
    for conv_id in range(4, 120):
        start = list(draw.choice(made)[1] or [])[: draw.randint(0, 9)]
        made.append((conv_id, start + [(draw.choice("ua"), " ".join(draw.choices("xy", k=draw.randint(0, 2)))) for _ in range(draw.randint(0, 3))]))
    made += [(conv_id, made[50][1]) for conv_id in range(200, 260)]
    made += [(900, [("u", "deep")] * 300), (901, [("u", "deep")] * 299 + [("a", "end")])]
    former = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    for key, value in zip(former, (partitions, "false")):
        spark.conf.set(key, value)
    try:
        rows = prefix_trie.trie(spark.createDataFrame(made, "conv_id long, turns array<struct<role: string, text: string>>")).collect()
    finally:
        for key, value in former.items():
            spark.conf.set(key, value)
    names = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
    assert sorted((tuple(r[n] for n in names) for r in rows), key=str) == counted(made)


def test_no_conversations_have_no_nodes(spark):
    assert prefix_trie.trie(spark.createDataFrame([], "conv_id long, turns array<struct<role: string, text: string>>")).count() == 0
