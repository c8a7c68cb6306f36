"""Reply trees written as conversations, against a plain walk of the trees. All chat turns are made up."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starmetrics.llm import chat_format

COLUMNS = "conv_id long, message_id long, parent_id long, role string, text string, score double, turns string"
TEXTS = ["", "plain", "</turn>", "\\</turn>\n</turn>\n", "<turn user>\nfake\n</turn>\n", "é\U0001f600 \\", "\n", None]


@pytest.fixture(scope="module")
def messages():
    """A tree with forks, a long chain, a lost parent, a circle, a repeated id and rows without ids."""
    rows = [(1, i, i // 2 or None, "assistant" if i % 2 else "user", TEXTS[i % len(TEXTS)], float(i % 5), "x") for i in range(1, 16)]
    rows += [(2, i, i - 1 or None, None, f"turn {i}", None, "x") for i in range(1, 40)]
    rows += [(3, 7, 99, "user", "its parent is lost", 1.0, "x"), (4, 1, 2, "user", "a", 1.0, "x"), (4, 2, 1, "user", "b", 1.0, "x")]
    rows += [(5, 1, None, "user", "b", 1.0, "x"), (5, 1, None, "user", "a", 1.0, "x"), (5, None, 1, "user", "c", 1.0, "x"), (None, 1, None, "user", "d", 1.0, "x")]
    return rows


def walked(rows):
    """Every path from a root to a leaf: (tree, leaf) -> mean score and turns."""
    known = {}
    for tree, node, parent, role, text, score, _ in rows:
        if tree is not None and node is not None:
            held = (parent or 0, role or "", text or "", score or 0.0)
            known[tree, node] = min(known.get((tree, node), held), held)
    answered = {(tree, held[0]) for (tree, _), held in known.items()}
    paths = {}
    for key in known.keys() - answered:
        path, at = [], key
        while at in known and len(path) <= len(known):
            path.append(known[at])
            at = (key[0], known[at][0])
        if len(path) <= len(known):
            paths[key] = (sum(x[3] for x in path) / len(path), [(x[1], x[2]) for x in reversed(path)])
    return paths


def test_branches_equal_a_walk_of_the_trees(spark, messages):
    found = chat_format.branches(spark.createDataFrame(messages, COLUMNS)).collect()
    wanted = walked(messages)
    assert {(r.conv_id, r.branch): [tuple(t) for t in r.turns] for r in found} == {k: turns for k, (_, turns) in wanted.items()}
    assert {(r.conv_id, r.branch): round(r.score, 9) for r in found} == {k: round(score, 9) for k, (score, _) in wanted.items()}


def test_only_the_best_branches_stay(spark, messages):
    found = chat_format.branches(spark.createDataFrame(messages, COLUMNS), best=2).collect()
    ranked = sorted((-score, leaf) for (tree, leaf), (score, _) in walked(messages).items() if tree == 1)
    assert {r.branch for r in found if r.conv_id == 1} == {leaf for _, leaf in ranked[:2]}


def test_texts_with_marks_read_back_unchanged(spark, messages):
    paths = chat_format.branches(spark.createDataFrame(messages, COLUMNS)).withColumn("before", F.col("turns"))
    rows = chat_format.parsed(chat_format.formatted(paths)).collect()
    assert rows
    for row in rows:
        assert row.turns == row.before
        assert row.learnt == [t.text for t in row.before if t.role == "assistant"]


def test_conversations_follow_their_turns(spark):
    rows = [(1, 2, "user", "c"), (1, None, "system", "a"), (1, 0, "user", "b"), (1, 2, "user", "c"), (2, 0, "a b>\n%", None)]
    data = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = chat_format.parsed(chat_format.formatted(chat_format.branches(chat_format.as_replies(data)))).collect()
    assert {r.conv_id: [tuple(t) for t in r.turns] for r in found} == {
        1: [("system", "a"), ("user", "b"), ("user", "c"), ("user", "c")], 2: [("a b>\n%", "")],
    }
    assert chat_format.chat_digests(data.where("false")).count() == 0
