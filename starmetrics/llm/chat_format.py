"""Chats for training: the best branches of reply trees, each written as one conversation.

Messages name the message they answer, so a thread is a tree and every path from its root to a leaf
is a possible conversation.

1. Self-joins double the distance that each message looks up its path: after ``n`` joins it knows the
   message ``2**n`` steps above it and the score of all in between. A path of a thousand messages
   takes ten joins.
2. The leaves of a tree are ranked by the mean score of their path; a caller may keep the best few.
3. The chosen leaves walk up again by the same tables, longest steps first, which lists every
   message of each path once, and the path is written out.

A turn is written as ``<turn ROLE>``, its text and ``</turn>``, each from a new line. In a text, a
backslash before every ``<turn`` and ``</turn`` keeps it apart from a mark; reading drops one again,
so any text comes back unchanged. A loss mask gives the places of the assistant's texts.

Null texts and roles count as empty. A message whose parent is missing starts a tree. Messages without
conversation or id, and those that answer each other in a circle, belong to no path. Of several
messages with one id the first by parent, role and text counts.
"""

from __future__ import annotations

import re
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmetrics.llm.batches import map_column
from starmetrics.llm.components import saved

#: Role whose texts a model learns to write.
LEARNT_ROLE = "assistant"
MARK = re.compile(r"</?turn")
ESCAPED_MARK = re.compile(r"\\(</?turn)")
TURN = re.compile(r"<turn ([^>]*)>\n(.*?)\n</turn>\n", re.S)


def as_replies(conversations: DataFrame) -> DataFrame:
    """Plain conversations as trees of one branch: each turn answers the one before it.

    Turns follow their number (null first), then role and text. Repeated rows are turns of their own.
    """
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text"))
    return conversations.select("conv_id", place.alias("message_id"), "role", "text").withColumns(
        {"parent_id": F.expr("nullif(message_id - 1, 0)"), "score": F.lit(0.0)}
    )


def steps_up(messages: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """The sum ``total`` of scores and the ``length`` of every message's path, and tables of steps up.

    The ``n``-th table leads from each ``node`` to the one ``2**n`` steps ``above`` it, where there is one.
    """
    ids = messages.select("conv_id", F.col("message_id").alias("above"), F.lit(True).alias("known"))
    steps = messages.select("conv_id", F.col("message_id").alias("node"), F.col("parent_id").alias("above"), "score")
    state = saved(
        steps.join(ids, ["conv_id", "above"], "left").select(
            "conv_id",
            "node",
            F.when(F.col("known"), F.col("above")).alias("above"),
            F.coalesce("score", F.lit(0.0)).cast("double").alias("total"),
            F.lit(1).alias("length"),
        )
    )
    tables, former = [], None
    while (left := state.where("above is not null").count()) not in (0, former):
        former, open_ = left, state.where("above is not null")
        tables.append(open_.select("conv_id", "node", "above"))
        far = state.select("conv_id", F.col("node").alias("above"), *(F.col(c).alias(f"far_{c}") for c in ("above", "total", "length")))
        sums = [(F.col(c) + F.col(f"far_{c}")).alias(c) for c in ("total", "length")]
        moved = open_.join(far, ["conv_id", "above"]).select("conv_id", "node", F.col("far_above").alias("above"), *sums)
        state = saved(state.where("above is null").union(moved))
    return state.where("above is null").drop("above"), tables


def branches(messages: DataFrame, best: int | None = None) -> DataFrame:
    """``conv_id``, ``branch`` (the id of its leaf), ``score``, and ``turns`` from the root to that leaf.

    ``best`` keeps so many branches of each tree, equal scores by the leaf's id.
    """
    text = F.struct("parent_id", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"), "score")
    known = messages.where("conv_id is not null and message_id is not null")
    messages = saved(known.groupBy("conv_id", "message_id").agg(F.min(text).alias("first")).select("conv_id", "message_id", "first.*"))
    ends, tables = steps_up(messages)
    answered = messages.select("conv_id", F.col("parent_id").alias("node"))
    leaves = ends.join(answered, ["conv_id", "node"], "left_anti")
    chosen = leaves.select("conv_id", F.col("node").alias("branch"), (F.col("total") / F.col("length")).alias("score"))
    if best is not None:
        rank = F.row_number().over(Window.partitionBy("conv_id").orderBy(F.desc("score"), "branch"))
        chosen = chosen.withColumn("rank", rank).where(F.col("rank") <= best).drop("rank")
    paths = chosen.select("conv_id", "branch", "score", F.col("branch").alias("node"), F.lit(0).alias("height"))
    for n, table in reversed(list(enumerate(tables))):
        higher = F.struct(F.col("above").alias("node"), (F.col("height") + 2**n).alias("height"))
        both = F.array(F.struct("node", "height"), higher)
        paths = paths.join(table, ["conv_id", "node"], "left").select(
            "conv_id", "branch", "score", F.inline(F.filter(both, lambda x: x.node.isNotNull()))
        )
    said = paths.join(messages.select("conv_id", F.col("message_id").alias("node"), "role", "text"), ["conv_id", "node"])
    turns = F.sort_array(F.collect_list(F.struct((-F.col("height")).alias("place"), "role", "text")))
    grouped = said.groupBy("conv_id", "branch", "score").agg(turns.alias("turns"))
    return grouped.withColumn("turns", F.transform("turns", lambda t: F.struct(t.role.alias("role"), t.text.alias("text"))))


def write_turns(turns: list[dict]) -> tuple[str, list[dict]]:
    """One conversation as text, and the places of what the model learns."""
    parts, learnt, end = [], [], 0
    for turn in turns:
        opening, text = f"<turn {quote(turn['role'], safe='')}>\n", MARK.sub(r"\\\g<0>", turn["text"])
        if turn["role"] == LEARNT_ROLE:
            learnt.append({"start": end + len(opening), "end": end + len(opening) + len(text)})
        parts.append(f"{opening}{text}\n</turn>\n")
        end += len(parts[-1])
    return "".join(parts), learnt


def plain(text: str) -> str:
    return ESCAPED_MARK.sub(r"\1", text)


def read_turns(text: str) -> list[dict]:
    """The turns of a conversation that ``write_turns`` wrote."""
    return [{"role": unquote(role), "text": plain(said)} for role, said in TURN.findall(text)]


def formatted(paths: DataFrame) -> DataFrame:
    """``paths`` with ``turns`` written as ``formatted``, and ``loss`` with the places of learnt texts in code points."""
    made = "formatted string, loss array<struct<start: int, end: int>>"
    run = lambda rows: list(zip(*map(write_turns, rows.to_pylist()), strict=True)) or [[], []]
    return map_column(paths, "turns", made, lambda: run).drop("turns")


def parsed(texts: DataFrame) -> DataFrame:
    """``texts`` with ``turns`` and ``learnt``, the list of texts under the loss mask, read from ``formatted``."""
    both = texts.withColumn("_written", F.struct("formatted", "loss"))

    def read(row: dict) -> tuple[list[dict], list[str]]:
        text = row["formatted"]
        return read_turns(text), [plain(text[span["start"] : span["end"]]) for span in row["loss"]]

    run = lambda rows: list(zip(*map(read, rows.to_pylist()), strict=True)) or [[], []]
    return map_column(both, "_written", "turns array<struct<role: string, text: string>>, learnt array<string>", lambda: run)


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Every conversation written for training, with counts and digests of what reads back from the text."""
    back = parsed(formatted(branches(as_replies(conversations))))
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    learnt = F.array_join("learnt", "")
    return back.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(turns, 256).alias("turns_sha256"),
        F.length(learnt).cast("long").alias("loss_chars"),
        F.sha2(learnt, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
