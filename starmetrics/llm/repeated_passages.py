"""Passages that occur more than once in a corpus, by merging sorted runs of suffixes.

Every string of ``LENGTH`` bytes that starts in two or more places is removed everywhere. Sorting
all suffixes of a corpus would find them, but most suffixes repeat nothing, so they are thinned
without losing a match:

1. Each string is represented by its anchor, the place of the smallest hash among its runs of
   ``GRAM`` bytes. Equal strings have equal anchors at equal offsets. Neighbouring strings share
   anchors, so there is one anchor for about seventy bytes; it stands for a block of strings.
2. Equal blocks are counted with a grouped sum, which brings hot passages down to one row per task
   before the shuffle. A block whose anchor gram occurs once in the corpus repeats nothing.
3. Only one of each remaining distinct blocks is sorted. Each task sorts the suffixes that start at
   its anchors, front-codes them (common prefix length and rest) and sends the run to the range of
   the order that it falls in. There a loser tree merges the runs. It keeps for each run how much its
   head shares with the last suffix given out, so no byte known to be common is compared again.
4. The common prefix lengths of neighbours, with hashes of the bytes before the anchors, tell which
   strings of a block occur in another block.
5. Blocks of one gram cannot be dealt over several ranges. Where a gram has more distinct blocks than
   a range takes, as at the edges of a passage that very many documents share, the strings of its
   blocks are counted by their digests instead, which spreads over all tasks.

Null and empty texts have no bytes; texts under ``LENGTH`` bytes lose nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from starmetrics.llm.batches import map_column
from starmetrics.llm.components import saved
from starmetrics.llm.near_duplicates import mixed
from starmetrics.session import new_work_folder

LENGTH, GRAM = 200, 64
SPAN = LENGTH - GRAM + 1
#: Distinct blocks for each range of the merge, some tens of megabytes.
RANGE_BLOCKS = 30_000
PLACE = np.uint64(2**32 - 1)
#: An odd factor; times it, hashes that are all small (an anchor has the smallest one nearby) spread evenly.
SPREAD = 0x9E3779B97F4A7C15
BLOCKS = "blocks array<struct<start: int, strings: int, anchor: int, gram: bigint, digest: bigint>>"
SUFFIX = "struct<shared: int, rest: binary, before: binary, strings: int, gram: bigint, digest: bigint>"
FOUND = "gram bigint, digest bigint, repeated array<struct<first: int, last: int>>"


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ``GRAM`` bytes from each place on."""
    made, width = data.astype(np.uint64) + np.uint64(1), 1
    while width < GRAM:
        made = mixed(made[:-width] * np.uint64(SPREAD) + made[width:])
        width *= 2
    return made


def least(values: np.ndarray, span: int) -> np.ndarray:
    """The smallest of each ``span`` neighbouring values."""
    width = 1
    while 2 * width <= span:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    rest = span - width
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def blocks(text: str | None) -> list[dict]:
    """Runs of strings with the same anchor: first start, number, anchor's offset and two hashes."""
    raw = (text or "").encode()
    if len(raw) < LENGTH:
        return []
    hashes = gram_hashes(np.frombuffer(raw, np.uint8))
    ranked = hashes & ~PLACE | np.arange(len(hashes), dtype=np.uint64)
    anchors = (least(ranked, SPAN) & PLACE).astype(np.int64)
    starts = np.flatnonzero(np.r_[True, anchors[1:] != anchors[:-1]])
    ends = np.r_[starts[1:], len(anchors)]
    at = anchors[starts]
    grams = hashes[at].view(np.int64)
    view, signed = memoryview(raw), 2**63
    return [
        {"start": s, "strings": e - s, "anchor": a - s, "gram": g, "digest": xxhash.xxh3_64_intdigest(view[s : e + LENGTH - 1]) - signed}
        for s, e, a, g in zip(starts.tolist(), ends.tolist(), at.tolist(), grams.tolist())
    ]


def common(a: bytes, b: bytes, known: int) -> int:
    """Length of the common prefix, of which ``known`` bytes need no comparison."""
    x, y = a[known:], b[known:]
    size = min(len(x), len(y))
    differ = int.from_bytes(x[:size]) ^ int.from_bytes(y[:size])
    return known + size - (differ.bit_length() + 7) // 8


def front_coded(suffixes: list[tuple]) -> list[dict]:
    """Sorted suffixes with the prefix that each shares with the one before left out."""
    made, last = [], b""
    for suffix, *other in suffixes:
        shared = common(last, suffix, 0)
        made.append(dict(zip(("shared", "rest", "before", "strings", "gram", "digest"), (shared, suffix[shared:], *other))))
        last = suffix
    return made


def merged(runs: list[list[dict]]) -> Iterator[tuple[int, dict]]:
    """All suffixes of the runs in order, each with the length it shares with the one before.

    A tree of losers: each inner node keeps the run that lost there, so a new head only meets the
    runs on its own way up.
    """
    count = max(1, len(runs))
    heads: list[bytes | None] = [b""] * count
    shared, items, streams = [0] * count, [{}] * count, [iter(run) for run in runs]

    def advance(run: int) -> None:
        if item := next(streams[run], None):
            heads[run] = heads[run][: item["shared"]] + item["rest"]
            shared[run], items[run] = item["shared"], item
        else:
            heads[run], shared[run] = None, -1

    def winner(a: int, b: int) -> tuple[int, int]:
        """The run with the smaller head and the other; the loser then knows what it shares with it."""
        if shared[a] != shared[b]:
            return (a, b) if shared[a] > shared[b] else (b, a)
        if heads[a] is None:
            return a, b
        both = common(heads[a], heads[b], shared[a])
        first, second = (a, b) if heads[a][both:] <= heads[b][both:] else (b, a)
        shared[second] = both
        return first, second

    if not runs:
        return
    for run in range(count):
        advance(run)
    losers, winners = [0] * count, [0] * count + list(range(count))
    for node in range(count - 1, 0, -1):
        winners[node], losers[node] = winner(winners[2 * node], winners[2 * node + 1])
    best = winners[1] if count > 1 else 0
    while heads[best] is not None:
        yield shared[best], items[best]
        advance(best)
        node = (best + count) // 2
        while node:
            best, losers[node] = winner(best, losers[node])
            node //= 2


def repeated_strings(shared: np.ndarray, before: list[bytes], strings: np.ndarray) -> np.ndarray:
    """For blocks in suffix order, which of their strings (by row and offset) another block holds.

    A string that starts ``back`` bytes before its anchor equals another one if the suffixes share
    the ``LENGTH - back`` bytes from the anchor on and the ``back`` bytes before it are the same.
    """
    count = len(before)
    lengths = np.fromiter(map(len, before), np.int64, count)
    padded = np.zeros((count, SPAN), np.uint8)
    for row, left in enumerate(before):
        padded[row, : len(left)] = np.frombuffer(left, np.uint8)[::-1]
    found, hashes = np.zeros((count, SPAN), bool), np.zeros(count, np.uint64)
    for back in range(SPAN):
        if back:
            hashes = mixed(hashes * np.uint64(SPREAD) + padded[:, back - 1] + np.uint64(1))
        rows = np.flatnonzero((lengths >= back) & (lengths - strings < back))
        alike = np.cumsum(shared < LENGTH - back)[rows].astype(np.uint64)
        _, group, sizes = np.unique(mixed(alike) ^ hashes[rows], return_inverse=True, return_counts=True)
        again = rows[sizes[group] > 1]
        found[again, lengths[again] - back] = True
    return found


def merge_range(runs: pd.DataFrame) -> pd.DataFrame:
    """Strings of each block of one range that occur in another block."""
    ordered = list(merged([list(run) for run in runs["suffixes"]]))
    items = [item for _, item in ordered]
    shared = np.fromiter((n for n, _ in ordered), np.int64, len(ordered)) - 8
    found = repeated_strings(shared, [x["before"] for x in items], np.array([x["strings"] for x in items]))
    edges = np.diff(np.pad(found, ((0, 0), (1, 1))).astype(np.int8))
    rows = [(x["gram"], x["digest"], np.flatnonzero(e == 1), np.flatnonzero(e == -1)) for x, e in zip(items, edges) if e.any()]
    return pd.DataFrame(
        [(g, d, [{"first": a, "last": b - 1} for a, b in zip(first.tolist(), end.tolist())]) for g, d, first, end in rows],
        columns=["gram", "digest", "repeated"],
    )


def sorted_runs(texts: DataFrame, ranges: int) -> DataFrame:
    """Front-coded runs of the suffixes at the anchors listed in ``blocks``, one for each range."""

    declared = T.StructType.fromDDL(f"range int, suffixes array<{SUFFIX}>")
    schema = to_arrow_schema(declared)

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            suffixes: dict[int, list[tuple]] = {}
            for text, listed in zip(batch.column("text").to_pylist(), batch.column("blocks").to_pylist()):
                raw = (text or "").encode()
                for b in listed or ():
                    place, key = b["start"] + b["anchor"], b["gram"] * SPREAD % 2**64
                    suffix = key.to_bytes(8) + raw[place : b["start"] + b["strings"] + LENGTH - 1]
                    suffixes.setdefault(key * ranges >> 64, []).append(
                        (suffix, raw[b["start"] : place], b["strings"], b["gram"], b["digest"])
                    )
            for number, found in suffixes.items():
                yield pa.RecordBatch.from_pylist([{"range": number, "suffixes": front_coded(sorted(found))}], schema)

    return texts.select("text", "blocks").mapInArrow(runs, declared)


def string_digests(texts: DataFrame) -> DataFrame:
    """A 128-bit digest of every string of the blocks listed in ``blocks``, with its block and offset."""

    def digests(row: dict) -> list[dict]:
        view = memoryview((row["text"] or "").encode())
        return [
            {"gram": b["gram"], "digest": b["digest"], "strings": [xxhash.xxh3_128_digest(view[i : i + LENGTH]) for i in range(b["start"], b["start"] + b["strings"])]}
            for b in row["blocks"] or ()
        ]

    made = "found array<struct<gram: bigint, digest: bigint, strings: array<binary>>>"
    run = lambda rows: [[digests(row) for row in rows.to_pylist()]]
    found = map_column(texts.select(F.struct("text", "blocks").alias("text")), "text", made, lambda: run).select(F.inline("found"))
    return found.select("gram", "digest", F.posexplode("strings").alias("first", "string"))


def counted_strings(texts: DataFrame) -> DataFrame:
    """Strings of each listed block that occur in another one, as ``merge_range`` gives them."""
    strings = string_digests(texts)
    # Saved, the counts are dealt apart from the strings, so that the join can split a very common string.
    again = saved(strings.groupBy("string").count().where("count > 1").select("string"))
    place = F.struct("first", F.col("first").alias("last"))
    return strings.join(again, "string", "left_semi").groupBy("gram", "digest").agg(F.collect_list(place).alias("repeated"))


def repeated_spans(texts: DataFrame) -> DataFrame:
    """``doc_id`` and byte ranges that repeated strings cover; ranges may overlap."""
    run = lambda rows: [[blocks(text) for text in rows.to_pylist()]]
    cut = map_column(texts.select("doc_id", "text"), "text", BLOCKS, lambda: run)
    # As Parquet, this largest table takes a third of the room of a checkpoint.
    folder = new_work_folder(texts.sparkSession, "repeated_passages")
    cut.select("doc_id", F.inline("blocks")).write.parquet(f"{folder}/blocks")
    placed = texts.sparkSession.read.parquet(f"{folder}/blocks")
    # Counts are saved before they are joined, so that the join can split the rows of a very common gram.
    often = saved(placed.groupBy("gram").count().where("count > 1").select("gram"))
    placed = saved(placed.join(often, "gram", "left_semi"))
    distinct = saved(
        placed.groupBy("gram", "digest").agg(F.count("*").alias("copies"), F.min(F.struct("doc_id", "start", "strings", "anchor")).alias("at"))
    )
    several = saved(distinct.groupBy("gram").count().where("count > 1").select("gram", (F.col("count") > RANGE_BLOCKS).alias("crowded")))
    chosen = saved(distinct.join(several, "gram"))

    def listed(some: DataFrame) -> DataFrame:
        place = F.struct("start", "strings", "anchor", "gram", "digest")
        by_document = some.select("at.*", "gram", "digest").groupBy("doc_id").agg(F.collect_list(place).alias("blocks"))
        # All documents stay, as in the join that cuts them, so that both use one shuffle of the texts.
        every = texts.select("doc_id", "text").join(by_document, "doc_id", "left")
        return every.select(F.when(F.col("blocks").isNotNull(), F.col("text")).alias("text"), "blocks")

    merging, crowded = chosen.where("not crowded"), chosen.where("crowded")
    ranges = 1 + merging.count() // RANGE_BLOCKS
    runs = sorted_runs(listed(merging), ranges)
    partly = runs.repartition(ranges, "range").groupBy("range").applyInPandas(merge_range, FOUND)
    if not crowded.isEmpty():
        partly = partly.union(counted_strings(listed(crowded)))
    everything = F.array(F.struct(F.lit(0).alias("first"), (F.col("at.strings") - 1).alias("last")))
    repeats = distinct.where("copies > 1").select("gram", "digest", everything.alias("repeated")).union(partly)
    found = placed.join(repeats, ["gram", "digest"]).select("doc_id", "start", F.inline("repeated"))
    return found.select("doc_id", (F.col("start") + F.col("first")).alias("start"), (F.col("start") + F.col("last") + LENGTH).alias("end"))


def without_repeats(texts: DataFrame) -> DataFrame:
    """``doc_id``, the removed byte ranges in ``removed`` and the bytes that are left in ``kept``."""
    spans = repeated_spans(texts).groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    both = texts.select("doc_id", "text").join(spans, "doc_id", "left").select("doc_id", F.struct("text", "spans").alias("text"))

    def cut(row: dict) -> tuple[list[dict], bytes]:
        raw, runs = (row["text"] or "").encode(), []
        for span in row["spans"] or ():
            if runs and span["start"] <= runs[-1]["end"]:
                runs[-1]["end"] = max(runs[-1]["end"], span["end"])
            else:
                runs.append(dict(span))
        starts, ends = [0, *(r["end"] for r in runs)], [*(r["start"] for r in runs), len(raw)]
        return runs, b"".join(raw[a:b] for a, b in zip(starts, ends))

    run = lambda rows: list(zip(*map(cut, rows.to_pylist())))
    return map_column(both, "text", "removed array<struct<start: int, end: int>>, kept binary", lambda: run)


def passage_report(spark: SparkSession, root: str) -> DataFrame:
    """Bytes of every document, how many repeated passages cover, and a digest of what is left."""
    cut = without_repeats(spark.read.parquet(f"{root}/documents.parquet")).drop("text")
    removed = F.aggregate("removed", F.lit(0), lambda n, r: n + r.end - r.start)
    return cut.select(
        "doc_id",
        (F.octet_length("kept") + removed).cast("long").alias("n_bytes"),
        removed.cast("long").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
