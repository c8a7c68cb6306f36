"""Wording that repeats across a corpus, wherever its lines break.

Every run of ``RUN`` words that starts in two or more places is found, in lower case and whatever the
white space between the words. Counting all runs would take a row for each word, so they are thinned
without losing one:

1. Each run is represented by its anchor, the smallest hash among its runs of ``GRAM`` words. Equal runs
   have equal anchors at equal offsets. Neighbouring runs share anchors; those with one anchor are a block.
2. A block whose anchor occurs once in the corpus repeats nothing. Equal blocks are counted as a whole.
3. Where different blocks have the same anchor, as at the edges of a shared passage, the runs of one
   copy of each block are counted one by one.

Null texts and texts under ``RUN`` words have no runs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from starmetrics.llm.batches import map_column
from starmetrics.llm.components import saved, written
from starmetrics.llm.near_duplicates import mixed
from starmetrics.llm.repeated_passages import SPREAD, least
from starmetrics.session import new_work_folder

RUN, GRAM = 50, 16
PLACE = np.uint64(2**32 - 1)
#: Whether a code point is white space; none is from the last one on.
SPACES = np.array([chr(i).isspace() for i in range(0x3002)])


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` words from each place on."""
    width = 1
    while 2 * width <= size:
        words = mixed(words[:-width] * np.uint64(SPREAD) + words[width:])
        width *= 2
    rest = size - width
    return mixed(words[:-rest] * np.uint64(SPREAD) + words[rest:]) if rest else words


def word_hashes(text: str) -> np.ndarray:
    words = text.lower().split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def word_spans(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Where each word starts and ends, in code points."""
    blank = SPACES.take(np.frombuffer(text.encode("utf-32-le"), np.uint32), mode="clip")
    edges = np.flatnonzero(np.diff(np.r_[True, blank, True]))
    return edges[::2], edges[1::2]


def arrow_type(declared: str) -> pa.DataType:
    """The type of a single declared column."""
    return to_arrow_schema(T.StructType.fromDDL(declared)).field(0).type


def as_lists(found: list[dict[str, np.ndarray]], kind: pa.DataType) -> pa.Array:
    """One list of structs for each text, from the columns found in it."""
    fields = [kind.value_type.field(i) for i in range(kind.value_type.num_fields)]
    offsets = np.cumsum([0, *(len(next(iter(columns.values()), ())) for columns in found)])
    none = np.zeros(0, np.int64)
    values = [np.concatenate([columns.get(f.name, none) for columns in found]).astype(f.type.to_pandas_dtype()) for f in fields]
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(values, fields=fields)).cast(kind)


def blocks(text: str | None) -> dict[str, np.ndarray]:
    """Neighbouring runs with the same anchor: first word, number of runs, offsets in the text and two hashes."""
    words = word_hashes(text or "")
    if len(words) < RUN:
        return {}
    grams, runs = run_hashes(words, GRAM), run_hashes(words, RUN)
    ranked = grams & ~PLACE | np.arange(len(grams), dtype=np.uint64)
    anchors = (least(ranked, RUN - GRAM + 1) & PLACE).astype(np.int64)
    first = np.flatnonzero(np.r_[True, anchors[1:] != anchors[:-1]])
    last = np.r_[first[1:], len(anchors)] - 1
    # The first and the last run of a block overlap, so together they hold all its words.
    digests = mixed(runs[first] * np.uint64(SPREAD) + runs[last] + (last - first).astype(np.uint64))
    starts, ends = word_spans(text)
    return {
        "word": first,
        "runs": last - first + 1,
        "start": starts[first],
        "end": ends[last + RUN - 1],
        "gram": grams[anchors[first]].view(np.int64),
        "digest": digests.view(np.int64),
    }


def single_runs(texts: DataFrame) -> DataFrame:
    """One row for each run of the blocks listed in ``blocks``: first word, offsets in the text and two hashes."""

    def listed(row: dict) -> dict[str, np.ndarray]:
        words = word_hashes(row["text"] or "")
        if len(words) < RUN or not row["blocks"]:
            return {}
        runs = run_hashes(words, RUN).view(np.int64)
        starts, ends = word_spans(row["text"])
        # Documents that share an id are listed together, so a block may lie past the end of this one.
        places = [np.arange(b["word"], min(b["word"] + b["runs"], len(runs))) for b in row["blocks"]]
        at = np.concatenate(places)
        grams = np.repeat([b["gram"] for b in row["blocks"]], [len(p) for p in places])
        return {"word": at, "start": starts[at], "end": ends[at + RUN - 1], "gram": grams, "digest": runs[at]}

    made = "found array<struct<word: int, start: int, end: int, gram: bigint, digest: bigint>>"
    kind = arrow_type(made)
    run = lambda rows: [as_lists([listed(row) for row in rows.to_pylist()], kind)]
    both = texts.select("doc_id", F.struct("text", "blocks").alias("text"))
    return map_column(both, "text", made, lambda: run).select("doc_id", F.inline("found"))


def with_earliest(found: DataFrame) -> DataFrame:
    """The rows of ``found`` whose hashes occur again, and whether an earlier place has the same (``removed``)."""
    place = F.struct("doc_id", "word")
    # Saved, the groups are dealt apart from the rows, so that the join can split a very common one.
    groups = saved(found.groupBy("gram", "digest").agg(F.min(place).alias("first"), F.count("*").alias("copies")).where("copies > 1"))
    return found.join(groups, ["gram", "digest"]).select("doc_id", "start", "end", (place != F.col("first")).alias("removed"))


def repeated_wording(texts: DataFrame) -> DataFrame:
    """``doc_id`` and offsets (code points) of wording that occurs again; spans may overlap.

    Wording that also stands in an earlier place is to be ``removed``.
    """
    made = "blocks array<struct<word: int, runs: int, start: int, end: int, gram: bigint, digest: bigint>>"
    kind = arrow_type(made)
    run = lambda rows: [as_lists([blocks(text) for text in rows.to_pylist()], kind)]
    folder = new_work_folder(texts.sparkSession, "repeated_wording")
    cut = map_column(texts.select("doc_id", "text"), "text", made, lambda: run)
    cut.select("doc_id", F.inline("blocks")).write.parquet(f"{folder}/blocks")
    placed = texts.sparkSession.read.parquet(f"{folder}/blocks")
    varied = (F.min("digest") != F.max("digest")).alias("varied")
    often = saved(placed.groupBy("gram").agg(F.count("*").alias("n"), varied).where("n > 1").drop("n"))
    again = saved(placed.join(often, "gram"))
    earliest = F.min(F.struct("doc_id", "word", "runs")).alias("at")
    edges = again.where("varied").groupBy("gram", "digest").agg(earliest).select("at.*", "gram")
    by_document = edges.groupBy("doc_id").agg(F.collect_list(F.struct("word", "runs", "gram")).alias("blocks"))
    single = written(single_runs(texts.select("doc_id", "text").join(by_document, "doc_id")))
    return with_earliest(again).union(with_earliest(single))
