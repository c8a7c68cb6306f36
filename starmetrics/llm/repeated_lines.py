"""Lines and passages that repeat across a corpus: the earliest stays, long ones that repeat it are removed.

Lines are compared in a normal form (lower case, single spaces) by 128-bit digests. Grouping starts
within each task, so a line that millions of documents share reaches the shuffle once per task.

Every line with a word is compared and counted. Only lines of ``LEAST_WORDS`` words or more are
removed: shorter ones ("Read more", "Thank you.") repeat by chance and often belong to the text around.

A passage may be shared without its lines being equal: it stands inside a line, goes over several, or its
lines break elsewhere. So wording of ``repeated_wording.RUN`` words or more that repeats is removed as well.

Null and empty texts have no lines. Of equal lines in one document the first counts as earliest.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from hashlib import blake2b

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmetrics.llm.batches import map_column, without
from starmetrics.llm.components import saved
from starmetrics.llm.repeated_wording import repeated_wording

#: Words of the shortest line that is removed.
LEAST_WORDS = 20
LINE = re.compile(r"[^\n]+")


def units(texts: DataFrame) -> DataFrame:
    """One row for each line with a word: its document, offsets in code points, number of words and digest."""

    def lines(text: str | None) -> list[dict]:
        found = ((m.span(), m.group().lower().split()) for m in LINE.finditer(text or ""))
        return [
            {"start": a, "end": b, "words": len(words), "digest": blake2b(" ".join(words).encode(), digest_size=16).digest()}
            for (a, b), words in found
            if words
        ]

    made = "units array<struct<start: int, end: int, words: int, digest: binary>>"
    run = lambda rows: [[lines(text) for text in rows.to_pylist()]]
    return map_column(texts.select("doc_id", "text"), "text", made, lambda: run).select("doc_id", F.inline("units"))


def repeats(texts: DataFrame, least: int = LEAST_WORDS) -> DataFrame:
    """All lines with an equal one elsewhere, the place of the earliest of them, and whether this one is ``removed``."""
    found = units(texts)
    place = F.struct("doc_id", "start")
    # Saved, the groups are dealt apart from the lines, so that the join can split a line with very many copies.
    groups = saved(found.groupBy("digest").agg(F.min(place).alias("first"), F.count("*").alias("copies")).where("copies > 1"))
    return found.join(groups, "digest").select(
        "doc_id",
        "start",
        "end",
        F.col("first.doc_id").alias("first_doc_id"),
        F.col("first.start").alias("first_start"),
        "copies",
        ((place != F.col("first")) & (F.col("words") >= least)).alias("removed"),
    )


def joined(spans: Iterable[dict]) -> list[list[int]]:
    """Sorted spans with those that overlap made one."""
    made: list[list[int]] = []
    for span in spans:
        if made and span["start"] < made[-1][1]:
            made[-1][1] = max(made[-1][1], span["end"])
        else:
            made.append([span["start"], span["end"]])
    return made


def without_repeats(texts: DataFrame, least: int = LEAST_WORDS) -> DataFrame:
    """``texts`` less what repeats: the text that is left, its original offsets in ``kept``, and counts.

    ``n_repeated`` separate passages stand elsewhere too, whatever their lines; the earliest copy of each
    counts but stays. ``n_repeated_lines`` lines, short ones included, have an equal one somewhere;
    ``n_removed`` of them are gone.
    """
    lines = repeats(texts, least).select("doc_id", "start", "end", "removed", F.lit(True).alias("line"))
    found = lines.union(repeated_wording(texts).withColumn("line", F.lit(False)))
    span = F.struct("start", "end")
    spans = found.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.when(F.col("removed"), span))).alias("_spans"),
        F.sort_array(F.collect_list(F.when(~F.col("line"), span))).alias("_passages"),
        F.count_if("line").alias("_repeated"),
        F.count_if(F.col("line") & F.col("removed")).alias("_removed"),
    )
    kept = texts.select(*without(texts.columns, ["kept", "n_repeated", "n_repeated_lines", "n_removed"]))
    both = kept.join(spans, "doc_id", "left").withColumns(
        {
            "_text": F.struct("text", "_spans", "_passages"),
            "n_repeated_lines": F.coalesce("_repeated", F.lit(0)),
            "n_removed": F.coalesce("_removed", F.lit(0)),
        }
    )

    def cut(row: dict) -> tuple[str | None, list[dict], int]:
        text = row["text"]
        if text is None:
            return None, [], 0
        ends = [0]
        for start, end in joined(row["_spans"] or ()):
            ends += [start, min(len(text), end + 1)]
        kept = [(a, b) for a, b in zip(ends[::2], [*ends[1::2], len(text)]) if a < b]
        return "".join(text[a:b] for a, b in kept), [{"start": a, "end": b} for a, b in kept], len(joined(row["_passages"] or ()))

    def run(rows):
        return list(zip(*map(cut, rows.to_pylist()))) or [[], [], []]

    made = "text string, kept array<struct<start: int, end: int>>, n_repeated long"
    return map_column(both.drop("_spans", "_passages", "_repeated", "_removed", "text"), "_text", made, lambda: run).drop("_text")


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the text that is left, where it stood, and the numbers of repeated lines and passages."""
    return without_repeats(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"))
