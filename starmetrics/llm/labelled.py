"""Labelled documents for training, and the fold that is held out from it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(key: str = "doc_id") -> Column:
    """Whether a document's label is kept for evaluation: a third of all, by checksum of the id."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 3 == 1, F.lit(False))


def training_sample(documents: DataFrame, labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """Texts and labels of at most ``per_class`` documents for either label, none held out.

    The choice follows a hash of the id, so it is the same in every run. Only the chosen ids, whose
    number is bounded, are sent to the scan of the texts; no text is shuffled.
    """
    known = labels.where(~held_out() & F.col(label).isin(0, 1)).select("doc_id", F.col(label).alias("label"))
    order = (F.xxhash64("doc_id"), F.col("doc_id"))
    halves = [known.where(F.col("label") == c).orderBy(*order).limit(per_class) for c in (0, 1)]
    chosen = halves[0].unionByName(halves[1]).dropDuplicates(["doc_id"])
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
