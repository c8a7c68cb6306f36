"""Profiles of stored tables: row counts, distinct rows, per-column statistics."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def row_and_distinct_counts(df: DataFrame) -> DataFrame:
    """One row: stored rows (repeats included) and distinct rows."""
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__copies"))
    return per_row.agg(
        F.coalesce(F.sum("__copies"), F.lit(0)).cast("bigint").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_rows"),
    )


def column_profile(
    df: DataFrame, annotations: dict[str, dict] | None = None, annotation_types: dict[str, str] | None = None
) -> DataFrame:
    """One row per column: ``column_name``, ``data_type``, the annotation
    fields (typed by ``annotation_types``; missing ones null), ``null_count``
    and ``distinct_count`` (distinct non-null values).

    Each column is counted by value on its own.  A columnar source is thus
    still read once, a frequent value is one row per task in the shuffle, and
    no row is copied for each column, as several distinct counts in one
    aggregation would.
    """
    annotations = annotations or {}
    annotation_types = annotation_types or {}
    frames = []
    for field in df.schema.fields:
        extra = annotations.get(field.name, {})
        values = df.groupBy(F.col(f"`{field.name}`").alias("value")).agg(F.count(F.lit(1)).alias("rows"))
        nulls = F.sum(F.when(F.col("value").isNull(), F.col("rows")))
        frames.append(
            values.agg(F.coalesce(nulls, F.lit(0)).alias("null_count"), F.count("value").alias("distinct_count")).select(
                F.lit(field.name).alias("column_name"),
                F.lit(field.dataType.simpleString()).alias("data_type"),
                *[F.lit(extra.get(k)).cast(t).alias(k) for k, t in annotation_types.items()],
                "null_count",
                "distinct_count",
            )
        )
    return reduce(DataFrame.unionByName, frames)
