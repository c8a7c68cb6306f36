"""Data checks of a star: the time axis, relationship keys and fact dirt.

Each check is one or a few aggregations; results are small DataFrames.  Fact
checks count facts (distinct ids) unless said otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmetrics.functions.dates import date_from_key


def date_table_check(table: DataFrame, column: str) -> DataFrame:
    """One row on whether ``column`` is a unique, non-null, gap-free day column."""
    d = F.col(column)
    stats = table.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(d.isNull()).alias("null_days"),
        F.count_distinct(d).alias("distinct_days"),
        F.min(d).alias("min_day"),
        F.max(d).alias("max_day"),
    )
    expected = F.coalesce(F.datediff("max_day", "min_day") + 1, F.lit(0)).cast("bigint")
    out = stats.select(
        "row_count", "null_days", "distinct_days", "min_day", "max_day", expected.alias("expected_days"),
    )
    out = out.withColumn("missing_days", F.col("expected_days") - F.col("distinct_days")).withColumn(
        "repeated_days", F.col("row_count") - F.col("null_days") - F.col("distinct_days")
    )
    valid = (F.col("row_count") > 0) & (F.col("null_days") == 0) & (F.col("missing_days") == 0) & (
        F.col("repeated_days") == 0
    )
    return out.withColumn("is_valid", valid)


def dimension_key_stats(dimension: DataFrame, key: str) -> DataFrame:
    """One row: repeated key values and rows with a null key."""
    per_key = dimension.groupBy(F.col(key).alias("__k")).agg(F.count(F.lit(1)).alias("__n"))
    return per_key.agg(
        F.count_if(F.col("__k").isNotNull() & (F.col("__n") > 1)).alias("duplicate_keys"),
        F.coalesce(F.sum(F.when(F.col("__k").isNull(), F.col("__n"))), F.lit(0)).cast("bigint").alias(
            "null_dimension_keys"
        ),
    )


def mark_dimension_keys(facts_per_key: DataFrame, links: list[tuple[str, DataFrame, str]]) -> DataFrame:
    """Left-join each dimension's distinct keys to a key-level fact table.

    ``links`` holds ``(fact key column, dimension, dimension key)``; the i-th
    dimension key appears as ``__dk{i}`` (null when the fact key is unmatched).
    Dimensions are small, so the joins run map-side on the fact's key level.
    """
    marked = facts_per_key
    for i, (fk, dim, key) in enumerate(links):
        keys = dim.select(F.col(key).alias(f"__dk{i}")).where(F.col(f"__dk{i}").isNotNull()).distinct()
        marked = marked.join(keys, marked[fk] == keys[f"__dk{i}"], "left")
    return marked


def fact_key_stats(marked: DataFrame, links: list[tuple[str, DataFrame, str]], facts: str = "__facts") -> DataFrame:
    """One row with, per link i, null fact keys, orphan facts and orphan keys.

    ``marked`` comes from ``mark_dimension_keys`` and counts facts in ``facts``.
    """
    aggs = []
    for i, (fk, _, _) in enumerate(links):
        orphan = F.col(fk).isNotNull() & F.col(f"__dk{i}").isNull()
        aggs += [
            F.coalesce(F.sum(F.when(F.col(fk).isNull(), F.col(facts))), F.lit(0)).cast("bigint").alias(f"null_fact_keys_{i}"),
            F.coalesce(F.sum(F.when(orphan, F.col(facts))), F.lit(0)).cast("bigint").alias(f"orphan_facts_{i}"),
            F.count_distinct(F.when(orphan, F.col(fk))).alias(f"orphan_keys_{i}"),
        ]
    return marked.agg(*aggs)


def member_totals(marked: DataFrame, links: list[tuple[str, DataFrame, str]], labels: list[str]) -> DataFrame:
    """Orders and Sales of matched, null-key and unmatched-key facts per link.

    ``marked`` is the key-level partial aggregate (``__rows``, ``__sum_Sales``)
    after ``mark_dimension_keys``; every row contributes once per link.
    """
    entries = []
    for i, ((fk, _, _), label) in enumerate(zip(links, labels)):
        member = (
            F.when(F.col(fk).isNull(), "null_key").when(F.col(f"__dk{i}").isNull(), "unmatched_key").otherwise("matched")
        )
        entries.append(F.struct(F.lit(label).alias("dimension"), member.alias("member")))
    per_link = marked.select(F.inline(F.array(*entries)), "__rows", "__sum_Sales")
    return per_link.groupBy("dimension", "member").agg(
        F.sum("__rows").alias("Orders"), F.sum("__sum_Sales").alias("Sales")
    )


# Kinds of dirt counted by ``fact_quality``, in report order.
QUALITY_CHECKS = [
    "null_ProductCategoryID", "null_GeoID", "null_DateID", "null_Sales", "null_Costs", "repeated_rows",
    "unmatched_date", "unmatched_geo", "unmatched_product", "malformed_date",
    "negative_sales", "zero_sales", "sales_over_1000", "late_rows",
]


def fact_quality(
    fact: DataFrame, calendar: DataFrame, geo: DataFrame, product: DataFrame, lateness_days: int = 7
) -> DataFrame:
    """One row per check with the number of affected facts (rows for repeats).

    One aggregation over the fact groups copies and counts stored rows; the
    dimension keys are small and only mark matches.
    """
    cols = ["id", "ProductCategoryID", "GeoID", "DateID", "Sales", "Costs", "loaded_at"]
    distinct = fact.groupBy(*cols).agg(F.count(F.lit(1)).alias("__copies"))
    cal = calendar.select(F.col("DateID").alias("__cal")).distinct()
    g = geo.select(F.col("GeoID").alias("__geo")).distinct()
    p = product.select(F.col("ProductCategoryID").alias("__prod")).distinct()
    x = (
        distinct.join(cal, distinct["DateID"] == cal["__cal"], "left")
        .join(g, distinct["GeoID"] == g["__geo"], "left")
        .join(p, distinct["ProductCategoryID"] == p["__prod"], "left")
    )
    day = date_from_key(F.col("DateID"))
    late = day.isNotNull() & (
        F.col("loaded_at") > F.to_timestamp_ntz(F.date_add(day, lateness_days).cast("string"))
    )
    conditions = {
        "null_ProductCategoryID": F.col("ProductCategoryID").isNull(),
        "null_GeoID": F.col("GeoID").isNull(),
        "null_DateID": F.col("DateID").isNull(),
        "null_Sales": F.col("Sales").isNull(),
        "null_Costs": F.col("Costs").isNull(),
        "unmatched_date": F.col("DateID").isNotNull() & F.col("__cal").isNull(),
        "unmatched_geo": F.col("GeoID").isNotNull() & F.col("__geo").isNull(),
        "unmatched_product": F.col("ProductCategoryID").isNotNull() & F.col("__prod").isNull(),
        "malformed_date": F.col("DateID").isNotNull() & day.isNull(),
        "negative_sales": F.col("Sales") < 0,
        "zero_sales": F.col("Sales") == 0,
        "sales_over_1000": F.col("Sales") > 1000,
        "late_rows": late,
    }
    aggs = [F.count_if(c).alias(k) for k, c in conditions.items()]
    aggs.append(F.coalesce(F.sum("__copies") - F.count(F.lit(1)), F.lit(0)).alias("repeated_rows"))
    totals = x.agg(*aggs)
    entries = [F.struct(F.lit(k).alias("check"), F.col(k).cast("bigint").alias("rows")) for k in QUALITY_CHECKS]
    return totals.select(F.inline(F.array(*entries)))
