"""Quantiles and frequent values of every column, from summaries that merge across tasks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmetrics.registry import job
from starmetrics.sources.star import DATA_TABLES, read_table

QUANTILES = [0, 5, 25, 50, 75, 95, 100]
#: Least share of a column's values that makes one frequent, between the 1 % and 2 % that callers may rely on.
FREQUENT = 0.015
#: Items that a summary follows, so that counts are off by less than 0.1 % of the values.
TRACKED = 10_000
PROFILE = "table_name string, column_name string, kind string, position int, value string, row_count bigint"
ORDERED = (T.NumericType, T.DateType, T.TimestampType, T.TimestampNTZType)


def value_profile(table: DataFrame, name: str) -> DataFrame:
    """Rows ``table_name, column_name, kind, position, value, row_count`` for the columns of ``table``.

    Kind ``quantile`` (numbers, days, timestamps): ``position`` is a percentage and ``value`` a stored value
    within 1 % of that rank; 0 and 100 are exact. Kind ``frequent``: values by falling ``row_count``; all with
    a share of 2 % or more, none below 1 %. Nulls do not count, and a column without values has no rows. Binary
    and nested columns are left out.

    The table is read once, and what each task passes on has a fixed size for each column.
    """
    summaries = []
    for field in table.schema.fields:
        column = F.col("`" + field.name.replace("`", "``") + "`")
        ordered = isinstance(field.dataType, ORDERED)
        if not ordered and not isinstance(field.dataType, (T.StringType, T.BooleanType)):
            continue
        inner = [F.percentile_approx(column, [q / 100 for q in QUANTILES[1:-1]], 10_000)]
        quantiles = F.concat(F.array(F.min(column)), *inner, F.array(F.max(column))) if ordered else F.array().cast("array<string>")
        top = F.call_function("approx_top_k", column, F.lit(100), F.lit(TRACKED))
        # Summaries give decimals without their final zeros; the way through text and the own type restores them.
        text = lambda value, kind=field.dataType: value.cast("string").cast(kind).cast("string")
        summaries.append(
            F.struct(
                F.lit(field.name).alias("column_name"),
                F.count(column).alias("n"),
                F.transform(quantiles, lambda v: text(v)).alias("quantiles"),
                F.transform(top, lambda x: F.struct(x["count"].alias("row_count"), text(x["item"]).alias("value"))).alias("top"),
            )
        )
    if not summaries:
        return table.sparkSession.createDataFrame([], PROFILE)
    columns = table.agg(F.array(*summaries).alias("all")).select(F.inline("all")).where("n > 0")
    percent = F.array(*map(F.lit, QUANTILES))
    row = lambda kind, position, value, count: F.struct(
        F.lit(kind).alias("kind"), position.cast("int").alias("position"), value.alias("value"), count.cast("long").alias("row_count")
    )
    frequent = F.filter("top", lambda x: x["value"].isNotNull() & (x["row_count"] >= FREQUENT * F.col("n")))
    ranked = F.reverse(F.array_sort(frequent))
    rows = F.concat(
        F.filter(F.transform("quantiles", lambda v, i: row("quantile", F.get(percent, i), v, F.lit(None))), lambda r: r["value"].isNotNull()),
        F.transform(ranked, lambda x, i: row("frequent", i + 1, x["value"], x["row_count"])),
    )
    return columns.select(F.lit(name).alias("table_name"), "column_name", F.inline(rows))


@job
def value_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Quantiles and frequent values of all columns of the model's data tables."""
    return reduce(DataFrame.union, [value_profile(read_table(spark, root, name), name) for name in DATA_TABLES])
