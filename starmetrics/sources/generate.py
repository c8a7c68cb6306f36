"""Generators: the calendar, literal dimensions and repeatable random facts.

Random facts are drawn from a 64-bit hash of ``(seed, salt, column, id)``
instead of ``rand``: the value of a row depends on its id alone, so the same
seed and salt give exactly the same rows for any number of partitions, and
another salt gives independent draws.  Keys are drawn uniformly from the keys
that exist in the calendar and the dimensions, so every fact matches.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmetrics.functions.dates import calendar_columns

#: Key values that one range of the numbering spans.
KEY_RANGE = 100_000

FACT_COLUMNS = ["id", "ProductCategoryID", "GeoID", "DateID", "Sales", "Costs"]


def date_spine(spark: SparkSession, start: str | date, end: str | date) -> DataFrame:
    """One row per day from ``start`` to ``end``, both included (column ``Date``)."""
    first = date.fromisoformat(str(start))
    last = date.fromisoformat(str(end))
    days = (last - first).days + 1
    # The span is fixed by its two ends, so one partition holds it.
    return spark.range(0, days, 1, 1).select(F.date_add(F.lit(first), F.col("id").cast("int")).alias("Date"))


def calendar_table(spark: SparkSession, start: str | date, end: str | date) -> DataFrame:
    """The date dimension: ``Date`` plus the eleven calendar attributes."""
    spine = date_spine(spark, start, end)
    return spine.withColumns(calendar_columns(F.col("Date"))).select(
        "Date", "DateID", "Monthly", "Month", "MonthYear", "MonthOfYear", "Year", "EndOfMonth",
        "DayOfWeekNum", "DayOfWeek", "WeeklyStartSun", "WeeklyStartMon",
    )


def literal_table(spark: SparkSession, rows: list[tuple], schema: T.StructType) -> DataFrame:
    """A small dimension from literal rows with a declared schema."""
    return spark.createDataFrame(rows, schema)


def hashed_draw(seed: int, salt: int, column: str, size: Column | int) -> Column:
    """Uniform integer in ``0 .. size-1`` determined by (seed, salt, column, id)."""
    h = F.xxhash64(F.lit(seed).cast("bigint"), F.lit(salt).cast("bigint"), F.lit(column), F.col("id"))
    return F.pmod(h, F.lit(size).cast("bigint") if isinstance(size, int) else size.cast("bigint"))


def indexed_keys(keys: DataFrame, key: str) -> tuple[DataFrame, int]:
    """Distinct integer keys numbered ``0 .. k-1`` in key order, and ``k``.

    Keys are numbered within ranges of ``KEY_RANGE`` values, each range starting
    after the keys of the ranges before it.
    """
    distinct = keys.select(F.col(key).alias("__key")).where(F.col("__key").isNotNull()).distinct()
    ranged = distinct.withColumn("__range", F.floor(F.col("__key") / KEY_RANGE))
    sizes = ranged.groupBy("__range").agg(F.count(F.lit(1)).alias("__size"))
    before = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("__range", F.coalesce(F.sum("__size").over(before), F.lit(0)).alias("__offset"))
    place = F.row_number().over(Window.partitionBy("__range").orderBy("__key")) - 1
    numbered = ranged.withColumn("__place", place).join(offsets, "__range")
    return numbered.select("__key", (F.col("__offset") + F.col("__place")).alias("__idx")), distinct.count()


def generate_fact(
    spark: SparkSession,
    rows: int,
    calendar: DataFrame,
    product: DataFrame,
    geo: DataFrame,
    seed: int = 42,
    salt: int = 1,
    partitions: int | None = None,
) -> DataFrame:
    """``rows`` random facts with ids ``0 .. rows-1``.

    ProductCategoryID, GeoID and DateID are uniform over the keys of
    ``product``, ``geo`` and ``calendar``; Sales is uniform in 1..1000 and
    Costs in 1..100; every column is drawn independently of the others.
    """
    ids = spark.range(0, rows, 1, partitions) if partitions else spark.range(0, rows)
    out = ids
    for column, dim in [("ProductCategoryID", product), ("GeoID", geo), ("DateID", calendar)]:
        numbered, k = indexed_keys(dim, column)
        out = out.withColumn(f"__i_{column}", hashed_draw(seed, salt, column, k))
        out = out.join(numbered, out[f"__i_{column}"] == numbered["__idx"], "inner").withColumn(
            column, F.col("__key").cast("int")
        ).drop("__key", "__idx", f"__i_{column}")
    out = out.withColumn("Sales", (hashed_draw(seed, salt, "Sales", 1000) + 1).cast("int"))
    out = out.withColumn("Costs", (hashed_draw(seed, salt, "Costs", 100) + 1).cast("int"))
    return out.select(*FACT_COLUMNS)
