"""A stored fact laid out so that a filter on either of two columns opens few of its files.

Rows follow a path over both columns: the first is cut into slices of equal size, and within a slice rows
follow the second, upwards and downwards in turn. Where one slice ends and the next begins, both hold the
same end of the second column, so a file that spans two slices stays narrow in it. A value with very many
rows is spread over several files, by the first column and then by a hash.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmetrics.registry import job
from starmetrics.session import new_work_folder
from starmetrics.sources.sinks import write_path
from starmetrics.sources.star import read_table

FILES = 64


def write_clustered(df: DataFrame, path: str, first: str, second: str, files: int = FILES) -> None:
    """Writes all rows of ``df`` to about ``files`` Parquet files of similar size, clustered by both columns."""
    slices = max(1, round(files**0.5))
    cuts = df.agg(F.percentile_approx(first, [i / slices for i in range(1, slices)] or [0.5], 10_000)).first()[0] or []
    above = [F.coalesce(F.col(first) > F.lit(cut), F.lit(False)).cast("int") for cut in cuts[: slices - 1]]
    number = reduce(lambda a, b: a + b, above, F.lit(0))
    up = number % 2 == 0
    along = [number, F.when(up, F.col(second)).asc(), F.when(~up, F.col(second)).desc(), F.col(first), F.xxhash64(*df.columns)]
    write_path(df.repartitionByRange(files, *along).sortWithinPartitions(second, first), path)


def file_ranges(stored: DataFrame, columns: list[str]) -> DataFrame:
    """``file`` and, for each of the columns, its ``low`` and ``high`` value there (null if it has none)."""
    ends = [F.struct(F.min(c).alias("low"), F.max(c).alias("high")).alias(c) for c in columns]
    return stored.groupBy(F.col("_metadata.file_path").alias("file")).agg(*ends)


def read_between(stored: DataFrame, ranges: DataFrame, column: str, low: object, high: object) -> DataFrame:
    """Rows of ``stored`` with ``column`` from ``low`` to ``high``; files without such values are not opened."""
    hit = ranges.where((F.col(column).low <= F.lit(high)) & (F.col(column).high >= F.lit(low)))
    files = [row.file for row in hit.select("file").collect()]
    rows = stored.sparkSession.read.schema(stored.schema).parquet(*files) if files else stored.where(F.lit(False))
    return rows.where(F.col(column).between(low, high))


def filter_report(stored: DataFrame, filters: DataFrame) -> DataFrame:
    """For each of the ``filters``, the rows that pass, all files, and the files that it opens.

    ``filters`` holds ``filter_kind, filter_value, column, low, high`` with whole numbers as ends. Rows are
    taken from the opened files alone. All filters share one pass over the table, which counts the rows of
    each value in each file before it meets them.
    """
    columns = [row.column for row in filters.select("column").distinct().collect()]
    counted = stored.groupBy(F.col("_metadata.file_path").alias("file"), *columns).agg(F.count(F.lit(1)).alias("rows"))
    each = F.array(*(F.struct(F.lit(c).alias("column"), F.col(c).cast("long").alias("value")) for c in columns))
    values = counted.select("file", "rows", F.inline(each)).groupBy("file", "column", "value").agg(F.sum("rows").alias("rows"))
    files = values.groupBy("file", "column").agg(F.min("value").alias("least"), F.max("value").alias("most"))
    opened = files.join(F.broadcast(filters), "column").where("least <= high AND most >= low")
    kept = opened.join(values, ["file", "column"]).groupBy("filter_kind", "filter_value", "file").agg(
        F.sum(F.when(F.col("value").between(F.col("low"), F.col("high")), F.col("rows"))).alias("rows")
    )
    found = kept.groupBy("filter_kind", "filter_value").agg(F.sum("rows").alias("rows"), F.count("file").alias("files"))
    total = len(stored.inputFiles())
    return filters.join(found, ["filter_kind", "filter_value"], "left").select(
        "filter_kind",
        "filter_value",
        F.coalesce("rows", F.lit(0)).cast("long").alias("row_count"),
        F.lit(total).alias("files_total"),
        F.coalesce("files", F.lit(0)).cast("int").alias("files_opened"),
    )


@job
def clustered_fact(spark: SparkSession, root: str, files: int = FILES) -> DataFrame:
    """Stores the landed fact by order day and area, then reads it for every month and for every area."""
    path = f"{new_work_folder(spark, 'clustered_fact')}/order_facts"
    fact = read_table(spark, root, "order_facts")
    write_clustered(fact, path, "DateID", "GeoID", files)
    day = lambda date: F.date_format(date, "yyyyMMdd").cast("long")
    months = read_table(spark, root, "calendar_days").select("Monthly").distinct().select(
        F.lit("month").alias("filter_kind"), F.date_format("Monthly", "yyyy-MM").alias("filter_value"), F.lit("DateID").alias("column"),
        day(F.col("Monthly")).alias("low"), day(F.last_day("Monthly")).alias("high"),
    )
    area = F.col("GeoID").cast("long")
    areas = read_table(spark, root, "geo_areas").select("GeoID").distinct().select(
        F.lit("area").alias("filter_kind"), area.cast("string").alias("filter_value"), F.lit("GeoID").alias("column"), area.alias("low"), area.alias("high")
    )
    return filter_report(spark.read.schema(fact.schema).parquet(path), months.union(areas))
