"""Jobs that generate, write and read back the star.

Writing jobs take a target (a root folder or a catalog database).  Their
registered forms write into a fresh folder under the session's shared
checkpoint folder, so repeated runs never collide.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmetrics.plans.sales import ORDER_MONTH_PARTITIONS, load_built_star, load_model
from starmetrics.session import checkpoint_root, new_work_folder
from starmetrics.sources.generate import FACT_COLUMNS, calendar_table, generate_fact as draw_facts, literal_table
from starmetrics.sources.sinks import read_path, roundtrip_row, save_table, write_path, qualified
from starmetrics.sources.star import DATA_TABLES, MEASURE_HOST_SCHEMA, read_table
from starmetrics.registry import job

# The sales star's calendar span.
CALENDAR_START = "2020-01-01"
CALENDAR_END = "2023-12-31"


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _fact_rows(spark: SparkSession, root: str) -> int:
    """Number of stored fact rows: generated tables scale with the stored star."""
    return read_table(spark, root, "order_facts").count()


@job
def generate_fact(spark: SparkSession, root: str, rows: int | None = None, seed: int = 42, salt: int = 1) -> DataFrame:
    """Random facts whose keys point into the stored calendar and dimensions.

    ``rows`` defaults to the number of stored fact rows.
    """
    n = rows if rows is not None else _fact_rows(spark, root)
    return draw_facts(
        spark, n, read_table(spark, root, "calendar_days"), read_table(spark, root, "product_categories"),
        read_table(spark, root, "geo_areas"), seed=seed, salt=salt,
    )


def write_facts(
    spark: SparkSession, target: str, tables: int, rows: int, calendar: DataFrame, product: DataFrame,
    geo: DataFrame, seed: int = 42, mode: str = "errorifexists", database: str | None = None,
) -> list[str]:
    """Write ``sales_1 .. sales_N`` (salt i for table i), one write per table."""
    names = []
    for i in range(1, tables + 1):
        name = f"sales_{i}"
        df = draw_facts(spark, rows, calendar, product, geo, seed=seed, salt=i)
        if database is None:
            write_path(df, f"{target}/Tables/{name}", mode=mode)
        else:
            save_table(df, name, database, mode=mode)
        names.append(name)
    return names


@job
def generate_multi_fact(
    spark: SparkSession, root: str, tables: int = 3, rows: int | None = None, seed: int = 42, target: str | None = None
) -> DataFrame:
    """Write N fact tables with per-table salts; report sizes, id ranges and
    whether a table repeats the previous one's draws."""
    target = target or new_work_folder(spark, "multi_fact")
    n = rows if rows is not None else _fact_rows(spark, root)
    names = write_facts(
        spark, target, tables, n, read_table(spark, root, "calendar_days"),
        read_table(spark, root, "product_categories"), read_table(spark, root, "geo_areas"), seed,
    )
    frames = []
    prev = None
    for name in names:
        df = read_path(spark, f"{target}/Tables/{name}")
        if prev is None:
            same = F.lit(None).cast("boolean")
        else:
            a, b = df.alias("a"), prev.alias("b")
            cond = [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in FACT_COLUMNS]
            all_equal = reduce(lambda x, y: x & y, cond)
            differing = a.join(b, F.col("a.id") == F.col("b.id"), "full_outer").agg(
                F.count_if(~F.coalesce(all_equal, F.lit(False))) == 0
            )
            same = differing.scalar()
        frames.append(df.agg(
            F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"),
            F.min("id").alias("min_id"), F.max("id").alias("max_id"),
        ).select("*", same.alias("same_as_previous")))
        prev = df
    return _union(frames)


# The measure host's single row.
MEASURE_HOST_ROW = (1, "Measures only")


@job
def build_star(
    spark: SparkSession,
    root: str,
    rows: int | None = None,
    tables: int = 1,
    seed: int = 42,
    target: str | None = None,
    database: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Generate the whole star and write every table into one namespace.

    The namespace is a folder written by path (``target/Tables/<name>``), or,
    with ``database``, a catalog database written by table name (created when
    missing).  Tables: ``date`` (the calendar), ``product`` and ``geo``
    (copies of the stored dimensions), ``measuregroup`` and ``sales_1..N``.
    Returns the row count of every table as read back from storage.
    """
    mode = "overwrite" if overwrite else "errorifexists"
    n = rows if rows is not None else _fact_rows(spark, root)
    calendar = calendar_table(spark, CALENDAR_START, CALENDAR_END)
    product = read_table(spark, root, "product_categories")
    geo = read_table(spark, root, "geo_areas")
    host = literal_table(spark, [MEASURE_HOST_ROW], MEASURE_HOST_SCHEMA)
    dims = {"date": calendar, "product": product, "geo": geo, "measuregroup": host}
    if database is None:
        target = target or new_work_folder(spark, "star")
        for name, df in dims.items():
            write_path(df, f"{target}/Tables/{name}", mode=mode)
    else:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`" + (f" LOCATION '{target}'" if target else ""))
        for name, df in dims.items():
            save_table(df, name, database, mode=mode)
    facts = write_facts(spark, target, tables, n, calendar, product, geo, seed, mode, database)
    frames = []
    for name in list(dims) + facts:
        df = read_path(spark, f"{target}/Tables/{name}") if database is None else spark.table(qualified(name, database))
        frames.append(df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count")))
    return _union(frames)


@job
def sink_path_roundtrip(
    spark: SparkSession, root: str, target: str | None = None, fmt: str = "parquet", mode: str = "errorifexists"
) -> DataFrame:
    """Write each model table to ``target/Tables/<name>`` and compare what reads back."""
    target = target or new_work_folder(spark, "path_sink")
    frames = []
    for name in DATA_TABLES:
        src = read_table(spark, root, name)
        path = f"{target}/Tables/{name}"
        write_path(src, path, fmt=fmt, mode=mode)
        frames.append(roundtrip_row(name, src, read_path(spark, path, fmt)))
    return _union(frames)


@job
def sink_table_roundtrip(
    spark: SparkSession, root: str, database: str | None = None, fmt: str = "parquet", mode: str = "errorifexists",
    location: str | None = None,
) -> DataFrame:
    """Save each model table as a catalog table and compare what reads back.

    A missing ``database`` is created (at ``location`` when given).  Without
    one, a fresh database is created in a new folder under the shared
    checkpoint folder, so that repeated runs never meet existing tables; pass
    ``spark.catalog.currentDatabase()`` to write into the current database.
    """
    if database is None:
        location = location or new_work_folder(spark, "table_sink")
        database = "starmetrics_" + location.rstrip("/").rsplit("/", 1)[-1]
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`" + (f" LOCATION '{location}'" if location else ""))
    frames = []
    for name in DATA_TABLES:
        src = read_table(spark, root, name)
        save_table(src, name, database, fmt=fmt, mode=mode)
        frames.append(roundtrip_row(name, src, spark.table(qualified(name, database))))
    return _union(frames)


def with_order_month(fact: DataFrame) -> DataFrame:
    """Partition columns ``order_year`` and ``order_month`` from a valid day key, else null."""
    return fact.withColumns({c: f(F.col("DateID")) for c, f in ORDER_MONTH_PARTITIONS.items()})


def write_by_month(fact: DataFrame, path: str, fmt: str = "parquet", mode: str = "errorifexists") -> None:
    """Write a fact partitioned by order year and month.

    Rows are rebalanced by month first: adaptive execution merges small months
    into one task and splits large ones, so the number of files follows the
    size of the data and not the number of tasks, and no month is held by one task.
    """
    months = list(ORDER_MONTH_PARTITIONS)
    spread = with_order_month(fact).hint("rebalance", *months).sortWithinPartitions(*months, "DateID")
    write_path(spread, path, fmt=fmt, mode=mode, partition_by=months)


@job
def sink_partitioned_fact(
    spark: SparkSession, root: str, target: str | None = None, fmt: str = "parquet"
) -> DataFrame:
    """Write the fact partitioned by order year and month; rows of each partition read back.

    Every partition is counted by a read filtered on both columns, which opens
    that partition's files alone.
    """
    path = f"{target or new_work_folder(spark, 'partitioned_fact')}/Tables/order_facts"
    write_by_month(read_table(spark, root, "order_facts"), path, fmt)
    back = read_path(spark, path, fmt)
    year, month = (F.col(c).cast("int") for c in ORDER_MONTH_PARTITIONS)
    months = back.select(year.alias("year"), month.alias("month")).distinct().collect()
    frames = [
        back.where(year.eqNullSafe(F.lit(m.year)) & month.eqNullSafe(F.lit(m.month))).agg(
            F.lit(m.year).cast("int").alias("order_year"), F.lit(m.month).cast("int").alias("order_month"),
            F.count(F.lit(1)).alias("rows"),
        )
        for m in months
    ]
    if not frames:
        return back.select(year.alias("order_year"), month.alias("order_month"), F.lit(0).cast("bigint").alias("rows"))
    return _union(frames)


def merge_landed(spark: SparkSession, path: str, landed: DataFrame) -> DataFrame:
    """Add the new orders of a landed batch to a fact stored by ``write_by_month``.

    Copies of an order share its day and so its month: the batch is compared
    with the months it holds, and only months that gain rows get new files.
    Nothing stored is replaced, so a merge that stopped half-way is completed
    by running it again, and a batch merged twice adds nothing.  Returns one
    row per month: rows before, added and after, and whether it was written.
    """
    months = list(ORDER_MONTH_PARTITIONS)
    checkpoint_root(spark)
    stored = spark.read.parquet(path)
    batch = with_order_month(landed.distinct())
    held = [
        F.col("order_year").eqNullSafe(F.lit(m.order_year)) & F.col("order_month").eqNullSafe(F.lit(m.order_month))
        for m in batch.select(*months).distinct().collect()
    ]
    known = stored.where(reduce(lambda x, y: x | y, held, F.lit(False))).select("id")
    new = batch.join(known, "id", "left_anti").select(*batch.columns).checkpoint()
    rows = F.count(F.lit(1))
    before = stored.groupBy(*months).agg(rows.alias("rows_before")).checkpoint()
    write_by_month(new.drop(*months), path, mode="append")
    added = new.groupBy(*months).agg(rows.alias("rows_added"))
    after = spark.read.parquet(path).groupBy(*months).agg(rows.alias("rows_after"))
    counts = before.unionByName(added, allowMissingColumns=True).unionByName(after, allowMissingColumns=True)
    total = lambda name: F.coalesce(F.sum(name), F.lit(0)).alias(name)
    return counts.groupBy(*months).agg(total("rows_before"), total("rows_added"), total("rows_after")).withColumn(
        "rewritten", F.col("rows_added") > 0
    )


@job
def built_star_summary(spark: SparkSession, root: str, rows: int | None = None, seed: int = 42) -> DataFrame:
    """Generate the star into a fresh folder, bind the model to it and summarize it.

    The generated fact takes the stored fact's row count by default, so the
    work grows with the stored star.  Returns Orders, Sales, Costs, Profit and
    Profit Margin per year, country and category of the generated star.
    """
    from starmetrics.plans.summaries import SUMMARY_MEASURES

    target = new_work_folder(spark, "built_star")
    build_star(spark, root, rows=rows, seed=seed, target=target).collect()
    model = load_built_star(spark, target=target)
    return model.evaluate(SUMMARY_MEASURES, by=["Year", "Country", "ProductCategory"])


def write_clean_fact(spark: SparkSession, root: str, target: str | None = None) -> str:
    """Write the landed fact once, one row per id, partitioned by order month.

    Re-delivered copies are identical rows, so a ``distinct`` removes them;
    this is the one de-duplication shuffle that queries over the cleaned fact
    (``load_model(..., clean_fact=path)``) no longer pay.  Returns the folder.
    """
    path = f"{target or new_work_folder(spark, 'clean_fact')}/Tables/order_facts"
    write_by_month(read_table(spark, root, "order_facts").distinct(), path)
    return path


@job
def clean_fact_summary(spark: SparkSession, root: str) -> DataFrame:
    """The year, country and category summary computed over a cleaned fact.

    Writes the cleaned fact into a fresh folder, then evaluates the summary
    without a de-duplication shuffle; the result equals the summary over the
    landed fact.
    """
    from starmetrics.plans.summaries import star_summary

    return star_summary(spark, load_model(spark, root, clean_fact=write_clean_fact(spark, root)))
