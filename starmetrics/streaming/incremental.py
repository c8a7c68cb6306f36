"""Keep the year, country and category summary current as fact rows land.

Landed fact files are read as a stream in arrival order.  Every micro-batch
adds two tables under ``state``, each in a folder of its own (``batch=<id>``):

1. ``orders``: the orders that were not seen before, in folders by landing month
   and sorted by landing day.  Copies of an order share its landing time, so a
   batch is compared with the stored orders of its own landing days alone,
   however long the history is.  Late
   copies and files that land out of order thus change nothing, and no state
   store has to hold the ids.
2. ``keys``: the sums of those new orders per day, area and category.

A batch that is re-run after a stop leaves its own folders out of the comparison
and rewrites them.  ``compact`` folds the sums of all batches so far into one
snapshot that later reads start from.  ``summary`` adds up the sums and joins
the small dimensions, so the final answer equals the batch summary over all rows.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmetrics.functions.blanks import blank_minus, safe_divide
from starmetrics.sources.star import FACT_SCHEMA

KEYS = ["DateID", "GeoID", "ProductCategoryID"]
SUMS = ["rows", "sales", "costs"]
ORDERS_SCHEMA = "id bigint, DateID int, GeoID int, ProductCategoryID int, Sales int, Costs int, landed_on date, batch bigint, landed_month date"


def _stored(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """A table that earlier batches wrote, or none before the first one."""
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def add_batch(batch: DataFrame, batch_id: int, state: str) -> None:
    """Store the orders of a batch that are new, and their sums per key."""
    spark = batch.sparkSession
    day = F.coalesce(F.to_date("loaded_at"), F.lit("1970-01-01").cast("date"))
    facts = batch.select("id", *KEYS, "Sales", "Costs", day.alias("landed_on")).distinct()
    seen = _stored(spark, f"{state}/orders", ORDERS_SCHEMA)
    if seen is not None:
        days = [r.landed_on for r in facts.select("landed_on").distinct().collect()]
        months = sorted({day.replace(day=1) for day in days})
        earlier = seen.where((F.col("batch") != batch_id) & F.col("landed_month").isin(months) & F.col("landed_on").isin(days))
        facts = facts.join(earlier.select("landed_on", "id"), ["landed_on", "id"], "left_anti")
    folder = f"{state}/orders/batch={batch_id}"
    by_month = facts.withColumn("landed_month", F.trunc("landed_on", "month")).hint("rebalance", "landed_month")
    ordered = by_month.sortWithinPartitions("landed_month", "landed_on")
    ordered.write.mode("overwrite").partitionBy("landed_month").parquet(folder)
    sums = spark.read.schema(ORDERS_SCHEMA).parquet(folder).groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.col("Sales").cast("bigint")).alias("sales"),
        F.sum(F.col("Costs").cast("bigint")).alias("costs"),
    )
    sums.write.mode("overwrite").parquet(f"{state}/keys/batch={batch_id}")


def start(
    spark: SparkSession,
    landing: str,
    state: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start (or resume, from ``state``) the stream over the files in ``landing``."""
    reader = spark.readStream.schema(FACT_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    writer = (
        reader.parquet(landing)
        .writeStream.foreachBatch(lambda batch, batch_id: add_batch(batch, batch_id, state))
        .option("checkpointLocation", f"{state}/checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_until_caught_up(spark: SparkSession, landing: str, state: str, compact_after: bool = False, **options) -> None:
    """Process every file landed so far, then stop (and optionally compact)."""
    query = start(spark, landing, state, available_now=True, **options)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    if compact_after:
        compact(spark, state)


def key_sums(spark: SparkSession, state: str) -> DataFrame:
    """Each fact key's sums over all batches.

    Reads the newest snapshot, if any, and the batches after it (batch folders
    are partitions, so older ones are not opened).
    """
    sums = spark.read.parquet(f"{state}/keys").select(*KEYS, *SUMS, "batch")
    snapshots = _stored(spark, f"{state}/compacted")
    if snapshots is not None:
        upto = snapshots.agg(F.max("upto")).collect()[0][0]
        base = snapshots.where(F.col("upto") == upto).select(*KEYS, *SUMS, F.col("upto").alias("batch"))
        sums = sums.where(F.col("batch") > upto).unionByName(base)
    return sums.groupBy(*KEYS).agg(*(F.sum(c).alias(c) for c in SUMS))


def compact(spark: SparkSession, state: str) -> int:
    """Write every key's sums as one snapshot; returns the last batch it covers.

    Later reads start from the snapshot and skip the batch folders it covers,
    so reading stays proportional to the keys, not to the number of batches.
    A snapshot that exists already is left as it is.
    """
    upto = spark.read.parquet(f"{state}/keys").agg(F.max("batch")).collect()[0][0]
    key_sums(spark, state).write.mode("ignore").parquet(f"{state}/compacted/upto={upto}")
    return upto


def summary(spark: SparkSession, state: str, calendar: DataFrame, geo: DataFrame, product: DataFrame) -> DataFrame:
    """Orders, Sales, Costs, Profit and Profit Margin per year, country and category."""
    keys = key_sums(spark, state)
    cal = calendar.select(F.col("DateID").alias("__d"), "Year")
    g = geo.select(F.col("GeoID").alias("__g"), "Country")
    p = product.select(F.col("ProductCategoryID").alias("__p"), "ProductCategory")
    joined = (
        keys.join(cal, keys["DateID"] == cal["__d"], "left")
        .join(g, keys["GeoID"] == g["__g"], "left")
        .join(p, keys["ProductCategoryID"] == p["__p"], "left")
    )
    out = joined.groupBy("Year", "Country", "ProductCategory").agg(
        F.sum("rows").alias("Orders"), F.sum("sales").alias("Sales"), F.sum("costs").alias("Costs")
    )
    profit = blank_minus(F.col("Sales"), F.col("Costs"))
    return out.select(
        "Year", "Country", "ProductCategory", "Orders", "Sales", "Costs", profit.alias("Profit"),
        safe_divide(profit, F.col("Sales")).alias("ProfitMargin"),
    )
