"""Distinct members active in any range of days, from small stored summaries instead of the facts.

Each day is stored as one sketch of its members. Its size is bounded however many there are, and sketches
of several days combine into that of all their members, each counted once. Combining a day with itself
changes nothing, so a day may be stored again after a retry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmetrics.plans.orders import read
from starmetrics.registry import job
from starmetrics.session import new_work_folder
from starmetrics.sources.sinks import read_path, write_path

#: Binary logarithm of a sketch's registers: at most 16 KB a day and a standard error below 1 %.
PRECISION = 14


def daily_members(facts: DataFrame, member: str, day: str) -> DataFrame:
    """``Day`` and the sketch of its ``members``, of facts that have both."""
    known = facts.where(F.col(member).isNotNull() & F.col(day).isNotNull())
    return known.groupBy(F.to_date(day).alias("Day")).agg(F.hll_sketch_agg(member, PRECISION).alias("members"))


def active_between(days: DataFrame, ranges: DataFrame) -> DataFrame:
    """Members active from ``FirstDay`` to ``LastDay`` of each of the ``ranges``, both included; 0 without any."""
    wanted = ranges.select("FirstDay", "LastDay").distinct()
    inside = F.when(F.col("FirstDay") <= F.col("LastDay"), F.sequence("FirstDay", "LastDay"))
    each = wanted.select("*", F.explode_outer(inside).alias("Day")).join(days, "Day", "left")
    united = each.groupBy("FirstDay", "LastDay").agg(F.hll_union_agg("members").alias("members"))
    return united.select("FirstDay", "LastDay", F.coalesce(F.hll_sketch_estimate("members"), F.lit(0)).cast("double").alias("Active"))


def active_between_months(days: DataFrame) -> DataFrame:
    """Members active from each month with facts to each later one, by a running union from every first month."""
    months = days.groupBy(F.trunc("Day", "month").alias("ToMonth")).agg(F.hll_union_agg("members").alias("members"))
    # One array of the months so far; it is bounded by the calendar.
    so_far = F.collect_list("ToMonth").over(Window.orderBy("ToMonth"))
    opened = months.withColumn("so_far", so_far).withColumn("FromMonth", F.explode("so_far"))
    running = F.hll_union_agg("members").over(Window.partitionBy("FromMonth").orderBy("ToMonth"))
    return opened.select("FromMonth", "ToMonth", F.hll_sketch_estimate(running).cast("double").alias("Active"))


@job
def active_customers_any_range(spark: SparkSession, root: str) -> DataFrame:
    """Customers with an order between any two months, from one stored sketch for each day."""
    path = f"{new_work_folder(spark, 'active_customers')}/days"
    write_path(daily_members(read(spark, root, "orders"), "o_custkey", "o_orderdate"), path)
    return active_between_months(read_path(spark, path)).withColumnRenamed("Active", "ActiveCustomers")
