"""To-date sums under keys of any number, from running totals instead of date sets.

A bridge of (key, date set, day) rows grows with the keys times the days of every set. Here each day of
a key holds one row, and a running total in its month, quarter or year is the value to date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmetrics.operators.measures import quoted

PERIODS = {"MTD": "month", "QTD": "quarter", "YTD": "year"}


def to_date_sums(facts: DataFrame, keys: list[str], day: str, amounts: dict[str, str]) -> DataFrame:
    """One row per ``keys`` and ``day`` with facts, and for each amount its sums to date.

    ``amounts`` maps output names to columns of ``facts``, which are summed with nulls skipped. The sums
    are named ``<name>MTD``, ``QTD``, ``YTD`` and ``PYYTD``; the last one runs to the same day of the year
    before, 29 February taken as the 28th. A sum without any value is null. All facts of a day count.

    For the year before, every day also asks for the total at its shifted date. Such a question is a row
    without amount among the others, so the key's rows are sorted once and nothing is joined.
    """
    named = [F.sum(quoted(column)).alias(name) for name, column in amounts.items()]
    daily = facts.groupBy(*keys, F.col(day).cast("date").alias("_day")).agg(*named)
    both = F.array(F.struct(F.col("_day").alias("at"), F.lit(True).alias("own")), F.struct(F.add_months("_day", -12).alias("at"), F.lit(False).alias("own")))
    asked = daily.select(*keys, "_day", F.explode(both).alias("_row"), *amounts).select(*keys, "_day", "_row.*", *amounts)
    own = {name: F.when(F.col("own"), F.col(name)) for name in amounts}
    totals = []
    for suffix, period in PERIODS.items():
        # Ordered by day alone, the frame takes in every row of the current day.
        until = Window.partitionBy(*keys, F.date_trunc(period, "at")).orderBy("at")
        totals += [F.sum(own[name]).over(until).alias(f"{name}{suffix}") for name in amounts]
    answered = asked.select(*keys, "_day", "own", *totals)
    pick = lambda name, mine: F.max(F.when(F.col("own") == mine, F.col(name)))
    values = [pick(f"{name}{suffix}", True).alias(f"{name}{suffix}") for name in amounts for suffix in PERIODS]
    former = [pick(f"{name}YTD", False).alias(f"{name}PYYTD") for name in amounts]
    return answered.groupBy(*keys, F.col("_day").alias(day)).agg(*values, *former)
