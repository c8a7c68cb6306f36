"""Time items on a fiscal calendar that is given as a table.

Periods, quarters and years start where the table says, so 4-4-5 weeks, years of 53 weeks and years that
start in any month need no rule of their own.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmetrics.functions.blanks import blank_minus
from starmetrics.plans.model import StarModel

PERIOD = ["FiscalYear", "FiscalQuarter", "FiscalPeriod"]


def fiscal_time_items(model: StarModel, fiscal: DataFrame) -> DataFrame:
    """Sales per fiscal period, to date in its quarter and year, and against the same period of the year before.

    ``fiscal`` gives each ``Date`` its ``FiscalYear``, ``FiscalQuarter`` and ``FiscalPeriod``, as numbers. Days
    that it lacks belong to no period. A period has a row if any of its five sets holds a fact; Sales over a
    set without amounts are null.

    The facts are summed by period once. Everything else is computed on the periods, of which there are few.
    """
    calendar = model.tables[model.date_table]
    days = calendar.drop(*PERIOD).join(fiscal.select("Date", *PERIOD), "Date", "left")
    dated = replace(model, tables={**model.tables, model.date_table: days})
    sums = dated.evaluate(["Orders", "Sales"], by=PERIOD)
    periods = days.select(*PERIOD).where(F.col("FiscalPeriod").isNotNull()).distinct().join(sums, PERIOD, "left")

    quarter = Window.partitionBy("FiscalYear", "FiscalQuarter").orderBy("FiscalPeriod")
    year = Window.partitionBy("FiscalYear").orderBy("FiscalPeriod")
    year_before = Window.partitionBy("FiscalPeriod").orderBy("FiscalYear").rangeBetween(-1, -1)
    to_date = periods.select(
        "FiscalYear",
        "FiscalPeriod",
        "Sales",
        F.sum("Sales").over(quarter).alias("SalesQTD"),
        F.sum("Sales").over(year).alias("SalesYTD"),
        F.sum("Orders").over(year).alias("orders"),
    )
    before = [F.max(name).over(year_before).alias(new) for name, new in (("Sales", "SalesPY"), ("SalesYTD", "SalesPYYTD"), ("orders", "former"))]
    # The year to date takes in the period and its quarter to date.
    held = to_date.select("*", *before).where("orders > 0 OR former > 0")
    return held.drop("orders", "former").withColumn("SalesYOY", blank_minus(F.col("Sales"), F.col("SalesPY")))
