"""Measures that choose their date: one fact counted by several of its days side by side.

A fact has one active relationship to the calendar, which all measures follow. Others can be declared
inactive, and a measure names the one it wants by the fact's column. A measure can also count what is
open: facts that one day has opened and another has not yet closed at the end of a month.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmetrics.operators.measures import final_aggregate, leaves, normalize, regrouped, to_column
from starmetrics.plans.model import ModelError, Relationship, StarModel
from starmetrics.plans.sales import load_model
from starmetrics.registry import job


@dataclass(frozen=True)
class OpenBetween:
    """Facts open at the end of a month: ``start`` lies in the month or before, ``end`` after it or nowhere.

    Both are columns of the fact. ``start`` has a relationship to the calendar; ``end`` is a date, which
    may lie beyond the calendar.
    """

    start: str
    end: str


def monthly_by_date(model: StarModel, measures: list[tuple[str, str, str | OpenBetween]]) -> DataFrame:
    """Measures per ``Monthly`` value of the calendar, each by a date of its own choice.

    ``measures`` holds (measure, output name, date), the date being a fact column with a relationship to
    the calendar, active or not, or an ``OpenBetween``. Every month of the calendar has a row, and so have
    facts without a day in it (``Monthly`` null). Measures without facts are null.

    The facts are read once. They are summed by their months before they are dealt to the dates, so the
    rows that this copies are bounded by the calendar, not by the facts.
    """
    calendar = model.tables[model.table_name(model.date_table)]
    nodes = [model.measure_nodes([(name, alias)])[alias] for name, alias, _ in measures]
    leafs = list(dict.fromkeys(leaf for node in nodes for leaf in leaves(node)))
    dates = list(dict.fromkeys(date for *_, date in measures))
    columns = list(dict.fromkeys(d.start if isinstance(d, OpenBetween) else d for d in dates))
    ends = list(dict.fromkeys(d.end for d in dates if isinstance(d, OpenBetween)))

    facts = model.prepared(leafs, [], fact_keys=list(dict.fromkeys(columns + ends)))
    for i, column in enumerate(columns):
        key = model.column_name(model.table_name(model.date_table), date_relationship(model, column).to_column)
        days = calendar.select(F.col(key).alias(f"__key{i}"), F.col("Monthly").alias(f"__month{i}"))
        facts = facts.join(days, facts[column] == days[f"__key{i}"], "left")
    for i, end in enumerate(ends):
        facts = facts.withColumn(f"__end{i}", F.trunc(F.col(end), "month"))
    monthly = regrouped(facts, [f"__month{i}" for i in range(len(columns))] + [f"__end{i}" for i in range(len(ends))], leafs)

    monthly = monthly.withColumn("__final", calendar.agg(F.max("Monthly")).scalar())

    def months(number: int, date: str | OpenBetween):
        place = lambda month: F.struct(F.lit(number).alias("date"), month.alias("Monthly"))
        if not isinstance(date, OpenBetween):
            return F.array(place(F.col(f"__month{columns.index(date)}")))
        start = F.col(f"__month{columns.index(date.start)}")
        last = F.least(F.add_months(F.col(f"__end{ends.index(date.end)}"), -1), F.col("__final"))
        inside = F.when(start <= last, F.sequence(start, last, F.expr("interval 1 month")))
        return F.transform(F.coalesce(inside, F.array().cast("array<date>")), place)

    dealt = monthly.select("*", F.explode(F.concat(*(months(i, date) for i, date in enumerate(dates)))).alias("__cell"))
    values = dealt.groupBy("__cell").agg(*map(final_aggregate, leafs))
    chosen = [
        F.max(F.when(F.col("__cell.date") == dates.index(date), to_column(node))).alias(alias)
        for node, (_, alias, date) in zip(nodes, measures)
    ]
    wide = values.groupBy(F.col("__cell.Monthly").alias("__month")).agg(*chosen)
    without_day = calendar.sparkSession.range(1).select(F.lit(None).cast("date").alias("Monthly"))
    cells = calendar.select("Monthly").union(without_day).distinct()
    return cells.join(wide, cells.Monthly.eqNullSafe(wide["__month"]), "left").drop("__month")


def date_relationship(model: StarModel, column: str) -> Relationship:
    """The relationship, active or not, that leads from a fact column to the calendar."""
    for r in model.relationships:
        ends = model.table_name(r.from_table), model.table_name(r.to_table)
        if ends == (model.fact, model.table_name(model.date_table)) and normalize(r.from_column) == normalize(column):
            return r
    raise ModelError(f"no relationship from {column} to {model.date_table}")


def with_landing_day(model: StarModel) -> StarModel:
    """The sales model with the day on which each fact landed, related to the calendar but inactive."""
    fact = model.tables[model.fact].withColumn("LandingDay", F.to_date("loaded_at"))
    landing = Relationship(model.fact, "LandingDay", model.date_table, model.date_column, is_active=False)
    return replace(model, tables={**model.tables, model.fact: fact}, relationships=[*model.relationships, landing])


@job
def ordered_and_landed(spark: SparkSession, root: str) -> DataFrame:
    """Orders and Sales per month by order day, by landing day, and still to land at the month's end."""
    dates = {"Ordered": "DateID", "Landed": "LandingDay", "Open": OpenBetween("DateID", "LandingDay")}
    chosen = [(name, f"{name}{suffix}" if suffix != "Open" else f"Open{name}", date) for suffix, date in dates.items() for name in ("Orders", "Sales")]
    found = monthly_by_date(with_landing_day(load_model(spark, root)), chosen)
    number = lambda name: F.coalesce(name, F.lit(0)).alias(name)
    opened = F.when(F.col("Monthly").isNotNull(), F.coalesce("OpenOrders", F.lit(0))).alias("OpenOrders")
    return found.select("Monthly", number("OrdersOrdered"), "SalesOrdered", number("OrdersLanded"), "SalesLanded", opened, "OpenSales")


ORDERED_AND_LANDED_SQL = """
WITH f AS (SELECT DISTINCT id, DateID, loaded_at, Sales FROM order_facts),
d AS (
  SELECT f.*, o."Date" AS ordered, o.Monthly AS om, l.Monthly AS lm FROM f
  LEFT JOIN calendar_days o ON f.DateID = o.DateID LEFT JOIN calendar_days l ON f.loaded_at::DATE = l."Date"
),
m AS (SELECT DISTINCT Monthly FROM calendar_days UNION ALL SELECT NULL),
o AS (SELECT om, count(*) AS n, sum(Sales)::BIGINT AS v FROM d GROUP BY 1),
l AS (SELECT lm, count(*) AS n, sum(Sales)::BIGINT AS v FROM d GROUP BY 1),
w AS (
  SELECT Monthly, count(id) AS n, sum(Sales)::BIGINT AS v FROM m
  LEFT JOIN d ON ordered <= last_day(Monthly) AND loaded_at >= last_day(Monthly) + INTERVAL 1 DAY WHERE Monthly IS NOT NULL GROUP BY 1
)
SELECT m.Monthly, coalesce(o.n, 0) AS OrdersOrdered, o.v AS SalesOrdered, coalesce(l.n, 0) AS OrdersLanded, l.v AS SalesLanded,
       w.n AS OpenOrders, w.v AS OpenSales
FROM m LEFT JOIN o ON om IS NOT DISTINCT FROM m.Monthly LEFT JOIN l ON lm IS NOT DISTINCT FROM m.Monthly LEFT JOIN w ON w.Monthly = m.Monthly
"""
