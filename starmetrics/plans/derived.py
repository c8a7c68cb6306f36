"""Derived tables of the model: the daily summary and the four dictionaries.

A derived table is defined by an expression over the model (a function from
the model to a DataFrame).  ``write_derived`` stores them, overwriting earlier
versions; ``refresh_derived`` does so after re-reading every source, so that
nothing cached from earlier reads is used.  A rerun after an interrupted
refresh rewrites every table completely.  Each table is computed from the
stored columns it needs, and nothing but the tables is written.
"""

from __future__ import annotations

from functools import reduce
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmetrics.plans.model import StarModel
from starmetrics.plans.sales import load_model
from starmetrics.session import new_work_folder
from starmetrics.sources.sinks import read_path, write_path
from starmetrics.sources.star import DATA_TABLES, DECLARATION_TABLES, DEFAULT_TEMPLATE, table_path
from starmetrics.registry import job


def daily_summary(model: StarModel) -> DataFrame:
    """Orders, Sales and Costs per fact day key, null and malformed keys included."""
    return model.evaluate(["Orders", "Sales", "Costs"], by=[f"{model.fact}.DateID"])


DAILY_SUMMARY_SQL = """
SELECT DateID, count(*)::BIGINT AS Orders, sum(Sales)::BIGINT AS Sales, sum(Costs)::BIGINT AS Costs
FROM (SELECT DISTINCT id, DateID, Sales, Costs FROM order_facts) GROUP BY 1
"""


def dictionary_tables(model: StarModel) -> dict[str, Callable[[], DataFrame]]:
    """The four dictionary tables of a model, by table name."""
    from starmetrics.plans import catalog

    return {
        "xTables": lambda: catalog.tables_dictionary(model),
        "xColumns": lambda: catalog.columns_dictionary(model),
        "xRelationships": lambda: catalog.relationships_dictionary(model),
        "xMeasures": lambda: catalog.measures_dictionary(model),
    }


def write_derived(model: StarModel, target: str) -> list[str]:
    """Write the daily summary and the dictionaries under ``target``; returns their names."""
    tables = {"daily_summary": lambda: daily_summary(model)} | dictionary_tables(model)
    for name, make in tables.items():
        write_path(make(), f"{target}/{name}", mode="overwrite")
    return list(tables)


def register_derived(spark: SparkSession, model: StarModel) -> None:
    """Publish the daily summary as a temporary view named ``daily_summary``."""
    daily_summary(model).createOrReplaceTempView("daily_summary")


@job
def calculated_table(spark: SparkSession, root: str) -> DataFrame:
    """The daily summary, registered under its name for later queries."""
    model = load_model(spark, root)
    df = daily_summary(model)
    df.createOrReplaceTempView("daily_summary")
    return spark.table("daily_summary")


def _written_counts(spark: SparkSession, target: str, names: list[str]) -> DataFrame:
    frames = [
        read_path(spark, f"{target}/{n}").agg(F.lit(n).alias("table_name"), F.count(F.lit(1)).alias("row_count"))
        for n in names
    ]
    return reduce(lambda a, b: a.unionByName(b), frames)


@job
def add_dictionary_tables(
    spark: SparkSession, root: str, target: str | None = None, names: list[str] | None = None
) -> DataFrame:
    """Store the four dictionary tables under ``target``; each is defined once."""
    target = target or new_work_folder(spark, "dictionary")
    defs = dictionary_tables(load_model(spark, root))
    wanted = list(dict.fromkeys(names or list(defs)))
    for n in wanted:
        write_path(defs[n](), f"{target}/{n}", mode="overwrite")
    return _written_counts(spark, target, wanted)


@job
def refresh_derived(
    spark: SparkSession, root: str, target: str | None = None, path_template: str = DEFAULT_TEMPLATE
) -> DataFrame:
    """Re-read every source and rewrite every derived table under ``target``."""
    target = target or new_work_folder(spark, "derived")
    for name in DATA_TABLES + DECLARATION_TABLES:
        spark.catalog.refreshByPath(table_path(root, name, path_template))
    return _written_counts(spark, target, write_derived(load_model(spark, root, path_template), target))
