"""Small stars that tests build row by row, including odd rows."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import types as T

from starmetrics.plans.sales import sample_model
from starmetrics.sources.generate import calendar_table, literal_table
from starmetrics.sources.star import FACT_SCHEMA, GEO_SCHEMA, MEASURE_HOST_SCHEMA, PRODUCT_SCHEMA

# Edge-case facts: (id, category, area, day key, sales, costs).  Area 99 and
# category 9 match no dimension row; 20240101 lies after the calendar.
EDGE_FACTS = [
    (0, 1, 1, 20200115, 100, 10),
    (1, 2, 1, 20200228, 200, 20),
    (2, 2, 51, 20200229, 400, 40),
    (3, 3, 51, 20200401, 800, 80),
    (4, 1, 1, 20210115, 150, 15),
    (5, 2, 51, 20210228, 300, 30),
    (6, 3, 1, 20210331, 5, 50),
    (7, 1, 99, 20210510, 1000, 100),
    (8, 9, 1, 20210601, 0, 7),
    (9, 1, 1, 20240101, 60, 6),
]


def dimensions(spark: SparkSession) -> dict:
    """Calendar 2020-2023, three categories, 58 areas in two countries."""
    return {
        "calendar_days": calendar_table(spark, "2020-01-01", "2023-12-31"),
        "product_categories": literal_table(spark, [(1, "Tools"), (2, "Scooters"), (3, "Outerwear")], PRODUCT_SCHEMA),
        "geo_areas": literal_table(
            spark,
            [(i, f"Area {i}", "North" if i <= 50 else "South") for i in range(1, 59)],
            GEO_SCHEMA,
        ),
        "measure_hosts": literal_table(spark, [(1, "Measures only")], MEASURE_HOST_SCHEMA),
    }


def fact_frame(spark: SparkSession, rows: list[tuple]):
    full = [r + (None,) for r in rows]
    return spark.createDataFrame(full, FACT_SCHEMA)


def edge_model(spark: SparkSession, rows: list[tuple] | None = None, restrictions: dict | None = None):
    tables = dimensions(spark)
    tables["order_facts"] = fact_frame(spark, EDGE_FACTS if rows is None else rows)
    return sample_model(tables, restrictions)


__all__ = ["EDGE_FACTS", "T", "dimensions", "edge_model", "fact_frame"]
