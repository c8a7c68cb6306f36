"""Declared schemas of the sales star and reads that enforce them.

Tables are stored one per location; ``path_template`` maps a root folder and a
stored table name to that location (``{root}/{name}.parquet`` by default,
``{root}/Tables/{name}`` for a star written by this library).  The first read of
a table in a session checks the stored schema against the declared one and fails
on a missing column or a type mismatch instead of silently returning nulls; later
reads open the files with the declared schema at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

DEFAULT_TEMPLATE = "{root}/{name}.parquet"

FACT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("ProductCategoryID", T.IntegerType()),
        T.StructField("GeoID", T.IntegerType()),
        T.StructField("DateID", T.IntegerType()),
        T.StructField("Sales", T.IntegerType()),
        T.StructField("Costs", T.IntegerType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

CALENDAR_SCHEMA = T.StructType(
    [
        T.StructField("Date", T.DateType()),
        T.StructField("DateID", T.IntegerType()),
        T.StructField("Monthly", T.DateType()),
        T.StructField("Month", T.StringType()),
        T.StructField("MonthYear", T.StringType()),
        T.StructField("MonthOfYear", T.IntegerType()),
        T.StructField("Year", T.IntegerType()),
        T.StructField("EndOfMonth", T.DateType()),
        T.StructField("DayOfWeekNum", T.IntegerType()),
        T.StructField("DayOfWeek", T.StringType()),
        T.StructField("WeeklyStartSun", T.DateType()),
        T.StructField("WeeklyStartMon", T.DateType()),
    ]
)

PRODUCT_SCHEMA = T.StructType(
    [
        T.StructField("ProductCategoryID", T.LongType()),
        T.StructField("ProductCategory", T.StringType()),
    ]
)

GEO_SCHEMA = T.StructType(
    [
        T.StructField("GeoID", T.LongType()),
        T.StructField("StateOrTerritory", T.StringType()),
        T.StructField("Country", T.StringType()),
    ]
)

MEASURE_HOST_SCHEMA = T.StructType(
    [T.StructField("ID", T.LongType()), T.StructField("Col1", T.StringType())]
)

MODEL_TABLES_SCHEMA = T.StructType(
    [
        T.StructField("stored_name", T.StringType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("description", T.StringType()),
    ]
)

MODEL_COLUMNS_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("is_hidden", T.BooleanType()),
        T.StructField("sort_by_column", T.StringType()),
        T.StructField("format_kind", T.StringType()),
        T.StructField("description", T.StringType()),
    ]
)

MODEL_MEASURES_SCHEMA = T.StructType(
    [
        T.StructField("measure_name", T.StringType()),
        T.StructField("home_table", T.StringType()),
        T.StructField("expression", T.StringType()),
        T.StructField("format_kind", T.StringType()),
        T.StructField("display_folder", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("ordinal", T.IntegerType()),
    ]
)

MODEL_RELATIONSHIPS_SCHEMA = T.StructType(
    [
        T.StructField("from_table", T.StringType()),
        T.StructField("from_column", T.StringType()),
        T.StructField("to_table", T.StringType()),
        T.StructField("to_column", T.StringType()),
        T.StructField("from_cardinality", T.StringType()),
        T.StructField("to_cardinality", T.StringType()),
        T.StructField("cross_filter", T.StringType()),
        T.StructField("security_filter", T.StringType()),
        T.StructField("rely_on_integrity", T.BooleanType()),
        T.StructField("is_active", T.BooleanType()),
    ]
)

# Declared schema of every stored table of the sales star, by stored name.
STAR_SCHEMAS: dict[str, T.StructType] = {
    "order_facts": FACT_SCHEMA,
    "calendar_days": CALENDAR_SCHEMA,
    "product_categories": PRODUCT_SCHEMA,
    "geo_areas": GEO_SCHEMA,
    "measure_hosts": MEASURE_HOST_SCHEMA,
    "model_tables": MODEL_TABLES_SCHEMA,
    "model_columns": MODEL_COLUMNS_SCHEMA,
    "model_measures": MODEL_MEASURES_SCHEMA,
    "model_relationships": MODEL_RELATIONSHIPS_SCHEMA,
}

# The stored tables that hold data (as opposed to model declarations).
DATA_TABLES = ["calendar_days", "product_categories", "geo_areas", "measure_hosts", "order_facts"]
DECLARATION_TABLES = ["model_tables", "model_columns", "model_measures", "model_relationships"]


#: Tables whose stored schema has been compared, by session, path and declared schema.
_COMPARED: set[tuple[str, str, str]] = set()


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def table_path(root: str, name: str, path_template: str = DEFAULT_TEMPLATE) -> str:
    return path_template.format(root=root.rstrip("/"), name=name)


def check_schema(name: str, stored: T.StructType, declared: T.StructType) -> None:
    """Raise ``SchemaMismatch`` unless every declared column is stored with its type."""
    by_name = {f.name.lower(): f for f in stored.fields}
    for field in declared.fields:
        found = by_name.get(field.name.lower())
        if found is None:
            raise SchemaMismatch(f"{name}: missing column {field.name}")
        if found.dataType != field.dataType:
            raise SchemaMismatch(
                f"{name}.{field.name}: stored as {found.dataType.simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )


def read_table(
    spark: SparkSession,
    root: str,
    name: str,
    schema: T.StructType | None = None,
    path_template: str = DEFAULT_TEMPLATE,
    fmt: str = "parquet",
) -> DataFrame:
    """Read stored table ``name`` under ``root`` with its declared schema.

    ``schema`` defaults to the star's declared schema when ``name`` is one of
    its tables (compared regardless of case).
    """
    declared = schema if schema is not None else STAR_SCHEMAS.get(name.lower())
    path = table_path(root, name, path_template)
    if declared is None:
        return spark.read.format(fmt).load(path)
    key = (spark.sparkContext.applicationId, path, declared.json())
    if key not in _COMPARED:
        check_schema(name, spark.read.format(fmt).load(path).schema, declared)
        _COMPARED.add(key)
    return spark.read.format(fmt).schema(declared).load(path)


def read_star(
    spark: SparkSession,
    root: str,
    names: list[str] | None = None,
    path_template: str = DEFAULT_TEMPLATE,
    fmt: str = "parquet",
) -> dict[str, DataFrame]:
    """Read the named stored tables (all star tables by default) by stored name."""
    wanted = names if names is not None else list(STAR_SCHEMAS)
    return {n: read_table(spark, root, n, path_template=path_template, fmt=fmt) for n in wanted}
