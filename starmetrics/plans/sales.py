"""The sales star's semantic model, bound to stored tables under a root.

The model's declarations live in four small tables (``model_tables``,
``model_columns``, ``model_measures``, ``model_relationships``).  They are
configuration: their size grows with the number of declared objects, never
with the data, so they are read to the driver to build the query plans.  The
data tables stay DataFrames.

``SAMPLE_MEASURES`` and ``SAMPLE_RELATIONSHIPS`` declare the same model in
Python for stars stored without declaration tables.
"""

from __future__ import annotations

import json
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmetrics.functions.dates import date_from_key
from starmetrics.operators.measures import Measure, MeasureSet, normalize, sound_measures
from starmetrics.plans.declarations import sound_declarations
from starmetrics.plans.model import ColumnSetting, Relationship, StarModel, TableInfo
from starmetrics.sources.star import DATA_TABLES, DECLARATION_TABLES, DEFAULT_TEMPLATE, STAR_SCHEMAS, read_table

# The sample model's measures: name, expression, format, display folder.
SAMPLE_MEASURES = [
    Measure("Orders", "count(*)", "measure_hosts", "integer", None, "Number of fact rows; each row is one order.", 1),
    Measure("Sales", "sum(Sales)", "measure_hosts", "scaled_currency", None, "Total of the Sales amounts.", 2),
    Measure("Costs", "sum(Costs)", "measure_hosts", "currency", None, "Total of the Costs amounts.", 3),
    Measure("Profit", "[sales] - [costs]", "measure_hosts", "currency", None, "Sales less costs.", 4),
    Measure("Profit Margin", "divide([Profit], [Sales], null)", "measure_hosts", "percent", None,
            "Profit as a share of sales; empty when sales are zero or empty.", 5),
    Measure("Avg Profit Per Order", "divide([Profit], [Orders], 0)", "measure_hosts", "currency", "Avg",
            "Profit per order, 0 without orders.", 6),
    Measure("Avg Sales Per Order", "divide([Sales], [Orders], 0)", "measure_hosts", "currency", "Avg",
            "Sales per order, 0 without orders.", 7),
    Measure("Avg Costs Per Order", "divide([Costs], [orders], 0)", "measure_hosts", "currency", "Avg",
            "Costs per order, 0 without orders.", 8),
]

SAMPLE_RELATIONSHIPS = [
    Relationship("order_facts", "DateID", "calendar_days", "DateID"),
    Relationship("order_facts", "GeoID", "geo_areas", "GeoID"),
    Relationship("order_facts", "ProductCategoryID", "product_categories", "ProductCategoryID"),
]

SAMPLE_TABLES = [
    TableInfo("calendar_days", "Date", "dimension", "One row per calendar day; the model's time axis."),
    TableInfo("order_facts", "Sales", "fact", "Order lines with amounts, keyed to day, area and category."),
    TableInfo("geo_areas", "Geo", "dimension", "Areas and the country each belongs to."),
    TableInfo("product_categories", "Product", "dimension", "Product categories."),
    TableInfo("measure_hosts", "Pick a measure", "measure host", "Holds the model's measures; carries no data of use."),
]

# Display names of the eight measures as result columns.
MEASURE_COLUMNS = {
    "Orders": "Orders",
    "Sales": "Sales",
    "Costs": "Costs",
    "Profit": "Profit",
    "Profit Margin": "ProfitMargin",
    "Avg Profit Per Order": "AvgProfitPerOrder",
    "Avg Sales Per Order": "AvgSalesPerOrder",
    "Avg Costs Per Order": "AvgCostsPerOrder",
}

ALL_MEASURES = list(MEASURE_COLUMNS.items())


def read_declarations(spark: SparkSession, root: str, path_template: str = DEFAULT_TEMPLATE) -> dict:
    """The declaration tables as lists of row dicts (model configuration).

    All four tables are fetched by one job, each row as a JSON document; row
    order within a table is its stored order, which is declaration order.
    """
    frames = [
        read_table(spark, root, name, path_template=path_template).select(
            F.lit(name).alias("t"), F.lit(i).alias("i"), F.to_json(F.struct("*")).alias("j")
        )
        for i, name in enumerate(DECLARATION_TABLES)
    ]
    rows = reduce(lambda a, b: a.unionByName(b), frames).collect()
    out: dict[str, list] = {name: [] for name in DECLARATION_TABLES}
    for r in rows:
        record = json.loads(r["j"])
        for f in STAR_SCHEMAS[r["t"]].fields:
            record.setdefault(f.name, None)
        out[r["t"]].append(record)
    return out


def model_from_declarations(
    tables: dict[str, DataFrame], declarations: dict, restrictions: dict | None = None
) -> StarModel:
    """Build the model from declaration rows over already-read stored tables.

    Stored names match regardless of case.  Faulty declarations are left out,
    so that one of them does not stop queries on the rest; ``model_validation``
    reports them.
    """
    known = {name.lower(): name for name in tables}
    infos = [
        TableInfo(known[normalize(r["stored_name"])], r["model_name"], r["kind"], r["description"])
        for r in declarations["model_tables"]
        if r["stored_name"] and normalize(r["stored_name"]) in known
    ]
    fact = next(i.stored_name for i in infos if i.kind == "fact")
    sound = sound_declarations(declarations, {name: data.columns for name, data in tables.items()}, fact)
    rels = [
        Relationship(
            r["from_table"], r["from_column"], r["to_table"], r["to_column"],
            r["from_cardinality"], r["to_cardinality"], r["cross_filter"], r["security_filter"],
            bool(r["rely_on_integrity"]), bool(r["is_active"]),
        )
        for r in sound["relationship"]
    ]
    measures = MeasureSet(
        sound_measures([
            Measure(r["measure_name"], r["expression"], r["home_table"], r["format_kind"],
                    r["display_folder"], r["description"], r["ordinal"])
            for r in sound["measure"]
        ])
    )
    settings = [
        ColumnSetting(r["table_name"], r["column_name"], bool(r["is_hidden"]), r["sort_by_column"],
                      r["format_kind"], r["description"])
        for r in sound["column"]
    ]
    stored = {i.stored_name: tables[i.stored_name] for i in infos if i.stored_name in tables}
    return StarModel(
        stored, fact, rels, measures, infos, settings, restrictions=restrictions or {}, declarations=declarations
    )


def load_model(
    spark: SparkSession,
    root: str | StarModel,
    path_template: str = DEFAULT_TEMPLATE,
    restrictions: dict | None = None,
    clean_fact: str | None = None,
) -> StarModel:
    """Read the star under ``root`` and build its model from the declaration tables.

    A loaded model in place of ``root`` is used as it is, with ``restrictions``
    added.  Every job that evaluates the model therefore also runs over one, for
    example over a cleaned fact.

    With ``clean_fact`` (a folder written by ``storage.write_clean_fact``) the
    model reads that de-duplicated, month-partitioned fact instead of the
    landed one and skips de-duplication in every query.
    """
    if isinstance(root, StarModel):
        return replace(root, restrictions={**root.restrictions, **(restrictions or {})})
    tables = {n: read_table(spark, root, n, path_template=path_template) for n in DATA_TABLES}
    if clean_fact is not None:
        tables["order_facts"] = spark.read.parquet(clean_fact).select(
            *STAR_SCHEMAS["order_facts"].fieldNames(), *ORDER_MONTH_PARTITIONS
        )
    model = model_from_declarations(tables, read_declarations(spark, root, path_template), restrictions)
    if clean_fact is not None:
        model.unique_facts = True
        model.fact_partitions = dict(ORDER_MONTH_PARTITIONS)
    return model


# Partition columns of a cleaned fact, as functions of its day key.
ORDER_MONTH_PARTITIONS = {
    "order_year": lambda key: F.year(date_from_key(key)),
    "order_month": lambda key: F.month(date_from_key(key)),
}


def sample_model(tables: dict[str, DataFrame], restrictions: dict | None = None) -> StarModel:
    """The sales model declared in Python over stored tables named as in the star."""
    return StarModel(
        dict(tables), "order_facts", list(SAMPLE_RELATIONSHIPS), MeasureSet(SAMPLE_MEASURES),
        list(SAMPLE_TABLES), restrictions=restrictions or {},
    )


# Stored names of a star written by ``build_star`` and the model names they take.
BUILT_STAR_NAMES = {
    "date": "Date",
    "sales_1": "Sales",
    "geo": "Geo",
    "product": "Product",
    "measuregroup": "Pick a measure",
}


def load_built_star(
    spark: SparkSession, target: str | None = None, database: str | None = None, fact: str = "sales_1"
) -> StarModel:
    """The sales model over a star written by ``build_star``.

    Tables are read from ``target/Tables/<name>`` or, with ``database``, from
    the catalog; ``fact`` picks which generated fact table the model uses.
    """
    from starmetrics.sources.star import (
        CALENDAR_SCHEMA,
        GEO_SCHEMA,
        MEASURE_HOST_SCHEMA,
        PRODUCT_SCHEMA,
    )

    fact_schema = T.StructType([f for f in STAR_SCHEMAS["order_facts"].fields if f.name != "loaded_at"])
    schemas = {"date": CALENDAR_SCHEMA, "geo": GEO_SCHEMA, "product": PRODUCT_SCHEMA,
               "measuregroup": MEASURE_HOST_SCHEMA, fact: fact_schema}
    tables = {}
    for name, schema in schemas.items():
        if database is not None:
            df = spark.table(f"`{database}`.`{name}`")
        else:
            df = spark.read.schema(schema).parquet(f"{target}/Tables/{name}")
        tables[name] = df.select(*[f.name for f in schema.fields])
    relationships = [
        Relationship(fact, "DateID", "date", "DateID"),
        Relationship(fact, "GeoID", "geo", "GeoID"),
        Relationship(fact, "ProductCategoryID", "product", "ProductCategoryID"),
    ]
    kinds = {"date": "dimension", "geo": "dimension", "product": "dimension", "measuregroup": "measure host"}
    infos = [TableInfo(n, BUILT_STAR_NAMES.get(n, "Sales"), kinds.get(n, "fact")) for n in schemas]
    return StarModel(tables, fact, relationships, MeasureSet(SAMPLE_MEASURES), infos, date_table="date")
