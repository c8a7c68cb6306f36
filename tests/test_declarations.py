"""Declaration checks with planted errors."""

import os

import pytest

from starmetrics.plans.catalog import (
    ModelValidationError,
    create_model,
    info_columns,
    info_measures,
    info_relationships,
    info_tables,
    model_validation,
    populate_model,
    published_view,
    relationship_audit,
)
from starmetrics.plans.declarations import check_declarations
from starmetrics.plans.summaries import star_summary
from starmetrics.sources.star import SchemaMismatch
from tests.conftest import rows_of

SCHEMAS = {
    "order_facts": ["id", "DateID", "GeoID", "Sales", "Costs"],
    "calendar_days": ["Date", "DateID", "Month", "MonthOfYear"],
    "geo_areas": ["GeoID", "Country"],
    "measure_hosts": ["ID", "Col1"],
}


def _measure(name, expr, ordinal):
    return {"measure_name": name, "home_table": "measure_hosts", "expression": expr, "ordinal": ordinal}


def test_planted_errors_are_found_and_others_kept():
    declarations = {
        "model_columns": [
            {"table_name": "calendar_days", "column_name": "Month", "sort_by_column": "MonthOfYear"},
            {"table_name": "Calendar_Days ", "column_name": "month", "sort_by_column": None},
            {"table_name": "calendar_days", "column_name": "Quarter", "sort_by_column": None},
        ],
        "model_measures": [
            _measure("Sales", "sum(Sales)", 1),
            _measure("Costs", "sum(Costs)", 2),
            _measure("Profit", "[sales] - [COSTS]", 3),
            _measure(" profit", "[Sales] - [Costs]", 4),
            _measure("Ghost", "sum(Discount)", 5),
            _measure("A", "[B] - [Sales]", 6),
            _measure("B", "divide([A], [Sales], 0)", 7),
        ],
        "model_relationships": [
            {"from_table": "order_facts", "from_column": "GeoID", "to_table": "geo_areas", "to_column": "GeoID"},
            {"from_table": "order_facts", "from_column": "ProductID", "to_table": "products", "to_column": "ID"},
        ],
    }
    got = {(f.kind, f.name): f.issue for f in check_declarations(declarations, SCHEMAS, "order_facts")}
    assert got == {
        ("column", "calendar_days.Month"): None,
        ("column", "Calendar_Days .month"): "duplicate_name",
        ("column", "calendar_days.Quarter"): "unknown_name",
        ("measure", "Sales"): None,
        ("measure", "Costs"): None,
        ("measure", "Profit"): None,
        ("measure", " profit"): "duplicate_name",
        ("measure", "Ghost"): "unknown_name",
        ("measure", "A"): "cycle",
        ("measure", "B"): "cycle",
        ("relationship", "order_facts.GeoID"): None,
        ("relationship", "order_facts.ProductID"): "unknown_name",
    }


def copied_star(source: str, target) -> str:
    """A folder with links to the stored tables, some of which a test then replaces."""
    for name in os.listdir(source):
        os.symlink(f"{source}/{name}", f"{target}/{name}")
    return str(target)


DICTIONARIES = (relationship_audit, info_tables, info_columns, info_relationships, info_measures, published_view)


@pytest.fixture(scope="module")
def dictionaries(spark, odd):
    return {job: rows_of(job(spark, odd)) for job in DICTIONARIES}


@pytest.mark.parametrize(
    "table, row, issue",
    [
        ("model_measures", {"measure_name": "Sales", "expression": "sum(Costs)"}, "duplicate_name"),
        ("model_measures", {"measure_name": "Loop", "expression": "[Loop] - [Sales]"}, "cycle"),
        ("model_measures", {"measure_name": "Broken", "expression": "sum((("}, None),
        ("model_relationships", {"to_table": "no_such_table"}, "unknown_name"),
        ("model_measures", {"measure_name": "Discount", "expression": "sum(Discount)"}, "unknown_name"),
        ("model_tables", {"stored_name": "no_such_table", "model_name": "Ghost"}, "unknown_name"),
    ],
)
def test_one_faulty_declaration_is_reported_and_stops_no_query(spark, odd, dictionaries, tmp_path, table, row, issue):
    root = copied_star(odd, tmp_path)
    stored = spark.read.parquet(f"{odd}/{table}.parquet")
    extra = stored.limit(1).collect()[0].asDict() | row
    os.unlink(f"{root}/{table}.parquet")
    stored.union(spark.createDataFrame([tuple(extra[c] for c in stored.columns)], stored.schema)).coalesce(1).write.parquet(f"{root}/{table}.parquet")
    assert rows_of(star_summary(spark, root)) == rows_of(star_summary(spark, odd))
    assert {job: rows_of(job(spark, root)) for job in DICTIONARIES} == dictionaries
    # Tables are declared before the others and have no status of their own.
    assert [r.status for r in populate_model(spark, root).collect()].count("error") >= (table != "model_tables")
    issues = {r.issue for r in model_validation(spark, root).collect()}
    assert issue in issues if issue else issues
    with pytest.raises(ModelValidationError):
        create_model(spark, root)


def test_a_missing_fact_column_fails(spark, odd, tmp_path):
    root = copied_star(odd, tmp_path)
    os.unlink(f"{root}/order_facts.parquet")
    spark.read.parquet(f"{odd}/order_facts.parquet").drop("Sales").write.parquet(f"{root}/order_facts.parquet")
    with pytest.raises(SchemaMismatch):
        star_summary(spark, root)
