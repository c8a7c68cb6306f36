"""Sets of tables that readers see whole."""

from __future__ import annotations

import pytest

from pyspark.sql import functions as F

from starmetrics.operators.measures import DistinctCount, FactAggregate, Measure
from starmetrics.plans.derived import daily_summary
from starmetrics.plans.summaries import star_summary, weekly_sales
from starmetrics.plans.versions import latest_version, publish, summary_tables
from tests.conftest import rows_of
from tests.star_builder import EDGE_FACTS, edge_model

# Facts without keys or amounts, and two that were delivered twice.
ODD_FACTS = [*EDGE_FACTS, *EDGE_FACTS[:2], (10, None, None, None, None, None), (11, 1, None, 20200115, None, 4), (12, None, 1, None, 3, None)]


def test_readers_see_whole_versions_only(spark, tmp_path):
    target = f"{tmp_path}/summaries"
    assert latest_version(spark, target) is None

    def broken():
        raise RuntimeError("stopped")

    tables = summary_tables(spark, edge_model(spark, EDGE_FACTS[:4]))
    with pytest.raises(RuntimeError):
        publish(spark, target, tables | {"weekly_sales": broken})
    assert latest_version(spark, target) is None
    assert publish(spark, target, tables) == latest_version(spark, target)
    first = latest_version(spark, target)
    early = first.table(spark, "daily_summary")
    later = summary_tables(spark, edge_model(spark))
    with pytest.raises(RuntimeError):
        publish(spark, target, later | {"weekly_sales": broken})
    assert latest_version(spark, target) == first
    publish(spark, target, later)
    second = latest_version(spark, target)
    assert (first.number, second.number) == (1, 2)
    total = lambda data: data.agg({"Orders": "sum"}).first()[0]
    assert total(early) == 4
    assert {total(second.table(spark, name)) for name in tables} == {len(EDGE_FACTS)}


def test_summaries_share_one_reading_of_the_facts(spark, tmp_path):
    model = edge_model(spark, ODD_FACTS)
    model.tables["order_facts"].write.parquet(f"{tmp_path}/landed")
    model.tables["order_facts"] = spark.read.parquet(f"{tmp_path}/landed")
    made = {name: make() for name, make in summary_tables(spark, model).items()}
    read = {name: set(data.inputFiles()) for name, data in made.items()}
    assert read["daily_summary"] == read["star_summary"] == read["weekly_sales"]
    assert not any("/landed/" in file for file in read["daily_summary"])
    wanted = {"daily_summary": daily_summary(model), "star_summary": star_summary(spark, model), "weekly_sales": weekly_sales(spark, model)}
    for name, data in wanted.items():
        assert made[name].schema == data.schema
        assert rows_of(made[name]) == rows_of(data)


@pytest.mark.parametrize("rows", [ODD_FACTS, []], ids=["odd", "none"])
def test_stored_sums_serve_any_measure(spark, rows):
    measures = [
        "Profit Margin",
        Measure("Areas", DistinctCount("GeoID")),
        Measure("Middle", FactAggregate("percentile(Sales, 0.5)", ("Sales",))),
    ]
    model = edge_model(spark, rows, {"geo_areas": F.col("Country") == "North"})
    for some in (measures[:2], measures):
        summed = model.summed(some, ["Year", "ProductCategory"])
        for by in (["Year"], ["ProductCategory", "Year"], []):
            assert rows_of(summed.evaluate(some, by)) == rows_of(model.evaluate(some, by))
