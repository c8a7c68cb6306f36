"""Measures under a table of rights, against the facts that each viewer sees."""

from __future__ import annotations

from starmetrics.operators.measures import DistinctCount, FactAggregate, Measure
from starmetrics.plans.rights import evaluate_by_viewer
from tests.star_builder import EDGE_FACTS, edge_model


def test_every_viewer_gets_their_own_facts_once(spark):
    rights = [(1, 1), (1, 1), (1, 51), (2, 51), (3, 2), (4, 99), (5, None), (None, 1)]
    table = spark.createDataFrame(rights, "viewer long, GeoID long")
    extra = [Measure("Areas", DistinctCount("GeoID")), Measure("Largest", FactAggregate("max(Sales)", ("Sales",)))]
    for measures in (["Orders", "Sales", extra[0]], ["Orders", "Sales", *extra]):
        found = {(r.viewer, r.Year): r[2:] for r in evaluate_by_viewer(edge_model(spark), table, "Geo", measures, ["Year"]).collect()}
        wanted: dict = {}
        for viewer, area in {r for r in rights if r[1] in range(1, 59)}:
            for _, _, at, day, sales, _ in EDGE_FACTS:
                if at == area:
                    year = day // 10_000 if day < 20240000 else None
                    wanted.setdefault((viewer, year), []).append((area, sales))
        full = {key: (len(x), sum(s for _, s in x), len({a for a, _ in x}), max(s for _, s in x)) for key, x in wanted.items()}
        assert found == {key: values[: len(measures)] for key, values in full.items()}


def test_without_attributes_or_rights(spark):
    table = spark.createDataFrame([(7, 51)], "viewer long, GeoID long")
    assert [tuple(r) for r in evaluate_by_viewer(edge_model(spark), table, "Geo", ["Orders"]).collect()] == [(7, 3)]
    assert evaluate_by_viewer(edge_model(spark), table.limit(0), "Geo", ["Orders"]).isEmpty()
