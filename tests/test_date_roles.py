"""Measures by several dates of one fact."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime

import pytest

from starmetrics.operators.measures import DistinctCount, FactAggregate, Measure
from starmetrics.plans.date_roles import ORDERED_AND_LANDED_SQL, OpenBetween, monthly_by_date, ordered_and_landed, with_landing_day
from starmetrics.plans.model import ModelError
from starmetrics.plans.sales import sample_model
from starmetrics.sources.star import FACT_SCHEMA
from tests.conftest import assert_same, data_dir, duck
from tests.star_builder import dimensions


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_orders_by_order_day_and_landing_day_equal_sql(spark, folder):
    assert_same(ordered_and_landed(spark, data_dir(folder)), duck(data_dir(folder)), ORDERED_AND_LANDED_SQL)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (1, 1, 1, 20230131, 10, 1, datetime(2023, 1, 31, 23)),  # landed before the month ended
        (2, 1, 1, 20230131, 20, 1, datetime(2023, 2, 1)),  # landed as the next one began
        (3, 1, 2, 20230131, None, 1, datetime(2023, 4, 2)),
        (3, 1, 2, 20230131, None, 1, datetime(2023, 4, 2)),
        (4, 1, 2, 20231201, 40, 1, datetime(2024, 3, 1)),  # landed after the calendar
        (5, 1, 2, None, 80, 1, datetime(2023, 4, 2)),
    ]
    return with_landing_day(sample_model({**dimensions(spark), "order_facts": spark.createDataFrame(rows, FACT_SCHEMA)}))


def test_open_facts_leave_in_the_month_of_their_end(model):
    still = OpenBetween("DateID", "LandingDay")
    areas = Measure("Areas", DistinctCount("GeoID"))
    largest = Measure("Largest", FactAggregate("max(Sales)", ("Sales",)))
    for measure, wanted in (("Orders", [2, 1, 1, 1]), ("Sales", [20, None, None, 40]), (areas, [2, 1, 1, 1]), (largest, [20, None, None, 40])):
        name = getattr(measure, "name", measure)
        known = model if name == measure else with_measure(model, measure)
        found = {r.Monthly: r.Open for r in monthly_by_date(known, [(name, "Open", still)]).collect()}
        assert len(found) == 49
        assert [found.pop(date(2023, m, 1)) for m in (1, 2, 3, 12)] == wanted
        assert set(found.values()) == {None}


def with_measure(model, measure):
    return replace(model, measures=model.measures.with_measures([measure]))


def test_a_date_without_relationship_is_refused(model):
    with pytest.raises(ModelError, match="no relationship from GeoID"):
        monthly_by_date(model, [("Orders", "Orders", "GeoID")])
