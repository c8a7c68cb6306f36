"""Distinct counts from stored sketches, against exact ones."""

from __future__ import annotations

from datetime import date

import duckdb
import pytest

from starmetrics.plans.activity import active_between, active_customers_any_range, daily_members
from tests.conftest import data_dir

EXACT = """
WITH f AS (SELECT DISTINCT o_custkey AS c, date_trunc('month', o_orderdate)::DATE AS m FROM '{}/orders.parquet' WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL),
m AS (SELECT DISTINCT m FROM f)
SELECT a.m, b.m, count(DISTINCT c) FROM m a JOIN m b ON a.m <= b.m JOIN f ON f.m BETWEEN a.m AND b.m GROUP BY ALL
"""


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_range_of_months_is_within_five_percent(spark, folder):
    exact = {(a, b): n for a, b, n in duckdb.sql(EXACT.format(data_dir(folder))).fetchall()}
    found = {(r.FromMonth, r.ToMonth): r.ActiveCustomers for r in active_customers_any_range(spark, data_dir(folder)).collect()}
    assert found.keys() == exact.keys()
    assert max(abs(found[key] / n - 1) for key, n in exact.items()) < 0.05


def test_any_range_of_days_and_days_stored_twice(spark):
    rows = [(1, date(2024, 2, 28)), (2, date(2024, 2, 29)), (1, date(2024, 3, 1)), (None, date(2024, 3, 1)), (9, None)]
    days = daily_members(spark.createDataFrame(rows, "c long, d date"), "c", "d")
    ranges = [(date(2024, 2, 28), date(2024, 3, 1)), (date(2024, 2, 29), date(2024, 2, 29)), (date(2025, 1, 1), date(2025, 1, 2)), (date(2024, 3, 1), date(2024, 2, 1))]
    table = spark.createDataFrame(ranges, "FirstDay date, LastDay date")
    for stored in (days, days.union(days)):
        found = {(r.FirstDay, r.LastDay): round(r.Active) for r in active_between(stored, table).collect()}
        assert found == dict(zip(ranges, (2, 1, 0, 0)))
