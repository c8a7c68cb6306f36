"""Jobs over orders and lines, against SQL and small brute-force cases."""

from __future__ import annotations

import os
from datetime import date

import duckdb
import pytest

from starmetrics.operators.measures import FactAggregate, Measure
from starmetrics.plans import orders
from starmetrics.plans.timecalc import TIME_ITEMS, evaluate_time
from tests.conftest import data_dir

TABLES = ["orders", "lineitem", "customer", "nation", "region"]


def by_key(rows, keys):
    """Rows by their key; sums of floats depend on their order, so they are compared with a tolerance."""
    found = {tuple(map(str, row[:keys])): [pytest.approx(v) if isinstance(v, float) else v for v in row[keys:]] for row in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (orders.customer_time_items, orders.CUSTOMER_TIME_ITEMS_SQL),
        (orders.customer_value_to_date, orders.CUSTOMER_VALUE_TO_DATE_SQL),
        (orders.booked_and_shipped, orders.BOOKED_AND_SHIPPED_SQL),
        (orders.customer_cohorts, orders.CUSTOMER_COHORTS_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", "sql"),
)
def test_jobs_equal_their_sql(spark, folder, job, sql):
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(data_dir(folder), name)}.parquet')")
    found = job(spark, data_dir(folder))
    wanted = con.sql(f"SELECT {', '.join(found.columns)} FROM ({sql})").fetchall()
    values = {key: list(row[2:]) for row in found.collect() for key in [tuple(map(str, row[:2]))]}
    assert values == by_key(wanted, 2)


def test_customers_meet_the_orders_and_not_all_activity(spark, tmp_path):
    tables = {
        "orders": (
            [(1, 7, 5.0, date(2020, 1, 2)), (2, 8, 6.0, date(2020, 1, 3)), (3, None, 1.0, None)],
            "o_orderkey long, o_custkey long, o_totalprice double, o_orderdate date",
        ),
        "lineitem": (
            [(1, 2.0, date(2020, 1, 9)), (1, 2.0, date(2020, 1, 9)), (9, 3.0, date(2020, 2, 1))],
            "l_orderkey long, l_extendedprice double, l_shipdate date",
        ),
        "customer": ([(7, 1), (8, 1)], "c_custkey long, c_nationkey long"),
        "nation": ([(1, 1)], "n_nationkey long, n_regionkey long"),
        "region": ([(1, "ASIA")], "r_regionkey long, r_name string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    found = orders.booked_and_shipped(spark, str(tmp_path))
    january, february = date(2020, 1, 1), date(2020, 2, 1)
    wanted = {(january, "ASIA", 2, 11.0, 2, 4.0, 2), (february, None, None, None, 1, 3.0, 0), (None, None, 1, 1.0, None, None, 0)}
    assert {tuple(row) for row in found.collect()} == wanted
    # The plan begins with its last step, and joining months of activity to customers there would sort all of it.
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join FullOuter") < plan.index("Join LeftOuter")


@pytest.fixture(scope="module")
def model(spark):
    rows = [(i, i % 4 or None, float(i % 7), date(2020 + i % 3, 1 + i % 12, 1 + i % 28)) for i in range(300)]
    return orders.orders_model(spark.createDataFrame(rows, "o_orderkey long, o_custkey long, o_totalprice double, o_orderdate date"))


def test_an_aggregate_without_parts_is_right_in_every_set(model):
    median = Measure("Median", FactAggregate("percentile(o_totalprice, 0.5)", ("o_totalprice",)))
    total = Measure("Total", FactAggregate("sum(o_totalprice)", ("o_totalprice",)))
    found = evaluate_time(model, [median, total, "OrderValue"], TIME_ITEMS, cells=["Monthly"]).collect()
    facts = [(r.OrderDay, r.o_totalprice) for r in model.tables["orders"].collect()]
    for row in found:
        until = row.Monthly
        year = sorted(v for d, v in facts if d.year == until.year and d.month <= until.month)
        middle = (year[(len(year) - 1) // 2] + year[len(year) // 2]) / 2 if year else None
        assert row["Median|YTD"] == middle
        assert all(row[f"Total|{it.name}"] == row[f"OrderValue|{it.name}"] for it in TIME_ITEMS)


@pytest.mark.parametrize("cell", ["Date", "Monthly", "Year"])
def test_first_days_count_like_the_sets_themselves(model, cell):
    """An expression over the facts of each set gives the same distinct counts."""
    plain = Measure("Plain", FactAggregate("count(DISTINCT o_custkey)", ("o_custkey",)))
    quick = evaluate_time(model, ["ActiveCustomers"], TIME_ITEMS, cells=[cell]).collect()
    slow = {r[cell]: r for r in evaluate_time(model, [plain], TIME_ITEMS, cells=[cell]).collect()}
    assert len(quick) == len(slow)
    for row in quick:
        assert [row[f"ActiveCustomers|{it.name}"] for it in TIME_ITEMS] == [slow[row[cell]][f"Plain|{it.name}"] for it in TIME_ITEMS]


def test_no_fact_is_copied_into_date_sets(model):
    """The bridge of date sets meets rows per day, not per customer and day."""
    wide = evaluate_time(model, ["ActiveCustomers"], TIME_ITEMS, cells=["Monthly"])
    plan = wide._jdf.queryExecution().optimizedPlan().toString()
    assert "count(distinct" not in plan.lower() and "Expand" not in plan


def test_a_leap_day_asks_for_the_28th(spark):
    rows = [(1, date(2019, 2, 28), 1.0), (1, date(2019, 3, 1), 2.0), (1, date(2020, 2, 29), 4.0), (2, date(2020, 2, 29), None)]
    facts = spark.createDataFrame(rows, "k long, d date, v double")
    found = {(r.k, r.d): r for r in orders.to_date_sums(facts, ["k"], "d", {"V": "v"}).collect()}
    assert found[1, date(2020, 2, 29)].VPYYTD == 1.0 and found[1, date(2019, 3, 1)].VYTD == 3.0
    assert found[2, date(2020, 2, 29)].VYTD is None and len(found) == 4
