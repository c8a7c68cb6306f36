"""Quantiles and frequent values against exact ranks and counts."""

from __future__ import annotations

from collections import Counter
from decimal import Decimal

import duckdb
import pytest

from starmetrics.plans.value_profile import value_profile, value_profiles
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_profiles_are_within_their_error(spark, folder):
    found = value_profiles(spark, data_dir(folder)).collect()
    tables = {r.table_name for r in found}
    assert len(tables) == 5
    for table in tables:
        path = f"{data_dir(folder)}/{table}.parquet"
        for column, kind, *_ in duckdb.sql(f"DESCRIBE SELECT * FROM '{path}'").fetchall():
            rows = [r for r in found if (r.table_name, r.column_name) == (table, column)]
            # Quotients of ranks and counts by the column's own values.
            values = f"(SELECT \"{column}\" AS v FROM '{path}' WHERE \"{column}\" IS NOT NULL)"
            total = duckdb.sql(f"SELECT count(*) FROM {values}").fetchall()[0][0]
            quantiles = [r for r in rows if r.kind == "quantile"]
            assert len(quantiles) == (7 if total and kind != "VARCHAR" else 0)
            for r in quantiles:
                below, until, stored = duckdb.sql(
                    f"SELECT count(*) FILTER (v < x), count(*) FILTER (v <= x), count(*) FILTER (v = x) FROM {values}, (SELECT '{r.value}'::{kind} AS x)"
                ).fetchall()[0]
                error = 0 if r.position in (0, 100) else total / 100
                assert stored and below <= r.position / 100 * total + error and until >= r.position / 100 * total - error
            counts = dict(duckdb.sql(f"SELECT v::VARCHAR, count(*) FROM {values} GROUP BY ALL HAVING count(*) >= {total} / 100").fetchall())
            frequent = {r.value: r.row_count for r in rows if r.kind == "frequent"}
            assert {v for v, n in counts.items() if n >= total / 50} <= frequent.keys() <= counts.keys()
            assert all(abs(counts[v] - n) <= total / 200 for v, n in frequent.items())
            ranked = sorted((r.position, r.row_count) for r in rows if r.kind == "frequent")
            assert [p for p, _ in ranked] == list(range(1, len(ranked) + 1))
            assert [n for _, n in ranked] == sorted((n for _, n in ranked), reverse=True)


def test_many_values_with_a_few_frequent_ones(spark):
    table = spark.range(200_000).selectExpr("CASE WHEN id % 40 = 0 THEN 'often' WHEN id % 40 = 1 THEN NULL ELSE concat('x', id) END AS `a.b`", "id % 3 = 0 AS flag")
    found = value_profile(table, "t").collect()
    assert [(r.value, r.position) for r in found if r.column_name == "a.b"] == [("often", 1)]
    assert abs(found[0].row_count - 5000) < 1000
    assert Counter(r.value for r in found if r.column_name == "flag") == {"false": 1, "true": 1}


def test_odd_columns(spark):
    rows = [(None, Decimal("1.50"), bytearray(b"x"), [1]), (None, Decimal("1.50"), None, None)]
    found = value_profile(spark.createDataFrame(rows, "none int, amount decimal(9,2), raw binary, list array<int>"), "t").collect()
    assert {r.column_name for r in found} == {"amount"} and {r.value for r in found} == {"1.50"}
    assert value_profile(spark.createDataFrame([], "a int, b string"), "t").collect() == []
    assert value_profile(spark.createDataFrame([(bytearray(b"x"),)], "raw binary"), "t").collect() == []
