"""Generated facts: ranges, key coverage, uniformity, repeatability."""

import math

import pytest
from pyspark.sql import functions as F

from starmetrics.sources.generate import calendar_table, generate_fact
from tests.star_builder import dimensions


@pytest.fixture(scope="module")
def dims(spark):
    return dimensions(spark)


def _facts(spark, dims, rows, salt=1, partitions=None):
    return generate_fact(
        spark, rows, dims["calendar_days"], dims["product_categories"], dims["geo_areas"],
        seed=7, salt=salt, partitions=partitions,
    )


def test_calendar_matches_rules(spark):
    cal = {str(r.Date): r for r in calendar_table(spark, "2020-01-01", "2023-12-31").collect()}
    assert len(cal) == 1461
    leap = cal["2020-02-29"]
    assert (leap.DateID, str(leap.Monthly), leap.Month, leap.MonthYear, leap.MonthOfYear, leap.Year) == (
        20200229, "2020-02-01", "Feb", "Feb 2020", 2, 2020)
    assert (str(leap.EndOfMonth), leap.DayOfWeekNum, leap.DayOfWeek) == ("2020-02-29", 7, "Sat")
    assert (str(leap.WeeklyStartSun), str(leap.WeeklyStartMon)) == ("2020-02-23", "2020-02-24")
    sunday = cal["2020-01-05"]
    assert (sunday.DayOfWeekNum, str(sunday.WeeklyStartSun), str(sunday.WeeklyStartMon)) == (1, "2020-01-05", "2020-01-06")


def test_ids_ranges_and_keys(spark, dims):
    n = 20000
    df = _facts(spark, dims, n)
    stats = df.agg(
        F.count("*").alias("n"), F.count_distinct("id").alias("ids"), F.min("id").alias("lo"), F.max("id").alias("hi"),
        F.min("Sales").alias("smin"), F.max("Sales").alias("smax"), F.min("Costs").alias("cmin"),
        F.max("Costs").alias("cmax"),
        *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in df.columns],
    ).collect()[0]
    assert (stats.n, stats.ids, stats.lo, stats.hi) == (n, n, 0, n - 1)
    assert (stats.smin, stats.smax, stats.cmin, stats.cmax) == (1, 1000, 1, 100)
    assert all(stats[f"null_{c}"] == 0 for c in df.columns)
    for col, dim in [("ProductCategoryID", "product_categories"), ("GeoID", "geo_areas"), ("DateID", "calendar_days")]:
        assert df.join(dims[dim], col, "left_anti").count() == 0, col


@pytest.mark.parametrize("col,values", [("ProductCategoryID", 3), ("GeoID", 58), ("DateID", 1461), ("Sales", 1000), ("Costs", 100)])
def test_each_column_is_uniform(spark, dims, col, values):
    n = 60000
    counts = [r[1] for r in _facts(spark, dims, n).groupBy(col).count().collect()]
    p = 1 / values
    bound = 5 * math.sqrt(n * p * (1 - p))
    assert len(counts) == values
    assert max(abs(c - n * p) for c in counts) <= bound


def test_columns_are_independent(spark, dims):
    n = 60000
    pairs = _facts(spark, dims, n).groupBy("ProductCategoryID", "GeoID").count().collect()
    assert len(pairs) == 3 * 58
    p = 1 / (3 * 58)
    assert max(abs(r["count"] - n * p) for r in pairs) <= 5 * math.sqrt(n * p * (1 - p))


def test_same_rows_for_any_partitioning_and_new_draws_for_new_salt(spark, dims):
    a = _facts(spark, dims, 5000, partitions=3)
    b = _facts(spark, dims, 5000, partitions=11)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    c = _facts(spark, dims, 5000, salt=2)
    same = a.join(c, ["id", "ProductCategoryID", "GeoID", "DateID", "Sales", "Costs"]).count()
    assert same < 50
