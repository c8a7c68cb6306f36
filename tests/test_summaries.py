"""Grouped measures compared with plain SQL over the same stored tables."""

import pytest

from starmetrics.plans import summaries as S
from tests.conftest import assert_same, duck

CASES = [
    (S.star_summary, S.STAR_SUMMARY_SQL),
    (S.measure_orders, S.MEASURE_ORDERS_SQL),
    (S.measure_sales, S.MEASURE_SALES_SQL),
    (S.measure_costs, S.MEASURE_COSTS_SQL),
    (S.measure_profit, S.MEASURE_PROFIT_SQL),
    (S.measure_profit_margin, S.MEASURE_PROFIT_MARGIN_SQL),
    (S.measure_avg_profit, S.MEASURE_AVG_PROFIT_SQL),
    (S.measure_avg_sales, S.MEASURE_AVG_SALES_SQL),
    (S.measure_avg_costs, S.MEASURE_AVG_COSTS_SQL),
    (S.sort_month, S.SORT_MONTH_SQL),
    (S.sort_month_year, S.SORT_MONTH_YEAR_SQL),
    (S.sort_day_of_week, S.SORT_DAY_OF_WEEK_SQL),
    (S.weekly_sales, S.WEEKLY_SALES_SQL),
    (S.filter_propagation, S.FILTER_PROPAGATION_SQL),
    (S.filter_override, S.FILTER_OVERRIDE_SQL),
    (S.row_restriction, S.ROW_RESTRICTION_SQL),
    (S.field_parameter, S.FIELD_PARAMETER_SQL),
    (S.custom_measure, S.CUSTOM_MEASURE_SQL),
    (S.hierarchy_rollup, S.HIERARCHY_ROLLUP_SQL),
    (S.format_dates, S.FORMAT_DATES_SQL),
    (S.override_any_measure, S.OVERRIDE_ANY_MEASURE_SQL),
    (S.top_areas, S.TOP_AREAS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_tables(spark, odd, job, sql):
    assert_same(job(spark, odd), duck(odd), sql)


@pytest.mark.parametrize("job,sql", CASES[:3], ids=[c[0].__name__ for c in CASES[:3]])
def test_matches_sql_at_scale(spark, sf001, job, sql):
    assert_same(job(spark, sf001), duck(sf001), sql)


def test_grouped_evaluation_with_fact_and_dimension_filters(spark, odd):
    from pyspark.sql import functions as F

    df = S.grouped_evaluation(
        spark, odd, measures=["Orders", ("Avg Sales Per Order", "AvgSales")], by=["Year", "ProductCategory"],
        where=[("Sales", F.col("Sales") > 100), ("Geo", F.col("Country") == "Quellmark")],
    )
    sql = """
    WITH f AS (SELECT DISTINCT id, ProductCategoryID, GeoID, DateID, Sales, Costs FROM order_facts)
    SELECT c."Year", p.ProductCategory, count(*)::BIGINT AS Orders, sum(f.Sales) / count(*)::DOUBLE AS AvgSales
    FROM f JOIN geo_areas g ON f.GeoID = g.GeoID AND g.Country = 'Quellmark'
    LEFT JOIN calendar_days c ON f.DateID = c.DateID
    LEFT JOIN product_categories p ON f.ProductCategoryID = p.ProductCategoryID
    WHERE f.Sales > 100 GROUP BY 1, 2
    """
    assert_same(df, duck(odd), sql)
