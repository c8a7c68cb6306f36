"""Measures by attributes over the sales star.

Each job takes a SparkSession and the root folder of the stored star and
returns a lazy DataFrame.  All facts are de-duplicated by id; null and
unmatched keys group under a null member and stay in totals; sums are 64-bit.

Constants ending in ``_SQL`` state the same results in plain SQL over the
stored tables (as views under their stored names); the tests compare each job
with its statement.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmetrics.functions.formats import (
    format_currency,
    format_day,
    format_integer,
    format_month,
    format_percent,
    format_scaled_currency,
)
from starmetrics.functions.blanks import blank_minus, safe_divide
from starmetrics.operators.measures import Divide, DistinctCount, Measure, Ref
from starmetrics.plans.sales import MEASURE_COLUMNS, load_model
from starmetrics.plans.model import ALL, StarModel
from starmetrics.registry import job

SUMMARY_MEASURES = [
    ("Orders", "Orders"),
    ("Sales", "Sales"),
    ("Costs", "Costs"),
    ("Profit", "Profit"),
    ("Profit Margin", "ProfitMargin"),
]

# A measure that does not add up over cells.
ACTIVE_AREAS = Measure("ActiveAreas", DistinctCount("GeoID"), description="Distinct areas ordering.")

# SQL building blocks: distinct facts and the base measures over them.
_FACTS = "f AS (SELECT DISTINCT id, ProductCategoryID, GeoID, DateID, Sales, Costs FROM order_facts)"
_PROFIT = (
    "CASE WHEN sum(f.Sales) IS NULL AND sum(f.Costs) IS NULL THEN NULL "
    "ELSE coalesce(sum(f.Sales), 0) - coalesce(sum(f.Costs), 0) END"
)
_MARGIN = f"CASE WHEN coalesce(sum(f.Sales), 0) = 0 THEN NULL ELSE ({_PROFIT}) / sum(f.Sales)::DOUBLE END"


def _avg(numerator: str) -> str:
    return f"CASE WHEN count(*) = 0 THEN 0.0 ELSE ({numerator})::DOUBLE / count(*) END"


@job
def star_summary(spark: SparkSession, root: str) -> DataFrame:
    """Orders, Sales, Costs, Profit and Profit Margin per year, country and category."""
    model = load_model(spark, root)
    return model.evaluate(SUMMARY_MEASURES, by=["Year", "Country", "ProductCategory"])


STAR_SUMMARY_SQL = f"""
WITH {_FACTS}
SELECT c."Year", g.Country, p.ProductCategory,
       count(*)::BIGINT AS Orders, sum(f.Sales)::BIGINT AS Sales, sum(f.Costs)::BIGINT AS Costs,
       ({_PROFIT})::BIGINT AS Profit, {_MARGIN} AS ProfitMargin
FROM f
LEFT JOIN calendar_days c ON f.DateID = c.DateID
LEFT JOIN geo_areas g ON f.GeoID = g.GeoID
LEFT JOIN product_categories p ON f.ProductCategoryID = p.ProductCategoryID
GROUP BY 1, 2, 3
"""


@job
def grouped_evaluation(
    spark: SparkSession,
    root: str,
    measures: list | None = None,
    by: list | None = None,
    where: list | None = None,
) -> DataFrame:
    """Any measures by any attributes under any dimension filters.

    Defaults: all eight declared measures by Year and Country, unfiltered.
    ``where`` holds ``(table, predicate)`` pairs, e.g.
    ``[("Product", F.col("ProductCategory") == "Tools")]``.
    """
    model = load_model(spark, root)
    chosen = measures or [(m.name, MEASURE_COLUMNS.get(m.name, m.name.replace(" ", ""))) for m in model.measures.ordered()]
    return model.evaluate(chosen, by=by if by is not None else ["Year", "Country"], where=where or [])


@job
def measure_orders(spark: SparkSession, root: str) -> DataFrame:
    """Orders (number of facts) per calendar year."""
    return load_model(spark, root).evaluate(["Orders"], by=["Year"])


MEASURE_ORDERS_SQL = f"""
WITH {_FACTS}
SELECT c."Year", count(*)::BIGINT AS Orders
FROM f LEFT JOIN calendar_days c ON f.DateID = c.DateID GROUP BY 1
"""


@job
def measure_sales(spark: SparkSession, root: str) -> DataFrame:
    """Sales per country."""
    return load_model(spark, root).evaluate(["Sales"], by=["Country"])


MEASURE_SALES_SQL = f"""
WITH {_FACTS}
SELECT g.Country, sum(f.Sales)::BIGINT AS Sales
FROM f LEFT JOIN geo_areas g ON f.GeoID = g.GeoID GROUP BY 1
"""


@job
def measure_costs(spark: SparkSession, root: str) -> DataFrame:
    """Costs per product category."""
    return load_model(spark, root).evaluate(["Costs"], by=["ProductCategory"])


MEASURE_COSTS_SQL = f"""
WITH {_FACTS}
SELECT p.ProductCategory, sum(f.Costs)::BIGINT AS Costs
FROM f LEFT JOIN product_categories p ON f.ProductCategoryID = p.ProductCategoryID GROUP BY 1
"""


@job
def measure_profit(spark: SparkSession, root: str) -> DataFrame:
    """Profit per area, computed from the area's totals."""
    return load_model(spark, root).evaluate(
        ["Profit"], by=["geo_areas.GeoID", "StateOrTerritory", "Country"]
    )


MEASURE_PROFIT_SQL = f"""
WITH {_FACTS}
SELECT g.GeoID, g.StateOrTerritory, g.Country, ({_PROFIT})::BIGINT AS Profit
FROM f LEFT JOIN geo_areas g ON f.GeoID = g.GeoID GROUP BY 1, 2, 3
"""


@job
def measure_profit_margin(spark: SparkSession, root: str) -> DataFrame:
    """Profit Margin per year and product category, a ratio of totals."""
    return load_model(spark, root).evaluate(
        [("Profit Margin", "ProfitMargin")], by=["Year", "ProductCategory"]
    )


MEASURE_PROFIT_MARGIN_SQL = f"""
WITH {_FACTS}
SELECT c."Year", p.ProductCategory, {_MARGIN} AS ProfitMargin
FROM f LEFT JOIN calendar_days c ON f.DateID = c.DateID
LEFT JOIN product_categories p ON f.ProductCategoryID = p.ProductCategoryID GROUP BY 1, 2
"""


@job
def measure_avg_profit(spark: SparkSession, root: str) -> DataFrame:
    """Avg Profit Per Order per country and year."""
    return load_model(spark, root).evaluate(
        [("Avg Profit Per Order", "AvgProfitPerOrder")], by=["Country", "Year"]
    )


MEASURE_AVG_PROFIT_SQL = f"""
WITH {_FACTS}
SELECT g.Country, c."Year", {_avg(_PROFIT)} AS AvgProfitPerOrder
FROM f LEFT JOIN calendar_days c ON f.DateID = c.DateID
LEFT JOIN geo_areas g ON f.GeoID = g.GeoID GROUP BY 1, 2
"""


@job
def measure_avg_sales(spark: SparkSession, root: str) -> DataFrame:
    """Avg Sales Per Order per month of year; facts with null Sales still count."""
    return load_model(spark, root).evaluate(
        [("Avg Sales Per Order", "AvgSalesPerOrder")], by=["MonthOfYear", "Month"]
    )


MEASURE_AVG_SALES_SQL = f"""
WITH {_FACTS}
SELECT c.MonthOfYear, c."Month", {_avg("sum(f.Sales)")} AS AvgSalesPerOrder
FROM f LEFT JOIN calendar_days c ON f.DateID = c.DateID GROUP BY 1, 2
"""


@job
def measure_avg_costs(spark: SparkSession, root: str) -> DataFrame:
    """Avg Costs Per Order per weekday."""
    return load_model(spark, root).evaluate(
        [("Avg Costs Per Order", "AvgCostsPerOrder")], by=["DayOfWeekNum", "DayOfWeek"]
    )


MEASURE_AVG_COSTS_SQL = f"""
WITH {_FACTS}
SELECT c.DayOfWeekNum, c.DayOfWeek, {_avg("sum(f.Costs)")} AS AvgCostsPerOrder
FROM f LEFT JOIN calendar_days c ON f.DateID = c.DateID GROUP BY 1, 2
"""


# ------------------------------------------------------------------ sort keys
def sort_key_of(model: StarModel, table: str, column: str) -> str:
    """The declared sort-by column of ``table.column`` (the column itself if none)."""
    stored = model.table_name(table)
    for s in model.column_settings:
        if model.table_name(s.table_name) == stored and s.column_name.lower() == column.lower():
            if s.sort_by_column:
                return model.column_name(stored, s.sort_by_column)
    return model.column_name(stored, column)


@job
def sort_month(spark: SparkSession, root: str) -> DataFrame:
    """Month names with their declared sort key (month of year), Orders and Sales."""
    model = load_model(spark, root)
    key = sort_key_of(model, model.date_table, "Month")
    return model.evaluate(["Orders", "Sales"], by=["Month", (f"{model.date_table}.{key}", "sort_order")]).select(
        "Month", F.col("sort_order").cast("int").alias("sort_order"), "Orders", "Sales"
    )


SORT_MONTH_SQL = f"""
WITH {_FACTS}
SELECT c."Month", c.MonthOfYear AS sort_order, count(*)::BIGINT AS Orders, sum(f.Sales)::BIGINT AS Sales
FROM f LEFT JOIN calendar_days c ON f.DateID = c.DateID GROUP BY 1, 2
"""


@job
def sort_month_year(spark: SparkSession, root: str) -> DataFrame:
    """Month-year labels with their position among all calendar months."""
    model = load_model(spark, root)
    key = sort_key_of(model, model.date_table, "MonthYear")
    calendar = model.table(model.date_table)
    grouped = model.evaluate(["Orders", "Sales"], by=["MonthYear", (f"{model.date_table}.{key}", "__key")])
    position = month_position(F.col("__key"), calendar.select(F.min(key)).scalar())
    return grouped.select("MonthYear", position.alias("sort_order"), "Orders", "Sales")


def month_position(month: Column, first_month: Column) -> Column:
    """1-based position of ``month`` counted in months from ``first_month``.

    With a gap-free calendar this is the month's rank among all calendar
    months; ``first_month`` is typically a scalar subquery over the calendar.
    """
    return ((F.year(month) - F.year(first_month)) * 12 + F.month(month) - F.month(first_month) + 1).cast("int")


SORT_MONTH_YEAR_SQL = f"""
WITH {_FACTS},
months AS (SELECT Monthly, row_number() OVER (ORDER BY Monthly)::INT AS sort_order
           FROM (SELECT DISTINCT Monthly FROM calendar_days))
SELECT c.MonthYear, m.sort_order, count(*)::BIGINT AS Orders, sum(f.Sales)::BIGINT AS Sales
FROM f LEFT JOIN calendar_days c ON f.DateID = c.DateID
LEFT JOIN months m ON c.Monthly = m.Monthly GROUP BY 1, 2
"""


@job
def sort_day_of_week(spark: SparkSession, root: str) -> DataFrame:
    """Weekday names with their declared sort key (Sunday 1 .. Saturday 7)."""
    model = load_model(spark, root)
    key = sort_key_of(model, model.date_table, "DayOfWeek")
    return model.evaluate(
        ["Orders", "Sales"], by=["DayOfWeek", (f"{model.date_table}.{key}", "sort_order")]
    ).select("DayOfWeek", F.col("sort_order").cast("int").alias("sort_order"), "Orders", "Sales")


SORT_DAY_OF_WEEK_SQL = f"""
WITH {_FACTS}
SELECT c.DayOfWeek, c.DayOfWeekNum AS sort_order, count(*)::BIGINT AS Orders, sum(f.Sales)::BIGINT AS Sales
FROM f LEFT JOIN calendar_days c ON f.DateID = c.DateID GROUP BY 1, 2
"""


@job
def weekly_sales(spark: SparkSession, root: str) -> DataFrame:
    """Orders and Sales per Monday-based week of the calendar."""
    return load_model(spark, root).evaluate(["Orders", "Sales"], by=["WeeklyStartMon"])


WEEKLY_SALES_SQL = f"""
WITH {_FACTS}
SELECT c.WeeklyStartMon, count(*)::BIGINT AS Orders, sum(f.Sales)::BIGINT AS Sales
FROM f LEFT JOIN calendar_days c ON f.DateID = c.DateID GROUP BY 1
"""


# ------------------------------------------------------------------- filters
@job
def filter_propagation(
    spark: SparkSession, root: str, category: str = "Scooters", weekdays: tuple = (1, 7)
) -> DataFrame:
    """Orders and Sales per year and country for one category on chosen weekdays.

    Dimension filters restrict the facts only; they never remove rows of
    other dimensions, and facts with an unmatched area still pass.
    """
    model = load_model(spark, root)
    where = [
        ("Product", F.col("ProductCategory") == F.lit(category)),
        ("Date", F.col("DayOfWeekNum").isin(list(weekdays))),
    ]
    return model.evaluate(["Orders", "Sales"], by=["Year", "Country"], where=where)


FILTER_PROPAGATION_SQL = f"""
WITH {_FACTS}
SELECT c."Year", g.Country, count(*)::BIGINT AS Orders, sum(f.Sales)::BIGINT AS Sales
FROM f JOIN calendar_days c ON f.DateID = c.DateID
JOIN product_categories p ON f.ProductCategoryID = p.ProductCategoryID
LEFT JOIN geo_areas g ON f.GeoID = g.GeoID
WHERE p.ProductCategory = 'Scooters' AND c.DayOfWeekNum IN (1, 7)
GROUP BY 1, 2
"""


def _with_total_over(df: DataFrame, partition: str, value: str, total: str, share: str) -> DataFrame:
    """Add the partition's total of ``value`` and the share of each row.

    The rows are already aggregated (bounded by the attributes' cardinality),
    so the window only moves that small result.
    """
    w = Window.partitionBy(partition)
    out = df.withColumn(total, F.sum(value).over(w))
    return out.withColumn(
        share,
        F.when(F.col(total).isNull() | (F.col(total) == 0), F.lit(None).cast("double")).otherwise(
            F.col(value).cast("double") / F.col(total).cast("double")
        ),
    )


@job
def filter_override(spark: SparkSession, root: str) -> DataFrame:
    """Each country's Sales beside its year's Sales over all countries, and the share."""
    model = load_model(spark, root)
    cells = model.evaluate(["Sales"], by=["Year", "Country"])
    return _with_total_over(cells, "Year", "Sales", "YearSales", "Share")


FILTER_OVERRIDE_SQL = f"""
WITH {_FACTS},
cells AS (SELECT c."Year", g.Country, sum(f.Sales)::BIGINT AS Sales
          FROM f LEFT JOIN calendar_days c ON f.DateID = c.DateID
          LEFT JOIN geo_areas g ON f.GeoID = g.GeoID GROUP BY 1, 2)
SELECT *, CASE WHEN coalesce(YearSales, 0) = 0 THEN NULL ELSE Sales / YearSales::DOUBLE END AS Share
FROM (SELECT *, (sum(Sales) OVER (PARTITION BY "Year"))::BIGINT AS YearSales FROM cells)
"""


MARGIN_AND_AREAS = [("Profit Margin", "ProfitMargin"), ACTIVE_AREAS]


@job
def override_any_measure(spark: SparkSession, root: str, base_year: int = 2020) -> DataFrame:
    """Profit Margin and active areas of each year and country, beside all countries, all years and a base year.

    Neither measure adds up over cells, so each value is computed over its own
    whole set of facts.
    """
    return load_model(spark, root).evaluate_replaced(
        MARGIN_AND_AREAS,
        by=["Year", "Country"],
        replaced={"AllCountries": {"Country": ALL}, "AllYears": {"Year": ALL}, "BaseYear": {"Year": base_year}},
    )


OVERRIDE_ANY_MEASURE_SQL = f"""
WITH {_FACTS},
r AS (SELECT c."Year", g.Country, f.* FROM f LEFT JOIN calendar_days c ON f.DateID = c.DateID
      LEFT JOIN geo_areas g ON f.GeoID = g.GeoID),
cell AS (SELECT "Year", Country, {_MARGIN} AS m, count(DISTINCT GeoID) AS a FROM r f GROUP BY 1, 2),
y AS (SELECT "Year", {_MARGIN} AS m, count(DISTINCT GeoID) AS a FROM r f GROUP BY 1),
c AS (SELECT Country, {_MARGIN} AS m, count(DISTINCT GeoID) AS a FROM r f GROUP BY 1)
SELECT cell."Year", cell.Country, cell.m AS ProfitMargin, cell.a AS ActiveAreas,
       y.m AS ProfitMarginAllCountries, y.a AS ActiveAreasAllCountries,
       c.m AS ProfitMarginAllYears, c.a AS ActiveAreasAllYears,
       b.m AS ProfitMarginBaseYear, b.a AS ActiveAreasBaseYear
FROM cell JOIN y ON cell."Year" IS NOT DISTINCT FROM y."Year"
JOIN c ON cell.Country IS NOT DISTINCT FROM c.Country
LEFT JOIN cell b ON b."Year" = 2020 AND b.Country IS NOT DISTINCT FROM cell.Country
"""


@job
def top_areas(spark: SparkSession, root: str, top: int = 10) -> DataFrame:
    """The areas with the highest Sales of each year, and one row for all other facts of the year.

    Facts without a known area never take a position and belong to the other
    facts.  The facts are first summed per year and area; only those sums are ranked.
    """
    cells = load_model(spark, root).evaluate(["Sales", "Costs"], by=["Year", "geo_areas.GeoID", "StateOrTerritory"])
    known = F.col("GeoID").isNotNull()
    by_sales = Window.partitionBy("Year", known).orderBy(F.col("Sales").desc_nulls_last(), "GeoID")
    ranked = cells.withColumn("rank", F.when(known, F.row_number().over(by_sales)))
    over_years = Window.partitionBy("GeoID").orderBy("Year")
    year_before = F.lag("Year").over(over_years) == F.col("Year") - 1
    ranked = ranked.withColumn("before", F.when(year_before, F.lag("rank").over(over_years)))
    shown = F.col("rank") <= top
    rows = ranked.groupBy("Year", F.when(shown, F.col("rank")).otherwise(top + 1).alias("position")).agg(
        *(F.max(F.when(shown, F.col(c))).alias(c) for c in ("GeoID", "StateOrTerritory", "before")),
        F.sum("Sales").alias("Sales"),
        F.sum("Costs").alias("Costs"),
    )
    year_sales = F.sum("Sales").over(Window.partitionBy("Year"))
    return rows.select(
        "Year", "position", "GeoID", "StateOrTerritory", "Sales",
        safe_divide(blank_minus(F.col("Sales"), F.col("Costs")), F.col("Sales")).alias("ProfitMargin"),
        safe_divide(F.col("Sales"), year_sales).alias("Share"),
        F.col("before").alias("PreviousPosition"),
    )


TOP_AREAS_SQL = f"""
WITH {_FACTS},
a AS (SELECT c."Year", g.GeoID, g.StateOrTerritory, sum(f.Sales) AS s, sum(f.Costs) AS k
      FROM f LEFT JOIN calendar_days c ON f.DateID = c.DateID LEFT JOIN geo_areas g ON f.GeoID = g.GeoID GROUP BY 1, 2, 3),
r AS (SELECT *, row_number() OVER (PARTITION BY "Year" ORDER BY s DESC NULLS LAST, GeoID) AS n
      FROM a WHERE GeoID IS NOT NULL),
t AS (SELECT r."Year", r.n, r.GeoID, r.StateOrTerritory, r.s, r.k, p.n AS before
      FROM r LEFT JOIN r p ON p.GeoID = r.GeoID AND p."Year" = r."Year" - 1 WHERE r.n <= 10
      UNION ALL
      SELECT a."Year", 11, NULL, NULL, sum(a.s), sum(a.k), NULL
      FROM a LEFT JOIN r ON r.GeoID = a.GeoID AND r."Year" IS NOT DISTINCT FROM a."Year"
      WHERE r.n IS NULL OR r.n > 10 GROUP BY 1)
SELECT "Year", n::INT AS position, GeoID, StateOrTerritory, s::BIGINT AS Sales,
       CASE WHEN coalesce(s, 0) = 0 THEN NULL ELSE (s - coalesce(k, 0)) / s::DOUBLE END AS ProfitMargin,
       s / nullif(sum(s) OVER (PARTITION BY "Year"), 0)::DOUBLE AS Share, before::INT AS PreviousPosition
FROM t
"""


@job
def row_restriction(spark: SparkSession, root: str, country: str = "Varendia") -> DataFrame:
    """Sales per year and area under a fixed restriction to one country.

    The restriction is applied to the fact before any other step, so lifting
    the area filter for the year's total still sees only restricted rows.
    """
    model = load_model(spark, root, restrictions={"geo_areas": F.col("Country") == F.lit(country)})
    cells = model.evaluate(["Sales"], by=["Year", "StateOrTerritory"])
    return _with_total_over(cells, "Year", "Sales", "YearSales", "Share")


ROW_RESTRICTION_SQL = f"""
WITH {_FACTS},
cells AS (SELECT c."Year", g.StateOrTerritory, sum(f.Sales)::BIGINT AS Sales
          FROM f JOIN geo_areas g ON f.GeoID = g.GeoID AND g.Country = 'Varendia'
          LEFT JOIN calendar_days c ON f.DateID = c.DateID GROUP BY 1, 2)
SELECT *, CASE WHEN coalesce(YearSales, 0) = 0 THEN NULL ELSE Sales / YearSales::DOUBLE END AS Share
FROM (SELECT *, (sum(Sales) OVER (PARTITION BY "Year"))::BIGINT AS YearSales FROM cells)
"""


# ---------------------------------------------------------- field parameter
# The field parameter's choices in their fixed order.
FIELD_PARAMETER = ["Orders", "Sales", "Costs", "Profit"]


@job
def field_parameter(spark: SparkSession, root: str, labels: list[str] | None = None) -> DataFrame:
    """Chosen measures per year as rows of a label column, in the parameter's order."""
    chosen = FIELD_PARAMETER if labels is None else labels
    by_key = {m.lower(): m for m in FIELD_PARAMETER}
    unknown = [l for l in chosen if l.strip().lower() not in by_key]
    if unknown:
        raise ValueError(f"unknown field parameter labels: {unknown}")
    picked = [m for m in FIELD_PARAMETER if m.lower() in {l.strip().lower() for l in chosen}]
    model = load_model(spark, root)
    wide = model.evaluate([(m, f"__v_{m}") for m in picked], by=["Year"])
    entries = [
        F.struct(
            F.lit(m).alias("label"),
            F.lit(FIELD_PARAMETER.index(m) + 1).alias("ordinal"),
            F.col(f"__v_{m}").cast("bigint").alias("value"),
        )
        for m in picked
    ]
    return wide.select("Year", F.inline(F.array(*entries)))


FIELD_PARAMETER_SQL = f"""
WITH {_FACTS},
y AS (SELECT c."Year", count(*)::BIGINT AS Orders, sum(f.Sales)::BIGINT AS Sales,
             sum(f.Costs)::BIGINT AS Costs, ({_PROFIT})::BIGINT AS Profit
      FROM f LEFT JOIN calendar_days c ON f.DateID = c.DateID GROUP BY 1)
SELECT "Year", 'Orders' AS label, 1 AS ordinal, Orders AS value FROM y
UNION ALL SELECT "Year", 'Sales', 2, Sales FROM y
UNION ALL SELECT "Year", 'Costs', 3, Costs FROM y
UNION ALL SELECT "Year", 'Profit', 4, Profit FROM y
"""


# ------------------------------------------------------------ user measures
SALES_PER_AREA = Measure(
    "SalesPerArea", Divide(Ref("Sales"), Ref("ActiveAreas"), None), description="Sales per active area."
)


@job
def custom_measure(spark: SparkSession, root: str) -> DataFrame:
    """A non-additive user measure (distinct areas) and a ratio built on it."""
    model = load_model(spark, root)
    return model.evaluate([ACTIVE_AREAS, SALES_PER_AREA], by=["Year", "ProductCategory"])


CUSTOM_MEASURE_SQL = f"""
WITH {_FACTS}
SELECT c."Year", p.ProductCategory, count(DISTINCT f.GeoID)::BIGINT AS ActiveAreas,
       CASE WHEN count(DISTINCT f.GeoID) = 0 THEN NULL ELSE sum(f.Sales) / count(DISTINCT f.GeoID)::DOUBLE END AS SalesPerArea
FROM f LEFT JOIN calendar_days c ON f.DateID = c.DateID
LEFT JOIN product_categories p ON f.ProductCategoryID = p.ProductCategoryID GROUP BY 1, 2
"""


# ---------------------------------------------------------------- hierarchy
# Levels of the Calendar hierarchy (Year > Month > Date) by grouping id.
_LEVEL_BY_GROUPING = {0: 0, 1: 1, 3: 2, 7: 3}


@job
def hierarchy_rollup(spark: SparkSession, root: str) -> DataFrame:
    """The Calendar hierarchy Year > Month > Date with subtotals and a grand total."""
    model = load_model(spark, root)
    rolled = model.evaluate(SUMMARY_MEASURES[:4], by=["Year", "Month", "Date"], rollup=True)
    level_col = F.lit(None).cast("int")
    for gid, lvl in _LEVEL_BY_GROUPING.items():
        level_col = F.when(F.col("__grouping") == gid, F.lit(lvl)).otherwise(level_col)
    margin = F.when(F.col("Sales").isNull() | (F.col("Sales") == 0), F.lit(None).cast("double")).otherwise(
        F.col("Profit").cast("double") / F.col("Sales").cast("double")
    )
    return rolled.select(
        "Year", "Month", "Date", level_col.cast("int").alias("level"),
        "Orders", "Sales", "Costs", "Profit", margin.alias("ProfitMargin"),
    )


HIERARCHY_ROLLUP_SQL = f"""
WITH {_FACTS}
SELECT c."Year", c."Month", c."Date",
       (CASE grouping(c."Year", c."Month", c."Date") WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 3 THEN 2 ELSE 3 END)::INT AS level,
       count(*)::BIGINT AS Orders, sum(f.Sales)::BIGINT AS Sales, sum(f.Costs)::BIGINT AS Costs,
       ({_PROFIT})::BIGINT AS Profit, {_MARGIN} AS ProfitMargin
FROM f LEFT JOIN calendar_days c ON f.DateID = c.DateID
GROUP BY ROLLUP (c."Year", c."Month", c."Date")
"""


# ---------------------------------------------------------------- formatting
@job
def format_measures(spark: SparkSession, root: str) -> DataFrame:
    """Per year and country: the measures' display texts beside the numbers."""
    model = load_model(spark, root)
    cells = model.evaluate(
        ["Orders", "Sales", "Costs", "Profit", ("Profit Margin", "ProfitMargin"),
         ("Avg Profit Per Order", "AvgProfitPerOrder")],
        by=["Year", "Country"],
    )
    return cells.select(
        "Year", "Country", "Profit", "ProfitMargin",
        format_integer(F.col("Orders")).alias("OrdersText"),
        format_scaled_currency(F.col("Sales")).alias("SalesText"),
        format_currency(F.col("Costs")).alias("CostsText"),
        format_currency(F.col("Profit")).alias("ProfitText"),
        format_percent(F.col("ProfitMargin")).alias("ProfitMarginText"),
        format_currency(F.col("AvgProfitPerOrder")).alias("AvgProfitText"),
    )


@job
def format_scaled(spark: SparkSession, root: str) -> DataFrame:
    """Sales per area with the scaled currency text (K, M, B, T)."""
    model = load_model(spark, root)
    cells = model.evaluate(["Sales"], by=["geo_areas.GeoID"])
    return cells.select("GeoID", "Sales", format_scaled_currency(F.col("Sales")).alias("SalesText"))


@job
def format_dates(spark: SparkSession, root: str) -> DataFrame:
    """Display texts of the calendar's day and month columns."""
    model = load_model(spark, root)
    calendar = model.table(model.date_table)
    return calendar.select(
        "Date", format_day(F.col("Date")).alias("DateText"), format_month(F.col("Monthly")).alias("MonthlyText")
    )


FORMAT_DATES_SQL = """
SELECT "Date", strftime("Date", '%d %b %Y') AS DateText, strftime(Monthly, '%b %Y') AS MonthlyText
FROM calendar_days
"""
