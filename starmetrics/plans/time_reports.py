"""Time-intelligence jobs over the sales star.

Every job evaluates declared measures under items of the calculation group
(see ``starmetrics.plans.timecalc``) for calendar cells: days, months or years.
Only facts whose day key is a calendar day belong to a date set.

Constants ending in ``_SQL`` state the results with plain date-range
predicates, independent of the bridge, as checks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmetrics.functions.blanks import blank_minus, safe_divide
from starmetrics.functions.formats import format_scaled_currency, format_yoy_percent
from starmetrics.plans.sales import ALL_MEASURES, load_model
from starmetrics.plans.summaries import month_position
from starmetrics.plans.timecalc import TIME_ITEMS, TimeItem, evaluate_time, to_long
from starmetrics.registry import job

ALL_ITEMS = [i.name for i in TIME_ITEMS]

_FACTS = "f AS (SELECT DISTINCT id, ProductCategoryID, GeoID, DateID, Sales, Costs FROM order_facts)"
# Day-level facts of calendar days: the input of every date-range check.
_DAILY = (
    _FACTS + ", d AS (SELECT c.\"Date\" AS day, count(*) AS n, sum(f.Sales) AS s, sum(f.Costs) AS k "
    "FROM f JOIN calendar_days c ON f.DateID = c.DateID GROUP BY 1)"
)


def _renamed(wide: DataFrame, keys: list[str], mapping: dict[str, str], types: dict[str, str]) -> DataFrame:
    return wide.select(
        *keys, *[F.col(f"`{src}`").cast(types.get(dst, "bigint")).alias(dst) for src, dst in mapping.items()]
    )


@job
def time_current(spark: SparkSession, root: str) -> DataFrame:
    """Orders and Sales per calendar month, plus a null month for facts without a day."""
    return load_model(spark, root).evaluate(["Orders", "Sales"], by=["Monthly"])


@job
def time_mtd(spark: SparkSession, root: str) -> DataFrame:
    """Month-to-date Sales for every calendar day."""
    wide = evaluate_time(load_model(spark, root), ["Sales"], ["MTD"], cells=["Date"])
    return _renamed(wide, ["Date"], {"Sales|MTD": "SalesMTD"}, {})


TIME_MTD_SQL = f"""
WITH {_DAILY}
SELECT c."Date", sum(d.s)::BIGINT AS SalesMTD
FROM calendar_days c JOIN d ON d.day BETWEEN date_trunc('month', c."Date")::DATE AND c."Date"
GROUP BY 1
"""


@job
def time_qtd(spark: SparkSession, root: str) -> DataFrame:
    """Quarter-to-date Sales for every calendar day."""
    wide = evaluate_time(load_model(spark, root), ["Sales"], ["QTD"], cells=["Date"])
    return _renamed(wide, ["Date"], {"Sales|QTD": "SalesQTD"}, {})


TIME_QTD_SQL = f"""
WITH {_DAILY}
SELECT c."Date", sum(d.s)::BIGINT AS SalesQTD
FROM calendar_days c JOIN d ON d.day BETWEEN date_trunc('quarter', c."Date")::DATE AND c."Date"
GROUP BY 1
"""


@job
def time_ytd(spark: SparkSession, root: str) -> DataFrame:
    """Year-to-date Orders, Sales and Profit Margin per month, anchored on its last day."""
    wide = evaluate_time(
        load_model(spark, root), ["Orders", "Sales", ("Profit Margin", "ProfitMargin")], ["YTD"], cells=["Monthly"]
    )
    return _renamed(
        wide, ["Monthly"],
        {"Orders|YTD": "OrdersYTD", "Sales|YTD": "SalesYTD", "ProfitMargin|YTD": "ProfitMarginYTD"},
        {"ProfitMarginYTD": "double"},
    )


TIME_YTD_SQL = f"""
WITH {_DAILY}, m AS (SELECT DISTINCT Monthly, EndOfMonth FROM calendar_days)
SELECT m.Monthly, sum(d.n)::BIGINT AS OrdersYTD, sum(d.s)::BIGINT AS SalesYTD,
       CASE WHEN coalesce(sum(d.s), 0) = 0 THEN NULL
            ELSE (coalesce(sum(d.s), 0) - coalesce(sum(d.k), 0)) / sum(d.s)::DOUBLE END AS ProfitMarginYTD
FROM m JOIN d ON d.day BETWEEN date_trunc('year', m.Monthly)::DATE AND m.EndOfMonth
GROUP BY 1
"""


@job
def time_py(spark: SparkSession, root: str) -> DataFrame:
    """Each month's Orders, Sales, Costs and Profit over the same month a year earlier."""
    wide = evaluate_time(load_model(spark, root), ["Orders", "Sales", "Costs", "Profit"], ["PY"], cells=["Monthly"])
    return _renamed(
        wide, ["Monthly"],
        {"Orders|PY": "OrdersPY", "Sales|PY": "SalesPY", "Costs|PY": "CostsPY", "Profit|PY": "ProfitPY"}, {},
    )


TIME_PY_SQL = f"""
WITH {_DAILY}, m AS (SELECT DISTINCT Monthly FROM calendar_days)
SELECT m.Monthly, sum(d.n)::BIGINT AS OrdersPY, sum(d.s)::BIGINT AS SalesPY, sum(d.k)::BIGINT AS CostsPY,
       CASE WHEN sum(d.s) IS NULL AND sum(d.k) IS NULL THEN NULL
            ELSE coalesce(sum(d.s), 0) - coalesce(sum(d.k), 0) END::BIGINT AS ProfitPY
FROM m JOIN d ON date_trunc('month', d.day)::DATE = (m.Monthly - INTERVAL 1 YEAR)::DATE
GROUP BY 1
"""


@job
def time_py_mtd(spark: SparkSession, root: str) -> DataFrame:
    """Prior-year month-to-date Sales for every calendar day (shift, then accumulate)."""
    wide = evaluate_time(load_model(spark, root), ["Sales"], ["PY MTD"], cells=["Date"])
    return _renamed(wide, ["Date"], {"Sales|PY MTD": "SalesPYMTD"}, {})


_SHIFTED = "s AS (SELECT c.\"Date\", (c.\"Date\" - INTERVAL 1 YEAR)::DATE AS p FROM calendar_days c " \
           "WHERE (c.\"Date\" - INTERVAL 1 YEAR)::DATE IN (SELECT \"Date\" FROM calendar_days))"

TIME_PY_MTD_SQL = f"""
WITH {_DAILY}, {_SHIFTED}
SELECT s."Date", sum(d.s)::BIGINT AS SalesPYMTD
FROM s JOIN d ON d.day BETWEEN date_trunc('month', s.p)::DATE AND s.p
GROUP BY 1
"""


@job
def time_py_qtd(spark: SparkSession, root: str) -> DataFrame:
    """Prior-year quarter-to-date Sales for every calendar day."""
    wide = evaluate_time(load_model(spark, root), ["Sales"], ["PY QTD"], cells=["Date"])
    return _renamed(wide, ["Date"], {"Sales|PY QTD": "SalesPYQTD"}, {})


TIME_PY_QTD_SQL = f"""
WITH {_DAILY}, {_SHIFTED}
SELECT s."Date", sum(d.s)::BIGINT AS SalesPYQTD
FROM s JOIN d ON d.day BETWEEN date_trunc('quarter', s.p)::DATE AND s.p
GROUP BY 1
"""

_MONTH_CUR_PY = f"""
WITH {_DAILY}, m AS (SELECT DISTINCT Monthly FROM calendar_days),
cur AS (SELECT date_trunc('month', day)::DATE AS Monthly, sum(n) AS n, sum(s) AS s, sum(k) AS k FROM d GROUP BY 1),
py AS (SELECT m.Monthly, sum(d.n) AS n, sum(d.s) AS s, sum(d.k) AS k FROM m
       JOIN d ON date_trunc('month', d.day)::DATE = (m.Monthly - INTERVAL 1 YEAR)::DATE GROUP BY 1),
x AS (SELECT coalesce(cur.Monthly, py.Monthly) AS Monthly,
             cur.n AS cn, cur.s AS cs, cur.k AS ck, py.n AS pn, py.s AS ps, py.k AS pk
      FROM cur FULL JOIN py ON cur.Monthly = py.Monthly)
"""


def _minus(a: str, b: str) -> str:
    return f"CASE WHEN {a} IS NULL AND {b} IS NULL THEN NULL ELSE coalesce({a}, 0) - coalesce({b}, 0) END"


def _margin(s: str, k: str) -> str:
    return f"CASE WHEN coalesce({s}, 0) = 0 THEN NULL ELSE ({_minus(s, k)}) / {s}::DOUBLE END"


@job
def time_yoy(spark: SparkSession, root: str) -> DataFrame:
    """Each month's Orders, Sales and Profit Margin minus the same month a year earlier."""
    wide = evaluate_time(
        load_model(spark, root), ["Orders", "Sales", ("Profit Margin", "ProfitMargin")], ["YOY"], cells=["Monthly"]
    )
    return _renamed(
        wide, ["Monthly"],
        {"Orders|YOY": "OrdersYOY", "Sales|YOY": "SalesYOY", "ProfitMargin|YOY": "ProfitMarginYOY"},
        {"ProfitMarginYOY": "double"},
    )


TIME_YOY_SQL = _MONTH_CUR_PY + f"""
SELECT Monthly, ({_minus("cn", "pn")})::BIGINT AS OrdersYOY, ({_minus("cs", "ps")})::BIGINT AS SalesYOY,
       {_minus(_margin("cs", "ck"), _margin("ps", "pk"))} AS ProfitMarginYOY
FROM x
"""


@job
def time_yoy_pct(spark: SparkSession, root: str) -> DataFrame:
    """Each month's change against the same month a year earlier, relative to it."""
    wide = evaluate_time(load_model(spark, root), ["Orders", "Sales"], ["YOY%"], cells=["Monthly"])
    return _renamed(
        wide, ["Monthly"], {"Orders|YOY%": "OrdersYOYPct", "Sales|YOY%": "SalesYOYPct"},
        {"OrdersYOYPct": "double", "SalesYOYPct": "double"},
    )


TIME_YOY_PCT_SQL = _MONTH_CUR_PY + f"""
SELECT Monthly,
       CASE WHEN coalesce(pn, 0) = 0 THEN NULL ELSE ({_minus("cn", "pn")}) / pn::DOUBLE END AS OrdersYOYPct,
       CASE WHEN coalesce(ps, 0) = 0 THEN NULL ELSE ({_minus("cs", "ps")}) / ps::DOUBLE END AS SalesYOYPct
FROM x
"""


@job
def time_all_items(spark: SparkSession, root: str) -> DataFrame:
    """All eight measures under all nine time items per calendar month.

    ``clean_fact`` optionally names a cleaned fact to read instead of the landed one.
    """
    model = load_model(spark, root)
    wide = evaluate_time(model, ALL_MEASURES, ALL_ITEMS, cells=["Monthly"], include_orphans=True)
    return to_long(wide, ["Monthly"], [alias for _, alias in ALL_MEASURES], ALL_ITEMS)


@job
def time_all_items_daily(spark: SparkSession, root: str) -> DataFrame:
    """Sales and Profit Margin under all nine time items for every calendar day."""
    model = load_model(spark, root)
    wide = evaluate_time(model, ["Sales", ("Profit Margin", "ProfitMargin")], ALL_ITEMS, cells=["Date"])
    return to_long(wide, ["Date"], ["Sales", "ProfitMargin"], ALL_ITEMS)


@job
def time_all_items_yearly(spark: SparkSession, root: str) -> DataFrame:
    """Sales and Profit Margin under all nine time items per calendar year."""
    model = load_model(spark, root)
    wide = evaluate_time(model, ["Sales", ("Profit Margin", "ProfitMargin")], ALL_ITEMS, cells=["Year"])
    return to_long(wide, ["Year"], ["Sales", "ProfitMargin"], ALL_ITEMS)


@job
def time_items_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Sales current, prior year, change and year-to-date per month and country."""
    model = load_model(spark, root)
    wide = evaluate_time(model, ["Sales"], ["Current", "PY", "YOY", "YTD"], cells=["Monthly"], by=["Country"])
    return _renamed(
        wide, ["Monthly", "Country"],
        {"Sales|Current": "SalesCurrent", "Sales|PY": "SalesPY", "Sales|YOY": "SalesYOY", "Sales|YTD": "SalesYTD"},
        {},
    )


@job
def time_items_date_filter(spark: SparkSession, root: str, weekdays: tuple = (1, 7)) -> DataFrame:
    """Time items under a weekday filter: date sets replace it; to-date items
    anchor on the last visible day."""
    model = load_model(spark, root)
    wide = evaluate_time(
        model, ["Sales"], ["Current", "YTD", "PY"], cells=["Monthly"],
        date_filter=F.col("DayOfWeekNum").isin(list(weekdays)),
    )
    return _renamed(
        wide, ["Monthly"], {"Sales|Current": "SalesCurrent", "Sales|YTD": "SalesYTD", "Sales|PY": "SalesPY"}, {}
    )


@job
def pinned_time_item(spark: SparkSession, root: str, year: int = 2022) -> DataFrame:
    """Sales YOY per country for one year; the prior year is read despite the filter."""
    model = load_model(spark, root)
    wide = evaluate_time(
        model, ["Sales"], ["Current", "PY", "YOY"], cells=[], by=["Country"],
        date_filter=F.col("Year") == F.lit(year),
    )
    return _renamed(
        wide, ["Country"], {"Sales|Current": "SalesCurrent", "Sales|PY": "SalesPY", "Sales|YOY": "SalesYOY"}, {}
    )


PINNED_TIME_ITEM_SQL = f"""
WITH {_FACTS},
x AS (SELECT g.Country, c."Year", f.Sales FROM f JOIN calendar_days c ON f.DateID = c.DateID
      LEFT JOIN geo_areas g ON f.GeoID = g.GeoID WHERE c."Year" IN (2021, 2022))
SELECT Country, sum(Sales) FILTER (WHERE "Year" = 2022)::BIGINT AS SalesCurrent,
       sum(Sales) FILTER (WHERE "Year" = 2021)::BIGINT AS SalesPY,
       ({_minus('sum(Sales) FILTER (WHERE "Year" = 2022)', 'sum(Sales) FILTER (WHERE "Year" = 2021)')})::BIGINT AS SalesYOY
FROM x GROUP BY 1
"""

# A user-defined item: prior-year year-to-date (shift first, then accumulate).
PY_YTD = TimeItem("PY YTD", 10, dates=lambda s, v: s.to_date(s.prior_year(v), "year"))


@job
def custom_time_item(spark: SparkSession, root: str) -> DataFrame:
    """The user item PY YTD for Sales and Orders per month."""
    wide = evaluate_time(load_model(spark, root), ["Orders", "Sales"], [PY_YTD], cells=["Monthly"])
    return _renamed(wide, ["Monthly"], {"Orders|PY YTD": "OrdersPYYTD", "Sales|PY YTD": "SalesPYYTD"}, {})


CUSTOM_TIME_ITEM_SQL = f"""
WITH {_DAILY}, m AS (SELECT DISTINCT Monthly, EndOfMonth FROM calendar_days)
SELECT m.Monthly, sum(d.n)::BIGINT AS OrdersPYYTD, sum(d.s)::BIGINT AS SalesPYYTD
FROM m JOIN d ON d.day BETWEEN (date_trunc('year', m.Monthly) - INTERVAL 1 YEAR)::DATE
               AND last_day((m.Monthly - INTERVAL 1 YEAR)::DATE)
GROUP BY 1
"""


def trailing_item(days: int) -> TimeItem:
    """A user item over the ``days`` calendar days ending on the cell's anchor."""
    return TimeItem(f"Last{days}", 20, dates=lambda s, v: s.trailing(v, days))


@job
def time_arbitrary_dates(spark: SparkSession, root: str, window: int = 28) -> DataFrame:
    """Trailing-window Sales and Orders for every calendar day (overlapping sets)."""
    it = trailing_item(window)
    wide = evaluate_time(load_model(spark, root), ["Orders", "Sales"], [it], cells=["Date"])
    return _renamed(wide, ["Date"], {f"Orders|{it.name}": "Orders28", f"Sales|{it.name}": "Sales28"}, {})


TIME_ARBITRARY_DATES_SQL = f"""
WITH {_DAILY}
SELECT c."Date", sum(d.n)::BIGINT AS Orders28, sum(d.s)::BIGINT AS Sales28
FROM calendar_days c JOIN d ON d.day BETWEEN c."Date" - 27 AND c."Date"
GROUP BY 1
"""


@job
def category_ytd_report(spark: SparkSession, root: str) -> DataFrame:
    """Year-to-date Sales, Profit and Profit Margin per month and product category."""
    model = load_model(spark, root)
    wide = evaluate_time(
        model, ["Sales", "Profit", ("Profit Margin", "ProfitMargin")], ["YTD"], cells=["Monthly"],
        by=["ProductCategory"],
    )
    return _renamed(
        wide, ["Monthly", "ProductCategory"],
        {"Sales|YTD": "SalesYTD", "Profit|YTD": "ProfitYTD", "ProfitMargin|YTD": "ProfitMarginYTD"},
        {"ProfitMarginYTD": "double"},
    )


@job
def monthly_report(spark: SparkSession, root: str) -> DataFrame:
    """Formatted monthly Sales in calendar order: current, prior year, change, relative change."""
    model = load_model(spark, root)
    calendar = model.table(model.date_table)
    wide = evaluate_time(model, ["Sales"], ["Current", "PY", "YOY", "YOY%"], cells=["Monthly", "MonthYear"])
    position = month_position(F.col("Monthly"), calendar.select(F.min("Monthly")).scalar())
    return wide.select(
        "MonthYear",
        position.alias("sort_order"),
        F.col("`Sales|Current`").alias("Sales"),
        F.col("`Sales|PY`").alias("SalesPY"),
        F.col("`Sales|YOY`").alias("SalesYOY"),
        F.col("`Sales|YOY%`").alias("SalesYOYPct"),
        format_scaled_currency(F.col("`Sales|Current`")).alias("SalesText"),
        format_yoy_percent(F.col("`Sales|YOY%`")).alias("YOYPctText"),
    )


@job
def format_time_items(spark: SparkSession, root: str) -> DataFrame:
    """Sales under every time item per month with each item's display text."""
    model = load_model(spark, root)
    wide = evaluate_time(model, ["Sales"], ALL_ITEMS, cells=["Monthly"], include_orphans=True)
    long = to_long(wide, ["Monthly"], ["Sales"], ALL_ITEMS)
    text = F.when(F.col("item") == "YOY%", format_yoy_percent(F.col("Sales"))).otherwise(
        format_scaled_currency(F.col("Sales"))
    )
    return long.withColumn("SalesText", text)


# ------------------------------------------------------------- SQL checks
# Each item of a cell as a day range [low, high] over SQL columns of the cell.
def _item_ranges(first: str, last: str, whole_months: bool) -> dict[str, tuple[str, str]]:
    py_first = f"({first} - INTERVAL 1 YEAR)::DATE"
    py_last = f"last_day(({last} - INTERVAL 1 YEAR)::DATE)" if whole_months else f"({last} - INTERVAL 1 YEAR)::DATE"
    return {
        "Current": (first, last),
        "MTD": (f"date_trunc('month', {last})::DATE", last),
        "QTD": (f"date_trunc('quarter', {last})::DATE", last),
        "YTD": (f"date_trunc('year', {last})::DATE", last),
        "PY": (py_first, py_last),
        "PY MTD": (f"date_trunc('month', {py_last})::DATE", py_last),
        "PY QTD": (f"date_trunc('quarter', {py_last})::DATE", py_last),
    }


_MEASURE_SQL = {
    "Orders": lambda n, s, k: n,
    "Sales": lambda n, s, k: s,
    "Costs": lambda n, s, k: k,
    "Profit": lambda n, s, k: _minus(s, k),
    "ProfitMargin": lambda n, s, k: f"CASE WHEN coalesce({s}, 0) = 0 THEN NULL ELSE ({_minus(s, k)}) / {s}::DOUBLE END",
    "AvgProfitPerOrder": lambda n, s, k: f"CASE WHEN coalesce({n}, 0) = 0 THEN 0.0 ELSE ({_minus(s, k)}) / {n}::DOUBLE END",
    "AvgSalesPerOrder": lambda n, s, k: f"CASE WHEN coalesce({n}, 0) = 0 THEN 0.0 ELSE {s} / {n}::DOUBLE END",
    "AvgCostsPerOrder": lambda n, s, k: f"CASE WHEN coalesce({n}, 0) = 0 THEN 0.0 ELSE {k} / {n}::DOUBLE END",
}


def _all_items_sql(
    cells: str, key: str, first: str, last: str, measures: list[str], orphans: bool, whole_months: bool = True
) -> str:
    """All nine items per cell as date-range predicates over day-level facts.

    ``cells`` is a query with one row per cell: ``key`` and its first and last day.
    Item values are picked per (cell, item) and combined; a cell has rows when
    any of its ranges holds a fact.
    """
    ranges = _item_ranges(f"cells.{first}", f"cells.{last}", whole_months)
    per = " UNION ALL ".join(
        f"SELECT cells.{key} AS cell, '{item}' AS item, sum(d.n) AS n, sum(d.s) AS s, sum(d.k) AS k "
        f"FROM cells JOIN d ON d.day BETWEEN {lo} AND {hi} GROUP BY 1"
        for item, (lo, hi) in ranges.items()
    )
    if orphans:
        per += (
            " UNION ALL SELECT NULL, 'Current', count(*), sum(f.Sales), sum(f.Costs) FROM f "
            "WHERE f.DateID IS NULL OR f.DateID NOT IN (SELECT DateID FROM calendar_days) HAVING count(*) > 0"
        )
    idx = {item: i for i, item in enumerate(ranges)}
    cols = ", ".join(
        f"max(p.{v}) FILTER (WHERE p.item = '{item}') AS {v}{i}" for item, i in idx.items() for v in "nsk"
    )
    values = {}
    for m in measures:
        for item, i in idx.items():
            values[(m, item)] = _MEASURE_SQL[m](f"n{i}", f"s{i}", f"k{i}")
        values[(m, "YOY")] = _minus(values[(m, "Current")], values[(m, "PY")])
        values[(m, "YOY%")] = (
            f"CASE WHEN coalesce({values[(m, 'PY')]}, 0) = 0 THEN NULL "
            f"ELSE ({values[(m, 'YOY')]}) / ({values[(m, 'PY')]})::DOUBLE END"
        )
    items = list(idx) + ["YOY", "YOY%"]
    selects = " UNION ALL ".join(
        f"SELECT cell AS {key}, '{item}' AS item, {o} AS ordinal, "
        + ", ".join(f"({values[(m, item)]})::DOUBLE AS {m}" for m in measures)
        + " FROM w"
        for o, item in enumerate(items, start=1)
    )
    return (
        f"WITH {_DAILY}, cells AS ({cells}), p AS ({per}), "
        f"w AS (SELECT p.cell, {cols} FROM p GROUP BY p.cell) {selects}"
    )


TIME_ALL_ITEMS_SQL = _all_items_sql(
    "SELECT DISTINCT Monthly, EndOfMonth FROM calendar_days", "Monthly", "Monthly", "EndOfMonth",
    list(_MEASURE_SQL), orphans=True,
)

TIME_ALL_ITEMS_YEARLY_SQL = _all_items_sql(
    'SELECT "Year", min("Date") AS lo, max("Date") AS hi FROM calendar_days GROUP BY 1', '"Year"', "lo", "hi",
    ["Sales", "ProfitMargin"], orphans=False,
)

TIME_ALL_ITEMS_DAILY_SQL = _all_items_sql(
    'SELECT "Date", "Date" AS lo, "Date" AS hi FROM calendar_days', '"Date"', "lo", "hi",
    ["Sales", "ProfitMargin"], orphans=False, whole_months=False,
)

TIME_CURRENT_SQL = f"""
WITH {_FACTS}
SELECT c.Monthly, count(*)::BIGINT AS Orders, sum(f.Sales)::BIGINT AS Sales
FROM f LEFT JOIN calendar_days c ON f.DateID = c.DateID GROUP BY 1
"""


def _by_key_sql(attr_sql: str, join_sql: str, alias: str, outputs: str, with_py: bool) -> str:
    py = (
        f", py AS (SELECT m.Monthly, x.{alias}, sum(x.s) AS s, sum(x.k) AS k FROM m JOIN x "
        f"ON date_trunc('month', x.day)::DATE = (m.Monthly - INTERVAL 1 YEAR)::DATE GROUP BY 1, 2)"
        if with_py else ""
    )
    py_keys = f" UNION SELECT Monthly, {alias} FROM py" if with_py else ""
    py_join = (
        f" LEFT JOIN py ON py.Monthly = keys.Monthly AND py.{alias} IS NOT DISTINCT FROM keys.{alias}"
        if with_py else ""
    )
    return f"""
WITH {_FACTS},
x AS (SELECT c."Date" AS day, {attr_sql} AS {alias}, sum(f.Sales) AS s, sum(f.Costs) AS k
      FROM f JOIN calendar_days c ON f.DateID = c.DateID {join_sql} GROUP BY 1, 2),
m AS (SELECT DISTINCT Monthly, EndOfMonth FROM calendar_days),
cur AS (SELECT date_trunc('month', day)::DATE AS Monthly, {alias}, sum(s) AS s, sum(k) AS k FROM x GROUP BY 1, 2),
ytd AS (SELECT m.Monthly, x.{alias}, sum(x.s) AS s, sum(x.k) AS k FROM m
        JOIN x ON x.day BETWEEN date_trunc('year', m.Monthly)::DATE AND m.EndOfMonth GROUP BY 1, 2){py},
keys AS (SELECT Monthly, {alias} FROM cur UNION SELECT Monthly, {alias} FROM ytd{py_keys})
SELECT keys.Monthly, keys.{alias}, {outputs}
FROM keys
LEFT JOIN cur ON cur.Monthly = keys.Monthly AND cur.{alias} IS NOT DISTINCT FROM keys.{alias}
LEFT JOIN ytd ON ytd.Monthly = keys.Monthly AND ytd.{alias} IS NOT DISTINCT FROM keys.{alias}{py_join}
"""


TIME_ITEMS_BY_COUNTRY_SQL = _by_key_sql(
    "g.Country", "LEFT JOIN geo_areas g ON f.GeoID = g.GeoID", "Country",
    f"cur.s::BIGINT AS SalesCurrent, py.s::BIGINT AS SalesPY, ({_minus('cur.s', 'py.s')})::BIGINT AS SalesYOY, "
    "ytd.s::BIGINT AS SalesYTD",
    with_py=True,
)

CATEGORY_YTD_REPORT_SQL = _by_key_sql(
    "p.ProductCategory", "LEFT JOIN product_categories p ON f.ProductCategoryID = p.ProductCategoryID",
    "ProductCategory",
    f"ytd.s::BIGINT AS SalesYTD, ({_minus('ytd.s', 'ytd.k')})::BIGINT AS ProfitYTD, "
    f"CASE WHEN coalesce(ytd.s, 0) = 0 THEN NULL ELSE ({_minus('ytd.s', 'ytd.k')}) / ytd.s::DOUBLE END AS ProfitMarginYTD",
    with_py=False,
).replace("keys AS (SELECT Monthly, ProductCategory FROM cur UNION SELECT Monthly, ProductCategory FROM ytd)",
          "keys AS (SELECT Monthly, ProductCategory FROM ytd)")

def _visible_sets_sql(cell: str, where: str, outputs: str) -> str:
    """Current, YTD and PY of cells given by a calendar column and visible days."""
    return f"""
WITH {_DAILY},
v AS (SELECT {cell} AS cell, "Date" FROM calendar_days WHERE {where}),
a AS (SELECT cell, max("Date") AS a FROM v GROUP BY 1),
shifted AS (SELECT v.cell, (v."Date" - INTERVAL 1 YEAR)::DATE AS p FROM v
            UNION
            SELECT v.cell, last_day((v."Date" - INTERVAL 1 YEAR)::DATE) FROM v
            WHERE v."Date" = last_day(v."Date")
              AND EXISTS (SELECT 1 FROM v AS w WHERE w.cell = v.cell AND w."Date" = v."Date" - 1)),
cur AS (SELECT v.cell, sum(d.s) AS s FROM v JOIN d ON d.day = v."Date" GROUP BY 1),
ytd AS (SELECT a.cell, sum(d.s) AS s FROM a JOIN d ON d.day BETWEEN date_trunc('year', a.a)::DATE AND a.a GROUP BY 1),
py AS (SELECT shifted.cell, sum(d.s) AS s FROM shifted JOIN d ON d.day = shifted.p GROUP BY 1),
keys AS (SELECT cell FROM cur UNION SELECT cell FROM ytd UNION SELECT cell FROM py)
SELECT keys.cell AS {cell}, {outputs}
FROM keys LEFT JOIN cur USING (cell) LEFT JOIN ytd USING (cell) LEFT JOIN py USING (cell)
"""


TIME_ITEMS_DATE_FILTER_SQL = _visible_sets_sql(
    "Monthly", "DayOfWeekNum IN (1, 7)",
    "cur.s::BIGINT AS SalesCurrent, ytd.s::BIGINT AS SalesYTD, py.s::BIGINT AS SalesPY",
)


@job
def time_items_weekly(spark: SparkSession, root: str) -> DataFrame:
    """Sales current, prior year, change and year-to-date per Monday-based week.

    Weeks are the calendar's WeeklyStartMon cells; a week's prior year is its
    days one year earlier, and its year-to-date runs from 1 January of its
    last day's year.
    """
    model = load_model(spark, root)
    wide = evaluate_time(model, ["Sales"], ["Current", "PY", "YOY", "YTD"], cells=["WeeklyStartMon"])
    return _renamed(
        wide, ["WeeklyStartMon"],
        {"Sales|Current": "SalesCurrent", "Sales|PY": "SalesPY", "Sales|YOY": "SalesYOY", "Sales|YTD": "SalesYTD"},
        {},
    )


TIME_ITEMS_WEEKLY_SQL = _visible_sets_sql(
    "WeeklyStartMon", "TRUE",
    f"cur.s::BIGINT AS SalesCurrent, py.s::BIGINT AS SalesPY, ({_minus('cur.s', 'py.s')})::BIGINT AS SalesYOY, "
    "ytd.s::BIGINT AS SalesYTD",
)

# The field parameter's choices, in order, and their measures.
PICKED_MEASURES = ["Orders", "Sales", "Costs", "Profit"]


@job
def field_parameter_time_items(spark: SparkSession, root: str) -> DataFrame:
    """The field parameter's measures under every time item per month.

    One row per (Monthly, label, item) with both ordinals and the value; the
    null month holds facts without a calendar day (Current only).
    """
    model = load_model(spark, root)
    wide = evaluate_time(model, PICKED_MEASURES, ALL_ITEMS, cells=["Monthly"], include_orphans=True)
    structs = []
    for lo, label in enumerate(PICKED_MEASURES, start=1):
        for it in TIME_ITEMS:
            structs.append(
                f"struct('{label}' AS label, {lo} AS label_ordinal, '{it.name}' AS item, {it.ordinal} AS item_ordinal, "
                f"CAST(`{label}|{it.name}` AS DOUBLE) AS value)"
            )
    return wide.select("Monthly", F.expr("inline(array(" + ", ".join(structs) + "))"))


FIELD_PARAMETER_TIME_ITEMS_SQL = (
    "WITH x AS ("
    + _all_items_sql(
        "SELECT DISTINCT Monthly, EndOfMonth FROM calendar_days", "Monthly", "Monthly", "EndOfMonth",
        PICKED_MEASURES, orphans=True,
    )
    + ") "
    + " UNION ALL ".join(
        f"SELECT Monthly, '{m}' AS label, {i} AS label_ordinal, item, ordinal AS item_ordinal, {m} AS value FROM x"
        for i, m in enumerate(PICKED_MEASURES, start=1)
    )
)


# Week-to-date sets: the days of the anchor's week, Sunday to Saturday, through the anchor.
WEEK_TO_DATE = [
    TimeItem("WTD", 10, dates=lambda s, v: s.week_to_date(v)),
    TimeItem("PY WTD", 11, dates=lambda s, v: s.week_to_date(s.prior_year(v))),
]


@job
def time_items_week_to_date(spark: SparkSession, root: str) -> DataFrame:
    """Week-to-date Sales of every calendar day, and the same a year earlier.

    A week goes on across a year start.  The prior-year set shifts the day
    first and then takes the week of the shifted day.
    """
    wide = evaluate_time(load_model(spark, root), ["Sales"], WEEK_TO_DATE, cells=["Date"])
    return _renamed(wide, ["Date"], {"Sales|WTD": "SalesWTD", "Sales|PY WTD": "SalesPYWTD"}, {})


TIME_ITEMS_WEEK_TO_DATE_SQL = f"""
WITH {_DAILY}, {_SHIFTED},
w AS (SELECT a."Date" AS anchor, b."Date" AS day FROM calendar_days a
      JOIN calendar_days b ON a.WeeklyStartMon = b.WeeklyStartMon AND b."Date" <= a."Date"),
cur AS (SELECT w.anchor AS "Date", sum(d.s) AS s FROM w JOIN d USING (day) GROUP BY 1),
py AS (SELECT s."Date", sum(d.s) AS s FROM s JOIN w ON w.anchor = s.p JOIN d USING (day) GROUP BY 1)
SELECT "Date", cur.s::BIGINT AS SalesWTD, py.s::BIGINT AS SalesPYWTD FROM cur FULL JOIN py USING ("Date")
"""


@job
def restated_months(spark: SparkSession, root: str, closing_days: int = 5) -> DataFrame:
    """Each month's Sales and YOY% as known when it closed, beside today's.

    A month closes ``closing_days`` days after its last day.  Facts are summed
    per month once, with sums over those landed by the month's own close and by
    the close a year later, where they are the prior year of another month.
    """
    model = load_model(spark, root)
    calendar = model.table(model.date_table)
    days = calendar.select("DateID", "Monthly")
    closes = lambda months: F.date_add(F.add_months("Monthly", months), closing_days - 1).cast("timestamp_ntz")
    late = F.col("loaded_at") >= closes(1)
    monthly = model.facts(["DateID", "Sales", "loaded_at"]).join(days, "DateID").groupBy("Monthly").agg(
        F.sum(F.col("Sales").cast("bigint")).alias("now"),
        F.sum(F.when(~late, F.col("Sales").cast("bigint"))).alias("closed"),
        F.sum(F.when(F.col("loaded_at") < closes(13), F.col("Sales").cast("bigint"))).alias("closed_later"),
        F.count_if(late).alias("late"),
    )
    own = F.struct("Monthly", "now", "closed", "late", *(F.lit(None).cast("bigint").alias(c) for c in ("py", "py_closed")))
    next_year = F.struct(
        F.add_months("Monthly", 12).alias("Monthly"), *(F.lit(None).cast("bigint").alias(c) for c in ("now", "closed", "late")),
        F.col("now").alias("py"), F.col("closed_later").alias("py_closed"),
    )
    rows = monthly.select(F.inline(F.array(own, next_year))).join(days.select("Monthly"), "Monthly", "left_semi")
    sums = rows.groupBy("Monthly").agg(*(F.sum(c).alias(c) for c in ("now", "closed", "late", "py", "py_closed")))
    change = lambda now, before: safe_divide(blank_minus(F.col(now), F.col(before)), F.col(before))
    return sums.select(
        "Monthly", F.col("now").alias("Sales"), F.col("closed").alias("SalesAtClose"),
        blank_minus(F.col("now"), F.col("closed")).alias("SalesRestated"),
        F.coalesce("late", F.lit(0)).alias("LateOrders"),
        change("now", "py").alias("SalesYOYPct"), change("closed", "py_closed").alias("SalesYOYPctAtClose"),
    )


RESTATED_MONTHS_SQL = """
WITH f AS (SELECT DISTINCT c.Monthly AS m, f.id, f.Sales, f.loaded_at FROM order_facts f JOIN calendar_days c USING (DateID)),
m AS (SELECT DISTINCT Monthly, Monthly + INTERVAL 1 MONTH + INTERVAL 4 DAY AS close FROM calendar_days),
x AS (SELECT m.Monthly, count(*) AS n,
             sum(Sales) FILTER (WHERE f.m = m.Monthly) AS s,
             sum(Sales) FILTER (WHERE f.m = m.Monthly AND loaded_at < close) AS sc,
             sum(Sales) FILTER (WHERE f.m < m.Monthly) AS p,
             sum(Sales) FILTER (WHERE f.m < m.Monthly AND loaded_at < close) AS pc,
             count(*) FILTER (WHERE f.m = m.Monthly AND loaded_at >= close) AS late
      FROM m JOIN f ON f.m IN (m.Monthly, (m.Monthly - INTERVAL 1 YEAR)::DATE) GROUP BY 1)
SELECT Monthly, s::BIGINT AS Sales, sc::BIGINT AS SalesAtClose,
       (CASE WHEN s IS NULL AND sc IS NULL THEN NULL ELSE coalesce(s, 0) - coalesce(sc, 0) END)::BIGINT AS SalesRestated,
       late::BIGINT AS LateOrders,
       (coalesce(s, 0) - p) / nullif(p, 0)::DOUBLE AS SalesYOYPct,
       (coalesce(sc, 0) - pc) / nullif(pc, 0)::DOUBLE AS SalesYOYPctAtClose
FROM x
"""


@job
def hierarchy_time_items(spark: SparkSession, root: str) -> DataFrame:
    """The Calendar hierarchy (Year > Month > Date) under time items.

    Levels: 0 per day, 1 per month, 2 per year, 3 over all calendar days.
    Each cell's sets anchor on its own last day: a year's YTD is the year, the
    total's YTD is the last calendar year.  Only facts with a calendar day
    belong to a date set.
    """
    model = load_model(spark, root)
    wide = evaluate_time(
        model, ["Sales", ("Profit Margin", "ProfitMargin")], ["Current", "YTD", "PY", "YOY"],
        cells=["Year", "Month", "Date"], rollup=True,
    )
    return wide.select(
        "Year", "Month", "Date", F.col("level").cast("int"),
        *[F.col(f"`Sales|{i}`").cast("bigint").alias(f"Sales{i}") for i in ["Current", "YTD", "PY", "YOY"]],
        F.col("`ProfitMargin|Current`").alias("ProfitMarginCurrent"),
        F.col("`ProfitMargin|YTD`").alias("ProfitMarginYTD"),
    )


def _level_cells_sql() -> str:
    py_lo = "(min(\"Date\") - INTERVAL 1 YEAR)::DATE"
    py_hi = "last_day((max(\"Date\") - INTERVAL 1 YEAR)::DATE)"
    return f"""
  SELECT "Year", "Month", "Date", 0 AS level, "Date" AS lo, "Date" AS hi,
         ("Date" - INTERVAL 1 YEAR)::DATE AS plo, ("Date" - INTERVAL 1 YEAR)::DATE AS phi FROM calendar_days
  UNION ALL SELECT "Year", "Month", NULL, 1, min("Date"), max("Date"), {py_lo}, {py_hi} FROM calendar_days GROUP BY 1, 2
  UNION ALL SELECT "Year", NULL, NULL, 2, min("Date"), max("Date"), {py_lo}, {py_hi} FROM calendar_days GROUP BY 1
  UNION ALL SELECT NULL, NULL, NULL, 3, min("Date"), max("Date"), {py_lo}, {py_hi} FROM calendar_days"""


HIERARCHY_TIME_ITEMS_SQL = f"""
WITH {_DAILY},
c AS ({_level_cells_sql()}),
x AS (
  SELECT c."Year", c."Month", c."Date", c.level,
         (SELECT sum(s) FROM d WHERE day BETWEEN c.lo AND c.hi) AS cs,
         (SELECT sum(k) FROM d WHERE day BETWEEN c.lo AND c.hi) AS ck,
         (SELECT count(*) FROM d WHERE day BETWEEN c.lo AND c.hi) AS cn,
         (SELECT sum(s) FROM d WHERE day BETWEEN date_trunc('year', c.hi)::DATE AND c.hi) AS ys,
         (SELECT sum(k) FROM d WHERE day BETWEEN date_trunc('year', c.hi)::DATE AND c.hi) AS yk,
         (SELECT count(*) FROM d WHERE day BETWEEN date_trunc('year', c.hi)::DATE AND c.hi) AS yn,
         (SELECT sum(s) FROM d WHERE day BETWEEN c.plo AND c.phi) AS ps,
         (SELECT count(*) FROM d WHERE day BETWEEN c.plo AND c.phi) AS pn
  FROM c)
SELECT "Year", "Month", "Date", level,
       cs::BIGINT AS SalesCurrent, ys::BIGINT AS SalesYTD, ps::BIGINT AS SalesPY,
       ({_minus("cs", "ps")})::BIGINT AS SalesYOY,
       {_margin("cs", "ck")} AS ProfitMarginCurrent, {_margin("ys", "yk")} AS ProfitMarginYTD
FROM x WHERE cn + yn + pn > 0
"""
