"""Jobs over a shop's own tables: orders, their lines, and customers with their regions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmetrics.operators.measures import Divide, DistinctCount, Measure, MeasureSet, Ref, SumOf
from starmetrics.operators.to_date import to_date_sums
from starmetrics.plans.model import Relationship, StarModel
from starmetrics.plans.timecalc import TIME_ITEMS, evaluate_time, to_long
from starmetrics.registry import job
from starmetrics.sources.generate import calendar_table

CUSTOMER_MEASURES = [
    Measure("ActiveCustomers", DistinctCount("o_custkey"), description="Customers with an order."),
    Measure("OrderValue", SumOf("o_totalprice"), description="Total price of the orders."),
    Measure("ValuePerCustomer", Divide(Ref("OrderValue"), Ref("ActiveCustomers")), description="Order value per active customer."),
]


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def orders_model(orders: DataFrame, measures: list[Measure] = CUSTOMER_MEASURES) -> StarModel:
    """A model over ``orders`` and a calendar of the years that have any. Each row is one fact."""
    spark = orders.sparkSession
    first, last = orders.agg(F.min(F.year("o_orderdate")), F.max(F.year("o_orderdate"))).first()
    calendar = calendar_table(spark, f"{first or 1970}-01-01", f"{last or 1970}-12-31")
    dated = orders.withColumn("OrderDay", F.to_date("o_orderdate"))
    return StarModel(
        {"orders": dated, "calendar_days": calendar},
        "orders",
        [Relationship("orders", "OrderDay", "calendar_days", "Date")],
        MeasureSet(measures),
        id_column="o_orderkey",
        unique_facts=True,
    )


@job
def customer_time_items(spark: SparkSession, root: str) -> DataFrame:
    """Active customers and order value per active customer under all nine time items, per month."""
    names = ["ActiveCustomers", "ValuePerCustomer"]
    wide = evaluate_time(orders_model(read(spark, root, "orders")), names, TIME_ITEMS, cells=["Monthly"])
    return to_long(wide, ["Monthly"], names, TIME_ITEMS)


CUSTOMER_TIME_ITEMS_SQL = """
WITH f AS (SELECT o_orderdate::DATE AS day, o_custkey AS c, o_totalprice AS v FROM orders WHERE o_orderdate IS NOT NULL),
m AS (SELECT unnest(generate_series(date_trunc('year', min(day)), date_trunc('year', max(day)) + INTERVAL 11 MONTH, INTERVAL 1 MONTH))::DATE AS Monthly FROM f),
s AS (
  SELECT Monthly, item, ordinal, date_trunc(unit, (Monthly - back)::DATE)::DATE AS low, last_day((Monthly - back)::DATE) AS high
  FROM m, (VALUES ('Current', 1, 'month', INTERVAL 0 YEAR), ('MTD', 2, 'month', INTERVAL 0 YEAR), ('QTD', 3, 'quarter', INTERVAL 0 YEAR),
                  ('YTD', 4, 'year', INTERVAL 0 YEAR), ('PY', 5, 'month', INTERVAL 1 YEAR), ('PY MTD', 6, 'month', INTERVAL 1 YEAR),
                  ('PY QTD', 7, 'quarter', INTERVAL 1 YEAR)) AS i(item, ordinal, unit, back)
),
v AS (
  SELECT Monthly, item, ordinal, CASE WHEN count(day) > 0 THEN count(DISTINCT c) END::DOUBLE AS a, sum(v) / nullif(count(DISTINCT c), 0) AS p
  FROM s LEFT JOIN f ON day BETWEEN low AND high GROUP BY ALL
),
held AS (SELECT Monthly FROM v GROUP BY 1 HAVING count(a) > 0),
y AS (
  SELECT n.Monthly, n.a, n.p, b.a AS pa, b.p AS pp,
         CASE WHEN n.a IS NOT NULL OR b.a IS NOT NULL THEN coalesce(n.a, 0) - coalesce(b.a, 0) END AS da,
         CASE WHEN n.p IS NOT NULL OR b.p IS NOT NULL THEN coalesce(n.p, 0) - coalesce(b.p, 0) END AS dp
  FROM v n JOIN v b ON n.Monthly = b.Monthly AND n.item = 'Current' AND b.item = 'PY'
)
SELECT Monthly, item, ordinal, a AS ActiveCustomers, p AS ValuePerCustomer FROM v WHERE Monthly IN (FROM held)
UNION ALL SELECT Monthly, 'YOY', 8, da, dp FROM y WHERE Monthly IN (FROM held)
UNION ALL SELECT Monthly, 'YOY%', 9, da / nullif(pa, 0), dp / nullif(pp, 0) FROM y WHERE Monthly IN (FROM held)
"""


@job
def customer_value_to_date(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's order value to date on every day they ordered, beside the year before."""
    orders = read(spark, root, "orders").where("o_custkey is not null and o_orderdate is not null")
    return to_date_sums(orders.withColumn("OrderDay", F.to_date("o_orderdate")), ["o_custkey"], "OrderDay", {"Value": "o_totalprice"})


CUSTOMER_VALUE_TO_DATE_SQL = """
WITH f AS (
  SELECT o_custkey, o_orderdate::DATE AS OrderDay, sum(o_totalprice) AS v FROM orders
  WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL GROUP BY ALL
)
SELECT a.o_custkey, a.OrderDay,
  sum(b.v) FILTER (b.OrderDay BETWEEN date_trunc('month', a.OrderDay) AND a.OrderDay) AS ValueMTD,
  sum(b.v) FILTER (b.OrderDay BETWEEN date_trunc('quarter', a.OrderDay) AND a.OrderDay) AS ValueQTD,
  sum(b.v) FILTER (b.OrderDay BETWEEN date_trunc('year', a.OrderDay) AND a.OrderDay) AS ValueYTD,
  sum(b.v) FILTER (b.OrderDay BETWEEN date_trunc('year', a.OrderDay - INTERVAL 1 YEAR) AND a.OrderDay - INTERVAL 1 YEAR) AS ValuePYYTD
FROM f a JOIN f b USING (o_custkey) GROUP BY ALL
"""


def customer_regions(customer: DataFrame, nation: DataFrame, region: DataFrame) -> DataFrame:
    """``o_custkey`` and ``Region``: the region's name, reached over the customer's nation; null where the way ends."""
    areas = nation.join(region, nation.n_regionkey == region.r_regionkey, "left")
    placed = customer.join(areas, customer.c_nationkey == areas.n_nationkey, "left")
    return placed.select(F.col("c_custkey").alias("o_custkey"), F.col("r_name").alias("Region"))


def bookings_and_shipments(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Both facts in one table: numbers and values per month, region and customer, each fact in columns of its own.

    The lines of an order are summed by month before they meet it, and one join gives them their customer
    and its region and keeps orders without lines and lines without order. So either table is read once.
    """
    month = lambda column: F.trunc(F.to_date(column), "month")
    shipped = lines.groupBy("l_orderkey", month("l_shipdate").alias("Month")).agg(F.count("*").alias("n"), F.sum("l_extendedprice").alias("value"))
    by_order = shipped.groupBy("l_orderkey").agg(F.collect_list(F.struct("Month", "n", "value")).alias("shipments"))
    both = orders.join(by_order, orders.o_orderkey == by_order.l_orderkey, "full")
    none, amount = F.lit(None).cast("long"), F.lit(None).cast("double")

    def row(when, booked, value, shipped, shipped_value):
        return F.struct(
            when.alias("Month"), booked.alias("OrdersBooked"), value.alias("ValueBooked"), shipped.alias("LinesShipped"), shipped_value.alias("ValueShipped")
        )

    booking = F.when(F.col("o_orderkey").isNotNull(), F.array(row(month("o_orderdate"), F.lit(1).cast("long"), F.col("o_totalprice"), none, amount)))
    sent = F.transform("shipments", lambda s: row(s.Month, none, amount, s.n, s.value))
    empty = F.filter(F.array(row(F.lit(None).cast("date"), none, amount, none, amount)), lambda _: F.lit(False))
    facts = both.select("o_custkey", "Region", F.inline(F.concat(F.coalesce(booking, empty), F.coalesce(sent, empty))))
    sums = [F.sum(c).alias(c) for c in ("OrdersBooked", "ValueBooked", "LinesShipped", "ValueShipped")]
    return facts.groupBy("Month", "Region", "o_custkey").agg(*sums)


@job
def booked_and_shipped(spark: SparkSession, root: str) -> DataFrame:
    """Orders booked beside lines shipped per month and region, and the customers active in either."""
    regions = customer_regions(*(read(spark, root, name) for name in ("customer", "nation", "region")))
    # Orders are far fewer than months of activity, so they are what meets the customers.
    placed = read(spark, root, "orders").join(regions, "o_custkey", "left")
    activity = bookings_and_shipments(placed, read(spark, root, "lineitem"))
    sums = [F.sum(c).alias(c) for c in ("OrdersBooked", "ValueBooked", "LinesShipped", "ValueShipped")]
    return activity.groupBy("Month", "Region").agg(*sums, F.count("o_custkey").alias("ActiveCustomers"))


BOOKED_AND_SHIPPED_SQL = """
WITH r AS (
  SELECT c_custkey, r_name AS Region FROM customer
  LEFT JOIN nation ON c_nationkey = n_nationkey LEFT JOIN region ON n_regionkey = r_regionkey
),
f AS (
  SELECT o_orderdate AS day, o_custkey AS c, 1 AS b, o_totalprice AS bv, NULL AS s, NULL AS sv FROM orders
  UNION ALL SELECT l_shipdate, o_custkey, NULL, NULL, 1, l_extendedprice FROM lineitem LEFT JOIN orders ON l_orderkey = o_orderkey
)
SELECT date_trunc('month', day)::DATE AS Month, Region, sum(b)::BIGINT AS OrdersBooked, sum(bv) AS ValueBooked,
       sum(s)::BIGINT AS LinesShipped, sum(sv) AS ValueShipped, count(DISTINCT c) AS ActiveCustomers
FROM f LEFT JOIN r ON c = c_custkey GROUP BY ALL
"""


def cohorts(facts: DataFrame, member: str, day: str, amount: str) -> DataFrame:
    """Members grouped by the month of their first fact, and their activity in each month since.

    Facts without member or day are left out. They are summed by member and month first, so a member with
    very many facts brings no more rows than months to the window that finds the first one.
    """
    dated = facts.where(F.col(member).isNotNull() & F.col(day).isNotNull())
    monthly = dated.groupBy(F.col(member).alias("member"), F.trunc(F.to_date(day), "month").alias("Month")).agg(F.sum(amount).alias("Value"))
    joined = monthly.withColumn("CohortMonth", F.min("Month").over(Window.partitionBy("member")))
    since = F.months_between("Month", "CohortMonth").cast("int").alias("MonthsSince")
    active = joined.groupBy("CohortMonth", since).agg(F.count("*").alias("ActiveCustomers"), F.sum("Value").alias("Value"))
    size = F.max(F.when(F.col("MonthsSince") == 0, F.col("ActiveCustomers"))).over(Window.partitionBy("CohortMonth"))
    sized = active.withColumn("CohortSize", size)
    return sized.select(
        "CohortMonth", "MonthsSince", "CohortSize", "ActiveCustomers", (F.col("ActiveCustomers") / F.col("CohortSize")).alias("Retention"), "Value"
    )


@job
def customer_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """How many customers order again, and for how much, each month after their first order."""
    return cohorts(read(spark, root, "orders"), "o_custkey", "o_orderdate", "o_totalprice")


CUSTOMER_COHORTS_SQL = """
WITH f AS (
  SELECT o_custkey AS c, date_trunc('month', o_orderdate)::DATE AS m, o_totalprice AS v FROM orders
  WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL
),
s AS (SELECT c, min(m) AS CohortMonth FROM f GROUP BY 1),
n AS (SELECT CohortMonth, count(*) AS CohortSize FROM s GROUP BY 1)
SELECT CohortMonth, datediff('month', CohortMonth, m)::INT AS MonthsSince, CohortSize, count(DISTINCT c) AS ActiveCustomers,
       count(DISTINCT c) / any_value(CohortSize) AS Retention, sum(v) AS Value
FROM f JOIN s USING (c) JOIN n USING (CohortMonth) GROUP BY 1, 2, 3
"""
