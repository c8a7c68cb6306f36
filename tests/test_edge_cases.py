"""Measures and time items on a hand-made star with leap days, orphans and gaps."""

import pytest
from pyspark.sql import functions as F

from starmetrics.operators.audit import date_table_check, dimension_key_stats
from starmetrics.operators.measures import Divide, Measure, MeasureError, MeasureSet, Ref
from starmetrics.plans.timecalc import TIME_ITEMS, evaluate_time
from tests.star_builder import EDGE_FACTS, dimensions, edge_model

ITEMS = [i.name for i in TIME_ITEMS]


@pytest.fixture(scope="module")
def model(spark):
    return edge_model(spark)


def _by(df, key):
    return {r[key]: r for r in df.collect()}


def test_totals_and_null_members(model):
    total = model.evaluate(["Orders", "Sales", "Costs", "Profit", ("Profit Margin", "PM")]).collect()[0]
    assert (total.Orders, total.Sales, total.Costs, total.Profit) == (10, 3015, 358, 2657)
    assert total.PM == pytest.approx(2657 / 3015)
    by_country = _by(model.evaluate(["Orders", "Sales", "Costs", "Profit"], by=["Country"]), "Country")
    assert (by_country["North"].Orders, by_country["North"].Sales, by_country["North"].Costs) == (6, 515, 108)
    assert (by_country["South"].Orders, by_country["South"].Sales) == (3, 1500)
    assert (by_country[None].Orders, by_country[None].Sales, by_country[None].Profit) == (1, 1000, 900)
    by_cat = _by(model.evaluate(["Orders", "Profit", ("Profit Margin", "PM")], by=["ProductCategory"]), "ProductCategory")
    assert (by_cat[None].Orders, by_cat[None].Profit, by_cat[None].PM) == (1, -7, None)


def _sales_items(row):
    return [row[f"Sales|{i}"] for i in ITEMS]


# Sales under Current, MTD, QTD, YTD, PY, PY MTD, PY QTD, YOY, YOY% per cell.
MONTHLY = {
    "2020-02-01": [600, 600, 700, 700, None, None, None, 600, None],
    "2021-02-01": [300, 300, 450, 450, 600, 600, 700, -300, -0.5],
    "2021-03-01": [5, 5, 455, 455, None, None, 700, 5, None],
    "2021-04-01": [None, None, None, 455, 800, 800, 800, -800, -1.0],
    "2022-06-01": [None, None, None, None, 0, 0, 1000, 0, None],
}


def test_monthly_cells(model):
    wide = evaluate_time(model, ["Sales"], ITEMS, cells=["Monthly"])
    got = {str(r.Monthly): _sales_items(r) for r in wide.collect()}
    for month, expected in MONTHLY.items():
        assert got[month] == pytest.approx(expected), month


def test_day_cell_leaves_out_leap_day(model):
    wide = evaluate_time(model, ["Sales"], ITEMS, cells=["Date"])
    got = {str(r.Date): _sales_items(r) for r in wide.collect()}
    assert got["2021-02-28"] == pytest.approx([300, 300, 450, 450, 200, 200, 300, 100, 0.5])


def test_year_cell_anchors_on_december(model):
    wide = evaluate_time(model, ["Sales"], ITEMS, cells=["Year"])
    got = {r.Year: _sales_items(r) for r in wide.collect()}
    assert got[2021] == pytest.approx([1455, None, None, 1455, 1500, None, None, -45, -45 / 1500])
    assert 2024 not in got


def test_orphan_day_forms_null_cell(model):
    wide = evaluate_time(model, ["Sales", "Orders"], ITEMS, cells=["Monthly"], include_orphans=True)
    null_cell = [r for r in wide.collect() if r.Monthly is None]
    assert len(null_cell) == 1
    r = null_cell[0]
    assert (r["Sales|Current"], r["Orders|Current"], r["Sales|MTD"], r["Sales|YOY"]) == (60, 1, None, 60)


def test_date_filter_is_replaced_by_date_sets(model):
    wide = evaluate_time(
        model, ["Sales"], ["Current", "PY", "YTD"], cells=["Monthly"], date_filter=F.col("Year") == 2021
    )
    got = {str(r.Monthly): r for r in wide.collect()}
    assert got["2021-02-01"]["Sales|PY"] == 600
    assert "2020-02-01" not in got


def test_row_restriction_cannot_be_lifted(spark):
    model = edge_model(spark, restrictions={"geo_areas": F.col("Country") == "South"})
    total = model.evaluate(["Orders", "Sales"]).collect()[0]
    assert (total.Orders, total.Sales) == (3, 1500)


def test_duplicate_ids_count_once(spark):
    rows = EDGE_FACTS + [EDGE_FACTS[2], EDGE_FACTS[2]]
    total = edge_model(spark, rows).evaluate(["Orders", "Sales"]).collect()[0]
    assert (total.Orders, total.Sales) == (10, 3015)


def test_invalid_date_tables_are_reported(spark):
    cal = dimensions(spark)["calendar_days"]
    gap = date_table_check(cal.where(F.col("Date") != F.lit("2020-06-15").cast("date")), "Date").collect()[0]
    assert (gap.missing_days, gap.is_valid) == (1, False)
    with_null = cal.select("Date").unionByName(cal.limit(1).select(F.lit(None).cast("date").alias("Date")))
    nulls = date_table_check(with_null, "Date").collect()[0]
    assert (nulls.null_days, nulls.is_valid) == (1, False)
    good = date_table_check(cal, "Date").collect()[0]
    assert (good.row_count, good.expected_days, good.is_valid) == (1461, 1461, True)


def test_repeated_dimension_key_is_reported(spark):
    geo = dimensions(spark)["geo_areas"]
    twice = geo.unionByName(geo.where(F.col("GeoID") == 1))
    stats = dimension_key_stats(twice, "GeoID").collect()[0]
    assert (stats.duplicate_keys, stats.null_dimension_keys) == (1, 0)


def test_measures_referring_to_each_other_are_rejected():
    with pytest.raises(MeasureError, match="cycle"):
        MeasureSet([Measure("A", "[b] - [b]"), Measure("B", "divide([A], [a], 0)")])
    with pytest.raises(MeasureError, match="twice"):
        MeasureSet([Measure("Sales", "sum(Sales)"), Measure(" sales ", "sum(Sales)")])


def test_hot_area_holding_a_third_of_facts(spark):
    # Made-up facts: area 12 holds a third of all rows; every tenth row is re-delivered.
    rows = []
    for i in range(3000):
        geo = 12 if i % 3 == 0 else 1 + i % 58
        day = 20200101 + (i % 28)
        rows.append((i, 1 + i % 3, geo, day, i % 1000, i % 100))
    copies = [r for r in rows if r[0] % 10 == 0]
    model = edge_model(spark, rows + copies)
    got = {r.GeoID: (r.Orders, r.Sales) for r in model.evaluate(["Orders", "Sales"], by=["geo_areas.GeoID"]).collect()}
    expected = {}
    for _, _, geo, _, sales, _ in rows:
        n, s = expected.get(geo, (0, 0))
        expected[geo] = (n + 1, s + sales)
    assert got == expected
    assert got[12][0] >= len(rows) // 3


def test_one_id_re_delivered_as_a_third_of_rows(spark):
    # Made-up facts: id 0 arrives 1000 times, interleaved so its copies land in every partition.
    rows = [(i, 1 + i % 3, 1 + i % 58, 20200101 + i % 28, i % 1000, i % 100) for i in range(2000)]
    landed = []
    for i, row in enumerate(rows):
        landed.append(row)
        if i % 2 == 0:
            landed.append(rows[0])
    assert sum(r == rows[0] for r in landed) == 1001
    total = edge_model(spark, landed).evaluate(["Orders", "Sales", "Costs"]).collect()[0]
    assert (total.Orders, total.Sales, total.Costs) == (
        len(rows), sum(r[4] for r in rows), sum(r[5] for r in rows))


def test_expression_measure_is_evaluated_over_facts(spark):
    from starmetrics.operators.measures import FactAggregate

    # Made-up facts with copies: the expression must see each fact once.
    rows = EDGE_FACTS + [EDGE_FACTS[0]]
    model = edge_model(spark, rows)
    widest = Measure("Widest", FactAggregate("max(Sales) - min(Sales)", ("Sales",)))
    spread = Measure("SpreadShare", Divide(Ref("Widest"), Ref("Sales"), None))
    got = {r.Country: r for r in model.evaluate([widest, spread, "Orders"], by=["Country"]).collect()}
    assert (got["North"].Widest, got["North"].Orders) == (200 - 0, 6)
    assert got["South"].Widest == 800 - 300
    assert got["South"].SpreadShare == pytest.approx(500 / 1500)
    assert got[None].Widest == 0


def test_calendar_filter_in_where_is_replaced_by_date_sets(model):
    via_where = evaluate_time(model, ["Sales"], ["Current", "PY"], cells=["Monthly"], where=[("Date", F.col("Year") == 2021)])
    via_filter = evaluate_time(model, ["Sales"], ["Current", "PY"], cells=["Monthly"], date_filter=F.col("Year") == 2021)
    assert sorted(map(tuple, via_where.collect())) == sorted(map(tuple, via_filter.collect()))
    assert {str(r.Monthly): r["Sales|PY"] for r in via_where.collect()}["2021-02-01"] == 600


def test_distinct_count_over_date_sets_is_not_summed(model):
    from starmetrics.operators.measures import DistinctCount

    areas = Measure("Areas", DistinctCount("GeoID"))
    wide = evaluate_time(model, [areas], ["Current", "YTD"], cells=["Monthly"])
    got = {str(r.Monthly): (r["Areas|Current"], r["Areas|YTD"]) for r in wide.collect()}
    # 2021 through June: areas 1, 51 and 99, although several days share area 1.
    assert got["2021-06-01"] == (1, 3)
    assert got["2021-02-01"] == (1, 2)


def test_expression_measures_are_computed_from_the_facts_of_each_date_set(model):
    """A spread is no sum of months: over a year to date it is taken from all facts since January."""
    from starmetrics.operators.measures import FactAggregate

    widest = Measure("Widest", FactAggregate("max(Sales) - min(Sales)", ("Sales",)))
    found = evaluate_time(model, [widest], ["YTD"], cells=["Monthly"]).collect()
    facts = model.facts(["DateID", "Sales"]).where("Sales is not null").collect()
    assert found
    for row in found:
        first, last = row.Monthly.year * 10_000, row.Monthly.year * 10_000 + row.Monthly.month * 100 + 31
        sales = [f.Sales for f in facts if f.DateID is not None and first < f.DateID <= last]
        assert row["Widest|YTD"] == (max(sales) - min(sales) if sales else None)
