"""Invariants on random small stars (nulls, orphans and re-delivered copies)."""

from datetime import date, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from starmetrics.plans.timecalc import evaluate_time
from tests.star_builder import edge_model

DAY_KEYS = st.one_of(
    st.none(),
    st.sampled_from([20240105, 20210230, 0]),
    st.dates(date(2020, 1, 1), date(2023, 12, 31)).map(lambda d: d.year * 10000 + d.month * 100 + d.day),
)
FACT = st.tuples(
    st.one_of(st.none(), st.integers(0, 4)),
    st.one_of(st.none(), st.integers(-1, 60)),
    DAY_KEYS,
    st.one_of(st.none(), st.integers(-50, 2_000_000_000)),
    st.one_of(st.none(), st.integers(0, 100)),
)


def _rows(facts, copies):
    rows = [(i,) + f for i, f in enumerate(facts)]
    return rows + [rows[i % len(rows)] for i in copies] if rows else rows


def _day(key):
    try:
        return date(key // 10000, key // 100 % 100, key % 100)
    except (TypeError, ValueError):
        return None


SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(st.lists(FACT, min_size=1, max_size=40), st.lists(st.integers(0, 100), max_size=5))
def test_grouped_sales_match_brute_force(spark, facts, copies):
    model = edge_model(spark, _rows(facts, copies))
    got = {r.Country: (r.Orders, r.Sales) for r in model.evaluate(["Orders", "Sales"], by=["Country"]).collect()}
    want: dict = {}
    for cat, geo, key, sales, costs in facts:
        country = ("North" if geo <= 50 else "South") if geo is not None and 1 <= geo <= 58 else None
        n, s = want.get(country, (0, None))
        want[country] = (n + 1, s if sales is None else (s or 0) + sales)
    assert got == want
    total = model.evaluate(["Orders", "Sales"]).collect()[0]
    assert total.Orders == sum(n for n, _ in want.values())


@SETTINGS
@given(st.lists(FACT, min_size=1, max_size=40))
def test_subtotals_add_up_and_december_ytd_is_the_year(spark, facts):
    model = edge_model(spark, _rows(facts, []))
    rolled = model.evaluate(["Orders", "Sales"], by=["Year", "Month", "Date"], rollup=True).collect()
    by_level = {}
    for r in rolled:
        by_level.setdefault(r["__grouping"], []).append(r)
    total = by_level[7][0]
    assert sum(r.Orders for r in by_level[3]) == total.Orders
    assert sum(r.Orders for r in by_level[1]) == total.Orders
    assert sum(r.Orders for r in by_level[0]) == total.Orders
    years = {r.Year: r.Sales for r in by_level[3] if r.Year is not None}
    ytd = evaluate_time(model, ["Sales"], ["YTD"], cells=["Monthly"]).collect()
    for r in ytd:
        if r.Monthly.month == 12 and r.Monthly.year in years:
            assert r["Sales|YTD"] == years[r.Monthly.year]


@SETTINGS
@given(st.lists(FACT, min_size=1, max_size=30), st.integers(1, 40))
def test_trailing_window_matches_brute_force(spark, facts, window):
    from starmetrics.plans.time_reports import trailing_item

    model = edge_model(spark, _rows(facts, []))
    it = trailing_item(window)
    got = {r.Date: r[f"Sales|{it.name}"] for r in evaluate_time(model, ["Sales"], [it], cells=["Date"]).collect()}
    first, last = date(2020, 1, 1), date(2023, 12, 31)
    days = [(d, s) for (_, _, k, s, _) in facts if (d := _day(k)) is not None and first <= d <= last]
    want = {}
    for d, s in days:
        for offset in range(window):
            cell = d + timedelta(days=offset)
            if cell <= last:
                prev = want.get(cell)
                want[cell] = prev if s is None else (prev or 0) + s
    assert got == want


def _shift_year(d: date) -> date:
    try:
        return d.replace(year=d.year - 1)
    except ValueError:
        return d.replace(year=d.year - 1, day=28)


def _month_end(d: date) -> date:
    nxt = date(d.year + (d.month == 12), d.month % 12 + 1, 1)
    return nxt - timedelta(days=1)


@SETTINGS
@given(st.lists(FACT, min_size=1, max_size=40))
def test_monthly_items_match_brute_force(spark, facts):
    model = edge_model(spark, _rows(facts, []))
    items = ["Current", "MTD", "QTD", "YTD", "PY", "PY QTD"]
    got = {
        r.Monthly: tuple(r[f"Sales|{i}"] for i in items)
        for r in evaluate_time(model, ["Sales"], items, cells=["Monthly"]).collect()
    }
    first, last = date(2020, 1, 1), date(2023, 12, 31)
    days = [(d, s) for (_, _, k, s, _) in facts if (d := _day(k)) is not None and first <= d <= last]

    def total(lo: date, hi: date):
        picked = [s for d, s in days if lo <= d <= hi]
        values = [s for s in picked if s is not None]
        return (sum(values) if values else None), bool(picked)

    want = {}
    month = first
    while month <= last:
        end = _month_end(month)
        quarter = date(month.year, 3 * ((month.month - 1) // 3) + 1, 1)
        py_month = _shift_year(month)
        py_end = _month_end(py_month)
        py_quarter = date(py_month.year, 3 * ((py_month.month - 1) // 3) + 1, 1)
        sets = [(month, end), (month, end), (quarter, end), (date(month.year, 1, 1), end),
                (py_month, py_end), (py_quarter, py_end)]
        values = [total(lo, hi) for lo, hi in sets]
        if any(hit for _, hit in values):
            want[month] = tuple(v for v, _ in values)
        month = end + timedelta(days=1)
    assert got == want
