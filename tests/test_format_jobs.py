"""Display texts of the report jobs checked against a plain Python formatter."""

from decimal import ROUND_HALF_UP, Decimal

from starmetrics.plans import summaries as S
from starmetrics.plans import time_reports as T


def _round(x, places):
    q = Decimal(1).scaleb(-places)
    v = Decimal(repr(float(x))).quantize(q, rounding=ROUND_HALF_UP)
    return Decimal(0).quantize(q) if v == 0 else v


def integer(x):
    return None if x is None else f"{_round(x, 0):,.0f}"


def currency(x):
    if x is None:
        return None
    return f"(${integer(abs(x))})" if x < 0 else f"${integer(x)}"


def percent(x, places=2):
    return None if x is None else f"{_round(float(x) * 100, places):,.{places}f}%"


def scaled(x):
    if x is None:
        return None
    for bound, suffix in [(1e12, "T"), (1e9, "B"), (1e6, "M"), (1e3, "K")]:
        if x >= bound:
            return f"${_round(float(x) / bound, 1):,.1f}{suffix}"
    return ("-$" if x < 0 else "$") + integer(abs(x))


def test_format_measures(spark, odd):
    rows = S.format_measures(spark, odd).collect()
    base = {(r.Year, r.Country): r for r in S.grouped_evaluation(spark, odd).collect()}
    assert len(rows) == len(base)
    for r in rows:
        b = base[(r.Year, r.Country)]
        assert r.OrdersText == integer(b.Orders)
        assert r.SalesText == scaled(b.Sales)
        assert r.CostsText == currency(b.Costs)
        assert r.ProfitText == currency(b.Profit)
        assert r.ProfitMarginText == percent(b.ProfitMargin)
        assert r.AvgProfitText == currency(b.AvgProfitPerOrder)


def test_format_scaled(spark, odd):
    rows = S.format_scaled(spark, odd).collect()
    assert rows and all(r.SalesText == scaled(r.Sales) for r in rows)


def test_format_time_items(spark, odd):
    rows = T.format_time_items(spark, odd).collect()
    assert len(rows) == T.time_all_items(spark, odd).count()
    for r in rows:
        expected = percent(r.Sales, 1) if r.item == "YOY%" else scaled(r.Sales)
        assert r.SalesText == expected, r


def test_monthly_report(spark, odd):
    rows = T.monthly_report(spark, odd).collect()
    yoy = {r.Monthly: r for r in T.time_yoy_pct(spark, odd).collect()}
    assert len(rows) == len(yoy)
    orders = sorted(r.sort_order for r in rows)
    assert orders == sorted(set(orders)) and orders[0] >= 1
    for r in rows:
        assert r.SalesText == scaled(r.Sales)
        assert r.YOYPctText == percent(r.SalesYOYPct, 1)
        assert r.SalesYOY == (None if r.Sales is None and r.SalesPY is None else (r.Sales or 0) - (r.SalesPY or 0))
