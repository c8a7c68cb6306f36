"""Time items on a small fiscal calendar with years from July, against sums by hand."""

from __future__ import annotations

from datetime import date, datetime

from starmetrics.plans.fiscal import fiscal_time_items
from starmetrics.plans.sales import sample_model
from starmetrics.sources.star import FACT_SCHEMA
from tests.star_builder import dimensions


def test_periods_follow_the_given_table(spark):
    days = [(20210705, 1), (20210705, 2), (20210901, 4), (20220710, 8), (20221105, None), (20230101, 16), (20190101, 32), (None, 64)]
    rows = [(i, 1, 1, day, amount, 1, datetime(2024, 1, 1)) for i, (day, amount) in enumerate(days)]
    model = sample_model({**dimensions(spark), "order_facts": spark.createDataFrame(rows + rows[:1], FACT_SCHEMA)})
    # Years from July to June; periods are months, numbered from July.
    fiscal = model.table("calendar_days").selectExpr(
        "Date", "year(add_months(Date, 6)) AS FiscalYear", "quarter(add_months(Date, 6)) AS FiscalQuarter", "month(add_months(Date, 6)) AS FiscalPeriod"
    )
    found = {(r.FiscalYear, r.FiscalPeriod): tuple(r)[2:] for r in fiscal_time_items(model, fiscal).collect()}
    assert found[2022, 1] == (3, 3, 3, None, None, 3)
    assert found[2022, 3] == (4, 7, 7, None, None, 4)
    assert found[2022, 4] == (None, None, 7, None, None, None)
    assert found[2023, 1] == (8, 8, 8, 3, 3, 5)
    assert found[2023, 3] == (None, 8, 8, 4, 7, -4)
    assert found[2023, 7] == (16, 16, 24, None, 7, 16)
    assert found[2024, 1] == (None, None, None, 8, 8, -8)
    assert (2021, 12) not in found and date(2023, 12, 31) == max(r.Date for r in fiscal.collect())
    assert len(found) == 12 + 12 + 6
    half = fiscal_time_items(model, fiscal.where("FiscalYear = 2022")).collect()
    assert {r.FiscalYear for r in half} == {2022} and len(half) == 12
