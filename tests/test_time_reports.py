"""Time items compared with date-range SQL that does not use the bridge."""

import pytest

from starmetrics.plans import time_reports as T
from tests.conftest import assert_same, duck

CASES = [
    (T.time_mtd, T.TIME_MTD_SQL),
    (T.time_qtd, T.TIME_QTD_SQL),
    (T.time_ytd, T.TIME_YTD_SQL),
    (T.time_py, T.TIME_PY_SQL),
    (T.time_py_mtd, T.TIME_PY_MTD_SQL),
    (T.time_py_qtd, T.TIME_PY_QTD_SQL),
    (T.time_yoy, T.TIME_YOY_SQL),
    (T.time_yoy_pct, T.TIME_YOY_PCT_SQL),
    (T.pinned_time_item, T.PINNED_TIME_ITEM_SQL),
    (T.custom_time_item, T.CUSTOM_TIME_ITEM_SQL),
    (T.time_arbitrary_dates, T.TIME_ARBITRARY_DATES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_date_range_sql(spark, odd, job, sql):
    assert_same(job(spark, odd), duck(odd), sql)


MORE = [
    (T.time_current, T.TIME_CURRENT_SQL),
    (T.time_all_items, T.TIME_ALL_ITEMS_SQL),
    (T.time_all_items_yearly, T.TIME_ALL_ITEMS_YEARLY_SQL),
    (T.time_all_items_daily, T.TIME_ALL_ITEMS_DAILY_SQL),
    (T.time_items_by_country, T.TIME_ITEMS_BY_COUNTRY_SQL),
    (T.category_ytd_report, T.CATEGORY_YTD_REPORT_SQL),
    (T.time_items_date_filter, T.TIME_ITEMS_DATE_FILTER_SQL),
    (T.time_items_weekly, T.TIME_ITEMS_WEEKLY_SQL),
    (T.field_parameter_time_items, T.FIELD_PARAMETER_TIME_ITEMS_SQL),
    (T.hierarchy_time_items, T.HIERARCHY_TIME_ITEMS_SQL),
    (T.time_items_week_to_date, T.TIME_ITEMS_WEEK_TO_DATE_SQL),
    (T.restated_months, T.RESTATED_MONTHS_SQL),
]


@pytest.mark.parametrize("job,sql", MORE, ids=[c[0].__name__ for c in MORE])
def test_item_sets_match_date_range_sql(spark, odd, job, sql):
    assert_same(job(spark, odd), duck(odd), sql)
