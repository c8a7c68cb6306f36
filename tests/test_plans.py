"""Shapes of the physical plans: pruning, no Python, no cartesian products, one fact scan."""

from starmetrics.plans import summaries, time_reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _fact_scans(plan: str) -> int:
    return sum(1 for line in plan.splitlines() if "FileScan" in line and "order_facts" in line)


def test_summary_prunes_columns_and_stays_in_jvm(spark, sf001):
    plan = _plan(summaries.star_summary(spark, sf001))
    assert "loaded_at" not in plan
    for slow in ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]:
        assert slow not in plan
    assert _fact_scans(plan) == 1


def test_only_named_dimensions_are_joined(spark, sf001):
    plan = _plan(summaries.measure_sales(spark, sf001))
    assert "geo_areas" in plan and "calendar_days" not in plan and "product_categories" not in plan


def test_dimension_filters_reach_the_fact_scan_side(spark, sf001):
    plan = _plan(summaries.filter_propagation(spark, sf001))
    assert "LeftSemi" in plan or "Inner" in plan


def test_time_items_scan_the_fact_once(spark, sf001):
    for job in [time_reports.time_all_items, time_reports.time_all_items_daily, time_reports.time_items_by_country]:
        plan = _plan(job(spark, sf001))
        assert _fact_scans(plan) == 1, job.__name__
        assert "BatchEvalPython" not in plan and "CartesianProduct" not in plan


def test_copies_collapse_on_the_map_side_before_the_de_duplication_shuffle(spark, sf001):
    # Each task's partial distinct must sit below the id-keyed exchange, so a hot id whose
    # copies are spread over many files reaches the reducer as one row per map task.
    lines = _plan(summaries.star_summary(spark, sf001)).splitlines()
    exchanges = [i for i, line in enumerate(lines) if "Exchange hashpartitioning(" in line and "id#" in line]
    assert exchanges
    for i in exchanges:
        below = lines[i + 1].split("+- ", 1)[1]
        keys = below[below.index("keys=[") : below.index("]")]
        assert below.startswith("HashAggregate(") and "id#" in keys and "functions=[]" in below
