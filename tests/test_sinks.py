"""Writing by path and to the catalog, failing on existing targets, partitioned facts."""

import os
import shutil
import tempfile

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from starmetrics.plans import storage
from starmetrics.plans.derived import refresh_derived
from starmetrics.sources.sinks import compared, write_path
from starmetrics.sources.star import read_table


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="starmetrics-test-")


def test_path_roundtrip_and_save_modes(spark, odd, folder):
    rows = {r.table_name: r for r in storage.sink_path_roundtrip(spark, odd, target=folder).collect()}
    assert set(rows) == {"calendar_days", "product_categories", "geo_areas", "measure_hosts", "order_facts"}
    assert all(r.same_content and r.rows_written == r.rows_read for r in rows.values())
    with pytest.raises(AnalysisException):
        storage.sink_path_roundtrip(spark, odd, target=folder)
    again = storage.sink_path_roundtrip(spark, odd, target=folder, mode="overwrite").collect()
    assert all(r.same_content for r in again)


def test_same_rows_sees_multiset_differences(spark, odd):
    fact = read_table(spark, odd, "order_facts")
    assert compared(fact, fact).collect()[0].same_content
    dropped_copy = fact.dropDuplicates()
    assert not compared(fact, dropped_copy).collect()[0].same_content


def test_table_roundtrip_in_fresh_database(spark, odd):
    rows = storage.sink_table_roundtrip(spark, odd).collect()
    assert len(rows) == 5 and all(r.same_content for r in rows)


def test_partitioned_fact_reads_only_matching_partitions(spark, odd, folder):
    parts = {(r.order_year, r.order_month): r.rows for r in storage.sink_partitioned_fact(spark, odd, target=folder).collect()}
    fact = read_table(spark, odd, "order_facts")
    assert sum(parts.values()) == fact.count()
    assert parts[(None, None)] > 0
    back = spark.read.parquet(f"{folder}/Tables/order_facts")
    one = back.where((F.col("order_year") == 2021) & (F.col("order_month") == 2))
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "order_year" in plan
    expected = fact.where((F.col("DateID") >= 20210201) & (F.col("DateID") <= 20210228)).count()
    assert one.count() == expected == parts[(2021, 2)]
    years = [d for d in os.listdir(f"{folder}/Tables/order_facts") if d.startswith("order_year=")]
    assert len(years) == len({y for y, _ in parts})


def test_build_star_writes_every_table(spark, odd, folder):
    rows = {r.table_name: r.row_count for r in storage.build_star(spark, odd, rows=2000, tables=2, target=folder).collect()}
    assert rows == {"date": 1461, "product": 3, "geo": 58, "measuregroup": 1, "sales_1": 2000, "sales_2": 2000}
    with pytest.raises(AnalysisException):
        storage.build_star(spark, odd, rows=2000, target=folder)


def test_multi_fact_tables_do_not_share_draws(spark, odd, folder):
    rows = sorted(storage.generate_multi_fact(spark, odd, tables=3, rows=500, target=folder).collect())
    assert [r.table_name for r in rows] == ["sales_1", "sales_2", "sales_3"]
    assert [r.same_as_previous for r in rows] == [None, False, False]
    assert all((r.row_count, r.min_id, r.max_id) == (500, 0, 499) for r in rows)


def test_refresh_sees_appended_rows(spark, odd, folder):
    root = os.path.join(folder, "src")
    os.makedirs(root)
    for name in os.listdir(odd):
        if name.endswith(".parquet") and name != "order_facts.parquet":
            shutil.copy(os.path.join(odd, name), os.path.join(root, name))
    fact_dir = os.path.join(root, "order_facts.parquet")
    os.makedirs(fact_dir)
    shutil.copy(os.path.join(odd, "order_facts.parquet"), os.path.join(fact_dir, "part-0.parquet"))
    first = {r.table_name: r.row_count for r in refresh_derived(spark, root, target=f"{folder}/d").collect()}

    # Made-up late row for a day key no fact has yet, appended as a new file.
    fact = spark.read.parquet(fact_dir)
    extra = fact.limit(1).withColumn("id", F.lit(10**12)).withColumn("DateID", F.lit(19990101))
    write_path(extra, f"{folder}/extra")
    added = [n for n in os.listdir(f"{folder}/extra") if n.endswith(".parquet")]
    shutil.copy(os.path.join(folder, "extra", added[0]), os.path.join(fact_dir, "part-1.parquet"))

    second = {r.table_name: r.row_count for r in refresh_derived(spark, root, target=f"{folder}/d").collect()}
    assert second["daily_summary"] == first["daily_summary"] + 1
    assert set(second) == {"daily_summary", "xTables", "xColumns", "xRelationships", "xMeasures"}


def test_files_of_a_month_follow_its_size(spark, odd, folder):
    parts = storage.sink_partitioned_fact(spark, odd, target=folder).collect()
    assert sum(r.rows for r in parts) == read_table(spark, odd, "order_facts").count()
    month = os.path.join(folder, "Tables", "order_facts", "order_year=2021", "order_month=2")
    assert len([f for f in os.listdir(month) if f.endswith(".parquet")]) == 1


def test_merging_a_batch_writes_only_months_that_gain_rows(spark, odd, folder):
    from pyspark.sql import functions as F

    fact = read_table(spark, odd, "order_facts")
    ids = fact.select("id").distinct().count()
    storage.write_by_month(fact.where("DateID < 20230101").distinct(), f"{folder}/fact")
    month = f"{folder}/fact/order_year=2021/order_month=2"
    untouched = {name: os.stat(f"{month}/{name}").st_mtime_ns for name in os.listdir(month)}
    batch = fact.where("DateID IS NULL OR DateID >= 20221201")
    first = storage.merge_landed(spark, f"{folder}/fact", batch).collect()
    assert sum(r.rows_after for r in first) == ids
    assert all(r.rows_after == r.rows_before + r.rows_added and r.rewritten == (r.rows_added > 0) for r in first)
    assert {r.order_year for r in first if r.rewritten} <= {2023, 2024, None}
    again = storage.merge_landed(spark, f"{folder}/fact", batch).collect()
    assert not any(r.rows_added or r.rewritten for r in again)
    assert untouched == {name: os.stat(f"{month}/{name}").st_mtime_ns for name in os.listdir(month)}
    assert spark.read.parquet(f"{folder}/fact").where(F.col("id").isNull()).count() == 0


def test_model_over_a_built_star(spark, odd, folder):
    import duckdb

    from starmetrics.plans.sales import load_built_star
    from starmetrics.plans.summaries import SUMMARY_MEASURES

    storage.build_star(spark, odd, rows=3000, target=folder).collect()
    model = load_built_star(spark, target=folder)
    got = model.evaluate(SUMMARY_MEASURES, by=["Year", "Country"]).collect()
    assert sum(r.Orders for r in got) == 3000
    assert all(r.Year is not None and r.Country is not None for r in got)
    con = duckdb.connect()
    want = dict(con.sql(
        f"SELECT d.Year, sum(s.Sales) FROM read_parquet('{folder}/Tables/sales_1/*.parquet') s "
        f"JOIN read_parquet('{folder}/Tables/date/*.parquet') d USING (DateID) GROUP BY 1"
    ).fetchall())
    years = {}
    for r in got:
        years[r.Year] = years.get(r.Year, 0) + r.Sales
    assert years == want


def test_clean_fact_gives_the_same_answers_without_dedup_shuffle(spark, odd, folder):
    from starmetrics.plans.sales import load_model
    from starmetrics.plans.summaries import SUMMARY_MEASURES
    from starmetrics.plans.timecalc import evaluate_time
    from tests.conftest import rows_of

    path = storage.write_clean_fact(spark, odd, target=folder)
    raw = load_model(spark, odd)
    clean = load_model(spark, odd, clean_fact=path)
    assert spark.read.parquet(path).count() == read_table(spark, odd, "order_facts").select("id").distinct().count()
    by = ["Year", "Country", "ProductCategory"]
    assert rows_of(clean.evaluate(SUMMARY_MEASURES, by=by)) == rows_of(raw.evaluate(SUMMARY_MEASURES, by=by))
    items = ["Current", "YTD", "PY", "YOY"]
    assert rows_of(evaluate_time(clean, ["Sales"], items, cells=["Monthly"], include_orphans=True)) == rows_of(
        evaluate_time(raw, ["Sales"], items, cells=["Monthly"], include_orphans=True)
    )
    plan = clean.evaluate(SUMMARY_MEASURES, by=by)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(id" not in plan and "id#" not in plan.split("FileScan")[0]


def test_date_restricted_queries_prune_cleaned_fact_partitions(spark, odd, folder):
    from pyspark.sql import functions as F

    from starmetrics.plans.sales import load_model
    from starmetrics.plans.timecalc import evaluate_time
    from tests.conftest import rows_of

    path = storage.write_clean_fact(spark, odd, target=folder)
    raw, clean = load_model(spark, odd), load_model(spark, odd, clean_fact=path)
    args = dict(cells=[], by=["Country"], date_filter=F.col("Year") == 2022)
    pinned = evaluate_time(clean, ["Sales"], ["Current", "PY", "YOY"], **args)
    assert rows_of(pinned) == rows_of(evaluate_time(raw, ["Sales"], ["Current", "PY", "YOY"], **args))
    plan = pinned._jdf.queryExecution().executedPlan().toString()
    assert "dynamicpruning" in plan.lower()
    where = [("Date", F.col("Year") == 2021)]
    assert rows_of(clean.evaluate(["Orders"], by=["Country"], where=where)) == rows_of(
        raw.evaluate(["Orders"], by=["Country"], where=where)
    )


def test_build_star_into_a_catalog_database(spark, odd, folder):
    import uuid

    from starmetrics.plans.sales import load_built_star

    database = f"star_{uuid.uuid4().hex[:8]}"
    rows = {r.table_name: r.row_count for r in
            storage.build_star(spark, odd, rows=800, database=database, target=folder).collect()}
    assert rows == {"date": 1461, "product": 3, "geo": 58, "measuregroup": 1, "sales_1": 800}
    assert {t.name for t in spark.catalog.listTables(database) if not t.isTemporary} == set(rows)
    total = load_built_star(spark, database=database).evaluate(["Orders", "Sales"]).collect()[0]
    assert total.Orders == 800
    with pytest.raises(AnalysisException):
        storage.build_star(spark, odd, rows=800, database=database, target=folder)


def test_written_dictionaries_equal_the_dictionary_queries(spark, odd, folder):
    from starmetrics.plans import catalog
    from starmetrics.plans.derived import add_dictionary_tables
    from tests.conftest import rows_of

    counts = {r.table_name: r.row_count for r in add_dictionary_tables(spark, odd, target=folder).collect()}
    queries = {
        "xTables": catalog.info_tables, "xColumns": catalog.info_columns,
        "xRelationships": catalog.info_relationships, "xMeasures": catalog.info_measures,
    }
    for name, job in queries.items():
        expected = job(spark, odd)
        written = spark.read.parquet(f"{folder}/{name}").select(*expected.columns)
        assert rows_of(written) == rows_of(expected), name
        assert counts[name] == expected.count()
