"""The clustered layout of a fact: complete, and few files for a filter on either column."""

from __future__ import annotations

import duckdb
import pytest

from starmetrics.plans.clustered import clustered_fact, file_ranges, read_between, write_clustered
from tests.conftest import data_dir, duck

COUNTS = """
SELECT 'month', strftime(m, '%Y-%m'), count(DateID) FROM (SELECT DISTINCT Monthly AS m FROM calendar_days)
LEFT JOIN order_facts ON DateID BETWEEN strftime(m, '%Y%m%d')::INT AND strftime(last_day(m), '%Y%m%d')::INT GROUP BY ALL
UNION ALL SELECT 'area', g.GeoID::VARCHAR, count(f.GeoID) FROM (SELECT DISTINCT GeoID FROM geo_areas WHERE GeoID IS NOT NULL) g
LEFT JOIN order_facts f USING (GeoID) GROUP BY ALL
"""


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_filters_find_all_rows_in_few_files(spark, folder):
    rows = clustered_fact(spark, data_dir(folder)).where("filter_value IS NOT NULL").collect()
    assert {(r.filter_kind, r.filter_value): r.row_count for r in rows} == {(k, v): n for k, v, n in duck(data_dir(folder)).sql(COUNTS).fetchall()}
    assert {r.files_total for r in rows} == {64}
    for kind in ("month", "area"):
        opened = [r.files_opened for r in rows if r.filter_kind == kind]
        assert sum(opened) / len(opened) <= 64 / 3


def test_every_row_is_stored_once_and_files_are_of_similar_size(spark, sf001, tmp_path):
    fact = spark.read.parquet(f"{sf001}/order_facts.parquet")
    write_clustered(fact, f"{tmp_path}/fact", "DateID", "GeoID", 16)
    stored = spark.read.parquet(f"{tmp_path}/fact")
    both = f"(SELECT * FROM '{sf001}/order_facts.parquet') {{}} ALL (SELECT * FROM '{tmp_path}/fact/*.parquet')"
    assert duckdb.sql(both.format("EXCEPT")).fetchall() == [] and stored.count() == fact.count()
    sizes = [r["count"] for r in stored.groupBy("_metadata.file_path").count().collect()]
    assert len(sizes) == 16 and max(sizes) < 2 * min(sizes)


def test_a_filtered_read_leaves_other_files_closed(spark, sf001, tmp_path):
    fact = spark.read.parquet(f"{sf001}/order_facts.parquet")
    write_clustered(fact, f"{tmp_path}/fact", "DateID", "GeoID", 16)
    stored = spark.read.parquet(f"{tmp_path}/fact")
    ranges = file_ranges(stored, ["DateID", "GeoID"])
    found = read_between(stored, ranges, "GeoID", 20, 21)
    assert found.count() == fact.where("GeoID BETWEEN 20 AND 21").count()
    assert 0 < len(found.inputFiles()) <= 8
    assert read_between(stored, ranges, "GeoID", 1000, 2000).count() == 0


@pytest.mark.parametrize("rows", [[], [(None, None), (None, 1), (3, None), (3, None)]])
def test_empty_tables_and_nulls(spark, tmp_path, rows):
    write_clustered(spark.createDataFrame(rows, "a int, b int"), f"{tmp_path}/t", "a", "b", 4)
    assert sorted(map(tuple, spark.read.parquet(f"{tmp_path}/t").collect()), key=repr) == sorted(rows, key=repr)
