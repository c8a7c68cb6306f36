"""Audits, joins, dictionaries and calendar jobs compared with plain SQL."""

import duckdb
import pytest

from starmetrics.plans import catalog as C
from starmetrics.plans import derived as D
from tests.conftest import assert_same, duck, rows_of

CASES = [
    (C.join_date, C.JOIN_DATE_SQL),
    (C.join_geo, C.JOIN_GEO_SQL),
    (C.join_product, C.JOIN_PRODUCT_SQL),
    (C.date_table_check, C.DATE_TABLE_CHECK_SQL),
    (C.calendar_dimension, C.CALENDAR_DIMENSION_SQL),
    (C.calendar_weeks, C.CALENDAR_WEEKS_SQL),
    (C.unknown_member, C.UNKNOWN_MEMBER_SQL),
    (C.relationship_audit, C.RELATIONSHIP_AUDIT_SQL),
    (C.fact_quality_report, C.FACT_QUALITY_REPORT_SQL),
    (C.info_tables, C.INFO_TABLES_SQL),
    (C.table_row_counts, C.TABLE_ROW_COUNTS_SQL),
    (C.table_preview, C.TABLE_PREVIEW_SQL),
    (C.literal_dimensions, C.LITERAL_DIMENSIONS_SQL),
    (C.info_measures, C.INFO_MEASURES_SQL),
    (D.calculated_table, D.DAILY_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_tables(spark, odd, job, sql):
    assert_same(job(spark, odd), duck(odd), sql)


def test_info_columns_profiles_every_stored_column(spark, odd):
    got = {(r.model_name, r.column_name): r for r in C.info_columns(spark, odd).collect()}
    con = duck(odd)
    names = dict(con.sql("SELECT stored_name, model_name FROM model_tables").fetchall())
    settings = {
        (t.lower(), c.lower()): (h, s, f, d)
        for t, c, h, s, f, d in con.sql("SELECT * FROM model_columns").fetchall()
    }
    expected = 0
    for stored, model in names.items():
        for (col,) in con.sql(f"SELECT column_name FROM (DESCRIBE {stored})").fetchall():
            expected += 1
            nulls, distinct = con.sql(
                f'SELECT count(*) FILTER (WHERE "{col}" IS NULL), count(DISTINCT "{col}") FROM {stored}'
            ).fetchall()[0]
            row = got[(model, col)]
            assert (row.null_count, row.distinct_count) == (nulls, distinct), (model, col)
            hidden, sort_by, fmt, desc = settings.get((stored.lower(), col.lower()), (False, None, None, None))
            assert (row.is_hidden, row.sort_by_column, row.format_kind, row.description) == (hidden, sort_by, fmt, desc)
    assert len(got) == expected


def test_info_relationships_carries_audit_counts(spark, odd):
    info = {(r.from_table, r.from_column): r for r in C.info_relationships(spark, odd).collect()}
    audit = {(r.from_table, r.from_column): r for r in C.relationship_audit(spark, odd).collect()}
    assert info.keys() == audit.keys()
    for k, r in info.items():
        a = audit[k]
        assert (r.duplicate_keys, r.null_fact_keys, r.orphan_facts) == (a.duplicate_keys, a.null_fact_keys, a.orphan_facts)
        assert r.from_cardinality == "many" and r.to_cardinality == "one" and r.is_active


def test_model_is_valid_and_every_declaration_applies(spark, odd):
    assert C.model_validation(spark, odd).count() == 0
    statuses = {r.status for r in C.populate_model(spark, odd).collect()}
    assert statuses == {"ok"}


def test_create_model_lists_objects_and_publishes_views(spark, odd):
    objects = C.create_model(spark, odd).collect()
    kinds = {}
    for r in objects:
        kinds.setdefault(r.object_kind, []).append((r.ordinal, r.object_name))
    assert [n for _, n in sorted(kinds["calculation_item"])] == [
        "Current", "MTD", "QTD", "YTD", "PY", "PY MTD", "PY QTD", "YOY", "YOY%"
    ]
    assert sorted(n for _, n in kinds["measure"])[0] == "Avg Costs Per Order"
    assert {n for _, n in kinds["relationship"]} == {"Sales.DateID", "Sales.GeoID", "Sales.ProductCategoryID"}
    assert kinds["hierarchy"] == [(1, "Calendar")] and kinds["field_parameter"] == [(1, "Field parameter")]
    assert spark.table("`Pick a measure`").columns == []
    assert "loaded_at" in spark.table("Sales").columns


def test_published_view_leaves_hidden_columns_out(spark, odd):
    listing = rows_of(C.published_view(spark, odd))
    assert not [r for r in listing if r[0] == "Pick a measure"]
    date_cols = [r for r in listing if r[0] == "Date"]
    assert [r[2] for r in sorted(date_cols, key=lambda r: r[2])] == list(range(1, 13))


def test_load_star_fails_on_missing_column(spark, tmp_path, odd):
    import shutil

    root = tmp_path / "star"
    root.mkdir()
    for name in ["model_tables", "model_columns", "model_measures", "model_relationships",
                 "product_categories", "geo_areas", "measure_hosts", "order_facts"]:
        shutil.copy(f"{odd}/{name}.parquet", root / f"{name}.parquet")
    con = duckdb.connect()
    con.execute(
        f"COPY (SELECT * EXCLUDE (Monthly) FROM '{odd}/calendar_days.parquet') TO '{root}/calendar_days.parquet' (FORMAT parquet)"
    )
    with pytest.raises(ValueError, match="missing column Monthly"):
        C.load_star(spark, str(root))


def _copy_star(odd, root, replace: dict[str, str]):
    """Copy the stored star, replacing some tables by the result of a DuckDB query."""
    import shutil

    con = duckdb.connect()
    for name in ["model_tables", "model_columns", "model_measures", "model_relationships", "calendar_days",
                 "product_categories", "geo_areas", "measure_hosts", "order_facts"]:
        if name in replace:
            sql = replace[name].format(src=f"'{odd}/{name}.parquet'")
            con.execute(f"COPY ({sql}) TO '{root}/{name}.parquet' (FORMAT parquet)")
        else:
            shutil.copy(f"{odd}/{name}.parquet", root / f"{name}.parquet")


def test_planted_defects_fail_validation_and_stop_publishing(spark, tmp_path, odd):
    root = tmp_path / "star"
    root.mkdir()
    # Made-up defects: area 1 declared twice, and one calendar day missing.
    _copy_star(odd, root, {
        "geo_areas": "SELECT * FROM {src} UNION ALL SELECT * FROM {src} WHERE GeoID = 1",
        "calendar_days": "SELECT * FROM {src} WHERE \"Date\" <> DATE '2020-06-15'",
        "model_measures": "SELECT * FROM {src} UNION ALL SELECT 'Ghost', 'measure_hosts', 'sum(Discount)', "
                          "'currency', NULL, 'Made up.', 9",
    })
    problems = {(r.issue, r.object): r["count"] for r in C.model_validation(spark, str(root)).collect()}
    assert problems[("duplicate_key", "geo_areas.GeoID")] == 1
    assert problems[("date_table", "calendar_days.Date")] == 1
    assert problems[("unknown_name", "Ghost")] == 1
    with pytest.raises(C.ModelValidationError):
        C.create_model(spark, str(root))
    statuses = {(r.kind, r.name): r.status for r in C.populate_model(spark, str(root)).collect()}
    assert statuses[("measure", "Ghost")] == "error" and statuses[("measure", "Sales")] == "ok"


def test_load_star_fails_on_type_mismatch(spark, tmp_path, odd):
    root = tmp_path / "star"
    root.mkdir()
    _copy_star(odd, root, {"geo_areas": "SELECT GeoID::VARCHAR AS GeoID, StateOrTerritory, Country FROM {src}"})
    with pytest.raises(ValueError, match="GeoID"):
        C.load_star(spark, str(root))


def test_create_model_reuses_an_existing_model(spark, odd):
    spark.catalog.dropTempView(C.MODEL_OBJECTS)
    with pytest.raises(C.ModelError):
        C.create_model(spark, odd, already_created=True)
    created = C.create_model(spark, odd).collect()
    assert spark.table("xTables").count() == 5 and spark.table("daily_summary").count() > 0
    spark.catalog.dropTempView("Geo")
    assert C.create_model(spark, "no such folder", already_created=True).collect() == created
    assert not spark.catalog.tableExists("Geo")
