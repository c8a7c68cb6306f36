"""Model structure, audits and data-dictionary jobs over the sales star.

Jobs take a SparkSession and the root folder of the stored star.  Audits and
dictionaries combine the declarations (configuration rows) with statistics
Spark computes from the stored tables.
"""

from __future__ import annotations

from dataclasses import asdict
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from starmetrics.functions.dates import calendar_columns, date_from_key, iso_week_start, week_start_monday, week_start_sunday
from starmetrics.operators.audit import (
    date_table_check as check_date_table,
    dimension_key_stats,
    fact_key_stats,
    fact_quality,
    mark_dimension_keys,
    member_totals,
)
from starmetrics.operators.measures import CountRows, SumOf, normalize
from starmetrics.operators.profile import column_profile, row_and_distinct_counts
from starmetrics.plans.declarations import check_declarations, check_tables
from starmetrics.plans.model import ModelError, StarModel
from starmetrics.plans.sales import load_model, read_declarations
from starmetrics.plans.timecalc import TIME_ITEMS
from starmetrics.session import new_work_folder
from starmetrics.sources.star import DECLARATION_TABLES, read_table, table_path
from starmetrics.registry import job


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _schemas(model: StarModel) -> dict[str, list[str]]:
    return {name: df.columns for name, df in model.tables.items()}


# ------------------------------------------------------------ sizes, preview
@job
def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Stored rows of every table of the model (declaration tables included);
    distinct ids for the fact."""
    model = load_model(spark, root)
    frames = []
    for info in model.infos:
        df = model.tables[info.stored_name]
        if info.stored_name == model.fact:
            frames.append(df.agg(
                F.lit(info.stored_name).alias("table_name"), F.count(F.lit(1)).alias("row_count"),
                F.count_distinct(model.id_column).alias("distinct_ids"),
            ))
        else:
            frames.append(df.agg(
                F.lit(info.stored_name).alias("table_name"), F.count(F.lit(1)).alias("row_count"),
                F.lit(None).cast("bigint").alias("distinct_ids"),
            ))
    for name in DECLARATION_TABLES:
        df = read_table(spark, root, name)
        frames.append(df.agg(
            F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"),
            F.lit(None).cast("bigint").alias("distinct_ids"),
        ))
    return _union(frames)


@job
def table_preview(spark: SparkSession, root: str, rows: int = 20) -> DataFrame:
    """The stored fact rows with the smallest ids, numbered by position.

    ``orderBy(...).limit(n)`` runs as a per-partition top-n and a merge of
    n rows per partition; equal ids are identical rows, so the result does not
    depend on partitioning.
    """
    model = load_model(spark, root)
    fact = model.tables[model.fact]
    top = fact.orderBy(model.id_column).limit(rows)
    pos = F.row_number().over(Window.orderBy(model.id_column)).cast("int")
    return top.select(pos.alias("position"), *fact.columns)


# -------------------------------------------------------------------- joins
def _join_dimension(spark: SparkSession, root: str, dimension: str, columns: list[str]) -> DataFrame:
    model = load_model(spark, root)
    dim = model.table_name(dimension)
    rel = model.relationship_to(dim)
    fk = model.column_name(model.fact, rel.from_column)
    key = model.column_name(dim, rel.to_column)
    facts = model.facts([fk])
    side = model.tables[dim].select(F.col(key).alias("__key"), *columns)
    return facts.join(side, facts[fk] == side["__key"], "left").select(model.id_column, fk, *columns)


@job
def join_date(spark: SparkSession, root: str) -> DataFrame:
    """Each fact with its calendar day; facts without one keep null calendar columns."""
    return _join_dimension(spark, root, "calendar_days", ["Date", "Year", "Monthly"])


@job
def join_geo(spark: SparkSession, root: str) -> DataFrame:
    """Each fact with its area and country (int key against bigint key)."""
    return _join_dimension(spark, root, "geo_areas", ["StateOrTerritory", "Country"])


@job
def join_product(spark: SparkSession, root: str) -> DataFrame:
    """Each fact with its product category."""
    return _join_dimension(spark, root, "product_categories", ["ProductCategory"])


JOIN_DATE_SQL = """
SELECT f.id, f.DateID, c."Date", c."Year", c.Monthly
FROM (SELECT DISTINCT id, DateID FROM order_facts) f LEFT JOIN calendar_days c ON f.DateID = c.DateID
"""

JOIN_GEO_SQL = """
SELECT f.id, f.GeoID, g.StateOrTerritory, g.Country
FROM (SELECT DISTINCT id, GeoID FROM order_facts) f LEFT JOIN geo_areas g ON f.GeoID = g.GeoID
"""

JOIN_PRODUCT_SQL = """
SELECT f.id, f.ProductCategoryID, p.ProductCategory
FROM (SELECT DISTINCT id, ProductCategoryID FROM order_facts) f
LEFT JOIN product_categories p ON f.ProductCategoryID = p.ProductCategoryID
"""


# ------------------------------------------------------------------- audits
def _dimension_label(model: StarModel, stored: str) -> str:
    return model.model_name(stored).lower()


@job
def unknown_member(spark: SparkSession, root: str) -> DataFrame:
    """Orders and Sales of matched, null-key and unmatched-key facts per relationship.

    One pass: facts are pre-aggregated to the key level, every dimension's keys
    mark that small table, and each row is counted once per relationship.
    """
    model = load_model(spark, root)
    dims = model.dimensions()
    links = []
    for d in dims:
        rel = model.relationship_to(d)
        links.append((model.column_name(model.fact, rel.from_column), model.tables[d], model.column_name(d, rel.to_column)))
    pre = model.prepared([CountRows(), SumOf("Sales")], [], fact_keys=[fk for fk, _, _ in links])
    marked = mark_dimension_keys(pre, links)
    return member_totals(marked, links, [_dimension_label(model, d) for d in dims])


def _audit_rows(model: StarModel, declarations: list[dict]) -> DataFrame:
    """One row per declared relationship with its key audit, in one fact pass.

    Fact-side counts come from one aggregation over the key-level facts; the
    dimensions' key counts are small per-link rows joined on the link index.
    """
    links = []
    for r in declarations:
        dim = model.table_name(r["to_table"])
        fk = model.column_name(model.table_name(r["from_table"]), r["from_column"])
        links.append((fk, model.tables[dim], model.column_name(dim, r["to_column"])))
    facts = model.facts(list(dict.fromkeys(fk for fk, _, _ in links)))
    per_keys = facts.groupBy(*dict.fromkeys(fk for fk, _, _ in links)).agg(F.count(F.lit(1)).alias("__facts"))
    stats = fact_key_stats(mark_dimension_keys(per_keys, links), links)
    entries = [
        F.struct(
            F.lit(i).alias("__link"),
            *[F.lit(r[c]).cast("string").alias(c) for c in [
                "from_table", "from_column", "to_table", "to_column", "from_cardinality", "to_cardinality",
                "cross_filter"]],
            F.lit(r["is_active"]).cast("boolean").alias("is_active"),
            F.col(f"null_fact_keys_{i}").alias("null_fact_keys"),
            F.col(f"orphan_facts_{i}").alias("orphan_facts"),
            F.col(f"orphan_keys_{i}").alias("orphan_keys"),
        )
        for i, r in enumerate(declarations)
    ]
    fact_rows = stats.select(F.inline(F.array(*entries)))
    dim_rows = reduce(
        lambda a, b: a.unionByName(b),
        [dimension_key_stats(dim, key).withColumn("__link", F.lit(i)) for i, (_, dim, key) in enumerate(links)],
    )
    out = fact_rows.join(dim_rows, "__link").drop("__link")
    return out.withColumn("is_valid", (F.col("duplicate_keys") == 0) & (F.col("null_dimension_keys") == 0))


def _relationship_rows(model: StarModel) -> list[dict]:
    """The relationships of the model as rows; faulty declarations are not among them."""
    return [asdict(r) for r in model.relationships]


@job
def relationship_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per declared relationship: repeated and null dimension keys, null and orphan fact keys."""
    model = load_model(spark, root)
    return _audit_rows(model, _relationship_rows(model)).select(
        "from_table", "from_column", "to_table", "to_column", "duplicate_keys", "null_dimension_keys",
        "null_fact_keys", "orphan_facts", "orphan_keys", "is_valid",
    )


@job
def info_relationships(spark: SparkSession, root: str) -> DataFrame:
    """Dictionary of relationships: declared ends and settings plus the key audit's counts."""
    return relationships_dictionary(load_model(spark, root))


def relationships_dictionary(model: StarModel) -> DataFrame:
    """Relationship dictionary of a model (see ``info_relationships``)."""
    return _audit_rows(model, _relationship_rows(model)).select(
        "from_table", "from_column", "to_table", "to_column", "from_cardinality", "to_cardinality",
        "cross_filter", "is_active", "duplicate_keys", "null_fact_keys", "orphan_facts",
    )


@job
def date_table_check(spark: SparkSession, root: str, table: str = "calendar_days", column: str = "Date") -> DataFrame:
    """Whether the time axis has a unique, non-null, gap-free day column."""
    return check_date_table(read_table(spark, root, table), column)


DATE_TABLE_CHECK_SQL = """
SELECT count(*)::BIGINT AS row_count, count(*) FILTER (WHERE "Date" IS NULL)::BIGINT AS null_days,
       count(DISTINCT "Date")::BIGINT AS distinct_days, min("Date") AS min_day, max("Date") AS max_day,
       coalesce(max("Date") - min("Date") + 1, 0)::BIGINT AS expected_days,
       (coalesce(max("Date") - min("Date") + 1, 0) - count(DISTINCT "Date"))::BIGINT AS missing_days,
       (count("Date") - count(DISTINCT "Date"))::BIGINT AS repeated_days,
       count(*) > 0 AND count(*) FILTER (WHERE "Date" IS NULL) = 0
         AND coalesce(max("Date") - min("Date") + 1, 0) = count(DISTINCT "Date")
         AND count("Date") = count(DISTINCT "Date") AS is_valid
FROM calendar_days
"""


@job
def fact_quality_report(spark: SparkSession, root: str, lateness_days: int = 7) -> DataFrame:
    """Counts of the kinds of dirt in the landed fact."""
    model = load_model(spark, root)
    return fact_quality(
        model.tables[model.fact], model.tables["calendar_days"], model.tables["geo_areas"],
        model.tables["product_categories"], lateness_days,
    )


@job
def model_validation(spark: SparkSession, root: str) -> DataFrame:
    """One row per problem of the model; no rows means valid."""
    model = load_model(spark, root)
    declarations = model.declarations
    date = model.table_name(model.date_table)
    check = check_date_table(model.tables[date], model.date_column)
    frames = [
        check.where(~F.col("is_valid")).select(
            F.lit("date_table").alias("issue"), F.lit(f"{date}.{model.date_column}").alias("object"),
            (F.col("null_days") + F.col("missing_days") + F.col("repeated_days")).cast("bigint").alias("count"),
        )
    ]
    for r in _relationship_rows(model):
        try:
            dim = model.table_name(r["to_table"])
            key = model.column_name(dim, r["to_column"])
        except ValueError:
            continue
        stats = dimension_key_stats(model.tables[dim], key)
        obj = f"{r['to_table']}.{r['to_column']}"
        frames.append(stats.where(F.col("duplicate_keys") > 0).select(
            F.lit("duplicate_key").alias("issue"), F.lit(obj).alias("object"), F.col("duplicate_keys").alias("count")))
        frames.append(stats.where(F.col("null_dimension_keys") > 0).select(
            F.lit("null_key").alias("issue"), F.lit(obj).alias("object"), F.col("null_dimension_keys").alias("count")))
    schemas = _schemas(model)
    findings = [f for f in [*check_tables(declarations, schemas), *check_declarations(declarations, schemas, model.fact)] if f.issue]
    schema = T.StructType([
        T.StructField("issue", T.StringType()), T.StructField("object", T.StringType()),
        T.StructField("count", T.LongType()),
    ])
    frames.append(spark.createDataFrame([(f.issue, f.name, f.count) for f in findings], schema))
    return _union(frames).groupBy("issue", "object").agg(F.sum("count").cast("bigint").alias("count"))


@job
def populate_model(spark: SparkSession, root: str) -> DataFrame:
    """Apply each declaration on its own and report which ones took effect.

    A failed declaration never stops the later ones; the returned statuses
    say which declarations the model keeps.  The derived views are refreshed
    once at the end.
    """
    model = load_model(spark, root)
    findings = check_declarations(model.declarations, _schemas(model), model.fact)
    from starmetrics.plans.derived import register_derived

    register_derived(spark, model)
    schema = T.StructType([
        T.StructField("kind", T.StringType()), T.StructField("name", T.StringType()),
        T.StructField("status", T.StringType()),
    ])
    return spark.createDataFrame([(f.kind, f.name, "error" if f.issue else "ok") for f in findings], schema)


# --------------------------------------------------------------- dictionary
@job
def info_tables(spark: SparkSession, root: str) -> DataFrame:
    """Dictionary of tables: declared names, kind, description, stored and distinct rows."""
    return tables_dictionary(load_model(spark, root))


def tables_dictionary(model: StarModel) -> DataFrame:
    """Table dictionary of a model (see ``info_tables``)."""
    frames = []
    for info in model.infos:
        counts = row_and_distinct_counts(model.tables[info.stored_name])
        frames.append(counts.select(
            F.lit(info.stored_name).alias("stored_name"), F.lit(info.model_name).alias("model_name"),
            F.lit(info.kind).alias("kind"), F.lit(info.description).cast("string").alias("description"),
            "row_count", "distinct_rows",
        ))
    return _union(frames)


def _settings_by_column(model: StarModel, stored: str) -> dict[str, dict]:
    out: dict[str, dict] = {}
    for s in model.column_settings:
        if normalize(s.table_name) != normalize(stored):
            continue
        for c in model.tables[stored].columns:
            if normalize(c) == normalize(s.column_name) and c not in out:
                out[c] = {
                    "is_hidden": s.is_hidden, "sort_by_column": s.sort_by_column,
                    "format_kind": s.format_kind, "description": s.description,
                }
    return out


_ANNOTATION_TYPES = {"is_hidden": "boolean", "sort_by_column": "string", "format_kind": "string", "description": "string"}


@job
def info_columns(spark: SparkSession, root: str) -> DataFrame:
    """Dictionary of columns: type, display settings, null and distinct counts."""
    return columns_dictionary(load_model(spark, root))


def columns_dictionary(model: StarModel) -> DataFrame:
    """Column dictionary of a model (see ``info_columns``)."""
    frames = []
    for info in model.infos:
        settings = _settings_by_column(model, info.stored_name)
        for c in model.tables[info.stored_name].columns:
            settings.setdefault(c, {"is_hidden": False})
            settings[c].setdefault("is_hidden", False)
        prof = column_profile(model.tables[info.stored_name], settings, _ANNOTATION_TYPES)
        frames.append(prof.select(F.lit(info.model_name).alias("model_name"), "*"))
    return _union(frames).select(
        "model_name", "column_name", "data_type", "is_hidden", "sort_by_column", "format_kind",
        "description", "null_count", "distinct_count",
    )


@job
def info_measures(spark: SparkSession, root: str) -> DataFrame:
    """Dictionary of measures: declaration plus the grand total over all facts."""
    return measures_dictionary(load_model(spark, root))


def measures_dictionary(model: StarModel) -> DataFrame:
    """Measure dictionary of a model (see ``info_measures``).

    All grand totals come from one aggregation over the facts; the declared
    rows (configuration) are joined to them by name.
    """
    measures = model.measures.ordered()
    totals = model.evaluate([(m.name, f"__m{i}") for i, m in enumerate(measures)])
    entries = [
        F.struct(
            F.lit(m.name).alias("measure_name"),
            F.lit(m.home_table).cast("string").alias("home_table"),
            F.lit(m.expression if isinstance(m.expression, str) else repr(m.expression)).alias("expression"),
            F.lit(m.description).cast("string").alias("description"),
            F.lit(m.format_kind).cast("string").alias("format_kind"),
            F.lit(m.display_folder).cast("string").alias("display_folder"),
            F.lit(m.ordinal).cast("int").alias("ordinal"),
            F.col(f"__m{i}").cast("double").alias("grand_total"),
        )
        for i, m in enumerate(measures)
    ]
    return totals.select(F.inline(F.array(*entries)))


# ----------------------------------------------------------- published view
def visible_columns(model: StarModel, stored: str) -> list[str]:
    hidden = {c for c, s in _settings_by_column(model, stored).items() if s.get("is_hidden")}
    return [c for c in model.tables[stored].columns if c not in hidden]


def view_name(model_name: str) -> str:
    """Identifier under which a model table is registered (quoted if needed)."""
    return f"`{model_name}`" if not model_name.replace("_", "").isalnum() else model_name


def publish(model: StarModel) -> dict[str, DataFrame]:
    """Register one temporary view per model table, hidden columns left out."""
    views = {}
    for info in model.infos:
        df = model.tables[info.stored_name].select(*visible_columns(model, info.stored_name))
        df.createOrReplaceTempView(view_name(info.model_name))
        views[info.model_name] = df
    return views


@job
def published_view(spark: SparkSession, root: str) -> DataFrame:
    """Publish the model's views and list what each one shows."""
    model = load_model(spark, root)
    publish(model)
    rows = []
    for info in model.infos:
        df = model.tables[info.stored_name]
        types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
        for pos, c in enumerate(visible_columns(model, info.stored_name), start=1):
            rows.append((info.model_name, c, pos, types[c]))
    schema = T.StructType([
        T.StructField("model_name", T.StringType()), T.StructField("column_name", T.StringType()),
        T.StructField("position", T.IntegerType()), T.StructField("data_type", T.StringType()),
    ])
    return spark.createDataFrame(rows, schema)


# -------------------------------------------------------------- calendar
@job
def calendar_dimension(spark: SparkSession, root: str) -> DataFrame:
    """The calendar attributes of every distinct valid order day in the fact."""
    model = load_model(spark, root)
    fact = model.tables[model.fact]
    keys = fact.select("DateID").where(F.col("DateID").isNotNull()).distinct()
    days = keys.withColumn("Date", date_from_key(F.col("DateID"))).where(F.col("Date").isNotNull())
    attrs = calendar_columns(F.col("Date"))
    attrs.pop("DateID")
    return days.withColumns(attrs)


CALENDAR_DIMENSION_SQL = """
WITH k AS (SELECT DISTINCT DateID, try_strptime(DateID::VARCHAR, '%Y%m%d')::DATE AS d FROM order_facts
           WHERE DateID BETWEEN 10000101 AND 99991231)
SELECT DateID, d AS "Date", date_trunc('month', d)::DATE AS Monthly, strftime(d, '%b') AS "Month",
       strftime(d, '%b %Y') AS MonthYear, month(d)::INT AS MonthOfYear, year(d)::INT AS "Year",
       last_day(d) AS EndOfMonth, (dayofweek(d) + 1)::INT AS DayOfWeekNum, strftime(d, '%a') AS DayOfWeek,
       (d - dayofweek(d)::INT) AS WeeklyStartSun, (d - dayofweek(d)::INT + 1) AS WeeklyStartMon
FROM k WHERE d IS NOT NULL
"""


@job
def calendar_weeks(spark: SparkSession, root: str) -> DataFrame:
    """Week starts of every calendar day: Sunday-based, Monday-based (a Sunday
    maps to the next Monday) and ISO Monday."""
    calendar = read_table(spark, root, "calendar_days")
    d = F.col("Date")
    return calendar.select(
        d, week_start_sunday(d).alias("WeeklyStartSun"), week_start_monday(d).alias("WeeklyStartMon"),
        iso_week_start(d).alias("IsoWeekStart"),
    )


CALENDAR_WEEKS_SQL = """
SELECT "Date", WeeklyStartSun, WeeklyStartMon, date_trunc('week', "Date")::DATE AS IsoWeekStart FROM calendar_days
"""


@job
def literal_dimensions(spark: SparkSession, root: str) -> DataFrame:
    """The small dimensions and the measure host with declared key types."""
    product = read_table(spark, root, "product_categories")
    geo = read_table(spark, root, "geo_areas")
    host = read_table(spark, root, "measure_hosts")
    return _union([
        product.select(F.lit("product").alias("table_name"), F.col("ProductCategoryID").cast("bigint").alias("key"),
                       F.col("ProductCategory").alias("label"), F.lit(None).cast("string").alias("parent")),
        geo.select(F.lit("geo").alias("table_name"), F.col("GeoID").cast("bigint").alias("key"),
                   F.col("StateOrTerritory").alias("label"), F.col("Country").alias("parent")),
        host.select(F.lit("measuregroup").alias("table_name"), F.col("ID").cast("bigint").alias("key"),
                    F.col("Col1").alias("label"), F.lit(None).cast("string").alias("parent")),
    ])


# ------------------------------------------------------------ load and model
@job
def load_star(spark: SparkSession, root: str) -> DataFrame:
    """Read each declared table with its declared schema; rows and columns per table.

    A missing table, column or a type mismatch fails the job.
    """
    declarations = read_declarations(spark, root)
    frames = []
    for r in declarations["model_tables"]:
        name = r["stored_name"]
        try:
            df = read_table(spark, root, name)
        except AnalysisException:
            name = name.lower()
            df = read_table(spark, root, name)
        stored = spark.read.parquet(table_path(root, name)).columns
        frames.append(df.agg(
            F.lit(r["model_name"]).alias("model_name"), F.lit(r["stored_name"]).alias("stored_name"),
            F.count(F.lit(1)).alias("row_count"), F.lit(len(stored)).alias("column_count"),
        ))
    return _union(frames)


# The Calendar hierarchy's levels and the field parameter's choices.
CALENDAR_HIERARCHY = ("Calendar", ["Year", "Month", "Date"])
FIELD_PARAMETER_OBJECTS = ("Field parameter", ["Orders", "Sales", "Costs", "Profit"])


class ModelValidationError(RuntimeError):
    """The model failed validation; nothing was published."""


#: The view that lists the objects of the model published in a session.
MODEL_OBJECTS = "model_objects"


@job
def create_model(
    spark: SparkSession, root: str, already_created: bool = False, target: str | None = None
) -> DataFrame:
    """Build, validate and publish the model, then write its derived tables; list its objects.

    Any validation problem fails the job before anything is published.  The
    daily summary and the dictionaries are written under ``target`` (by default
    a new folder) and published as views beside the model's tables.  With
    ``already_created`` the model published in this session is reused: nothing
    is read, built or written, and without one the job fails.
    """
    from starmetrics.plans.derived import write_derived

    if already_created:
        if not spark.catalog.tableExists(MODEL_OBJECTS):
            raise ModelError("no model has been published in this session")
        return spark.table(MODEL_OBJECTS)
    model = load_model(spark, root)
    if model_validation(spark, root).limit(1).count() > 0:
        raise ModelValidationError("model validation failed; see model_validation")
    publish(model)
    target = target or new_work_folder(spark, "model")
    for name in write_derived(model, target):
        spark.read.parquet(f"{target}/{name}").createOrReplaceTempView(name)
    rows = []
    for i, info in enumerate(model.infos, start=1):
        rows.append(("table", info.model_name, i))
    n = 0
    for info in model.infos:
        for c in model.tables[info.stored_name].columns:
            n += 1
            rows.append(("column", f"{info.model_name}.{c}", n))
    fact_name = model.model_name(model.fact)
    for i, r in enumerate(model.relationships, start=1):
        rows.append(("relationship", f"{fact_name}.{r.from_column}", i))
    for i, m in enumerate(model.measures.ordered(), start=1):
        rows.append(("measure", m.name, i))
    for it in TIME_ITEMS:
        rows.append(("calculation_item", it.name, it.ordinal))
    rows.append(("hierarchy", CALENDAR_HIERARCHY[0], 1))
    rows.append(("field_parameter", FIELD_PARAMETER_OBJECTS[0], 1))
    schema = T.StructType([
        T.StructField("object_kind", T.StringType()), T.StructField("object_name", T.StringType()),
        T.StructField("ordinal", T.IntegerType()),
    ])
    objects = spark.createDataFrame(rows, schema)
    objects.createOrReplaceTempView(MODEL_OBJECTS)
    return objects


# ------------------------------------------------------------ SQL checks
_DIMENSIONS_SQL = [
    ("date", "DateID", "calendar_days", "DateID"),
    ("geo", "GeoID", "geo_areas", "GeoID"),
    ("product", "ProductCategoryID", "product_categories", "ProductCategoryID"),
]
_FACTS_SQL = "f AS (SELECT DISTINCT id, ProductCategoryID, GeoID, DateID, Sales, Costs FROM order_facts)"

UNKNOWN_MEMBER_SQL = f"WITH {_FACTS_SQL}\n" + "\nUNION ALL\n".join(
    f"""SELECT '{label}' AS dimension,
       CASE WHEN f.{fk} IS NULL THEN 'null_key' WHEN d.{key} IS NULL THEN 'unmatched_key' ELSE 'matched' END AS member,
       count(*)::BIGINT AS Orders, sum(f.Sales)::BIGINT AS Sales
FROM f LEFT JOIN (SELECT DISTINCT {key} FROM {dim} WHERE {key} IS NOT NULL) d ON f.{fk} = d.{key}
GROUP BY 1, 2"""
    for label, fk, dim, key in _DIMENSIONS_SQL
)

RELATIONSHIP_AUDIT_SQL = f"WITH {_FACTS_SQL}\n" + "\nUNION ALL\n".join(
    f"""SELECT 'order_facts' AS from_table, '{fk}' AS from_column, '{dim}' AS to_table, '{key}' AS to_column,
       (SELECT count(*) FROM (SELECT {key} FROM {dim} WHERE {key} IS NOT NULL GROUP BY 1 HAVING count(*) > 1))::BIGINT AS duplicate_keys,
       (SELECT count(*) FROM {dim} WHERE {key} IS NULL)::BIGINT AS null_dimension_keys,
       (SELECT count(*) FROM f WHERE {fk} IS NULL)::BIGINT AS null_fact_keys,
       (SELECT count(*) FROM f WHERE {fk} IS NOT NULL AND {fk} NOT IN (SELECT {key} FROM {dim} WHERE {key} IS NOT NULL))::BIGINT AS orphan_facts,
       (SELECT count(DISTINCT {fk}) FROM f WHERE {fk} IS NOT NULL AND {fk} NOT IN (SELECT {key} FROM {dim} WHERE {key} IS NOT NULL))::BIGINT AS orphan_keys,
       (SELECT count(*) FROM (SELECT {key} FROM {dim} WHERE {key} IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) = 0
         AND (SELECT count(*) FROM {dim} WHERE {key} IS NULL) = 0 AS is_valid"""
    for _, fk, dim, key in _DIMENSIONS_SQL
)

FACT_QUALITY_REPORT_SQL = """
WITH r AS (SELECT id, ProductCategoryID, GeoID, DateID, Sales, Costs, loaded_at, count(*) AS copies
           FROM order_facts GROUP BY ALL),
x AS (SELECT r.*, CASE WHEN DateID BETWEEN 10000101 AND 99991231
                       THEN try_strptime(DateID::VARCHAR, '%Y%m%d')::DATE END AS day,
             DateID IN (SELECT DateID FROM calendar_days) AS in_cal,
             GeoID IN (SELECT GeoID FROM geo_areas) AS in_geo,
             ProductCategoryID IN (SELECT ProductCategoryID FROM product_categories) AS in_prod
      FROM r),
t AS (SELECT
  count(*) FILTER (WHERE ProductCategoryID IS NULL) AS null_ProductCategoryID,
  count(*) FILTER (WHERE GeoID IS NULL) AS null_GeoID,
  count(*) FILTER (WHERE DateID IS NULL) AS null_DateID,
  count(*) FILTER (WHERE Sales IS NULL) AS null_Sales,
  count(*) FILTER (WHERE Costs IS NULL) AS null_Costs,
  (sum(copies) - count(*))::BIGINT AS repeated_rows,
  count(*) FILTER (WHERE DateID IS NOT NULL AND NOT in_cal) AS unmatched_date,
  count(*) FILTER (WHERE GeoID IS NOT NULL AND NOT in_geo) AS unmatched_geo,
  count(*) FILTER (WHERE ProductCategoryID IS NOT NULL AND NOT in_prod) AS unmatched_product,
  count(*) FILTER (WHERE DateID IS NOT NULL AND day IS NULL) AS malformed_date,
  count(*) FILTER (WHERE Sales < 0) AS negative_sales,
  count(*) FILTER (WHERE Sales = 0) AS zero_sales,
  count(*) FILTER (WHERE Sales > 1000) AS sales_over_1000,
  count(*) FILTER (WHERE day IS NOT NULL AND loaded_at > day + INTERVAL 7 DAY) AS late_rows
  FROM x)
SELECT "check", rows::BIGINT AS rows FROM (UNPIVOT t ON COLUMNS(*) INTO NAME "check" VALUE rows)
"""

_MODEL_TABLES_SQL = ["calendar_days", "order_facts", "geo_areas", "product_categories", "measure_hosts"]

INFO_TABLES_SQL = """
SELECT t.stored_name, t.model_name, t.kind, t.description, c.row_count::BIGINT AS row_count,
       c.distinct_rows::BIGINT AS distinct_rows
FROM model_tables t JOIN (
""" + "\nUNION ALL\n".join(
    f"SELECT '{n}' AS n, (SELECT count(*) FROM {n}) AS row_count, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {n})) AS distinct_rows"
    for n in _MODEL_TABLES_SQL
) + ") c ON t.stored_name = c.n"

TABLE_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS table_name, count(*)::BIGINT AS row_count, "
    + ("count(DISTINCT id)::BIGINT" if n == "order_facts" else "NULL::BIGINT")
    + f" AS distinct_ids FROM {n}"
    for n in _MODEL_TABLES_SQL + ["model_tables", "model_columns", "model_measures", "model_relationships"]
)

TABLE_PREVIEW_SQL = """
SELECT (row_number() OVER (ORDER BY id))::INT AS position, *
FROM (SELECT * FROM order_facts ORDER BY id LIMIT 20)
"""

LITERAL_DIMENSIONS_SQL = """
SELECT 'product' AS table_name, ProductCategoryID::BIGINT AS key, ProductCategory AS label, NULL::VARCHAR AS parent
FROM product_categories
UNION ALL SELECT 'geo', GeoID::BIGINT, StateOrTerritory, Country FROM geo_areas
UNION ALL SELECT 'measuregroup', ID::BIGINT, Col1, NULL FROM measure_hosts
"""

INFO_MEASURES_SQL = f"""
WITH {_FACTS_SQL},
t AS (SELECT count(*) AS n, sum(Sales) AS s, sum(Costs) AS k FROM f),
p AS (SELECT n, s, k, CASE WHEN s IS NULL AND k IS NULL THEN NULL ELSE coalesce(s, 0) - coalesce(k, 0) END AS pr FROM t),
v AS (SELECT 'Orders' AS name, n::DOUBLE AS g FROM p
      UNION ALL SELECT 'Sales', s::DOUBLE FROM p
      UNION ALL SELECT 'Costs', k::DOUBLE FROM p
      UNION ALL SELECT 'Profit', pr::DOUBLE FROM p
      UNION ALL SELECT 'Profit Margin', CASE WHEN coalesce(s, 0) = 0 THEN NULL ELSE pr / s::DOUBLE END FROM p
      UNION ALL SELECT 'Avg Profit Per Order', CASE WHEN coalesce(n, 0) = 0 THEN 0.0 ELSE pr / n::DOUBLE END FROM p
      UNION ALL SELECT 'Avg Sales Per Order', CASE WHEN coalesce(n, 0) = 0 THEN 0.0 ELSE s / n::DOUBLE END FROM p
      UNION ALL SELECT 'Avg Costs Per Order', CASE WHEN coalesce(n, 0) = 0 THEN 0.0 ELSE k / n::DOUBLE END FROM p)
SELECT m.measure_name, m.home_table, m.expression, m.description, m.format_kind, m.display_folder, m.ordinal,
       v.g AS grand_total
FROM model_measures m LEFT JOIN v ON m.measure_name = v.name
"""
