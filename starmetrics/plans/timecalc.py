"""Time calculations: any measure under any time item, for any cells.

A time item either reads its own date set (Current, MTD, QTD, YTD, PY, PY MTD,
PY QTD, or a user-defined set) or combines other items' values (YOY, YOY%).

Evaluation runs the facts once:

1. facts are filtered by the non-date filters and pre-aggregated to
   ``(day key, other grouping attributes)``;
2. a *bridge* ``(cell, item, day key)`` is built from the calendar -- every
   needed date set of every cell, as array expressions over one row per cell
   -- and joined to that day-level table;
3. one aggregation per cell sums each base aggregate conditionally per item;
4. measures are derived per item, then the combining items.

Both inputs of the join are bounded by the calendar (times the other
attributes' cardinality), so the work after step 1 does not grow with the fact
table; adaptive execution picks the join strategy from their actual sizes.
Facts whose day key is null or not in the calendar belong to no date set;
with ``include_orphans`` they form a null cell whose Current value is theirs.

Any measure can be evaluated.  A distinct count over whole days, months or years
does not copy facts into every date set: a value counts on the first day it occurs
in the set's period, so that its count up to a day is a sum over days.  Aggregates
that cannot be put together from parts are computed from the facts of each set.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmetrics.functions.blanks import blank_minus_sql, safe_divide_sql
from starmetrics.operators.datesets import DateSets
from starmetrics.operators.measures import (
    DistinctCount,
    FactAggregate,
    Leaf,
    final_aggregate,
    is_additive,
    leaf_name,
    leaves,
    quoted,
    to_column,
)
from starmetrics.plans.model import StarModel

ITEM = "__item"


@dataclass(frozen=True)
class TimeItem:
    """A calculation item: a date set, or a combination of other items.

    ``dates`` maps the array of a cell's visible days to the array of days the
    item reads.  ``combine`` builds SQL text from the SQL text of other items'
    values (``get(name)``), for the same measure.  ``period`` names the period from
    whose start the set runs (``cell`` for the cell itself), if there is one.
    """

    name: str
    ordinal: int
    dates: Callable[[DateSets, Column], Column] | None = None
    combine: Callable[[Callable[[str], str]], str] | None = None
    needs: tuple[str, ...] = ()
    period: str | None = None


#: Calendar columns whose cells are whole periods.
CELL_PERIODS = {"Date": "day", "Monthly": "month", "Year": "year"}

# The sales model's calculation group "Time intelligence", in ordinal order.
TIME_ITEMS = [
    TimeItem("Current", 1, dates=lambda s, v: v, period="cell"),
    TimeItem("MTD", 2, dates=lambda s, v: s.to_date(v, "month"), period="month"),
    TimeItem("QTD", 3, dates=lambda s, v: s.to_date(v, "quarter"), period="quarter"),
    TimeItem("YTD", 4, dates=lambda s, v: s.to_date(v, "year"), period="year"),
    TimeItem("PY", 5, dates=lambda s, v: s.prior_year(v), period="cell"),
    TimeItem("PY MTD", 6, dates=lambda s, v: s.to_date(s.prior_year(v), "month"), period="month"),
    TimeItem("PY QTD", 7, dates=lambda s, v: s.to_date(s.prior_year(v), "quarter"), period="quarter"),
    TimeItem("YOY", 8, combine=lambda get: blank_minus_sql(get("Current"), get("PY")), needs=("Current", "PY")),
    TimeItem("YOY%", 9, combine=lambda get: safe_divide_sql(get("YOY"), get("PY")), needs=("YOY", "PY")),
]

ITEMS_BY_NAME = {i.name.lower(): i for i in TIME_ITEMS}


def text_literal(text: str) -> str:
    """A text as a literal of Spark SQL."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def item(name: str) -> TimeItem:
    return ITEMS_BY_NAME[name.lower()]


def _closure(items: list[TimeItem], known: dict[str, TimeItem]) -> list[TimeItem]:
    """The items and all that they build on, each after what it needs."""
    out: dict[str, TimeItem] = {}

    def add(it: TimeItem, above: tuple[str, ...] = ()):
        if it.name in out:
            return
        if it.name in above:
            raise ValueError(f"time items refer to each other: {', '.join(above)}")
        for dep in it.needs:
            add(known[dep.lower()], (*above, it.name))
        out[it.name] = it

    for it in items:
        add(it)
    return list(out.values())


def first_days(daily: DataFrame, day: str, keys: list[str], leafs: list[Leaf], periods: set[str]) -> DataFrame:
    """``daily`` summed per day and ``keys``, with the first occurrences of each distinct count's values.

    ``<name>@<period>`` is the number of values that occur on the day and not before in its period.
    """
    columns = [F.sum(quoted(leaf_name(leaf))).alias(leaf_name(leaf)) for leaf in leafs if is_additive(leaf)]
    for leaf in leafs:
        if not isinstance(leaf, DistinctCount):
            continue
        value, name = F.col(quoted(leaf.column)), f"__before_{leaf.column}"
        daily = daily.withColumn(name, F.lag("Date").over(Window.partitionBy(*keys, value).orderBy("Date")))
        for period in sorted(periods):
            start = lambda date: F.date_trunc(period, date)
            first = value.isNotNull() & (F.col(quoted(name)).isNull() | (start(F.col(quoted(name))) < start(F.col("Date"))))
            columns.append(F.sum(first.cast("int")).alias(f"{leaf_name(leaf)}@{period}"))
    return daily.groupBy(day, *keys).agg(*columns)


def evaluate_time(
    model: StarModel,
    measures: list,
    items: list,
    cells: list[str],
    by: list = (),
    where: list = (),
    date_filter: Column | None = None,
    include_orphans: bool = False,
    rollup: bool = False,
) -> DataFrame:
    """Wide result: cell columns, grouping attributes, then one column per
    (measure, item) named ``"<measure>|<item>"``.

    ``items`` are ``TimeItem``s or names of the built-in items.  ``cells`` are
    calendar columns (empty for one cell over all visible days).
    ``date_filter`` is a predicate on calendar columns that picks the visible
    days; date sets replace it, other filters in ``where`` stay.

    With ``rollup`` the cell columns form a drill path (for example Year,
    Month, Date): every prefix of it is a level of cells, down to one cell for
    all visible days, and a ``level`` column counts the dropped columns.  All
    levels share one pass over the facts.
    """
    known = dict(ITEMS_BY_NAME)
    wanted = [item(i) if isinstance(i, str) else i for i in items]
    for it in wanted:
        known[it.name.lower()] = it
    needed = _closure(wanted, known)
    set_items = [it for it in needed if it.dates is not None]

    nodes = model.measure_nodes(list(measures))
    leafs = list(dict.fromkeys(l for n in nodes.values() for l in leaves(n)))
    attrs = [model.resolve(a) for a in by]

    date_table = model.table_name(model.date_table)
    # Filters on the calendar pick visible days; date sets replace them, so
    # they never restrict the facts directly.
    calendar_filters = [p for t, p in where if model.table_name(t) == date_table]
    where = [(t, p) for t, p in where if model.table_name(t) != date_table]
    for p in calendar_filters:
        date_filter = p if date_filter is None else (date_filter & p)
    rel = model.relationship_to(date_table)
    fk = model.column_name(model.fact, rel.from_column)
    key = model.column_name(date_table, rel.to_column)
    calendar = model.tables[date_table]

    cell_cols = [f"__c{i}" for i in range(len(cells))] if cells else ["__cell"]
    visible_cal = calendar if date_filter is None else calendar.where(date_filter)
    if rollup:
        cell_cols = cell_cols + ["__level"]
        levels = []
        for level in range(len(cells) + 1):
            kept = len(cells) - level
            levels.append(visible_cal.select(
                *[
                    (F.col(c) if i < kept else F.lit(None).cast(calendar.schema[c].dataType)).alias(f"__c{i}")
                    for i, c in enumerate(cells)
                ],
                F.lit(level).alias("__level"),
                F.col(model.date_column).alias("Date"),
            ))
        visible = levels[0]
        for other in levels[1:]:
            visible = visible.unionByName(other)
    else:
        cell_select = [F.col(c).alias(f"__c{i}") for i, c in enumerate(cells)] or [F.lit(0).alias("__cell")]
        visible = visible_cal.select(*cell_select, F.col(model.date_column).alias("Date"))
    sets = DateSets()
    per_cell = sets.cells(visible, cell_cols)
    v = sets.visible()
    entries = [F.struct(F.lit(it.name).alias(ITEM), it.dates(sets, v).alias("__days")) for it in set_items]
    exploded = per_cell.select(*cell_cols, F.inline(F.array(*entries))).select(
        *cell_cols, ITEM, F.explode("__days").alias("Date")
    )
    day_keys = calendar.select(F.col(model.date_column).alias("Date"), F.col(key).alias("__day"))
    bridge = exploded.join(day_keys, "Date").drop("Date")

    # With a date filter only the days of some date set can contribute, so the
    # fact is semi-joined with them before it is de-duplicated.
    key_filters = [] if date_filter is None else [(fk, bridge.select("__day").distinct())]
    daily = model.prepared(leafs, attrs, where, fact_keys=[fk], key_filters=key_filters)
    attr_cols = [f"__a{i}" for i in range(len(attrs))]
    current = next((it.name for it in set_items if it.name == "Current"), None)
    cell_period = CELL_PERIODS.get(cells[0]) if len(cells or []) == 1 and date_filter is None and not (rollup or include_orphans) else None
    periods = {it.name: cell_period if it.period == "cell" else it.period for it in set_items}
    by_facts = any(isinstance(leaf, FactAggregate) for leaf in leafs)
    running = not by_facts and cell_period and all(periods.values()) and any(isinstance(leaf, DistinctCount) for leaf in leafs)
    if running:
        days = calendar.select(F.col(key).alias("__calendar_day"), F.col(model.date_column).alias("Date"))
        dated = daily.join(days, daily[fk] == days["__calendar_day"]).drop("__calendar_day")
        daily = first_days(dated, fk, attr_cols, leafs, set(periods.values()))
    if include_orphans and date_filter is None and not rollup:
        # Without date filters every calendar day is in its own cell's Current
        # set, so the day-level rows that meet no date set are exactly the
        # facts without a calendar day: they form the null cell's Current.
        joined = daily.join(bridge, daily[fk] == bridge["__day"], "left")
    else:
        joined = daily.join(bridge, daily[fk] == bridge["__day"])

    def condition(name: str) -> str:
        hit = f"{ITEM} = {text_literal(name)}"
        return f"({hit} OR {ITEM} IS NULL)" if name == current else hit

    def aggregate(leaf: Leaf, name: str) -> Column:
        if running and isinstance(leaf, DistinctCount):
            first = quoted(f"{leaf_name(leaf)}@{periods[name]}")
            return F.expr(f"sum(CASE WHEN {condition(name)} THEN {first} END)").alias(f"{leaf_name(leaf)}|{name}")
        return final_aggregate(leaf, condition=condition(name), suffix=f"|{name}")

    if by_facts:
        joined = joined.withColumn(ITEM, F.coalesce(ITEM, F.lit(current)))
        sets_of_facts = joined.groupBy(*cell_cols, *attr_cols, ITEM).agg(*(final_aggregate(leaf) for leaf in leafs))
        value = lambda leaf, name: F.when(F.col(ITEM) == name, F.col(quoted(leaf_name(leaf))))
        aggs = [F.first(value(leaf, it.name), True).alias(f"{leaf_name(leaf)}|{it.name}") for it in set_items for leaf in leafs]
        wide = sets_of_facts.groupBy(*cell_cols, *attr_cols).agg(*aggs)
    else:
        wide = joined.groupBy(*cell_cols, *attr_cols).agg(*(aggregate(leaf, it.name) for it in set_items for leaf in leafs))

    keys = [F.col(f"__c{i}").alias(c) for i, c in enumerate(cells or [])]
    key_names = list(cells or [])
    if rollup:
        keys.append(F.col("__level").alias("level"))
        key_names.append("level")
    keys += [F.col(c).alias(a.alias) for c, a in zip(attr_cols, attrs)]
    key_names += [a.alias for a in attrs]
    values = wide.select(
        *keys,
        *[
            to_column(node, suffix=f"|{it.name}").alias(f"{name}|{it.name}")
            for name, node in nodes.items()
            for it in set_items
        ],
    )
    for it in needed:
        if it.combine is None:
            continue
        values = values.withColumns(
            {
                f"{name}|{it.name}": F.expr(it.combine(lambda n, _m=name: quoted(f"{_m}|{known[n.lower()].name}")))
                for name in nodes
            }
        )
    return values.select(*key_names, *[f"`{name}|{it.name}`" for name in nodes for it in needed])


def to_long(wide: DataFrame, keys: list[str], measures: list[str], items: list, cast: str | None = "double") -> DataFrame:
    """One row per (keys, item) with ``item``, ``ordinal`` and one column per measure."""
    its = [item(i) if isinstance(i, str) else i for i in items]
    structs = []
    for it in its:
        fields = [f"{text_literal(it.name)} AS item", f"{it.ordinal} AS ordinal"]
        for m in measures:
            value = quoted(f"{m}|{it.name}")
            fields.append(f"CAST({value} AS {cast}) AS {quoted(m)}" if cast else f"{value} AS {quoted(m)}")
        structs.append("struct(" + ", ".join(fields) + ")")
    return wide.select(*[quoted(k) for k in keys], F.expr("inline(array(" + ", ".join(structs) + "))"))
