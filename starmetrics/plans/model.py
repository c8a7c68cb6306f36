"""A semantic model over a star schema: tables, relationships, measures.

``StarModel`` holds stored tables as DataFrames plus the declarations that give
them meaning.  ``evaluate`` turns measure names, grouping attributes and
dimension filters into one lazy DataFrame:

1. row restrictions become semi-joins of the fact before anything else;
2. the fact is pruned to the columns the query needs and de-duplicated;
3. dimension filters become semi-joins of the fact with the filtered dimension
   (a fact with a null or unmatched key fails them);
4. facts are pre-aggregated to the key level (base aggregates per combination
   of the foreign keys the query needs), which bounds everything after this
   step by the dimensions' sizes, not by the fact's;
5. the dimensions that supply grouping attributes are left-joined to that small
   table, so orphan facts stay in totals under a null member;
6. partials are summed per group and derived measures projected.

Only the dimensions a query names are joined.  Keys compare by numeric value.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmetrics.operators.facts import distinct_facts
from starmetrics.operators.measures import (
    DistinctCount,
    FactAggregate,
    Measure,
    MeasureSet,
    Node,
    final_aggregate,
    is_additive,
    leaves,
    normalize,
    partial_aggregate,
    to_column,
)
from starmetrics.session import checkpoint_root, new_work_folder
from starmetrics.sources.sinks import write_path


@dataclass(frozen=True)
class Relationship:
    """A many-to-one relationship from a fact column to a dimension key."""

    from_table: str
    from_column: str
    to_table: str
    to_column: str
    from_cardinality: str = "many"
    to_cardinality: str = "one"
    cross_filter: str = "one_direction"
    security_filter: str = "one_direction"
    rely_on_integrity: bool = False
    is_active: bool = True


@dataclass(frozen=True)
class Attribute:
    """A resolved grouping attribute: stored table, stored column, output name."""

    table: str
    column: str
    alias: str


@dataclass(frozen=True)
class TableInfo:
    stored_name: str
    model_name: str
    kind: str
    description: str | None = None


@dataclass(frozen=True)
class ColumnSetting:
    table_name: str
    column_name: str
    is_hidden: bool = False
    sort_by_column: str | None = None
    format_kind: str | None = None
    description: str | None = None


#: In place of a filter's value: the filter is lifted.
ALL = object()


class ModelError(ValueError):
    """A name that resolves to nothing, or a query the model cannot answer."""


@dataclass
class StarModel:
    """Stored tables plus the declarations of the semantic model.

    ``tables`` maps stored names to DataFrames.  ``restrictions`` maps a
    dimension's stored name to a row predicate that always applies (no filter
    override lifts it).  ``unique_facts`` declares that the fact holds one row
    per id (a cleaned fact), so queries skip the de-duplication shuffle.
    ``summed_facts`` declares that the fact holds sums stored by ``summed``.
    ``fact_partitions`` maps partition columns of the stored fact to functions
    of the day-key column that compute them; a query that restricts days also
    restricts those columns, so whole partitions are pruned at the scan.
    ``declarations`` keeps the declaration rows the model was built from.
    """

    tables: dict[str, DataFrame]
    fact: str
    relationships: list[Relationship]
    measures: MeasureSet
    infos: list[TableInfo] = field(default_factory=list)
    column_settings: list[ColumnSetting] = field(default_factory=list)
    date_table: str = "calendar_days"
    date_column: str = "Date"
    id_column: str = "id"
    unique_facts: bool = False
    summed_facts: bool = False
    fact_partitions: dict = field(default_factory=dict)
    declarations: dict = field(default_factory=dict)
    restrictions: dict[str, Column] = field(default_factory=dict)

    # ----------------------------------------------------------------- names
    def table_name(self, name: str) -> str:
        """Stored name of a table given by stored or model name, any case."""
        key = normalize(name)
        for stored in self.tables:
            if normalize(stored) == key:
                return stored
        for info in self.infos:
            if normalize(info.model_name) == key and info.stored_name in self.tables:
                return info.stored_name
        raise ModelError(f"unknown table {name!r}")

    def table(self, name: str) -> DataFrame:
        return self.tables[self.table_name(name)]

    def model_name(self, stored: str) -> str:
        for info in self.infos:
            if info.stored_name == stored:
                return info.model_name
        return stored

    def column_name(self, table: str, column: str) -> str:
        for c in self.tables[table].columns:
            if normalize(c) == normalize(column):
                return c
        raise ModelError(f"unknown column {table}.{column}")

    def relationship_to(self, dimension: str) -> Relationship:
        for r in self.relationships:
            if r.is_active and self.table_name(r.to_table) == dimension and (
                self.table_name(r.from_table) == self.fact
            ):
                return r
        raise ModelError(f"no active relationship from {self.fact} to {dimension}")

    def dimensions(self) -> list[str]:
        return [
            self.table_name(r.to_table)
            for r in self.relationships
            if r.is_active and self.table_name(r.from_table) == self.fact
        ]

    def resolve(self, attribute: str | tuple[str, str]) -> Attribute:
        """Resolve ``Column``, ``Table.Column`` or ``(name, alias)``.

        A bare column name is looked up in the related dimensions first, in
        relationship order, then in the fact.
        """
        alias = None
        if isinstance(attribute, tuple):
            attribute, alias = attribute
        if "." in attribute:
            t, c = attribute.rsplit(".", 1)
            stored = self.table_name(t)
            col = self.column_name(stored, c)
            return Attribute(stored, col, alias or col)
        for stored in self.dimensions() + [self.fact]:
            for c in self.tables[stored].columns:
                if normalize(c) == normalize(attribute):
                    return Attribute(stored, c, alias or c)
        raise ModelError(f"unknown attribute {attribute!r}")

    def measure_nodes(self, measures: list) -> dict[str, Node]:
        """Output name -> fully resolved measure for names, pairs or ``Measure``s."""
        extra = [m for m in measures if isinstance(m, Measure)]
        mset = self.measures.with_measures(extra) if extra else self.measures
        out: dict[str, Node] = {}
        for m in measures:
            if isinstance(m, Measure):
                out[m.name] = mset.resolved(m.name)
            elif isinstance(m, tuple):
                out[m[1]] = mset.resolved(m[0])
            else:
                out[m] = mset.resolved(m)
        return out

    # ----------------------------------------------------------------- facts
    def restricted_fact(self) -> DataFrame:
        """The stored fact with every row restriction applied first."""
        fact = self.tables[self.fact]
        for dim, predicate in self.restrictions.items():
            fact = self._semi_join(fact, self.table_name(dim), predicate)
        return fact

    def _semi_join(self, facts: DataFrame, dim: str, predicate: Column) -> DataFrame:
        rel = self.relationship_to(dim)
        fk = self.column_name(self.fact, rel.from_column)
        key = self.column_name(dim, rel.to_column)
        keys = self.tables[dim].where(predicate).select(F.col(key).alias("__filter_key"))
        return facts.join(keys, facts[fk] == keys["__filter_key"], "left_semi")

    def _is_date_key(self, column: str) -> bool:
        try:
            rel = self.relationship_to(self.table_name(self.date_table))
        except ModelError:
            return False
        return normalize(column) == normalize(rel.from_column)

    def facts(self, columns: list[str]) -> DataFrame:
        """Distinct facts (restrictions applied) with the given fact columns."""
        return self._unique(self.restricted_fact(), columns)

    def _unique(self, stored: DataFrame, columns: list[str]) -> DataFrame:
        if self.unique_facts:
            keep = [self.id_column] + [c for c in dict.fromkeys(columns) if c != self.id_column]
            return stored.select(*keep)
        return distinct_facts(stored, columns, self.id_column)

    def prepared(
        self,
        leafs: list,
        attributes: list[Attribute],
        where: list[tuple[str, Column]] = (),
        fact_keys: list[str] = (),
        key_filters: list[tuple[str, DataFrame]] = (),
    ) -> DataFrame:
        """Key-level partial aggregates joined to the grouping dimensions.

        Columns: ``fact_keys``, one ``__a{i}`` per attribute, the partial base
        aggregates and the columns of distinct counts.  ``key_filters`` keeps
        facts whose column value occurs in a one-column DataFrame.  Filters
        apply to the stored rows before the projection and de-duplication
        (copies are identical, so a copy passes exactly when its fact does),
        which keeps filter-only columns out of the shuffle.
        """
        filters = [(self.table_name(t), p) for t, p in where]
        dims = []
        for a in attributes:
            if a.table != self.fact and a.table not in dims:
                dims.append(a.table)
        fks = {d: self.column_name(self.fact, self.relationship_to(d).from_column) for d in dims}
        fact_attr_cols = [a.column for a in attributes if a.table == self.fact]
        distinct_cols = [leaf.column for leaf in leafs if isinstance(leaf, DistinctCount)]
        amount_cols = [leaf.column for leaf in leafs if hasattr(leaf, "column")]
        row_level = [leaf for leaf in leafs if isinstance(leaf, FactAggregate)]
        if row_level:
            # A non-additive expression needs the facts themselves: keep them at
            # the fact level (one group per id) with the columns it reads.
            distinct_cols = [self.id_column] + distinct_cols + [c for leaf in row_level for c in leaf.columns]
            amount_cols += [c for leaf in row_level for c in leaf.columns]
        stored = self.restricted_fact()
        for t, predicate in filters:
            stored = stored.where(predicate) if t == self.fact else self._semi_join(stored, t, predicate)
        day_sets = [keys for column, keys in key_filters if self._is_date_key(column)]
        for column, keys in key_filters:
            k = keys.columns[0]
            stored = stored.join(keys, stored[self.column_name(self.fact, column)] == keys[k], "left_semi")
        if self.fact_partitions:
            date_table = self.table_name(self.date_table)
            key = self.column_name(date_table, self.relationship_to(date_table).to_column)
            day_sets += [
                self.tables[date_table].where(p).select(F.col(key).alias("__day"))
                for t, p in filters
                if t == date_table
            ]
            for days in day_sets:
                day = F.col(days.columns[0])
                parts = days.select(*[f(day).alias(c) for c, f in self.fact_partitions.items()]).distinct()
                stored = stored.join(parts, list(self.fact_partitions), "left_semi")
        if self.summed_facts:
            pre = stored
        else:
            needed = list(fact_keys) + list(fks.values()) + fact_attr_cols + amount_cols
            facts = self._unique(stored, needed)
            group_keys = list(dict.fromkeys(list(fact_keys) + list(fks.values()) + fact_attr_cols + distinct_cols))
            partials = [partial_aggregate(leaf) for leaf in dict.fromkeys(leafs) if is_additive(leaf)]
            if not partials:
                partials = [F.count(F.lit(1)).alias("__rows_unused")]
            pre = facts.groupBy(*group_keys).agg(*partials)

        for i, a in enumerate(attributes):
            if a.table == self.fact:
                pre = pre.withColumn(f"__a{i}", F.col(a.column))
        for d in dims:
            rel = self.relationship_to(d)
            key = self.column_name(d, rel.to_column)
            mine = [(i, a) for i, a in enumerate(attributes) if a.table == d]
            side = self.tables[d].select(
                F.col(key).alias(f"__key_{d}"), *[F.col(a.column).alias(f"__a{i}") for i, a in mine]
            )
            pre = pre.join(side, pre[fks[d]] == side[f"__key_{d}"], "left").drop(f"__key_{d}")
        return pre

    def summed(self, measures: list, by: list) -> "StarModel":
        """This model over stored sums of its facts, for several queries with ``measures`` grouped by some of ``by``.

        The facts are read and de-duplicated once, here; the queries read a row
        per combination of the fact keys that lead to ``by``.  The present row
        restrictions are part of the sums.  Names are given as for ``evaluate``.
        """
        leafs = list(dict.fromkeys(l for n in self.measure_nodes(list(measures)).values() for l in leaves(n)))
        keys = [
            a.column if a.table == self.fact else self.column_name(self.fact, self.relationship_to(a.table).from_column)
            for a in map(self.resolve, by)
        ]
        sums = self.prepared(leafs, [], fact_keys=list(dict.fromkeys(keys)))
        path = f"{new_work_folder(sums.sparkSession, 'summed_facts')}/{self.fact}"
        write_path(sums, path)
        stored = sums.sparkSession.read.schema(sums.schema).parquet(path)
        return replace(self, tables={**self.tables, self.fact: stored}, summed_facts=True, restrictions={}, fact_partitions={})

    # ------------------------------------------------------------ evaluation
    def evaluate(
        self,
        measures: list,
        by: list = (),
        where: list[tuple[str, Column]] = (),
        rollup: bool = False,
        cube: bool = False,
    ) -> DataFrame:
        """Measures grouped by attributes under dimension filters.

        ``measures``: names (any case), ``(name, alias)`` pairs or ad-hoc
        ``Measure`` objects.  ``by``: attribute names as for ``resolve``.
        ``where``: ``(table, predicate)`` pairs; the predicate reads that
        table's columns.  With ``rollup`` the attributes form a drill path
        with subtotals and a ``__grouping`` column from ``grouping_id()``; with
        ``cube`` there are totals over every combination of attributes.
        """
        nodes = self.measure_nodes(list(measures))
        leafs = list(dict.fromkeys(l for n in nodes.values() for l in leaves(n)))
        attrs = [self.resolve(a) for a in by]
        pre = self.prepared(leafs, attrs, where)
        keys = [f"__a{i}" for i in range(len(attrs))]
        finals = [final_aggregate(leaf) for leaf in leafs]
        if rollup or cube:
            levels = pre.cube(*keys) if cube else pre.rollup(*keys)
            grouped = levels.agg(*finals, F.grouping_id().alias("__grouping"))
        else:
            grouped = pre.groupBy(*keys).agg(*finals)
        out = [F.col(k).alias(a.alias) for k, a in zip(keys, attrs)]
        if rollup or cube:
            out.append(F.col("__grouping"))
        out += [to_column(node).alias(name) for name, node in nodes.items()]
        return grouped.select(*out)

    def evaluate_replaced(
        self, measures: list, by: list, replaced: dict[str, dict[str, object]], where: list[tuple[str, Column]] = ()
    ) -> DataFrame:
        """Measures per cell, beside the same measures under replaced filters.

        A cell filters the facts to one value of each attribute in ``by``.
        ``replaced`` maps a suffix to the attributes (by output name) whose
        filter changes: to another value, or to ``ALL`` to lift it.  Values of
        any measure are right, as each is computed over its own set of facts.

        The facts are read once, for the cells and their totals over every
        combination of attributes; those are checkpointed and looked up.
        """
        checkpoint_root(self.tables[self.fact].sparkSession)
        values = self.evaluate(measures, by, where, cube=True).checkpoint()
        names = [self.resolve(a).alias for a in by]
        found = list(self.measure_nodes(list(measures)))
        cells = values.where("__grouping = 0").drop("__grouping")
        for suffix, changes in replaced.items():
            if unknown := set(changes) - set(names):
                raise ModelError(f"filters to replace are not grouped by: {sorted(unknown)}")
            lifted = [changes.get(n) is ALL for n in names]
            level = sum(1 << i for i, all_ in enumerate(reversed(lifted)) if all_)
            side = values.where(F.col("__grouping") == level)
            for name, value in changes.items():
                if value is not ALL:
                    side = side.where(F.col(f"`{name}`").eqNullSafe(F.lit(value)))
            kept = [n for n in names if n not in changes]
            side = side.select(
                *[F.col(f"`{n}`").alias(f"__key{i}") for i, n in enumerate(kept)],
                *[F.col(f"`{m}`").alias(f"{m}{suffix}") for m in found],
            )
            same = [F.col(f"`{n}`").eqNullSafe(F.col(f"__key{i}")) for i, n in enumerate(kept)]
            cells = cells.join(side, reduce(and_, same, F.lit(True)), "left").drop(*[f"__key{i}" for i in range(len(kept))])
        return cells


__all__ = [
    "ALL",
    "Attribute",
    "ColumnSetting",
    "ModelError",
    "Relationship",
    "StarModel",
    "TableInfo",
]
