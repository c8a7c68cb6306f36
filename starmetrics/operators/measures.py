"""Measures: named aggregates that may build on other measures.

A measure is a small expression tree.  Its leaves are base aggregates over fact
rows (row count, sum of a column, distinct count of a column); its inner nodes
combine other measures with blank-aware subtraction and division.  Measures
declared as text use this notation::

    count(*)                      number of fact rows
    sum(Col)                      sum of fact column Col
    distinct_count(Col)           distinct non-null values of Col (non-additive)
    [A] - [B]                     measure A minus measure B
    divide([A], [B], fallback)    A / B, fallback (null or a number) when B is blank or 0

Names in brackets match measure names regardless of case and surrounding white
space.  Additive leaves (count, sum) are aggregated in two steps -- a partial
aggregate per key combination, then a sum of partials -- so they can be
pre-aggregated below joins and re-aggregated over date sets.  Distinct counts
keep their column as a grouping key of the partial step.
"""

from __future__ import annotations

import hashlib
import re
from dataclasses import dataclass
from typing import Union

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmetrics.functions.blanks import blank_minus_sql, safe_divide_sql


@dataclass(frozen=True)
class CountRows:
    """Number of fact rows."""


@dataclass(frozen=True)
class SumOf:
    column: str


@dataclass(frozen=True)
class DistinctCount:
    column: str


@dataclass(frozen=True)
class FactAggregate:
    """Any aggregate written in Spark SQL over fact columns, e.g.
    ``FactAggregate("percentile_approx(Sales, 0.5)", ("Sales",))``.

    It is not additive: facts are kept at the fact level (grouped by id) up to
    the final aggregation, which costs a wider shuffle than additive measures.
    """

    sql: str
    columns: tuple[str, ...]


@dataclass(frozen=True)
class Ref:
    name: str


@dataclass(frozen=True)
class Minus:
    left: "Node"
    right: "Node"


@dataclass(frozen=True)
class Divide:
    numerator: "Node"
    denominator: "Node"
    fallback: float | None = None


Leaf = Union[CountRows, SumOf, DistinctCount, FactAggregate]
Node = Union[CountRows, SumOf, DistinctCount, FactAggregate, Ref, Minus, Divide]
LEAF_TYPES = (CountRows, SumOf, DistinctCount, FactAggregate)


class MeasureError(ValueError):
    """An unknown, repeated, cyclic or unreadable measure definition."""


_COUNT = re.compile(r"\s*count\s*\(\s*\*\s*\)\s*", re.I)
_SUM = re.compile(r"\s*sum\s*\(\s*([^()\[\]]+?)\s*\)\s*", re.I)
_DISTINCT = re.compile(r"\s*distinct_count\s*\(\s*([^()\[\]]+?)\s*\)\s*", re.I)
_MINUS = re.compile(r"\s*\[([^\]]+)\]\s*-\s*\[([^\]]+)\]\s*")
_DIVIDE = re.compile(
    r"\s*divide\s*\(\s*\[([^\]]+)\]\s*,\s*\[([^\]]+)\]\s*(?:,\s*([^()]*?)\s*)?\)\s*", re.I
)


def parse_measure(text: str) -> Node:
    """Read one measure definition written in the notation above."""
    if _COUNT.fullmatch(text):
        return CountRows()
    m = _SUM.fullmatch(text)
    if m:
        return SumOf(m.group(1))
    m = _DISTINCT.fullmatch(text)
    if m:
        return DistinctCount(m.group(1))
    m = _MINUS.fullmatch(text)
    if m:
        return Minus(Ref(m.group(1)), Ref(m.group(2)))
    m = _DIVIDE.fullmatch(text)
    if m:
        raw = (m.group(3) or "null").strip().lower()
        if raw in ("null", "blank", "blank()", ""):
            fallback = None
        else:
            try:
                fallback = float(raw)
            except ValueError as exc:
                raise MeasureError(f"unreadable fallback {raw!r} in {text!r}") from exc
        return Divide(Ref(m.group(1)), Ref(m.group(2)), fallback)
    raise MeasureError(f"unreadable measure expression {text!r}")


def normalize(name: str) -> str:
    """Key under which a name is looked up: case and outer white space ignored."""
    return name.strip().lower()


def references(node: Node) -> list[str]:
    if isinstance(node, Ref):
        return [node.name]
    if isinstance(node, Minus):
        return references(node.left) + references(node.right)
    if isinstance(node, Divide):
        return references(node.numerator) + references(node.denominator)
    return []


def fact_columns(node: Node) -> list[str]:
    if isinstance(node, (SumOf, DistinctCount)):
        return [node.column]
    if isinstance(node, FactAggregate):
        return list(node.columns)
    if isinstance(node, Minus):
        return fact_columns(node.left) + fact_columns(node.right)
    if isinstance(node, Divide):
        return fact_columns(node.numerator) + fact_columns(node.denominator)
    return []


def find_cycles(definitions: dict[str, Node]) -> set[str]:
    """Normalized names of measures that lie on a reference cycle."""
    graph = {k: [normalize(r) for r in references(v)] for k, v in definitions.items()}
    on_cycle: set[str] = set()
    for start in graph:
        stack = [(start, iter(graph[start]))]
        path = [start]
        seen = {start}
        while stack:
            node, it = stack[-1]
            nxt = next(it, None)
            if nxt is None:
                stack.pop()
                path.pop()
                continue
            if nxt == start:
                on_cycle.add(start)
                break
            if nxt in graph and nxt not in seen:
                seen.add(nxt)
                stack.append((nxt, iter(graph[nxt])))
                path.append(nxt)
    return on_cycle


def inline(node: Node, definitions: dict[str, Node], trail: tuple[str, ...] = ()) -> Node:
    """Replace every reference by the referenced definition (names by ``normalize``)."""
    if isinstance(node, Ref):
        key = normalize(node.name)
        if key in trail:
            raise MeasureError(f"measure reference cycle: {' -> '.join(trail + (key,))}")
        if key not in definitions:
            raise MeasureError(f"unknown measure [{node.name}]")
        return inline(definitions[key], definitions, trail + (key,))
    if isinstance(node, Minus):
        return Minus(inline(node.left, definitions, trail), inline(node.right, definitions, trail))
    if isinstance(node, Divide):
        return Divide(
            inline(node.numerator, definitions, trail),
            inline(node.denominator, definitions, trail),
            node.fallback,
        )
    return node


def leaves(node: Node) -> list[Leaf]:
    if isinstance(node, LEAF_TYPES):
        return [node]
    if isinstance(node, Minus):
        return leaves(node.left) + leaves(node.right)
    if isinstance(node, Divide):
        return leaves(node.numerator) + leaves(node.denominator)
    raise MeasureError(f"unresolved reference in {node!r}")


def leaf_name(leaf: Leaf) -> str:
    """Internal column name of a base aggregate."""
    if isinstance(leaf, CountRows):
        return "__rows"
    if isinstance(leaf, SumOf):
        return f"__sum_{leaf.column}"
    if isinstance(leaf, FactAggregate):
        return "__agg_" + hashlib.sha1(leaf.sql.encode()).hexdigest()[:12]
    return f"__distinct_{leaf.column}"


def is_additive(leaf: Leaf) -> bool:
    return not isinstance(leaf, (DistinctCount, FactAggregate))


def partial_aggregate(leaf: Leaf) -> Column:
    """First step of an additive base aggregate, over fact rows."""
    if isinstance(leaf, CountRows):
        return F.count(F.lit(1)).alias(leaf_name(leaf))
    if isinstance(leaf, SumOf):
        return F.sum(leaf.column).alias(leaf_name(leaf))
    raise MeasureError("distinct counts have no partial step")


def quoted(name: str) -> str:
    """A column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def final_aggregate(leaf: Leaf, condition: str | None = None, suffix: str = "") -> Column:
    """Second step over partials; ``condition`` (SQL text) keeps only some rows.

    Over no (kept) rows the count and the sums are null, as a blank measure.
    The aggregate is built as one SQL expression.
    """
    if isinstance(leaf, FactAggregate):
        if condition is not None:
            raise MeasureError(f"{leaf.sql!r} has no form that reads only some rows; group the rows first")
        return F.expr(leaf.sql).alias(leaf_name(leaf) + suffix)
    source = quoted(leaf.column) if isinstance(leaf, DistinctCount) else quoted(leaf_name(leaf))
    kept = source if condition is None else f"CASE WHEN {condition} THEN {source} END"
    func = "count(DISTINCT {})" if isinstance(leaf, DistinctCount) else "sum({})"
    if isinstance(leaf, DistinctCount) and condition is not None:
        func = f"CASE WHEN count_if({condition}) > 0 THEN {func} END"
    return F.expr(func.format(kept)).alias(leaf_name(leaf) + suffix)


def to_sql(node: Node, suffix: str = "") -> str:
    """The measure as SQL text over the aggregated base columns."""
    if isinstance(node, LEAF_TYPES):
        return quoted(leaf_name(node) + suffix)
    if isinstance(node, Minus):
        return blank_minus_sql(to_sql(node.left, suffix), to_sql(node.right, suffix))
    if isinstance(node, Divide):
        return safe_divide_sql(to_sql(node.numerator, suffix), to_sql(node.denominator, suffix), node.fallback)
    raise MeasureError(f"unresolved reference in {node!r}")


def to_column(node: Node, suffix: str = "") -> Column:
    """The measure as a column over the aggregated base columns."""
    return F.expr(to_sql(node, suffix))


@dataclass(frozen=True)
class Measure:
    """A declared measure and its annotations."""

    name: str
    expression: str | Node
    home_table: str | None = None
    format_kind: str | None = None
    display_folder: str | None = None
    description: str | None = None
    ordinal: int | None = None

    def node(self) -> Node:
        if isinstance(self.expression, str):
            return parse_measure(self.expression)
        return self.expression


def sound_measures(measures: list[Measure]) -> list[Measure]:
    """The measures that can be evaluated: the first of each name, readable, on no cycle and built on such ones."""
    readable: dict[str, Measure] = {}
    for m in measures:
        try:
            m.node()
        except MeasureError:
            continue
        readable.setdefault(normalize(m.name), m)
    cycles = find_cycles({key: m.node() for key, m in readable.items()})
    sound = {key: m for key, m in readable.items() if key not in cycles}
    while broken := [key for key, m in sound.items() if any(normalize(r) not in sound for r in references(m.node()))]:
        for key in broken:
            del sound[key]
    return list(sound.values())


class MeasureSet:
    """Measures resolved against each other, ready to compile to columns."""

    def __init__(self, measures: list[Measure]):
        self.measures: dict[str, Measure] = {}
        for m in measures:
            key = normalize(m.name)
            if key in self.measures:
                raise MeasureError(f"measure {m.name!r} declared twice")
            self.measures[key] = m
        self.definitions = {k: m.node() for k, m in self.measures.items()}
        cycles = find_cycles(self.definitions)
        if cycles:
            raise MeasureError(f"measures on a reference cycle: {sorted(cycles)}")

    def with_measures(self, extra: list[Measure]) -> "MeasureSet":
        return MeasureSet(list(self.measures.values()) + list(extra))

    def get(self, name: str) -> Measure:
        key = normalize(name)
        if key not in self.measures:
            raise MeasureError(f"unknown measure [{name}]")
        return self.measures[key]

    def resolved(self, name: str) -> Node:
        """The measure with every reference inlined down to base aggregates."""
        return inline(Ref(name), self.definitions)

    def ordered(self) -> list[Measure]:
        return sorted(self.measures.values(), key=lambda m: (m.ordinal is None, m.ordinal or 0))


def regrouped(partials: DataFrame, keys: list[str], found: list[Leaf]) -> DataFrame:
    """Partials of base aggregates, summed to the coarser ``keys``; they can be summed again afterwards.

    Columns of distinct counts stay keys. Expressions over single facts cannot be summed, so with one
    of them among ``found`` the rows stay as they are.
    """
    if any(isinstance(leaf, FactAggregate) for leaf in found):
        return partials
    kept = dict.fromkeys([*keys, *(leaf.column for leaf in found if isinstance(leaf, DistinctCount))])
    sums = [final_aggregate(leaf) for leaf in dict.fromkeys(found) if is_additive(leaf)]
    return partials.groupBy(*map(quoted, kept)).agg(*(sums or [F.count(F.lit(1)).alias("__rows_unused")]))
