"""Row-level security by viewer: a table of rights says who sees which members of a dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmetrics.operators.measures import final_aggregate, leaves, regrouped, to_column
from starmetrics.plans.model import StarModel


def evaluate_by_viewer(model: StarModel, rights: DataFrame, dimension: str, measures: list, by: list = ()) -> DataFrame:
    """Measures for every viewer over the facts that they may see, grouped by attributes as in ``evaluate``.

    ``rights`` has a column ``viewer`` and one named like the key of ``dimension``, many to many. Repeated
    rights change nothing, as a fact belongs to one member. Nobody sees facts whose key is null or
    unmatched, and viewers without visible facts have no row.

    All viewers are answered from one pass over the facts. These are summed by member and attributes
    before they meet the rights, so what the join copies does not grow with the facts.
    """
    name = model.table_name(dimension)
    relationship = model.relationship_to(name)
    member = model.column_name(model.fact, relationship.from_column)
    key = model.column_name(name, relationship.to_column)
    nodes = model.measure_nodes(list(measures))
    leafs = list(dict.fromkeys(leaf for node in nodes.values() for leaf in leaves(node)))
    attributes = [model.resolve(a) for a in by]
    groups = [f"__a{i}" for i in range(len(attributes))]
    facts = regrouped(model.prepared(leafs, attributes, fact_keys=[member]), [member, *groups], leafs)
    known = rights.join(model.tables[name].select(key), key, "left_semi")
    seen = known.select(F.col("viewer").alias("__viewer"), F.col(key).alias("__member")).distinct()
    visible = facts.join(seen, facts[member] == seen["__member"])
    return visible.groupBy("__viewer", *groups).agg(*map(final_aggregate, leafs)).select(
        F.col("__viewer").alias("viewer"),
        *(F.col(g).alias(a.alias) for g, a in zip(groups, attributes)),
        *(to_column(node).alias(alias) for alias, node in nodes.items()),
    )
