"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmetrics.session import checkpoint_root, new_work_folder


def saved(data: DataFrame) -> DataFrame:
    """``data`` written to the shared checkpoint folder, so that nothing before it runs again."""
    checkpoint_root(data.sparkSession)
    return data.checkpoint()


def written(data: DataFrame) -> DataFrame:
    """``data`` written to a table in the shared folder, for loops that build on their own results.

    A checkpoint passes on what the optimizer has inferred about the columns, and that doubles with every turn.
    """
    folder = new_work_folder(data.sparkSession, "steps")
    data.write.parquet(f"{folder}/rows")
    return data.sparkSession.read.schema(data.schema).parquet(f"{folder}/rows")


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is linked to, for every node of ``a``, ``b``.

    Each round takes the smallest label among a node's neighbours and then that label's own label,
    which halves the way to the smallest node, so long chains take few rounds. Labels stay in
    tables; only the number of changed labels reaches the driver.
    """
    both = written(links.select("a", "b").union(links.select("b", "a")).where("a != b").distinct())
    labels = written(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component")))
    while True:
        near = both.join(labels, both.b == labels.node).groupBy("a").agg(F.min("component").alias("near"))
        lower = labels.join(near, labels.node == near.a).select(
            "node", F.least("component", "near").alias("label"), F.col("component").alias("former")
        )
        targets = labels.select(F.col("node").alias("label"), F.col("component").alias("next"))
        moved = written(lower.join(targets, "label").select("node", F.least("label", "next").alias("component"), "former"))
        changed = moved.where("component != former").count()
        labels = moved.drop("former")
        if not changed:
            return labels
