"""Fact clean-up: one row per fact.

Landed fact tables may hold re-delivered copies: rows with the same id that are
identical in every column.  A fact counts once.  Because copies are identical,
the distinct rows of any projection that includes the id are exactly the
facts, so de-duplication is a ``distinct`` over the pruned columns.  Unlike a
``dropDuplicates`` on the id alone, a ``distinct`` lets Catalyst push filters
and semi-joins on any kept column below the shuffle, into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def distinct_facts(fact: DataFrame, columns: list[str], id_column: str = "id") -> DataFrame:
    """One row per fact id with ``columns`` (the id is always kept)."""
    keep = [id_column] + [c for c in dict.fromkeys(columns) if c != id_column]
    return fact.select(*keep).distinct()
