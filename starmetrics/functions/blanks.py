"""Arithmetic on measure values where an empty result (blank) is ``NULL``.

A measure over no rows is blank.  Subtraction treats one blank side as 0 and
returns blank only when both sides are blank; division falls back to a given
value when the divisor is blank or zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def blank_minus(left: Column, right: Column) -> Column:
    """``left - right`` with a blank side counted as 0; blank when both are."""
    return F.when(
        left.isNotNull() | right.isNotNull(),
        F.coalesce(left, F.lit(0)) - F.coalesce(right, F.lit(0)),
    )


def safe_divide(numerator: Column, denominator: Column, fallback=None) -> Column:
    """``numerator / denominator`` as a double.

    A blank or zero divisor gives ``fallback`` (``None`` means blank).  A blank
    numerator over a valid divisor stays blank; the divisor keeps its sign.
    """
    fb = F.lit(fallback).cast("double") if fallback is not None else F.lit(None).cast("double")
    return (
        F.when(denominator.isNull() | (denominator == 0), fb)
        .otherwise(numerator.cast("double") / denominator.cast("double"))
    )


def blank_minus_sql(left: str, right: str) -> str:
    """SQL text of ``blank_minus`` over two SQL expressions."""
    return (
        f"(CASE WHEN ({left}) IS NOT NULL OR ({right}) IS NOT NULL "
        f"THEN coalesce({left}, 0) - coalesce({right}, 0) END)"
    )


def safe_divide_sql(numerator: str, denominator: str, fallback=None) -> str:
    """SQL text of ``safe_divide`` over two SQL expressions."""
    fb = "CAST(NULL AS DOUBLE)" if fallback is None else f"CAST({float(fallback)!r} AS DOUBLE)"
    return (
        f"(CASE WHEN ({denominator}) IS NULL OR ({denominator}) = 0 THEN {fb} "
        f"ELSE CAST({numerator} AS DOUBLE) / CAST({denominator} AS DOUBLE) END)"
    )
