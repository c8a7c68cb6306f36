"""Display formats as string columns, kept beside the numbers they show.

All formats round half away from zero, use commas for thousands and leave a
null value null.  Spark's ``format_number`` alone rounds half to even and can
print ``-0``, so values are rounded with ``round`` first and a rounded zero is
made positive.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _number(value: Column, decimals: int) -> Column:
    rounded = F.round(value.cast("double"), decimals)
    rounded = F.when(rounded == 0, F.lit(0.0)).otherwise(rounded)
    return F.format_number(rounded, decimals)


def format_integer(value: Column) -> Column:
    """Integer pattern ``#,0``: 2.5 -> ``3``, 1234567 -> ``1,234,567``."""
    return _number(value, 0)


def format_currency(value: Column) -> Column:
    """Currency pattern ``$#,0;($#,0);$#,0``.

    The section is chosen by the sign before rounding: 1234.5 -> ``$1,235``,
    -45 -> ``($45)``, 0 -> ``$0``.
    """
    magnitude = _number(F.abs(value.cast("double")), 0)
    return F.when(value.isNull(), F.lit(None).cast("string")).when(
        value < 0, F.concat(F.lit("($"), magnitude, F.lit(")"))
    ).otherwise(F.concat(F.lit("$"), magnitude))


def format_percent(value: Column) -> Column:
    """Percent with two decimals: 0.88126 -> ``88.13%``, -9 -> ``-900.00%``."""
    return F.concat(_number(value.cast("double") * 100, 2), F.lit("%"))


def format_yoy_percent(value: Column) -> Column:
    """Percent with one decimal: -0.03 -> ``-3.0%``, 12.345 -> ``1,234.5%``."""
    return F.concat(_number(value.cast("double") * 100, 1), F.lit("%"))


# Bands of the scaled currency format: lower bound, divisor and suffix.
SCALE_BANDS = [
    (1e12, 1e12, "T"),
    (1e9, 1e9, "B"),
    (1e6, 1e6, "M"),
    (1e3, 1e3, "K"),
]


def format_scaled_currency(value: Column) -> Column:
    """Currency that scales by size, chosen on the signed unrounded value.

    Below 1,000: ``$`` and the integer format of the absolute value, with a
    minus before the ``$`` when negative (999 -> ``$999``, -5000 ->
    ``-$5,000``).  From 10^3, 10^6, 10^9 and 10^12: ``$``, the value divided by
    that power with one decimal, then K, M, B or T (1000 -> ``$1.0K``,
    999999 -> ``$1,000.0K``, 500500000000 -> ``$500.5B``).
    """
    x = value.cast("double")
    small = F.concat(
        F.when(x < 0, F.lit("-$")).otherwise(F.lit("$")), _number(F.abs(x), 0)
    )
    expr = F.when(x.isNull(), F.lit(None).cast("string"))
    for lower, divisor, suffix in SCALE_BANDS:
        expr = expr.when(
            x >= lower, F.concat(F.lit("$"), _number(x / divisor, 1), F.lit(suffix))
        )
    return expr.otherwise(small)


def format_day(day: Column) -> Column:
    """Day pattern: 2020-02-09 -> ``09 Feb 2020``."""
    return F.date_format(day, "dd MMM yyyy")


def format_month(day: Column) -> Column:
    """Month pattern: 2020-02-01 -> ``Feb 2020``."""
    return F.date_format(day, "MMM yyyy")
