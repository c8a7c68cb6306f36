"""Column-level building blocks: calendar attributes, blank-aware arithmetic
and display formats.  Every function returns a Spark ``Column`` so it stays
inside whole-stage code generation."""

from starmetrics.functions.blanks import blank_minus, safe_divide
from starmetrics.functions.dates import (
    calendar_columns,
    date_from_key,
    date_key,
    iso_week_start,
    week_start_monday,
    week_start_sunday,
)
from starmetrics.functions.formats import (
    format_currency,
    format_day,
    format_integer,
    format_month,
    format_percent,
    format_scaled_currency,
    format_yoy_percent,
)

__all__ = [
    "blank_minus",
    "safe_divide",
    "calendar_columns",
    "date_from_key",
    "date_key",
    "iso_week_start",
    "week_start_monday",
    "week_start_sunday",
    "format_currency",
    "format_day",
    "format_integer",
    "format_month",
    "format_percent",
    "format_scaled_currency",
    "format_yoy_percent",
]
