"""Date sets: for every output cell, the calendar days a time calculation reads.

A *cell* is a group of the output, identified by calendar attributes (a month,
a day, a year, or one cell for the whole query).  Its *visible days* are the
calendar days of the cell that pass the query's date filters; its *anchor* is
the last visible day.

Each cell becomes one row holding its visible days as a sorted array, and
every date set is an array expression over that row (Spark's higher-order
functions, evaluated in the JVM).  All sets of all cells are therefore
computed in one pass over a calendar-sized relation; an array never holds more
than the calendar's days.  The sets follow the time-intelligence rules of the
sales model:

* period to date: from the start of the anchor's month, quarter or year through
  the anchor, whatever the date filters;
* prior year: every visible day moved back twelve months (29 February becomes
  28 February); when a cell holds both last days of a month, the last day of
  the shifted month is added too, so February 2021 reaches 2020-02-29 while the
  single day 2021-02-28 does not;
* trailing window: the ``n`` days ending on the anchor.

Transforms compose: prior-year month-to-date is ``to_date(prior_year(v), "month")``.
Sets may hold days outside the calendar; the join with the calendar that maps
days to keys keeps only calendar days.  Anchoring a set that reaches before
the calendar's start on its last day is exact for a gap-free calendar, which
the date-table check requires.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VISIBLE = "__visible"


class DateSets:
    """Array transforms of a cell's days; ``v`` is an array-of-dates column."""

    def cells(self, visible: DataFrame, cells: list[str]) -> DataFrame:
        """One row per cell: cell columns and its visible days, sorted."""
        return visible.groupBy(*cells).agg(F.array_sort(F.collect_list("Date")).alias(VISIBLE))

    @staticmethod
    def visible() -> Column:
        return F.col(VISIBLE)

    @staticmethod
    def _span(start: Column, end: Column) -> Column:
        return F.when(end.isNull(), F.array().cast("array<date>")).otherwise(F.sequence(start, end))

    def to_date(self, v: Column, unit: str) -> Column:
        """Days from the start of the anchor's ``unit`` (month, quarter, year) to the anchor."""
        a = F.array_max(v)
        return self._span(F.trunc(a, unit), a)

    def week_to_date(self, v: Column) -> Column:
        """Days of the anchor's week, which starts on Sunday, through the anchor."""
        a = F.array_max(v)
        return self._span(F.date_sub(a, F.dayofweek(a) - 1), a)

    def trailing(self, v: Column, days: int) -> Column:
        """The ``days`` days ending on the anchor."""
        a = F.array_max(v)
        return self._span(F.date_sub(a, days - 1), a)

    def prior_year(self, v: Column) -> Column:
        """Visible days moved back one year, with the month-end rule."""
        shifted = F.transform(v, lambda d: F.add_months(d, -12))
        month_ends = F.filter(v, lambda d: (d == F.last_day(d)) & F.array_contains(v, F.date_sub(d, 1)))
        extended = F.transform(month_ends, lambda d: F.last_day(F.add_months(d, -12)))
        return F.array_distinct(F.concat(shifted, extended))
