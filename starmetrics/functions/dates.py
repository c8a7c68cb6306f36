"""Calendar attributes derived from a date column, and day-key conversion.

A day key is an ``int`` of the form yyyyMMdd.  The attribute set is the one the
sales star's date table carries: month start, English month names, month-year
labels, month and year numbers, month end, weekday number (Sunday 1 to
Saturday 7) and name, and two week starts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_key(day: Column) -> Column:
    """yyyyMMdd integer key of a date (2020-02-29 -> 20200229)."""
    return (F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)).cast("int")


def date_from_key(key: Column) -> Column:
    """Date read from a yyyyMMdd integer; null when it is not a real day.

    Keys outside eight digits, impossible months or days (20210230, 20201301,
    20220000, 0) give null.
    """
    valid_range = key.between(10000101, 99991231)
    return F.when(valid_range, F.try_to_date(key.cast("string"), "yyyyMMdd"))


def week_start_sunday(day: Column) -> Column:
    """The Sunday on or before ``day``."""
    return F.date_sub(day, F.dayofweek(day) - 1)


def week_start_monday(day: Column) -> Column:
    """The Sunday-based week start plus one day.

    A Sunday therefore maps to the following Monday (2020-01-05 -> 2020-01-06),
    which is how the sales star's date table defines its Monday week.
    """
    return F.date_add(week_start_sunday(day), 1)


def iso_week_start(day: Column) -> Column:
    """The Monday on or before ``day`` (ISO weeks; 2020-01-05 -> 2019-12-30)."""
    return F.trunc(day, "week")


def calendar_columns(day: Column) -> dict[str, Column]:
    """The eleven calendar attributes of ``day``, keyed by column name.

    Use with ``df.withColumns(calendar_columns(F.col("Date")))``; all of them
    are one projection.
    """
    return {
        "DateID": date_key(day),
        "Monthly": F.trunc(day, "month"),
        "Month": F.date_format(day, "MMM"),
        "MonthYear": F.date_format(day, "MMM yyyy"),
        "MonthOfYear": F.month(day),
        "Year": F.year(day),
        "EndOfMonth": F.last_day(day),
        "DayOfWeekNum": F.dayofweek(day),
        "DayOfWeek": F.date_format(day, "EEE"),
        "WeeklyStartSun": week_start_sunday(day),
        "WeeklyStartMon": week_start_monday(day),
    }
