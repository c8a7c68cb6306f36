"""Display formats on hand-picked values."""

import pytest
from pyspark.sql import functions as F

from starmetrics.functions import formats as fm


def _apply(spark, fn, values, kind="double"):
    df = spark.createDataFrame([(None if v is None else float(v),) for v in values], f"x {kind}")
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


@pytest.mark.parametrize(
    "fn,values,expected",
    [
        (fm.format_integer, [0, 2.5, 1234567, None], ["0", "3", "1,234,567", None]),
        (fm.format_currency, [1234.5, -45, 0, -0.4, None], ["$1,235", "($45)", "$0", "($0)", None]),
        (fm.format_percent, [0.88126, -9, 0, None], ["88.13%", "-900.00%", "0.00%", None]),
        (fm.format_yoy_percent, [-0.03, 12.345, None], ["-3.0%", "1,234.5%", None]),
        (
            fm.format_scaled_currency,
            [999, 1000, 1250, 999999, 1000000, 500500000000, 1000000000000, -5000, None],
            ["$999", "$1.0K", "$1.3K", "$1,000.0K", "$1.0M", "$500.5B", "$1.0T", "-$5,000", None],
        ),
    ],
)
def test_number_formats(spark, fn, values, expected):
    assert _apply(spark, fn, values) == expected


def test_date_formats(spark):
    df = spark.createDataFrame([("2020-02-09",), (None,)], "d string").select(F.col("d").cast("date").alias("d"))
    assert [r[0] for r in df.select(fm.format_day(F.col("d"))).collect()] == ["09 Feb 2020", None]
    assert [r[0] for r in df.select(fm.format_month(F.col("d"))).collect()] == ["Feb 2020", None]
