"""The incremental summary equals the batch summary after restarts and late copies."""

import tempfile

import pytest
from pyspark.sql import functions as F

from starmetrics.plans.summaries import star_summary
from starmetrics.sources.star import read_table
from starmetrics.streaming import incremental
from tests.conftest import rows_of


@pytest.mark.parametrize("order", [(0, 1, 2), (1, 2, 0)])
def test_incremental_summary_matches_batch_after_restarts(spark, odd, order):
    work = tempfile.mkdtemp(prefix="starmetrics-stream-")
    fact = read_table(spark, odd, "order_facts")
    # Two halves by landing time and a chunk of re-delivered copies, in order and out of order.
    chunks = [
        fact.where(F.col("loaded_at") < F.lit("2021-07-01").cast("timestamp_ntz")),
        fact.where(F.col("loaded_at") >= F.lit("2021-07-01").cast("timestamp_ntz")),
        fact.where(F.col("id") % 7 == 0),
    ]
    for i, chunk in enumerate(order):
        chunks[chunk].write.parquet(f"{work}/landing/chunk={i}")
        incremental.run_until_caught_up(
            spark, f"{work}/landing/chunk=*", f"{work}/state", compact_after=(i == 1)
        )
    got = incremental.summary(
        spark, f"{work}/state", read_table(spark, odd, "calendar_days"), read_table(spark, odd, "geo_areas"),
        read_table(spark, odd, "product_categories"),
    )
    assert rows_of(got) == rows_of(star_summary(spark, odd))
