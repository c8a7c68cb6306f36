"""Sets of stored tables that are replaced as a whole.

Every version has a folder of its own, which is never changed once it is published. A version is
published by one row appended to a small table: a single file that appears at once. So readers see all
tables of one version or all of another, a refresh that stops half-way is seen by nobody, and a reader
that has begun on an older version finishes on it. One refresh may run at a time; old folders stay until
their owner removes them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmetrics.plans.derived import daily_summary
from starmetrics.plans.model import StarModel
from starmetrics.plans.summaries import SUMMARY_MEASURES, star_summary, weekly_sales
from starmetrics.sources.sinks import read_path, write_path

PUBLISHED = "version int, folder string"


@dataclass(frozen=True)
class Version:
    """A published set of tables."""

    number: int
    path: str

    def table(self, spark: SparkSession, name: str) -> DataFrame:
        return read_path(spark, f"{self.path}/{name}")


def latest_version(spark: SparkSession, target: str) -> Version | None:
    """The version under ``target`` that new readers should use; none before the first is published."""
    try:
        published = spark.read.schema(PUBLISHED).parquet(f"{target}/published")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    last = published.agg(F.max_by(F.struct("version", "folder"), "version").alias("last")).first()["last"]
    return Version(last["version"], f"{target}/{last['folder']}") if last else None


def publish(spark: SparkSession, target: str, tables: dict[str, Callable[[], DataFrame]]) -> Version:
    """Write all ``tables`` aside, then make them the latest version under ``target``.

    After a stop at any point the same call starts anew; the folder left behind is never read.
    """
    before = latest_version(spark, target)
    number, folder = before.number + 1 if before else 1, f"tables-{uuid.uuid4().hex}"
    for name, make in tables.items():
        write_path(make(), f"{target}/{folder}/{name}")
    row = spark.range(0, 1, 1, 1).select(F.lit(number).alias("version"), F.lit(folder).alias("folder"))
    row.write.mode("append").parquet(f"{target}/published")
    return Version(number, f"{target}/{folder}")


def summary_tables(spark: SparkSession, model: StarModel) -> dict[str, Callable[[], DataFrame]]:
    """The summaries of the sales model that are stored together.

    All are made from one set of stored sums, so the facts are read once, when the first table is made.
    A refresh that starts again with the same tables uses these sums too; for later facts, call this anew.
    """
    by = [f"{model.fact}.DateID", "WeeklyStartMon", "Year", "Country", "ProductCategory"]
    summed = cache(lambda: model.summed(SUMMARY_MEASURES, by))
    return {
        "daily_summary": lambda: daily_summary(summed()),
        "star_summary": lambda: star_summary(spark, summed()),
        "weekly_sales": lambda: weekly_sales(spark, summed()),
    }
