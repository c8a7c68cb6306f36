"""Writing tables by path or to the catalog, and checking a round trip.

The default save mode fails when the target exists, as a first write of a star
should; ``mode="overwrite"`` replaces it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_MODE = "errorifexists"


def write_path(
    df: DataFrame, path: str, fmt: str = "parquet", mode: str = DEFAULT_MODE, partition_by: list[str] | None = None
) -> None:
    writer = df.write.format(fmt).mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def read_path(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return spark.read.format(fmt).load(path)


def qualified(name: str, database: str | None) -> str:
    return f"`{database}`.`{name}`" if database else f"`{name}`"


def save_table(df: DataFrame, name: str, database: str | None = None, fmt: str = "parquet", mode: str = DEFAULT_MODE) -> None:
    df.write.format(fmt).mode(mode).saveAsTable(qualified(name, database))


def compared(written: DataFrame, read: DataFrame) -> DataFrame:
    """One row: ``rows_written``, ``rows_read`` and ``same_content``, which is
    true for equal schemas and equal rows as multisets.

    The rows of both sides are counted per distinct row in one aggregation, so
    each side is read once.
    """
    rows = F.count(F.lit(1))
    if [(f.name, f.dataType) for f in written.schema.fields] != [(f.name, f.dataType) for f in read.schema.fields]:
        return written.agg(rows.alias("rows_written")).select(
            "rows_written", read.agg(rows).scalar().alias("rows_read"), F.lit(False).alias("same_content")
        )
    sides = written.withColumn("__read", F.lit(False)).unionByName(read.withColumn("__read", F.lit(True)))
    counted = sides.groupBy(*[F.col(f"`{c}`") for c in written.columns]).agg(
        F.count_if(~F.col("__read")).alias("__left"), F.count_if("__read").alias("__right")
    )
    return counted.agg(
        F.coalesce(F.sum("__left"), F.lit(0)).alias("rows_written"),
        F.coalesce(F.sum("__right"), F.lit(0)).alias("rows_read"),
        (F.count_if(F.col("__left") != F.col("__right")) == 0).alias("same_content"),
    )


def roundtrip_row(name: str, source: DataFrame, back: DataFrame) -> DataFrame:
    """One row: table_name, rows_written, rows_read, same_content."""
    return compared(source, back).select(F.lit(name).alias("table_name"), "*")
