"""Applying a Python function to a text column, one Arrow batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

#: Bytes of text (or list items) handled at once, so that long texts do not pile up in one batch.
CHUNK_SIZE = 1_000_000


def quoted(name: str) -> str:
    """A column name as Spark reads it literally, dots and backticks included."""
    return "`" + name.replace("`", "``") + "`"


def without(columns: Sequence[str], replaced: Sequence[str]) -> list[str]:
    """``columns`` but for those that new columns of the names ``replaced`` take the place of."""
    names = {name.lower() for name in replaced}
    return [name for name in columns if name.lower() not in names]


def slices(values: pa.Array) -> Iterator[pa.Array]:
    """Runs of ``values`` (texts, lists, or structs led by one) that hold about ``CHUNK_SIZE`` each, one row at least."""
    of = values.field(0) if pa.types.is_struct(values.type) else values
    measure = pc.list_value_length if pa.types.is_list(of.type) else pc.binary_length
    held = np.cumsum(pc.fill_null(measure(of), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(values):
        before = held[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(held, before + CHUNK_SIZE)))
        yield values.slice(start, end - start)
        start = end


def map_column(
    data: DataFrame,
    column: str,
    new: str,
    start: Callable[[], Callable[[pa.Array], Sequence[Sequence | pa.Array]]],
) -> DataFrame:
    """``data`` with columns computed in Python from one of its columns.

    ``new`` declares the new columns (``"score double, n int"``); an input column of the same name
    is replaced. ``start`` runs once in every task and returns the function that turns an array of
    values into one sequence per new column.
    """
    fields = T.StructType.fromDDL(new)
    kept = without(data.columns, fields.names)
    source = data.select(F.col(quoted(column)).alias("_value"), *(F.col(quoted(c)) for c in kept))
    schema = T.StructType(source.schema.fields[1:] + fields.fields)
    types = [f.type for f in to_arrow_schema(fields)]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run = start()
        for batch in batches:
            done = 0
            for values in slices(batch.column(0)):
                made = [
                    x if isinstance(x, pa.Array) else pa.array(x, t)
                    for x, t in zip(run(values), types, strict=True)
                ]
                old = [c.slice(done, len(values)) for c in batch.columns[1:]]
                yield pa.RecordBatch.from_arrays(old + made, names=schema.names)
                done += len(values)

    return source.mapInArrow(apply, schema)
