"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface over DataFrames, followed by the job that
applies it to a stored corpus: a function ``(spark, root) -> DataFrame`` reading
``<root>/<table>.parquet``.
"""
