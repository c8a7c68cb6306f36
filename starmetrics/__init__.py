"""starmetrics: a Spark-native metrics engine for sales star schemas.

It generates calendar dimensions and repeatable random fact tables, lets you
declare relationships and measures once over any DataFrames, and evaluates
those measures by any grouping and filter -- including month-, quarter- and
year-to-date, prior-year and year-over-year comparisons, hierarchy subtotals,
display formats, key audits and data-dictionary tables.  Every result is an
ordinary lazy DataFrame built from Spark's own functions.
"""

__version__ = "0.1.0"
