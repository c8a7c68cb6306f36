"""Benchmark items that leaked into a corpus, with built-in functions alone.

For every item, windows of the item's own length in words are compared with it:

1. Only windows that share a shingle with an item of their length can be similar to it. A scan of
   all documents finds their places, aligned by where the shingle lies in the item.
2. Windows and items get SimHash fingerprints. A fingerprint is cut into ``BLOCKS`` blocks, and items
   are stored under all values that differ from each block in at most ``FLIPS`` bits. Two
   fingerprints within ``RADIUS`` bits agree on at least one block to that degree, so a plain
   equality join finds every such pair.
3. Pairs within the radius are confirmed by the exact weighted similarity of their shingles, each
   shingle weighing as often as it occurs.

Null and empty texts hold nothing. Items of fewer words than a shingle are too short to tell a leak
from chance and are never found.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmetrics.llm.components import saved, written
from starmetrics.llm.shingles import WORDS, shingles, words

BITS, BLOCKS, FLIPS = 64, 7, 2
#: First bit of each block, and the end of the last one. An item is stored under 332 values.
EDGES = [BITS * i // BLOCKS for i in range(BLOCKS + 1)]
WIDTHS = [end - start for start, end in zip(EDGES, EDGES[1:])]
#: Every pair of fingerprints that differ in at most so many bits is compared.
RADIUS = BLOCKS * (FLIPS + 1) - 1
#: Shared weight out of 100 that makes a leak.
SIMILARITY = 75
#: Item shingles up to this number (some 50 MB) are sent to the scan of the documents.
SENT_SHINGLES = 1_000_000
MASKS = [[sum(1 << bit for bit in bits) for n in range(FLIPS + 1) for bits in combinations(range(width), n)] for width in WIDTHS]


def fingerprint(hashes: Column) -> Column:
    """SimHash: each bit is what most of the hashes have there."""

    def bit(place: Column) -> Column:
        ones = F.aggregate(hashes, F.lit(0), lambda n, h: n + F.getbit(h, place).cast("int"))
        return F.when(2 * ones > F.size(hashes), F.expr("1L")).otherwise(F.expr("0L"))

    bits = F.transform(F.sequence(F.lit(0), F.lit(BITS - 1)), bit)
    return F.aggregate(bits, F.expr("0L"), lambda all_, b: F.shiftleft(all_, 1).bitwiseOR(b))


def weighted(hashes: Column) -> Column:
    """A set that holds each hash as often as it occurs, told apart by number."""
    earlier = lambda x, i: F.size(F.filter(F.slice(hashes, F.lit(1), i), lambda y: y == x))
    return F.transform(hashes, lambda x, i: F.xxhash64(x, earlier(x, i)))


def block_values(print_: str) -> Column:
    """The blocks of a fingerprint as an array of (block, value)."""
    part = lambda i: F.shiftrightunsigned(print_, EDGES[i]).bitwiseAND(F.lit(2 ** WIDTHS[i] - 1)).cast("int")
    return F.array(*(F.struct(F.lit(i).alias("block"), part(i).alias("value")) for i in range(BLOCKS)))


def item_table(benchmark: DataFrame) -> DataFrame:
    """Items with their length in words, shingles and fingerprint."""
    split = benchmark.select("item_id", words(F.col("text")).alias("words")).where(F.size("words") >= WORDS)
    hashed = split.select("item_id", F.size("words").alias("length"), shingles(F.col("words")).alias("hashes"))
    return hashed.withColumn("print", fingerprint(F.col("hashes")))


def shingled(documents: DataFrame) -> DataFrame:
    """Documents with all their shingles; null for a text too short for one."""
    split = documents.select("doc_id", words(F.col("text")).alias("words"))
    return split.select("doc_id", F.when(F.size("words") >= WORDS, shingles(F.col("words"))).alias("all"))


def windows(documents: DataFrame, items: DataFrame) -> DataFrame:
    """Item-sized windows that share a shingle with an item: their place, length and shingles.

    The windows' places are stored as a table, whose size Spark knows. So while they are few they go to the
    documents, and when they are many the documents meet them as texts, which are smaller than their shingles.
    """
    places = items.select("length", F.posexplode("hashes").alias("offset", "hash")).distinct()
    if places.count() <= SENT_SHINGLES:
        places = F.broadcast(places)
    # The outer form keeps Spark from making all shingles twice, first to see whether there are any; the join drops its nulls.
    placed = shingled(documents).select("doc_id", F.size("all").alias("count"), F.posexplode_outer("all").alias("place", "hash"))
    met = placed.join(places, "hash")
    last = F.greatest(F.col("count") - (F.col("length") - WORDS + 1), F.lit(0))
    start = F.least(F.greatest(F.col("place") - F.col("offset"), F.lit(0)), last).alias("start")
    found = written(met.select("doc_id", "length", start).distinct())
    named = documents.select("doc_id", "text").join(found.select("doc_id").distinct(), "doc_id", "left_semi")
    part = F.slice("all", F.col("start") + 1, F.col("length") - WORDS + 1)
    # A text may share its id with the one that a window was found in, and end before it.
    cut = shingled(named).join(found, "doc_id").where(F.size("all") > F.col("start"))
    return cut.select("doc_id", "start", "length", part.alias("hashes"))


def leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents with the items found in them: the most similar window of each item in each one."""
    items = saved(item_table(benchmark))
    seen = windows(documents, items).withColumn("print", fingerprint(F.col("hashes")))
    near = items.select(
        "item_id",
        "length",
        F.col("print").alias("item_print"),
        F.col("hashes").alias("item_hashes"),
        F.inline(block_values("print")),
    ).select("*", F.explode(F.get(F.array(*map(F.lit, MASKS)), F.col("block"))).alias("mask"))
    near = near.withColumn("value", F.col("value").bitwiseXOR(F.col("mask"))).drop("mask", "item_hashes")
    keyed = seen.select("doc_id", "start", "length", "print", "hashes", F.inline(block_values("print")))
    close = keyed.join(near, ["length", "block", "value"]).where(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS)
    pairs = close.dropDuplicates(["doc_id", "start", "length", "item_id"]).select("doc_id", "start", "length", "item_id", "hashes")
    both = pairs.join(items.select("item_id", F.col("hashes").alias("item_hashes")), "item_id")
    shared = F.size(F.array_intersect(weighted(F.col("hashes")), weighted(F.col("item_hashes"))))
    scored = both.withColumn("shared", shared).withColumn("total", F.size("hashes") + F.size("item_hashes") - F.col("shared"))
    matched = scored.where(100 * F.col("shared") >= SIMILARITY * F.col("total"))
    best = F.max_by(F.struct("start", F.col("length").alias("n_words")), F.struct(F.col("shared") / F.col("total"), -F.col("start")))
    grouped = matched.groupBy("doc_id", "item_id").agg(F.max(F.col("shared") / F.col("total")).alias("similarity"), best.alias("best"))
    return grouped.select("doc_id", "item_id", "similarity", F.col("best.start").alias("start_word"), "best.n_words")


def leaked_items(spark: SparkSession, root: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item, its place and the similarity."""
    read = lambda name: spark.read.parquet(f"{root}/{name}.parquet")
    return leaks(read("documents"), read("benchmark"))
