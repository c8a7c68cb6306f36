"""Near-duplicate documents by one-permutation hashing.

A document is its set of word shingles. One hash function deals the set over ``BINS`` bins and the
smallest value of each bin makes the signature; an empty bin takes the value of another one, chosen
by a fixed random sequence that is the same for all documents (optimal densification). Signatures are
cut into bands, and documents that share a band fall into one bucket. Short sets fill few bins, so
they are also dealt by their first shingles, one of which any two that are similar enough share.

In a bucket, every document is compared with a few hubs. Linked documents form groups. Buckets that
span several groups go on with new hubs, more in each turn, until any two of their documents are in
one group or compared. A sketch of each set tells most pairs apart that are not similar enough, and it
never parts two that are; the others are compared on their full sets.

``exact`` deals documents by rare shingles instead: two sets that are similar enough share one of the
rarest quarter of their shingles, in whatever order rarity puts them. So no link is left to chance,
and texts that have no more than a common line between them do not meet.

Documents with equal sets are brought together first, and one of them stands for all. A null text,
an empty text or one of white space alone has an empty set and is linked with nothing.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmetrics.llm.batches import map_column
from starmetrics.llm.components import components, written
from starmetrics.llm.shingles import shingles, words

#: With 32 bands of 4 bins, a pair of similarity 0.75 shares no band once in 190,000 times.
BANDS, ROWS = 32, 4
BINS = BANDS * ROWS
#: Shingles of the largest set that is dealt by its first shingles too.
SHORT = 40
#: Words of 64 bits in a sketch.
SKETCH = 16
#: Two hubs a bucket at first, and so many times as many in each further turn.
GROWTH = 16
#: Shared shingles out of 100 in the union that make a link.
SIMILARITY = 75
EMPTY = np.uint64(2**64 - 1)


def mixed(values: np.ndarray) -> np.ndarray:
    """A second hash of 64-bit hashes."""
    values = (values ^ values >> np.uint64(33)) * np.uint64(0xFF51AFD7ED558CCD)
    return values ^ values >> np.uint64(33)


def signatures(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """One row of ``BINS`` values for each run of ``hashes``; empty runs keep ``EMPTY`` throughout."""
    values = mixed(hashes.astype(np.uint64))
    rows = np.repeat(np.arange(len(counts)), counts)
    made = np.full(len(counts) * BINS, EMPTY)
    np.minimum.at(made, rows * BINS + (values % np.uint64(BINS)).astype(np.int64), values)
    filled = made.reshape(-1, BINS)
    made, attempt = filled.copy(), 0
    row, column = np.nonzero((filled == EMPTY) & (counts > 0)[:, None])
    while len(row):
        attempt += 1
        other = mixed(column.astype(np.uint64) * np.uint64(1_000_003) + np.uint64(attempt)) % np.uint64(BINS)
        taken = filled[row, other.astype(np.int64)]
        made[row, column] = taken
        row, column = row[taken == EMPTY], column[taken == EMPTY]
    return made


def signature_rows(sets: pa.ListArray) -> tuple[pa.ListArray, pa.ListArray]:
    """The signature of each set, 32 bits a bin (nothing for an empty set), and its sketch.

    Each shingle flips one bit of the sketch, so two sketches differ in no more bits than their sets in shingles.
    """
    counts = pc.fill_null(pc.list_value_length(sets), 0).to_numpy().astype(np.int64)
    hashes = sets.flatten().to_numpy()
    rows = signatures(hashes, counts)[counts > 0]
    ends = np.cumsum([0, *np.where(counts > 0, BINS, 0)])
    signature = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array((rows >> np.uint64(32)).astype(np.uint32).view(np.int32).ravel()))
    bits = mixed(hashes.astype(np.uint64)) >> np.uint64(20)
    sketch = np.zeros(len(counts) * SKETCH, np.uint64)
    place = np.repeat(np.arange(len(counts)), counts) * SKETCH + (bits >> np.uint64(6)).astype(np.int64) % SKETCH
    np.bitwise_xor.at(sketch, place, np.uint64(1) << (bits & np.uint64(63)))
    starts = np.arange(len(counts) + 1) * SKETCH
    return signature, pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(sketch.view(np.int64)))


def band_keys() -> Column:
    """The buckets of a ``signature``, one for each band."""
    bands = range(0, BINS, ROWS)
    return F.array(*(F.xxhash64(F.lit(i), *(F.get("signature", F.lit(b)) for b in range(start, start + ROWS))) for i, start in enumerate(bands)))


def deciding(n_shingles: Column) -> Column:
    """Of a set's shingles in any common order, how many to take from the start so that linked sets share one.

    A link needs SIMILARITY % of a set in common, so one shingle more than the others make up is enough.
    """
    return (n_shingles - F.ceil(n_shingles * SIMILARITY / 100) + 1).cast("int")


def shingle_sets(documents: DataFrame) -> DataFrame:
    """``doc_id`` and the distinct shingles of each document."""
    return documents.select("doc_id", words(F.col("text")).alias("words")).select(
        "doc_id", F.array_distinct(shingles(F.col("words"))).alias("shingles")
    )


def bucket_hubs(entries: DataFrame, turn: int) -> DataFrame:
    """Members of each bucket that meet all others in this turn."""
    slot = F.pmod(F.xxhash64("doc_id", F.lit(turn)), F.lit(2 * GROWTH**turn))
    member = F.struct("doc_id", "n_shingles", "n_common", "sketch", "component")
    # The order is the same in all buckets and turns, so two documents that share several buckets mostly meet once.
    chosen = entries.groupBy("key", slot.alias("slot")).agg(F.min_by(member, F.xxhash64("doc_id")).alias("hub"))
    return chosen.select("key", "hub")


def candidate_pairs(entries: DataFrame, hubs: DataFrame) -> DataFrame:
    """Pairs ``a < b`` of a hub and a member of its bucket in another group, unless counts or sketches rule out a link."""
    both = F.col("n_shingles") + F.col("hub.n_shingles")
    most = F.least("n_common", "hub.n_common")
    apart = sum(F.bit_count(F.get("sketch", F.lit(i)).bitwiseXOR(F.get("hub.sketch", F.lit(i)))) for i in range(SKETCH))
    possible = (100 * most >= SIMILARITY * (both - most)) & ((100 - SIMILARITY) * both >= (100 + SIMILARITY) * apart)
    met = entries.join(hubs, "key").where((F.col("component") != F.col("hub.component")) & possible)
    return met.select(F.least("doc_id", "hub.doc_id").alias("a"), F.greatest("doc_id", "hub.doc_id").alias("b")).distinct()


def confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose full sets are similar enough.

    Only sets that a pair names are moved, so a turn with few pairs moves little.
    """
    pairs = written(pairs)

    def named(side: str, shingles: str) -> DataFrame:
        renamed = sets.select(F.col("doc_id").alias(side), F.col("shingles").alias(shingles))
        return renamed.join(pairs.select(side), side, "left_semi")

    shared = F.size(F.array_intersect("x", "y"))
    similar = 100 * shared >= SIMILARITY * (F.size("x") + F.size("y") - shared)
    return pairs.join(named("a", "x"), "a").join(named("b", "y"), "b").where(similar).select("a", "b")


def sets_of(documents: DataFrame, named: DataFrame) -> DataFrame:
    """Shingle sets of the documents whose ``doc_id`` is in ``named``, stored for several joins."""
    return written(shingle_sets(documents.join(named.select("doc_id").distinct(), "doc_id", "left_semi")))


def rare_shingles(documents: DataFrame) -> DataFrame:
    """As ``key`` the rarest shingles of each document, so many that linked documents share one.

    ``n_common`` is the number of its shingles that stand in other documents too.
    """
    each = shingle_sets(documents).select("doc_id", F.size("shingles").alias("n_shingles"), F.explode("shingles").alias("key"))
    counts = written(each.groupBy("key").count().where("count > 1"))
    shared = each.join(counts, "key").groupBy("doc_id", "n_shingles").agg(F.sort_array(F.collect_list(F.struct("count", "key"))).alias("shared"))
    alone = F.col("n_shingles") - F.size("shared")
    rarest = F.slice("shared", F.lit(1), F.greatest(deciding(F.col("n_shingles")) - alone, F.lit(0)))
    return shared.select("doc_id", "n_shingles", F.size("shared").alias("n_common"), F.explode(rarest.key).alias("key"))


def unsettled(entries: DataFrame, groups: DataFrame) -> DataFrame:
    """``entries`` of buckets that span several groups, each with its document's group in ``component``."""
    named = entries.join(groups, entries.doc_id == groups.node, "left").select(*entries.columns, F.coalesce("component", "doc_id").alias("component"))
    spans = named.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    return written(named.join(spans.where("low < high"), "key", "left_semi"))


def linked_groups(dealt: DataFrame, signed: DataFrame, documents: DataFrame) -> DataFrame:
    """``node`` and ``component`` of all documents with a link to another one in a bucket of ``dealt``."""
    groups = signed.select(F.col("doc_id").alias("node"), F.col("doc_id").alias("component")).where(F.lit(False))
    entries = unsettled(dealt, groups)
    sets = sets_of(documents, entries)
    entries, turn = written(entries.join(signed.select("doc_id", "n_shingles", "sketch"), ["doc_id", "n_shingles"])), 0
    while not entries.isEmpty():
        hubs = written(bucket_hubs(entries, turn))
        links = written(confirmed(candidate_pairs(entries, hubs), sets))
        if not links.isEmpty():
            groups = components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).union(links))
        met = hubs.select("key", "hub.doc_id", "hub.n_shingles")
        left = entries.drop("component").join(met, ["key", "doc_id", "n_shingles"], "left_anti")
        entries, turn = unsettled(left, groups), turn + 1
    return groups


def near_duplicates(documents: DataFrame, exact: bool = False) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest id of each document's group.

    Two documents just similar enough share no bucket once in 190,000 times; with ``exact`` they always
    do, at the price of moving every shingle.
    """
    documents = documents.select("doc_id", "text")
    size = F.size("shingles").cast("long")
    ordered = F.transform(
        F.array(F.sort_array("shingles")),
        lambda s: F.struct(
            F.struct(F.xxhash64(s).alias("one"), F.xxhash64(F.lit(1), s).alias("two")).alias("digest"),
            F.when(F.size(s).between(1, SHORT), F.slice(s, F.lit(1), deciding(F.size(s)))).alias("starts"),
        ),
    )[0]
    sets = shingle_sets(documents).select("doc_id", "shingles", size.alias("n_shingles"), ordered.alias("ordered")).select(
        "doc_id", "shingles", "n_shingles", "ordered.*"
    )
    made = "signature array<int>, sketch array<bigint>"
    keyed = written(map_column(sets, "shingles", made, lambda: signature_rows).drop("shingles"))
    equal = keyed.where("n_shingles > 0").groupBy("n_shingles", "digest")
    chosen = equal.agg(F.min("doc_id").alias("doc_id"), F.min_by(F.struct("signature", "sketch", "starts"), "doc_id").alias("made"))
    signed = written(chosen.select("doc_id", "n_shingles", "digest", "made.*"))
    if exact:
        dealt = rare_shingles(documents.join(signed.select("doc_id"), "doc_id", "left_semi"))
    else:
        keys = F.concat(band_keys(), F.coalesce("starts", F.array().cast("array<bigint>")))
        dealt = signed.select("doc_id", "n_shingles", F.col("n_shingles").alias("n_common"), F.explode(keys).alias("key"))
    groups = linked_groups(dealt, signed, documents)
    chosen = signed.select(F.col("doc_id").alias("first"), "n_shingles", "digest")
    members = keyed.select("doc_id", "n_shingles", "digest").join(chosen, ["n_shingles", "digest"], "left")
    return members.join(groups, members["first"] == groups.node, "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "first", "doc_id").alias("component_id")
    )


def duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Group of every document, and whether it is the one that its group keeps."""
    groups = near_duplicates(spark.read.parquet(f"{root}/documents.parquet"))
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))
