"""Quality rules as a ledger: every rule is evaluated once, policies are applied afterwards.

``ledger`` measures each document and stores which rules it breaks as one bit each. A policy is a
named, versioned set of rules; applying it, comparing versions or asking what single rules cost
needs bit operations on the stored ledger and never the texts again.

Measurements come from built-in functions alone. A null or empty text has no words and breaks the
length rule, so every policy that holds this rule rejects it.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmetrics.llm.batches import quoted

#: Characters between words.
SPACE = r"[\x20\x09-\x0D]"
#: Characters that prose holds few of.
SYMBOLS = "[#*$%&|<>]"
#: Words in the windows whose repetition counts.
WINDOW = 5


def ratio(part: str, whole: str, most: float) -> Column:
    """Whether ``part`` is over ``most`` times ``whole``."""
    return F.col(part) > most * F.col(whole)


#: Rules by name: true where a document breaks the rule. The position of a rule is its bit, so new
#: rules are added at the end.
RULES: dict[str, Callable[[], Column]] = {
    "too_few_words": lambda: F.col("n_words") < 10,
    "repeated_windows": lambda: ratio("n_repeat_words", "n_words", 0.2),
    "too_many_symbols": lambda: ratio("n_symbols", "n_words", 0.1),
    "repeated_lines": lambda: ratio("n_dup_lines", "n_lines", 0.3) & (F.col("n_dup_lines") > 2),
    "odd_word_length": lambda: ~F.col("word_chars").between(2 * F.col("n_words"), 15 * F.col("n_words")),
    "shouting": lambda: ratio("n_shouted", "n_words", 0.3),
}


@dataclass(frozen=True)
class Policy:
    """A versioned choice of rules; a document that breaks none of them is kept."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(1 << list(RULES).index(rule) for rule in self.rules)


#: Length and repetition alone.
BASE = Policy("base", ("too_few_words", "repeated_windows"))
STRICT = Policy("strict-1", tuple(RULES))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once, however often the body names it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def repeated_words(words: Column) -> Column:
    """Words that lie in a window of ``WINDOW`` words found at least twice in the same text."""

    def window_hashes(w: Column) -> Column:
        starts = F.slice(w, F.lit(1), F.greatest(F.size(w) - (WINDOW - 1), F.lit(0)))
        others = range(1, WINDOW)
        return F.transform(starts, lambda x, i: F.xxhash64(x, *(F.get(w, i + k) for k in others)))

    def covered(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda x, i: F.struct(x.alias("x"), i.alias("i"))))
        again = let(placed, lambda s: F.filter(s, lambda e, k: (e.x == F.get(s, k - 1).x) | (e.x == F.get(s, k + 1).x)))
        starts = F.sort_array(F.transform(again, lambda e: e.i))
        gaps = let(
            starts,
            lambda p: F.transform(p, lambda i, k: F.least(F.coalesce(F.get(p, k + 1) - i, F.lit(WINDOW)), F.lit(WINDOW))),
        )
        return F.aggregate(gaps, F.lit(0), lambda total, n: total + n)

    return let(
        let(words, window_hashes),
        lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), covered(w)).otherwise(0),
    )


def measurements(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """What the rules look at, per document."""
    whole = F.coalesce(F.col(quoted(text)), F.lit(""))
    words = documents.select(
        F.col(quoted(key)),
        whole.alias("text"),
        F.array_remove(F.split(whole, f"{SPACE}+"), "").alias("words"),
        F.filter(F.split(whole, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
    )
    return words.select(
        F.col(quoted(key)),
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).cast("long").alias("n_repeat_words"),
        F.size("lines").cast("long").alias("n_lines"),
        F.regexp_count("text", F.lit("!!")).cast("long").alias("n_shouted"),
    )


def ledger(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its measurements and, in ``failures``, a bit for each broken rule."""
    bits = sum(
        (F.when(broken(), F.lit(1 << bit)).otherwise(0) for bit, broken in enumerate(RULES.values())),
        F.lit(0),
    )
    return measurements(documents, key, text).withColumn("failures", bits.cast("long"))


def passes(policy: Policy) -> Column:
    """Whether a row of a ledger satisfies a policy."""
    return F.col("failures").bitwiseAND(F.lit(policy.mask)) == 0


def passing(documents: DataFrame, policy: Policy, text: str = "text") -> DataFrame:
    """The documents that satisfy a policy, with all their columns."""
    whole = documents.select(F.struct(*map(quoted, documents.columns)).alias("document"), F.col(quoted(text)).alias("text"))
    return ledger(whole, "document").where(passes(policy)).select("document.*")


def ablations(rows: DataFrame, policy: Policy) -> DataFrame:
    """For each rule of a policy: documents that break it, and that would return without it.

    The ledger is first counted by the set of broken rules, of which there are few, so only those
    counts are shuffled. An empty ledger gives a row of zeros for each rule.
    """
    broken = F.col("failures").bitwiseAND(F.lit(policy.mask)).alias("broken")
    patterns = rows.groupBy(broken).agg(F.count("*").alias("documents"))
    totals = []
    for rule in policy.rules:
        bit = 1 << list(RULES).index(rule)
        totals += [
            F.coalesce(F.sum(F.when(F.col("broken").bitwiseAND(F.lit(bit)) != 0, F.col("documents"))), F.lit(0)),
            F.coalesce(F.sum(F.when(F.col("broken") == bit, F.col("documents"))), F.lit(0)),
        ]
    rows_of = [
        F.struct(F.lit(rule).alias("rule"), totals[2 * i].alias("broken_by"), totals[2 * i + 1].alias("only_reason_for"))
        for i, rule in enumerate(policy.rules)
    ]
    return patterns.agg(F.array(*rows_of).alias("rules")).select(F.inline("rules"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Measurements of every document, its broken rules, and whether the strict policy keeps it."""
    rows = ledger(spark.read.parquet(f"{root}/documents.parquet"))
    return rows.select(
        *("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
        (~passes(BASE)).alias("base_failed"),
        passes(STRICT).alias("kept"),
        "failures",
    )
