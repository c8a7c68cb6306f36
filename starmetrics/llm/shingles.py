"""Words and word shingles of texts, with built-in functions alone."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Characters between words.
SPACE = r"[\x20\x09-\x0D]"
#: Words in a shingle.
WORDS = 5


def words(text: Column) -> Column:
    """Words of a text in lower case (A to Z alone are folded); none for a null text."""
    folded = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(folded, f"{SPACE}+"), "")


def shingles(words: Column) -> Column:
    """Hashes of all runs of ``WORDS`` words in order; shorter texts are one shingle as a whole."""

    def hashed(w: Column) -> Column:
        starts = F.slice(w, F.lit(1), F.greatest(F.size(w) - (WORDS - 1), F.lit(0)))
        others = range(1, WORDS)
        runs = F.transform(starts, lambda x, i: F.xxhash64(x, *(F.get(w, i + k) for k in others)))
        whole = F.when(F.size(w) == 0, F.array().cast("array<bigint>")).otherwise(F.array(F.xxhash64(F.size(w), w)))
        return F.when(F.size(w) >= WORDS, runs).otherwise(whole)

    return F.element_at(F.transform(F.array(words), hashed), 1)
