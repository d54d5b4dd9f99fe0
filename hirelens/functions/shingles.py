"""Word shingles of texts, for comparing near-duplicate descriptions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def plain_words(text: Column) -> Column:
    """A text's lowercase words, runs of letters and digits, with one space between them."""
    return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{Nd}]+", " "))


def word_runs(words: Column, n: int) -> Column:
    """Hashes of the distinct runs of ``n`` words; a shorter text is one run, one without words has none."""

    def runs(parts: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(parts) - n + 1, F.lit(1)))
        return F.array_distinct(F.transform(starts, lambda i: F.xxhash64(F.array_join(F.slice(parts, i, n), " "))))

    # As the item of an array, the words are split once and not again for every run.
    return F.flatten(F.transform(F.array(F.split(F.nullif(words, F.lit("")), " ")), lambda p: F.coalesce(runs(p), F.array())))


def jaccard(a: Column, b: Column) -> Column:
    """Share of the distinct values of two sets that both hold; 0 for two empty ones."""
    shared = F.size(F.array_intersect(a, b))
    return F.coalesce(F.try_divide(shared, F.size(a) + F.size(b) - shared), F.lit(0.0))
