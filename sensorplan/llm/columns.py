"""Column expressions over words and shingles that run inside Spark's own engine."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The words of a text in order; null has none."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def runs(hashes: Column, size: int) -> Column:
    """Hashes of every run of ``size`` neighbours in an array of word hashes; none if it is shorter."""
    whole = F.transform(
        F.sequence(F.lit(0), F.size(hashes) - size), lambda i: F.xxhash64(*(F.get(hashes, i + k) for k in range(size)))
    )
    return F.when(F.size(hashes) >= size, whole).otherwise(F.array().cast("array<bigint>"))


def shingles(text: Column, size: int = 5) -> Column:
    """The distinct hashed ``size``-word runs of a lower-cased text; a shorter text is one run."""
    hashed = F.transform(words(F.lower(text)), lambda word: F.xxhash64(word))
    whole = lambda h: F.when(F.size(h) == 0, F.array().cast("array<bigint>")).otherwise(F.array(F.xxhash64(h)))
    return bound(hashed, lambda h: F.when(F.size(h) >= size, F.array_distinct(runs(h, size))).otherwise(whole(h)))


BLOCK = 256


def totals_before(sizes: Column) -> Column:
    """For every number of an array, the sum of those before it.

    An array that grows by one element is copied each time, so sums are made per block of ``BLOCK``
    numbers: the time stays close to linear for arrays of a million.
    """
    none = F.array().cast("array<int>")

    def sums(part: Column, first: Column) -> Column:
        step = lambda state, x: F.struct((state["at"] + x).alias("at"), F.concat(state["out"], F.array(state["at"])).alias("out"))
        return F.aggregate(part, F.struct(first.alias("at"), none.alias("out")), step, lambda state: state["out"])

    last = ((F.size(sizes) - 1) / BLOCK).cast("int")
    blocks = F.transform(F.sequence(F.lit(0), last), lambda k: F.slice(sizes, k * BLOCK + 1, F.lit(BLOCK)))
    whole = lambda parts: F.transform(parts, lambda part: F.aggregate(part, F.lit(0), lambda total, x: total + x))
    found = bound(blocks, lambda parts: F.flatten(F.zip_with(parts, sums(whole(parts), F.lit(0)), sums)))
    return F.when(F.size(sizes) > 0, found).otherwise(none)
