"""Words of a text and hashes of their runs, as Spark column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = r"\x20\x09-\x0D"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often it is used.
    An array read inside a lambda would else be built anew for each element."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    """The words of a text, in order; none for NULL."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), f"[{WHITE_SPACE}]+"), "")


def run_hashes(words: Column, length: int, finish: Callable[[Column, Column], Column] = lambda h, at: h) -> Column:
    """A 64-bit hash of every run of ``length`` words, in order; none if there
    are fewer words.  ``finish`` may change a hash by the run's position."""

    def runs(hashes: Column) -> Column:
        positions = F.sequence(F.lit(0), F.size(hashes) - length)
        run = F.transform(
            positions, lambda at: finish(F.xxhash64(*(F.get(hashes, at + i) for i in range(length))), at)
        )
        return F.when(F.size(hashes) >= length, run).otherwise(F.array().cast("array<bigint>"))

    return let(F.transform(words, lambda word: F.xxhash64(word)), runs)
