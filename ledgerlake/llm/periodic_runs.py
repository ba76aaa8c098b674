"""Stretches of text in which the same few words repeat again and again.

A run is a stretch of words with a smallest period q (words q apart are equal)
that covers the period at least four times and that neither neighbouring word
continues.  The parts of a text that start at its first word and at its q-th
then agree for all but q of the run's words, and no longer, and the words in
front of them differ: they are a maximal pair.  So the maximal pairs whose
distance is at most a third of what they share are exactly the runs, some of
them found again at multiples of their period.

Maximal pairs come from the tree of intervals in a text's suffix array whose
suffixes share a prefix, visited from the longest prefixes to the shortest.
Each interval keeps the places where its prefix occurs, in order, by the words
in front of them.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator, Sequence
from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A run has at least this many words and covers its period so often.
LEAST_WORDS = 6
LEAST_REPEATS = 4
#: Words that the two parts of a run share, at least: those of a run of one word.
LEAST_SHARED = LEAST_WORDS - 1
#: Words of the texts whose suffixes are sorted at once; longer texts alone.
WORDS_AT_ONCE = 500_000

Run = tuple[int, int, int]  # start, length, period


def _group_starts(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order that sorts ``keys`` and, for every sorted key, where its equals start."""
    order = np.argsort(keys, kind="stable")
    ordered, places = keys[order], np.arange(len(keys))
    return order, np.maximum.accumulate(np.where(np.diff(ordered, prepend=-1) != 0, places, 0))


def _in_larger_groups(starts: np.ndarray) -> np.ndarray:
    equal = np.diff(starts) == 0
    return np.concatenate([equal, [False]]) | np.concatenate([[False], equal])


def repeated_suffixes(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes that share LEAST_SHARED symbols with a neighbour in sorted
    order, in that order, and how many symbols each shares with the next one.

    Ranks by the first 1, 2, 4, ... symbols are refined until all suffixes
    differ; only those that still have equals are sorted again.  ``symbols``
    ends with one that occurs nowhere else.
    """
    order, starts = _group_starts(symbols)
    rank = np.empty(len(symbols), np.int32)
    rank[order] = starts
    active, ranks, width, candidates = order[_in_larger_groups(starts)], [rank], 1, None
    while len(active):
        if 2 * width > LEAST_SHARED and candidates is None:
            candidates = active  # those that share the first ``width`` symbols
        old = ranks[-1][active].astype(np.int64)
        order, starts = _group_starts(old * len(symbols) + ranks[-1][active + width])
        active, old = active[order], old[order]
        within = starts - np.maximum.accumulate(np.where(np.diff(old, prepend=-1) != 0, np.arange(len(old)), 0))
        rank = ranks[-1].copy()
        rank[active] = old + within
        ranks.append(rank)
        active, width = active[_in_larger_groups(starts)], 2 * width
    if candidates is None:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    suffixes = candidates[np.argsort(ranks[-1][candidates])]
    shared = np.zeros(len(suffixes), np.int64)
    one, next_one = suffixes[:-1], suffixes[1:]
    for level in reversed(range(len(ranks))):
        same = ranks[level][one + shared[:-1]] == ranks[level][next_one + shared[:-1]]
        shared[:-1] += same.astype(np.int64) << level
    long = shared >= LEAST_SHARED
    near = long | np.concatenate([[False], long[:-1]])
    return suffixes[near], np.where(long, shared, 0)[near]


def _with_near_places(suffixes: np.ndarray, shared: np.ndarray) -> np.ndarray:
    """Marks the suffixes of those top intervals in which two places are near
    enough for a run; others hold only repeats that lie far apart."""
    tops = np.concatenate([[0], np.flatnonzero(shared == 0)[:-1] + 1])
    top = np.repeat(np.arange(len(tops)), np.diff(tops, append=len(suffixes)))
    places = suffixes[np.lexsort((suffixes, top))]
    gaps = np.where(np.diff(top, append=-1) == 0, np.diff(places, append=0), np.iinfo(np.int64).max)
    near = (LEAST_REPEATS - 1) * np.minimum.reduceat(gaps.astype(float), tops) <= np.maximum.reduceat(shared, tops)
    return near[top]


def _join(one: list[int], other: list[int], shared: int, before: Sequence[int], found: list[Run]) -> list[int]:
    """Joins the ordered places of two intervals whose suffixes share ``shared``
    symbols, and notes the maximal pairs between them that are runs.

    Places nearer than a third of what they share lie in one run, a multiple of
    its period apart.  So they all have the same word in front, except the first
    of the run: a place either pairs with the first one before it or, if there
    is none, with all that follow.
    """
    few, many = (one, other) if len(one) < len(other) else (other, one)
    reach = shared // (LEAST_REPEATS - 1)
    for place in few:
        at = bisect_left(many, place - reach)
        if at == len(many):
            continue
        if many[at] < place:
            if before[many[at]] != before[place]:
                found.append((many[at], shared + place - many[at], place - many[at]))
            continue
        while at < len(many) and many[at] <= place + reach and before[many[at]] != before[place]:
            found.append((place, shared + many[at] - place, many[at] - place))
            at += 1
    if 16 * len(few) < len(many):
        for place in few:
            insort(many, place)
    else:
        many += few
        many.sort()
    return many


def runs_of_symbols(symbols: np.ndarray) -> list[Run]:
    """All runs, by start and period.  The first and the last symbol, and those
    between texts, occur nowhere else."""
    suffixes, shared = repeated_suffixes(symbols)
    if not len(suffixes):
        return []
    near = _with_near_places(suffixes, shared)
    before = np.zeros(len(symbols), np.int64)
    before[1:] = symbols[:-1]
    before, found, open_intervals = before.tolist(), [], []
    for place, with_next in zip(suffixes[near].tolist(), shared[near].tolist()):
        places = [place]
        while open_intervals and open_intervals[-1][0] >= with_next:
            with_these, others = open_intervals.pop()
            places = _join(others, places, with_these, before, found)
        if with_next:
            open_intervals.append((with_next, places))
    periods: dict[tuple[int, int], int] = {}
    for start, length, period in found:
        periods[start, length] = min(period, periods.get((start, length), period))
    return sorted(((s, n, q) for (s, n), q in periods.items()), key=lambda run: (run[0], run[2]))


def runs_of_texts(texts: Sequence[list[bytes]]) -> list[list[Run]]:
    """The runs of each text, given as its words."""
    sizes = np.array([len(words) for words in texts])
    codes, distinct = pd.factorize(np.array([w for words in texts for w in words] + [b""], object)[:-1])
    # Words are other symbols in every text, and each text ends with its own.
    text = np.repeat(np.arange(len(texts)), sizes + 1)
    ends = np.cumsum(sizes + 1)
    symbols = np.zeros(len(text), np.int64)
    is_word = np.ones(len(text), bool)
    is_word[ends - 1] = False
    symbols[is_word] = codes + 1
    symbols = np.concatenate([[0], 1 + text * (len(distinct) + 1) + symbols])
    runs: list[list[Run]] = [[] for _ in texts]
    for start, length, period in runs_of_symbols(symbols):
        own = int(text[start - 1])
        runs[own].append((start - 1 - int(ends[own] - sizes[own] - 1), length, period))
    return runs


def without_repeats(words: list[bytes], runs: Iterable[Run]) -> list[bytes]:
    """The words left if every run keeps only its first period."""
    kept = bytearray(b"\1") * len(words)
    for start, length, period in runs:
        kept[start + period : start + length] = bytes(length - period)
    return list(compress(words, kept))


def _by_size(texts: Iterable[str | None]) -> Iterator[list[list[bytes]]]:
    some, size = [], 0
    for text in texts:
        some.append((text or "").encode().split())
        size += len(some[-1])
        if size >= WORDS_AT_ONCE:
            yield some
            some, size = [], 0
    if some:
        yield some


def find_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: ``id_col``, ``runs`` (start as a word number from 0, length and
    period in words; by start, then period) and ``collapsed``, the text's words
    joined by one space without those that a run repeats.

    Words are what space, tab and line breaks part, compared exactly.  A NULL or
    empty text has no runs and an empty ``collapsed``; repeated rows and rows
    without an id are each answered.
    """
    run = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs, collapsed = [], []
            for some in _by_size(text.as_py() for text in batch.column(1)):
                for words, own in zip(some, runs_of_texts(some)):
                    runs.append([dict(zip(("start", "length", "period"), r)) for r in own])
                    collapsed.append(b" ".join(without_repeats(words, own) if own else words).decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(runs, pa.list_(run)), pa.array(collapsed, pa.string())],
                ["id", "runs", "collapsed"],
            )

    kind = docs.schema[id_col].dataType.simpleString()
    found = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        of_batches, f"id {kind}, runs array<struct<start:long,length:long,period:long>>, collapsed string"
    )
    return found.withColumnRenamed("id", id_col)
