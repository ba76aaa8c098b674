"""Quality scores of texts by a generalised additive model with interactions.

A text is described by a few measures of its letters, words and lines.  The
model adds up one number per measure, looked up by the bin that its value falls
into, and one for each of some pairs of measures.  So every score can be taken
apart into what each measure contributed.

The tables are learned by boosting: again and again, each measure in turn gets a
shallow tree over its bins, fitted to what the sum still gets wrong.  Then the
pairs that explain most of the rest get trees over both measures' bins.
"""

from __future__ import annotations

import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import combinations
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MEASURES = (
    "words",
    "letters_per_word",
    "upper_case",
    "digits",
    "punctuation",
    "symbols",
    "distinct_words",
    "distinct_word_pairs",
    "equal_neighbours",
    "most_frequent_word",
    "repeated_lines",
    "words_per_line",
)
#: Labelled documents that the model is fitted on, at most.
FITTED_ON = 20_000
BINS = 32
PAIR_BINS = 8
PAIRS = 6
ROUNDS = 150
PAIR_ROUNDS = 50
STEP = 0.1
#: Added to the weight of a leaf, so that few rows move the tables little.
DAMPING = 5.0

# ---------------------------------------------------------------------------
# Measures of a text
# ---------------------------------------------------------------------------

OTHER, LETTER, UPPER, DIGIT, PUNCTUATION, SYMBOL, SPACE = range(7)
#: Characters from here on, mostly Chinese, Japanese and Korean, count as letters.
LAST_CHARACTER = 0x3000


@lru_cache(maxsize=1)
def _character_kinds() -> np.ndarray:
    by_category = {"Lu": UPPER, "Lt": UPPER, "L": LETTER, "M": LETTER, "N": DIGIT, "P": PUNCTUATION, "S": SYMBOL, "Z": SPACE}
    kinds = np.full(LAST_CHARACTER + 1, OTHER, np.uint8)
    for code in range(LAST_CHARACTER):
        category = unicodedata.category(chr(code))
        kinds[code] = by_category.get(category, by_category.get(category[0], OTHER))
    kinds[9:14] = SPACE
    kinds[LAST_CHARACTER] = LETTER
    return kinds


def measure(text: str | None) -> list[float]:
    """MEASURES of a whole text: counts, means and shares; 0 for an empty one."""
    text = text or ""
    words = text.split()
    if not words:
        return [0.0] * len(MEASURES)
    codes = np.minimum(np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32), LAST_CHARACTER)
    kinds = np.bincount(_character_kinds()[codes], minlength=7)
    shown, count, pairs = max(1, len(text) - kinds[SPACE]), len(words), max(1, len(words) - 1)
    lines = [line for line in text.split("\n") if line and not line.isspace()]
    seen = Counter(words)
    return [
        count,
        (kinds[LETTER] + kinds[UPPER]) / count,
        kinds[UPPER] / shown,
        kinds[DIGIT] / shown,
        kinds[PUNCTUATION] / shown,
        kinds[SYMBOL] / shown,
        len(seen) / count,
        len(set(zip(words, words[1:]))) / pairs,
        sum(map(eq, words, words[1:])) / pairs,
        max(seen.values()) / count,
        1 - len(set(lines)) / max(1, len(lines)),
        count / max(1, len(lines)),
    ]


# ---------------------------------------------------------------------------
# The model
# ---------------------------------------------------------------------------


@dataclass(frozen=True)
class AdditiveModel:
    """``edges`` cut each measure into bins; ``tables`` hold a number for each of
    them, ``pair_tables`` one for each pair of coarser bins of two measures."""

    base: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pair_tables: dict[tuple[int, int], np.ndarray]

    def score(self, measures: np.ndarray) -> np.ndarray:
        """Chance of label 1 for each row of measures."""
        bins = bins_of(measures, self.edges)
        total = np.full(len(measures), self.base)
        for table, own in zip(self.tables, bins.T):
            total += table[own]
        for (a, b), table in self.pair_tables.items():
            total += table[_coarse(bins[:, a]), _coarse(bins[:, b])]
        return chance(total)


def chance(total: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(total, -50, 50)))


def bins_of(measures: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    return np.stack([np.searchsorted(e, own, side="right") for e, own in zip(edges, measures.T)], axis=1)


def _coarse(bins: np.ndarray) -> np.ndarray:
    return bins * PAIR_BINS // BINS


def _leaf(gradient: np.ndarray | float, weight: np.ndarray | float) -> np.ndarray | float:
    return gradient / (weight + DAMPING)


def _gain(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return gradient**2 / (weight + DAMPING)


def shallow_tree(gradient: np.ndarray, weight: np.ndarray, depth: int = 2) -> np.ndarray:
    """The value of each bin by a tree that halves the bins ``depth`` times,
    each time where the sums of gradients differ most."""
    if depth and len(gradient) > 1:
        left_g, left_w = gradient.cumsum()[:-1], weight.cumsum()[:-1]
        gains = _gain(left_g, left_w) + _gain(gradient.sum() - left_g, weight.sum() - left_w)
        cut = int(gains.argmax()) + 1
        if gains[cut - 1] > _gain(gradient.sum(), weight.sum()) + 1e-9:
            halves = ((gradient[:cut], weight[:cut]), (gradient[cut:], weight[cut:]))
            return np.concatenate([shallow_tree(g, w, depth - 1) for g, w in halves])
    return np.full(len(gradient), _leaf(gradient.sum(), weight.sum()))


def pair_tree(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """The best tree that cuts both measures of a pair once: how much it
    explains, and the value of each pair of bins."""
    g, w = gradient.cumsum(0).cumsum(1), weight.cumsum(0).cumsum(1)

    def quarters(sums: np.ndarray) -> np.ndarray:
        low, rows, columns = sums[:-1, :-1], sums[:-1, -1:], sums[-1:, :-1]
        return np.stack([low, rows - low, columns - low, sums[-1, -1] - rows - columns + low])

    of_g, of_w = quarters(g), quarters(w)
    gains = _gain(of_g, of_w).sum(0)
    a, b = np.unravel_index(gains.argmax(), gains.shape)
    leaves = _leaf(of_g[:, a, b], of_w[:, a, b])
    values = np.empty_like(gradient)
    values[: a + 1, : b + 1], values[: a + 1, b + 1 :] = leaves[0], leaves[1]
    values[a + 1 :, : b + 1], values[a + 1 :, b + 1 :] = leaves[2], leaves[3]
    return float(gains[a, b] - _gain(g[-1, -1], w[-1, -1])), values


def fit_additive_model(measures: np.ndarray, labels: np.ndarray) -> AdditiveModel:
    """Learns from rows of measures and their labels, 0 or 1.  Without rows, or
    with one label only, all scores are the (smoothed) share of label 1."""
    share = (labels.sum() + 1) / (len(labels) + 2)
    base = float(np.log(share / (1 - share)))
    count = measures.shape[1]
    if len(np.unique(labels)) < 2:
        return AdditiveModel(base, [np.zeros(0)] * count, [np.zeros(BINS)] * count, {})
    edges = [np.unique(np.quantile(own, np.arange(1, BINS) / BINS)) for own in measures.T]
    bins = bins_of(measures, edges)
    tables, total = [np.zeros(BINS) for _ in range(count)], np.full(len(labels), base)

    def sums(cells: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        p = chance(total)
        return np.bincount(cells, labels - p, size), np.bincount(cells, p * (1 - p), size)

    for _ in range(ROUNDS):
        for table, own in zip(tables, bins.T):
            change = STEP * shallow_tree(*sums(own, BINS))
            table += change
            total += change[own]

    cells = {(a, b): _coarse(bins[:, a]) * PAIR_BINS + _coarse(bins[:, b]) for a, b in combinations(range(count), 2)}
    tree = lambda pair: pair_tree(*(s.reshape(PAIR_BINS, PAIR_BINS) for s in sums(cells[pair], PAIR_BINS**2)))
    best = sorted(cells, key=lambda pair: -tree(pair)[0])[:PAIRS]
    pair_tables = {pair: np.zeros((PAIR_BINS, PAIR_BINS)) for pair in best}
    for _ in range(PAIR_ROUNDS):
        for pair, table in pair_tables.items():
            change = STEP * tree(pair)[1]
            table += change
            total += change.ravel()[cells[pair]]
    return AdditiveModel(base, edges, tables, pair_tables)


# ---------------------------------------------------------------------------
# Over tables of documents
# ---------------------------------------------------------------------------


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    fitted_on: int = FITTED_ON,
) -> AdditiveModel:
    """Fits the model on the documents that ``labels`` marks with 0 or 1.

    With more than ``fitted_on`` labels, those whose ids have the smallest hashes
    are used.  Other labels, NULL ones too, and labels without a document count
    for nothing.  Only the measures of these documents reach Spark's driver.
    """

    @F.pandas_udf("array<double>")
    def measures(texts: pd.Series) -> pd.Series:
        return texts.map(measure)

    used = labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("id"), F.col(label_col).alias("label"))
    used = used.orderBy(F.xxhash64("id"), "id", "label").limit(fitted_on)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = texts.join(F.broadcast(used), "id").select("label", measures("text").alias("measures"))
    # In a fixed order, so that sums of doubles and with them the model stay the same.
    known = sorted((row.measures, row.label) for row in rows.collect())
    measured = np.array([m for m, _ in known], float).reshape(-1, len(MEASURES))
    return fit_additive_model(measured, np.array([label for _, label in known], float))


def score_quality(
    docs: DataFrame, model: AdditiveModel, threshold: float = 0.3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Per row: ``id_col``, ``score`` (the chance of label 1, from 0 to 1) and
    ``predicted`` (1 from ``threshold`` on, else 0).  NULL and empty texts are
    scored by measures of 0; repeated rows are each answered alike."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            measures = np.array([measure(text) for text in texts], float).reshape(-1, len(MEASURES))
            yield pd.Series(model.score(measures))

    scored = docs.select(F.col(id_col), score(F.col(text_col)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
