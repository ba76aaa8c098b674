"""Language identification of whole texts, code-switched ones included.

A linear-chain conditional random field labels every word with a language.
Each word is scored by its prefixes, suffixes, inner letter groups and its
whole form (the lexicon); learned transitions say how likely the language
changes from one word to the next.  Forward-backward then gives each word's
probability of each language in its context.  A document gets the language
with the most expected words, and that share as its score.

The model is fitted on the driver from a bounded number of labelled
documents per language; their words are rearranged into short sequences, some
of which switch language, so that transitions can be learned.  Prediction runs
in the tasks over whole texts, many documents side by side.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UNDETERMINED = "und"
#: Labelled documents per language that the model is fitted on, at most.
TRAINING_DOCUMENTS = 150
WEIGHT_BITS = 17
WEIGHT_ROWS = 1 << WEIGHT_BITS
SEQUENCE_WORDS = 24
WORDS_AT_ONCE = 500_000
CACHED_WORDS = 150_000
SCORED_AT_ONCE = 20_000

#: Marks belong to the letter before them; number signs such as ½ are no letters.
_not_letters_around = regex.compile(r"^\P{L}+|[^\p{L}\p{M}]+$")


def plain(word: str) -> str:
    """A word without what surrounds its letters, in lower case."""
    return word.lower() if word.isalpha() else _not_letters_around.sub("", word).lower()


def features(words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Rows of the weight table that add up to the scores of plain words, four
    for each letter, and where each word's letters start.

    Every word gets a border mark at either end.  The groups of two to four
    letters that hold a mark are its prefixes and suffixes; the lexicon's row
    stands beside the first mark.  Row WEIGHT_ROWS is for nothing.
    """
    marked = [f"<{word}>" for word in words]
    sizes = np.array([len(m) for m in marked])
    starts = np.cumsum(sizes) - sizes
    letters = np.frombuffer("".join(marked).encode("utf-32-le"), "<u4").astype(np.uint64)
    left = np.repeat(starts + sizes, sizes) - np.arange(len(letters))
    rows = np.full((len(letters), 4), WEIGHT_ROWS, np.int64)
    group = letters
    for n in (2, 3, 4):
        group = group[:-1] * np.uint64(0x9E3779B97F4A7C15) + letters[n - 1 :]
        whole = np.flatnonzero(left[: len(group)] >= n)
        rows[whole, n - 2] = (group[whole] * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(64 - WEIGHT_BITS)
    rows[starts, 3] = [zlib.crc32(word.encode()) % WEIGHT_ROWS for word in words]
    rows[starts[sizes == 2]] = WEIGHT_ROWS
    return rows, starts


@dataclass(frozen=True)
class LanguageModel:
    """``weights``: scores by feature and language; ``transitions``: scores by
    a word's language and the next word's."""

    languages: tuple[str, ...]
    weights: np.ndarray
    transitions: np.ndarray

    def scores(self, words: Sequence[str]) -> np.ndarray:
        """Words by languages; a word without letters scores 0 for all."""
        parts = [np.zeros((0, len(self.languages)), np.float32)]
        for at in range(0, len(words), SCORED_AT_ONCE):
            rows, starts = features(words[at : at + SCORED_AT_ONCE])
            parts.append(np.add.reduceat(self.weights[rows].sum(axis=1), starts, axis=0))
        return np.concatenate(parts)


class WordScores(dict):
    """A worker's words, each with its row in ``table`` of likelihoods."""

    def __init__(self, model: LanguageModel):
        super().__init__()
        self.model, self.new = model, []
        self.table = np.zeros((0, len(model.languages)), np.float32)
        self.letters = np.zeros(0, bool)

    def __missing__(self, word: str) -> int:
        at = self[word] = len(self)
        self.new.append(plain(word))
        return at

    def rows(self, text: str) -> np.ndarray:
        words = text.split()
        return np.fromiter(map(self.__getitem__, words), np.int32, len(words))

    def complete(self) -> None:
        """Scores the words met since the last call."""
        scores = self.model.scores(self.new)
        likelihood = np.exp(scores - scores.max(axis=1, keepdims=True)) if len(scores) else scores
        self.table = np.concatenate([self.table, np.maximum(likelihood, 1e-12).astype(np.float32)])
        self.letters = np.concatenate([self.letters, np.array([w != "" for w in self.new], bool)])
        self.new = []

    def trim(self) -> None:
        if len(self) > CACHED_WORDS:
            self.clear()
            self.table, self.letters = self.table[:0], self.letters[:0]


def expected_words(documents: list[np.ndarray], scores: WordScores, transitions: np.ndarray) -> np.ndarray:
    """Documents by languages: the expected number of words with letters, by
    forward-backward over all documents side by side.  ``documents`` hold
    rows of ``scores.table``, longest document first."""
    change = np.exp(transitions - transitions.max()).astype(np.float32)
    lengths = np.array([len(d) for d in documents])
    first = np.concatenate([[0], np.cumsum(lengths)[:-1]]).astype(np.int64)
    words = np.concatenate(documents)
    running = np.searchsorted(-lengths, -np.arange(lengths[0]), side="left")  # documents longer than each position
    ahead = np.empty((len(words), change.shape[0]), np.float32)
    state = np.ones((len(documents), change.shape[0]), np.float32)
    for t, n in enumerate(running):
        at = first[:n] + t
        state = (state[:n] @ change if t else state[:n]) * scores.table[words[at]]
        state /= state.sum(axis=1, keepdims=True)
        ahead[at] = state
    total = np.zeros((len(documents), change.shape[0]))
    back = np.ones((len(documents), change.shape[0]), np.float32)
    for t in range(len(running) - 1, -1, -1):
        n = running[t]
        at = first[:n] + t
        both = ahead[at] * back[:n]
        both /= both.sum(axis=1, keepdims=True)
        total[:n] += both * scores.letters[words[at], None]
        step = (back[:n] * scores.table[words[at]]) @ change.T
        back[:n] = step / step.sum(axis=1, keepdims=True)
    return total


def _chunks(order: np.ndarray, documents: list[np.ndarray]) -> Iterator[np.ndarray]:
    """Consecutive parts of ``order`` of about WORDS_AT_ONCE words."""
    ends = np.cumsum([len(documents[i]) for i in order]) // WORDS_AT_ONCE
    yield from np.split(order, np.flatnonzero(np.diff(ends)) + 1)


def predict(texts: Sequence[str | None], scores: WordScores) -> pd.DataFrame:
    """``lang`` and ``score`` of each text; undetermined with score 0 if it is
    None or has no letter, or if the model has no languages."""
    if not scores.model.languages:
        return pd.DataFrame({"lang": [UNDETERMINED] * len(texts), "score": [0.0] * len(texts)})
    scores.trim()
    documents = [scores.rows(text or "") for text in texts]
    scores.complete()
    languages = scores.model.languages
    expected = np.zeros((len(documents), len(languages)))
    order = np.argsort([-len(d) for d in documents], kind="stable")
    order = order[: sum(len(d) > 0 for d in documents)]
    if len(order):
        for part in _chunks(order, documents):
            expected[part] = expected_words([documents[i] for i in part], scores, scores.model.transitions)
    known = expected.sum(axis=1)
    best = expected.argmax(axis=1)
    share = expected.max(axis=1) / np.where(known > 0, known, 1)
    return pd.DataFrame(
        {
            "lang": np.where(known > 0, np.array(languages, object)[best], UNDETERMINED),
            "score": np.where(known > 0, np.minimum(share, 1.0), 0.0),
        }
    )


# ---------------------------------------------------------------------------
# Fitting
# ---------------------------------------------------------------------------


def training_sequences(
    words: dict[int, list[str]], count: int, rng: np.random.Generator
) -> tuple[list[list[str]], np.ndarray]:
    """``count`` sequences of SEQUENCE_WORDS words and their languages.  A
    sequence has one to three parts, each a run of words of one language."""
    sequences, labels = [], np.zeros((count, SEQUENCE_WORDS), np.int64)
    languages = sorted(words)
    for i in range(count):
        cuts = sorted({0, *rng.integers(1, SEQUENCE_WORDS, rng.integers(0, 3)).tolist()})
        sequence: list[str] = []
        for start, end in zip(cuts, [*cuts[1:], SEQUENCE_WORDS]):
            language = languages[rng.integers(len(languages))]
            own = words[language]
            at = int(rng.integers(max(1, len(own) - SEQUENCE_WORDS)))
            part = own[at : at + end - start]
            sequence += part + [""] * (end - start - len(part))
            labels[i, start:end] = language
        sequences.append(sequence)
    return sequences, labels


def _gradients(scores: np.ndarray, transitions: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of the log-likelihood, by word scores and by transitions.  scores:
    sequences by words by languages."""
    n, length, k = scores.shape
    change, likelihood = np.exp(transitions), np.exp(scores - scores.max(axis=2, keepdims=True))
    ahead, back = np.empty_like(likelihood), np.ones_like(likelihood)
    state = likelihood[:, 0]
    for t in range(length):
        state = (state @ change) * likelihood[:, t] if t else state
        state = state / state.sum(axis=1, keepdims=True)
        ahead[:, t] = state
    for t in range(length - 2, -1, -1):
        step = (back[:, t + 1] * likelihood[:, t + 1]) @ change.T
        back[:, t] = step / step.sum(axis=1, keepdims=True)
    single = ahead * back
    single /= single.sum(axis=2, keepdims=True)
    pairs = ahead[:, :-1, :, None] * change * (likelihood * back)[:, 1:, None, :]
    pairs /= pairs.sum(axis=(2, 3), keepdims=True)
    truth = np.eye(k)[labels]
    seen = np.einsum("nta,ntb->ab", truth[:, :-1], truth[:, 1:])
    return truth - single, seen - pairs.sum(axis=(0, 1))


def fit(
    texts: Sequence[str], labels: Sequence[str], sequences: int = 8_000, rounds: int = 2, seed: int = 7
) -> LanguageModel:
    """A model from labelled texts, by stochastic gradient ascent with a step
    for each weight that shrinks as the weight is moved.  Without texts, the
    model has no languages and leaves every text undetermined."""
    languages = tuple(sorted(set(labels)))
    if not languages:
        return LanguageModel((), np.zeros((WEIGHT_ROWS + 1, 0), np.float32), np.zeros((0, 0)))
    words: dict[int, list[str]] = {i: [] for i in range(len(languages))}
    for text, label in zip(texts, labels):
        words[languages.index(label)] += filter(None, map(plain, text.split()))
    rng = np.random.default_rng(seed)
    weights = np.zeros((WEIGHT_ROWS + 1, len(languages)))
    transitions = np.zeros((len(languages), len(languages)))
    moved, moved_transitions = np.full(weights.shape, 1e-6), np.full(transitions.shape, 1e-6)
    chosen, truth = training_sequences(words, sequences, rng)
    for _ in range(rounds):
        for part in np.array_split(rng.permutation(sequences), max(1, sequences // 200)):
            rows, starts = features([w for i in part for w in chosen[i]])
            scores = np.add.reduceat(weights[rows].sum(axis=1), starts, axis=0)
            by_word, by_change = _gradients(
                scores.reshape(len(part), SEQUENCE_WORDS, -1), transitions, truth[part]
            )
            touched, position = np.unique(rows, return_inverse=True)
            sizes = 4 * np.diff([*starts, len(rows)])
            spread = np.repeat(by_word.reshape(len(starts), -1), sizes, axis=0)
            slope = np.stack([np.bincount(position.ravel(), column) for column in spread.T], axis=1) / len(part)
            moved[touched] += slope**2
            weights[touched] += 0.2 * slope / np.sqrt(moved[touched])
            weights[WEIGHT_ROWS] = 0.0
            moved_transitions += (by_change / len(part)) ** 2
            transitions += 0.2 * by_change / len(part) / np.sqrt(moved_transitions)
    return LanguageModel(languages, weights.astype(np.float32), transitions)


def fit_language_model(
    labelled: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    per_language: int = TRAINING_DOCUMENTS,
) -> LanguageModel:
    """Fits on at most ``per_language`` documents of each language, chosen by
    the hash of their ids.  Rows without text or language teach nothing."""
    rows = labelled.select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")
    ).where("id IS NOT NULL AND text IS NOT NULL AND lang IS NOT NULL")
    by_hash = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id")
    chosen = (
        rows.select("id", "lang").withColumn("place", F.row_number().over(by_hash))
        .where(F.col("place") <= per_language).select("id").distinct()
    )
    sample = rows.join(F.broadcast(chosen), "id", "left_semi").select("text", "lang").toPandas()
    return fit(sample["text"].tolist(), sample["lang"].tolist())


_kept: dict[int, WordScores] = {}


def _word_scores(model: LanguageModel) -> WordScores:
    """The worker's word scores for a model, kept from task to task."""
    key = hash((model.languages, model.transitions.tobytes()))
    if key not in _kept:
        _kept.clear()
        _kept[key] = WordScores(model)
    return _kept[key]


def language_of(docs: DataFrame, model: LanguageModel, text_col: str = "text"):
    """A column for ``docs``: a struct of ``lang`` and ``score``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def language(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scores = _word_scores(shared.value)
        for texts in batches:
            yield predict(texts.tolist(), scores)

    return language(F.col(text_col))


def identify_languages(
    docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Per row: ``id_col``, ``lang_pred`` (a language of the model, or ``und``
    for a NULL text or one without letters) and ``score`` (0 to 1)."""
    return docs.select(id_col, language_of(docs, model, text_col).alias("found")).select(
        id_col, F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score")
    )
