"""Byte-level byte-pair encoding and decoding by ranked merges.

A text is split into words by a fixed pattern.  Every distinct word starts as
its bytes; then the adjacent pair that makes up the token of lowest rank is
joined wherever it stands in the word, again and again until no pair is a
token.  All new words of some texts are folded at once, as one array of
bytes, and a worker keeps the ids of words it has met.  The ids of a text are
those of its words in order; decoding concatenates the tokens' bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.vocabulary import SPLIT_PATTERN, ranks_of, read_vocabulary

#: Memory for the words that a worker has met and their ids, roughly.
CACHED_BYTES = 64_000_000
#: What a word takes besides its letters and ids.
ENTRY_BYTES = 200
#: Characters of the texts that are split before their new words are folded.
CHARS_AT_ONCE = 2_000_000
NO_TOKEN = np.iinfo(np.int64).max


class BytePairs:
    """A vocabulary with its merges, and the words encoded so far."""

    def __init__(self, vocabulary: bytes):
        ranks = ranks_of(vocabulary)
        self.pieces = {rank: token for token, rank in ranks.items()}
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        self.width = max(self.pieces) + 1
        pairs = {
            ranks[token[:i]] * self.width + ranks[token[i:]]: rank
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        }
        self.pairs = np.array(sorted(pairs), np.int64)
        self.joined = np.array([pairs[p] for p in self.pairs.tolist()], np.int64)
        self.words: dict[str, bytes] = {}
        self.cached = 0
        self.split = regex.compile(SPLIT_PATTERN).findall

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The token that each pair makes up, or NO_TOKEN."""
        if not len(self.pairs):
            return np.full(len(left), NO_TOKEN)
        pair = left * self.width + right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.joined[at], NO_TOKEN)

    def fold(self, words: Sequence[bytes]) -> list[bytes]:
        """The ids of each word, which isn't empty, as little-endian unsigned
        32-bit integers."""
        sizes = np.array([len(w) for w in words])
        tokens = self.bytes[np.frombuffer(b"".join(words), np.uint8)]
        word = np.repeat(np.arange(len(words)), sizes)
        done_tokens, done_words = [], []
        while len(tokens):
            rank = np.full(len(tokens), NO_TOKEN)
            inside = np.flatnonzero(word[1:] == word[:-1])
            rank[inside] = self._rank(tokens[inside], tokens[inside + 1])
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            least = np.repeat(np.minimum.reduceat(rank, starts), np.diff(starts, append=len(word)))
            done = least == NO_TOKEN
            done_tokens.append(tokens[done])
            done_words.append(word[done])
            joins = (rank == least) & ~done
            # Of overlapping pairs in a row, every other one is joined.
            place = np.arange(len(tokens))
            joins &= (place - np.maximum.accumulate(np.where(joins, -1, place))) % 2 == 1
            tokens = np.where(joins, rank, tokens)
            left = ~done & ~np.concatenate([[False], joins[:-1]])
            tokens, word = tokens[left], word[left]
        tokens, word = np.concatenate(done_tokens), np.concatenate(done_words)
        order = np.argsort(word, kind="stable")
        ids, ends = tokens[order].astype("<u4").tobytes(), 4 * np.cumsum(np.bincount(word, minlength=len(words)))
        return [ids[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        """The ids of each text, as little-endian unsigned 32-bit integers."""
        for some in _by_size(texts):
            split = [self.split(text) for text in some]
            if self.cached > CACHED_BYTES:
                self.words.clear()
                self.cached = 0
            if new := list(set().union(*split) - self.words.keys()):
                ids = self.fold([w.encode() for w in new])
                self.words.update(zip(new, ids))
                self.cached += ENTRY_BYTES * len(new) + sum(map(len, new)) + sum(map(len, ids))
            yield from (b"".join(map(self.words.__getitem__, words)) for words in split)

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.pieces.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def _by_size(texts: Iterable[str]) -> Iterator[list[str]]:
    some, size = [], 0
    for text in texts:
        some.append(text)
        size += len(text)
        if size >= CHARS_AT_ONCE:
            yield some
            some, size = [], 0
    if some:
        yield some


_kept: dict[int, BytePairs] = {}


def _byte_pairs(vocabulary: bytes) -> BytePairs:
    """The worker's encoder, kept from task to task."""
    key = hash(vocabulary)
    if key not in _kept:
        _kept.clear()
        _kept[key] = BytePairs(vocabulary)
    return _kept[key]


def encode_texts(
    docs: DataFrame, vocabulary_path: str, id_col: str = "doc_id", text_col: str = "text", decoded: bool = False
) -> DataFrame:
    """Per row: ``id_col`` and ``ids``, the text's token ids as little-endian
    unsigned 32-bit integers.  A NULL or empty text has none.

    With ``decoded``, also the bytes that the ids stand for: the same worker
    decodes what it has just encoded, with one copy of the vocabulary.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))

    @F.pandas_udf("ids binary, decoded binary")
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        pairs = _byte_pairs(vocabulary.value)
        for texts in batches:
            ids = list(pairs.encode(texts))
            back = map(pairs.decode, ids) if decoded else [None] * len(ids)
            yield pd.DataFrame({"ids": pd.Series(ids, dtype=object), "decoded": pd.Series(list(back), dtype=object)})

    rows = docs.select(id_col, encoded(F.coalesce(F.col(text_col), F.lit(""))).alias("_encoded"))
    return rows.select(id_col, "_encoded.ids", *(["_encoded.decoded"] if decoded else []))


def decode_ids(encoded: DataFrame, vocabulary_path: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """Per row: ``id_col`` and ``decoded``, the bytes that the ids stand for.
    NULL ids stand for no bytes; an unknown id is an error."""
    vocabulary = encoded.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))

    @F.pandas_udf("binary")
    def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        pairs = _byte_pairs(vocabulary.value)
        for ids in batches:
            yield pd.Series([pairs.decode(x or b"") for x in ids], dtype=object)

    return encoded.select("*", decoded(F.col(ids_col)).alias("decoded")).select(id_col, ids_col, "decoded")
