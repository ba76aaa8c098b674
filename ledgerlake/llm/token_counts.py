"""Token counts of documents under a sentence-piece model.

Texts are split at single spaces into pre-tokens, whose counts add up to the
count of the text because no piece of the model spans the border between a
character and a following space.  Lengths are looked up in two tiers, both
on the map side, so no pre-token is ever shuffled:

* a table of frequent pre-tokens and their lengths, built from a bounded
  sample and broadcast; its size has a fixed limit;
* a cache in each Python worker, which encodes what the table lacks and is
  emptied when it reaches its own limit.

The sample only decides which lengths are at hand at once; every text is
counted whole.  A text with runs of spaces, where pre-tokens are not
independent, is encoded as a whole.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.vocabulary import read_vocabulary

SAMPLE_DOCUMENTS = 2_000
FREQUENT_PRE_TOKENS = 50_000
CACHED_PRE_TOKENS = 1_000_000


@lru_cache(maxsize=2)
def _processor(model: bytes) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=model)


class PreTokenLengths(dict):
    """Pre-token to token count; encodes what it doesn't hold."""

    def __init__(self, model: bytes, frequent: dict[str, int], limit: int = CACHED_PRE_TOKENS):
        super().__init__(frequent)
        self.processor, self.frequent, self.limit = _processor(model), frequent, limit
        # The model puts a space before every text, so a pre-token encoded
        # alone gets the space that precedes it in its text.
        self.additive = not any(
            "▁" in self.processor.id_to_piece(i).lstrip("▁") for i in range(self.processor.get_piece_size())
        ) and self.processor.encode(["a", "a a", "a a a"], num_threads=1) == [
            self.processor.encode("a") * n for n in (1, 2, 3)
        ]

    def __missing__(self, pre_token: str) -> int:
        if len(self) >= self.limit:
            self.clear()
            self.update(self.frequent)
        n = self[pre_token] = len(self.processor.encode(pre_token))
        return n

    def of(self, text: str) -> int:
        if not self.additive or "  " in text or text[:1] == " " or text[-1:] == " ":
            return len(self.processor.encode(text))
        return sum(map(self.__getitem__, text.split(" "))) if text else 0


#: The worker's lengths, by model and table, kept from task to task.
_kept: dict[tuple[int, int], PreTokenLengths] = {}


def _lengths(model: bytes, frequent: dict[str, int]) -> PreTokenLengths:
    key = (hash(model), hash(frozenset(frequent)))
    if key not in _kept:
        _kept.clear()
        _kept[key] = PreTokenLengths(model, frequent)
    return _kept[key]


def frequent_pre_tokens(
    docs: DataFrame, text_col: str = "text", sample: int = SAMPLE_DOCUMENTS, most: int = FREQUENT_PRE_TOKENS
) -> list[str]:
    """The most frequent pre-tokens among the first ``sample`` documents that
    Spark reads, at most ``most``.  Only a hint for speed."""
    seen: Counter[str] = Counter()
    for (text,) in docs.select(text_col).where(F.col(text_col).isNotNull()).limit(sample).collect():
        seen.update(text.split(" "))
    return [pre_token for pre_token, _ in seen.most_common(most)]


def count_tokens(
    docs: DataFrame, model_path: str, limit: int = 4096, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Per row: ``id_col``, ``n_bytes`` (of the text in UTF-8), ``n_tokens``
    (without begin and end tokens) and ``over_limit`` (``n_tokens`` above
    ``limit``).  A NULL text counts as empty, with no token; repeated rows
    are each counted."""
    context, model = docs.sparkSession.sparkContext, read_vocabulary(model_path)
    own = PreTokenLengths(model, {})
    table = context.broadcast({p: own[p] for p in frequent_pre_tokens(docs, text_col)})
    shared_model = context.broadcast(model)

    @F.pandas_udf("long")
    def n_tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        lengths = _lengths(shared_model.value, table.value)
        for texts in batches:
            yield texts.map(lengths.of)

    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(
        F.col(id_col), F.octet_length(text).cast("long").alias("n_bytes"), n_tokens(text).alias("n_tokens")
    ).withColumn("over_limit", F.col("n_tokens") > limit)
