"""Vocabulary files of public tokenizers, as encoders inside Spark tasks.

A vocabulary is a file of fixed size (under a few MB).  The Spark driver
reads it once and broadcasts its bytes, so executors need no copy on their
own disks; each Python worker builds its encoder once and keeps it for all
later tasks.
"""

from __future__ import annotations

import base64
from collections.abc import Mapping
from functools import lru_cache
from pathlib import Path

import tiktoken

# Splits text into pre-tokens: English contractions, then letters, digits or
# other characters with at most one leading space, then white space.  The
# possessive quantifiers only save time; they match the same pieces.
SPLIT_PATTERN = (
    r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"
)


def read_vocabulary(path: str) -> bytes:
    return Path(path).read_bytes()


def ranks_of(vocabulary: bytes) -> dict[bytes, int]:
    """Token bytes to rank, from lines of base64 token and rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}


@lru_cache(maxsize=4)
def _encoder(vocabulary: bytes, special: tuple[tuple[str, int], ...]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks_of(vocabulary), special_tokens=dict(special)
    )


def byte_pair_encoder(vocabulary: bytes, special_tokens: Mapping[str, int] | None = None) -> tiktoken.Encoding:
    """The worker's encoder for a rank file; built on first use."""
    return _encoder(vocabulary, tuple(sorted((special_tokens or {}).items())))
