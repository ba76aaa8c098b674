"""Packing documents into training sequences of a fixed token length.

Documents become token ids, each closed by an end id.  A document longer
than a sequence is cut into whole sequences, the shorter rest in front.
The pieces are then packed by the sum-of-squares rule: of all open
sequences with room, a piece goes where the squared counts of open sequences
per remaining gap sum to the least afterwards, which keeps the gaps varied
so that later pieces find a close fit.  A new sequence is opened only if no
open one has room.

Only the small piece rows are shuffled, never texts or ids.  They are dealt
out by hash, so each task packs a fair mix of lengths by itself, longest
first, and leaves only its last few sequences partly filled.  A task keeps
one number per open sequence.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from ledgerlake.llm.vocabulary import byte_pair_encoder, read_vocabulary

NOTHING_FITS = np.iinfo(np.int64).max


def cut_lengths(n_ids: int, capacity: int) -> list[int]:
    """Lengths of a document's pieces: whole sequences after a shorter rest."""
    whole, rest = divmod(n_ids, capacity)
    return [rest] * (rest > 0) + [capacity] * whole


def token_pieces(
    docs: DataFrame,
    vocabulary_path: str,
    capacity: int = 2048,
    end_id: int = 0,
    special_tokens: Mapping[str, int] | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per piece of each document: ``id_col``, ``piece`` (from 0),
    ``start`` (ids before it), ``length`` and ``ids_crc32`` (of the ids as
    little-endian unsigned 32-bit integers).

    A NULL or empty text is one piece holding only the end id.  Repeated rows
    are packed as often as they occur.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))
    special = dict(special_tokens or {})

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_pair_encoder(vocabulary.value, special)
        for batch in batches:
            row, piece, start, length, crc = [], [], [], [], []
            for i, text in enumerate(batch.column(1)):
                ids = encoder.encode_to_numpy(text.as_py() or "", allowed_special="all")
                data = np.append(ids, end_id).astype("<u4").tobytes()
                at = 0
                for k, n in enumerate(cut_lengths(len(data) // 4, capacity)):
                    row.append(i)
                    piece.append(k)
                    start.append(at)
                    length.append(n)
                    crc.append(zlib.crc32(data[4 * at : 4 * (at + n)]))
                    at += n
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(row, pa.int64())),
                    pa.array(piece, pa.int32()),
                    *(pa.array(x, pa.int64()) for x in (start, length, crc)),
                ],
                names=[id_col, "piece", "start", "length", "ids_crc32"],
            )

    schema = StructType(
        [
            StructField(id_col, docs.schema[id_col].dataType),
            StructField("piece", IntegerType()),
            *(StructField(c, LongType()) for c in ("start", "length", "ids_crc32")),
        ]
    )
    return docs.select(id_col, text_col).mapInArrow(cut, schema)


class OpenSequences:
    """The open sequences of one task, by their remaining gap."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.count = np.zeros(capacity + 1, np.int64)
        self.members: dict[int, list[int]] = {}
        self.opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Puts a piece somewhere: (sequence, offset in it)."""
        gap = self._best_gap(length)
        if gap == self.capacity:
            sequence, self.opened = self.opened, self.opened + 1
        else:
            sequence = self.members[gap].pop()
            self.count[gap] -= 1
        if rest := gap - length:
            self.members.setdefault(rest, []).append(sequence)
            self.count[rest] += 1
        return sequence, self.capacity - gap

    def _best_gap(self, length: int) -> int:
        """The gap whose use leaves the least sum of squares; the capacity
        itself stands for a new sequence.  Equal sums: the smallest gap."""
        old = self.count[length : self.capacity]
        if not old.any():
            return self.capacity
        new = self.count[: len(old)]
        change = 2 * (new - old) + 2
        change[0] = 1 - 2 * old[0]  # a full sequence is no longer open
        change[old == 0] = NOTHING_FITS
        return length + int(change.argmin())


def pack_pieces(pieces: DataFrame, capacity: int = 2048, keys: tuple[str, ...] = ("doc_id", "piece")) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to rows that have a ``length`` of 1
    to ``capacity``.  ``keys`` name the columns that tell pieces apart; they
    deal the pieces out to tasks and order equal lengths, so that a repeated
    task packs alike.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences, first = OpenSequences(capacity), TaskContext.get().partitionId() << 40
        for batch in batches:
            lengths = batch.column("length").to_pylist()
            placed = np.array([sequences.place(n) for n in lengths], np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(first + placed[:, 0]), pa.array(placed[:, 1])],
                names=[*batch.schema.names, "sequence_id", "offset"],
            )

    schema = StructType([*pieces.schema, StructField("sequence_id", LongType()), StructField("offset", LongType())])
    dealt = pieces.repartition(*keys).sortWithinPartitions(F.desc("length"), *keys)
    return dealt.mapInArrow(pack, schema)


def pack_documents(
    docs: DataFrame,
    vocabulary_path: str,
    capacity: int = 2048,
    end_id: int = 0,
    special_tokens: Mapping[str, int] | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Every document's pieces with their places in the packed sequences:
    the columns of ``token_pieces``, ``sequence_id`` and ``offset``."""
    pieces = token_pieces(docs, vocabulary_path, capacity, end_id, special_tokens, id_col, text_col)
    return pack_pieces(pieces, capacity, (id_col, "piece"))
