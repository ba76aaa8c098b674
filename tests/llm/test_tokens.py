"""Packing, byte-pair encoding and token counts against the public libraries."""

from __future__ import annotations

import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
import regex
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerlake.llm.byte_pairs import BytePairs, decode_ids, encode_texts
from ledgerlake.llm.packing import OpenSequences, cut_lengths, pack_documents, pack_pieces
from ledgerlake.llm.token_counts import PreTokenLengths, count_tokens
from ledgerlake.llm.vocabulary import SPLIT_PATTERN, byte_pair_encoder, read_vocabulary

SPECIAL = {"<|endoftext|>": 50256}


def random_texts(count: int) -> list[str]:
    draw = random.Random(3)
    letters = "abcdeöß  \n\t'sté12½_#$　 \x1c漢👍"
    return ["".join(draw.choice(letters) for _ in range(draw.randrange(50))) for _ in range(count)]


def test_packed_pieces_fill_sequences_without_gaps(odd_docs, vocabularies):
    capacity = 64
    rows = pack_documents(odd_docs, str(vocabularies / "byte_bpe_50k.tiktoken"), capacity, special_tokens=SPECIAL).collect()
    tokenizer = Tokenizer.from_file(str(vocabularies / "byte_bpe_50k.json"))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for doc in odd_docs.collect():
        ids = np.array(tokenizer.encode(doc.text or "", add_special_tokens=False).ids + [0], "<u4")
        own = sorted(pieces[doc.doc_id], key=lambda r: r.piece)
        assert [r.length for r in own] == cut_lengths(len(ids), capacity)
        for r in own:
            assert r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length].tobytes())
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= capacity


def test_packing_leaves_little_room(spark):
    lengths = [(i, int(n)) for i, n in enumerate(np.random.default_rng(5).integers(1, 2049, 5000))]
    rows = pack_pieces(spark.createDataFrame(lengths, "doc_id long, length long").coalesce(1), 2048, ("doc_id",))
    used = rows.select("sequence_id").distinct().count()
    assert used <= 1.05 * sum(n for _, n in lengths) / 2048


def test_a_piece_goes_where_the_squares_grow_least():
    sequences = OpenSequences(10)
    for length in (6, 6, 7):
        sequences.place(length)  # gaps 4, 4 and 3
    # A gap of 4 becomes 1 (squares 1 + 1 + 1); filling the 3 leaves 4 alone.
    assert sequences.place(3) == (1, 6)


def test_byte_pairs_agree_with_the_library(vocabularies):
    vocabulary = read_vocabulary(str(vocabularies / "byte_bpe_multi_50k.tiktoken"))
    library, pairs = byte_pair_encoder(vocabulary), BytePairs(vocabulary)
    texts = ["", "a" * 5000, "ab" * 999, "<|endoftext|>", *random_texts(3000)]
    for text, ids in zip(texts, pairs.encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text)
        assert pairs.decode(ids) == text.encode()


def test_encoding_round_trip_of_odd_rows(odd_docs, no_docs, vocabularies):
    path = str(vocabularies / "byte_bpe_multi_50k.tiktoken")
    decoded = decode_ids(encode_texts(odd_docs, path), path).join(odd_docs, "doc_id")
    assert decoded.where("decoded = cast(coalesce(text, '') as binary)").count() == odd_docs.count()
    assert decode_ids(encode_texts(no_docs, path), path).count() == 0
    at_once = encode_texts(odd_docs, path, decoded=True)
    assert at_once.exceptAll(decoded.select(at_once.columns)).count() == 0


def test_the_split_pattern_is_that_of_the_vocabularies(vocabularies):
    described = re.search(r'PATTERN = r"""(.+?)"""', (vocabularies / "README.md").read_text())[1]
    for text in ["", "it's  we'll\t\n x \u00bd", *random_texts(3000)]:
        assert regex.findall(SPLIT_PATTERN, text) == regex.findall(described, text)


def test_token_counts_agree_with_the_library(vocabularies):
    model = read_vocabulary(str(vocabularies / "piece_bpe_32k.model"))
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    lengths = PreTokenLengths(model, {}, limit=500)  # so small that it is emptied now and then
    assert lengths.additive
    for text in ["", " ", "a", " a", "a ", "a  b", "<s> </s>", *random_texts(3000)]:
        assert lengths.of(text) == len(library.encode(text)), text


@pytest.mark.parametrize("limit", [3, 4096])
def test_token_counts_of_odd_rows(odd_docs, no_docs, vocabularies, limit):
    path = str(vocabularies / "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    rows = {r.doc_id: r for r in count_tokens(odd_docs, path, limit).collect()}
    for doc in odd_docs.collect():
        text = doc.text or ""
        expected = len(library.encode(text))
        got = rows[doc.doc_id]
        assert (got.n_bytes, got.n_tokens, got.over_limit) == (len(text.encode()), expected, expected > limit)
    assert count_tokens(no_docs, path).agg(F.count("*")).first()[0] == 0
