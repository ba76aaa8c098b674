"""Periodic runs against a search of every stretch of words."""

from __future__ import annotations

import random

from ledgerlake.llm.periodic_runs import find_runs, runs_of_texts, without_repeats


def smallest_period(words: list) -> int:
    return next(q for q in range(1, len(words) + 1) if words[q:] == words[: len(words) - q])


def all_runs(words: list) -> list[tuple[int, int, int]]:
    found = set()
    for q in range(1, len(words) // 4 + 1):
        start = 0
        for at in range(q, len(words) + 1):
            if at == len(words) or words[at] != words[at - q]:
                length = at - start
                if length >= max(6, 4 * q) and smallest_period(words[start:at]) == q:
                    found.add((start, length, q))
                start = at - q + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def made_up_texts(count: int) -> list[list[bytes]]:
    draw, texts = random.Random(7), []
    for _ in range(count):
        letters = [b"a", b"b", b"c"][: draw.randrange(1, 4)]
        words: list[bytes] = []
        while len(words) < draw.randrange(1, 90):
            part = [draw.choice(letters) for _ in range(draw.randrange(1, 9))]
            words += part * draw.randrange(1, 8) + part[: draw.randrange(len(part))]
        texts.append(words)
    return texts


def test_runs_equal_a_search_of_all_stretches():
    texts = [[], [b"x"], [b"x"] * 5, [b"x"] * 6, [b"x"] * 5000, *made_up_texts(1500)]
    texts += texts[-3:]
    for words, runs in zip(texts, runs_of_texts(texts), strict=True):
        assert runs == all_runs(words), words


def test_long_texts_of_few_passages():
    draw = random.Random(1)
    passage = [b"%d" % i for i in range(30)]
    # The same passage after ever other words, and a stretch that repeats it.
    words = [w for i in range(200) for w in (*passage[: draw.randrange(5, 30)], b"w%d" % i)] + passage * 9
    assert runs_of_texts([words]) == [all_runs(words)]


def test_collapsed_text_keeps_the_first_period():
    words = b"so a b a b a b a b a end".split()
    assert without_repeats(words, all_runs(words)) == b"so a b end".split()


def test_runs_of_odd_rows(odd_docs, no_docs):
    found = {r.doc_id: r for r in find_runs(odd_docs).collect()}
    docs = odd_docs.collect()
    assert len(found) == len(docs)
    runs_of = {text: all_runs((text or "").encode().split()) for text in {doc.text for doc in docs}}
    for doc in docs:
        words, runs = (doc.text or "").encode().split(), runs_of[doc.text]
        got = found[doc.doc_id]
        assert [tuple(r) for r in got.runs] == runs
        assert got.collapsed.encode() == b" ".join(without_repeats(words, runs))
    assert find_runs(no_docs).count() == 0
