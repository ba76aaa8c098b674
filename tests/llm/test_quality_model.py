"""The additive quality model on held-out rows and on odd ones."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlake.llm.quality_model import MEASURES, fit_additive_model, fit_quality_model, measure, pair_tree, score_quality


def test_measures_of_a_text():
    got = dict(zip(MEASURES, measure("One two two, 12 É$\nOne two two, 12 É$\n\n")))
    assert got["words"] == 10 and got["words_per_line"] == 5 and got["repeated_lines"] == 0.5
    assert got["upper_case"] == pytest.approx(4 / 28) and got["symbols"] == pytest.approx(2 / 28)
    assert got["digits"] == pytest.approx(4 / 28) and got["punctuation"] == pytest.approx(2 / 28)
    assert got["letters_per_word"] == 2 and got["equal_neighbours"] == 0 and got["distinct_words"] == 0.5


def test_tables_learn_single_measures_and_a_pair():
    numbers = np.random.default_rng(3)
    rows = numbers.random((6000, 4))
    # Label 1 above a step in one measure, if two others are on the same side.
    labels = ((rows[:, 0] > 0.3) & ((rows[:, 1] > 0.5) == (rows[:, 2] > 0.5))).astype(float)
    model = fit_additive_model(rows[:4000], labels[:4000])
    assert (1, 2) in model.pair_tables
    right = (model.score(rows[4000:]) > 0.5) == labels[4000:]
    assert right.mean() > 0.95  # a sum over single measures gets about 0.65


def test_pair_tree_is_the_best_of_all_cuts():
    numbers = np.random.default_rng(5)
    g, w = numbers.normal(size=(8, 8)), numbers.random((8, 8))
    score = lambda x, y: x.sum() ** 2 / (y.sum() + 5)
    cuts = [
        sum(score(g[r, c], w[r, c]) for r in (slice(a), slice(a, 8)) for c in (slice(b), slice(b, 8))) - score(g, w)
        for a in range(1, 8)
        for b in range(1, 8)
    ]
    assert pair_tree(g, w)[0] == pytest.approx(max(cuts))


def test_held_out_documents(spark):
    draw = random.Random(9)
    rows = []
    for i in range(900):
        words = [draw.choice("abcdefgh") * draw.randrange(1, 8) for _ in range(draw.randrange(5, 200))]
        good = draw.random() < 0.7
        rows.append((i, " ".join(words if good else [w for w in words[:20] for _ in range(5)]), int(good)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = fit_quality_model(docs, docs.where("doc_id < 600"))
    scored = score_quality(docs.where("doc_id >= 600").drop("quality"), model).join(docs, "doc_id")
    assert scored.where("predicted = quality").count() > 290
    assert scored.where("score < 0 or score > 1 or predicted != cast(score >= 0.3 as int)").count() == 0


def test_odd_rows(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(0, 1), (1, 0), (3, 1), (3, 1), (5, None), (6, 7), (7, 0), (99, 1), (None, 1)], "doc_id long, quality int")
    model = fit_quality_model(odd_docs, labels)
    assert score_quality(odd_docs, model).where("score between 0 and 1").count() == odd_docs.count()
    assert score_quality(no_docs, model).count() == 0
    unlabelled = score_quality(odd_docs, fit_quality_model(odd_docs, labels.where("false")))
    assert unlabelled.agg(F.min("score"), F.max("score")).first() == (0.5, 0.5)
