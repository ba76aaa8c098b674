"""Connected components of a graph given by its links.

Each round rewires the links in two steps: every node hands its larger
neighbours to the smallest node it knows, then every node points itself and
its smaller neighbours there.  Components collapse into stars around their
smallest node in a number of rounds that grows with the logarithm of their
size, so long chains need few rounds.  Rounds go on until no link changes.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _toward_smallest(pairs: DataFrame, larger_only: bool) -> DataFrame:
    """Links from the neighbours ``b`` of every node ``a`` to the smallest of
    them and ``a``."""
    smallest = pairs.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
    joined = pairs.join(smallest, "a")
    moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")) if larger_only else (
        joined.select(F.col("b").alias("a"), F.col("m").alias("b")).union(smallest.select("a", F.col("m").alias("b")))
    )
    return moved.where("a > b").distinct()


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected with, for
    every node that has a link to another one.

    Each round's links are checkpointed to the shared folder of the session,
    which cuts the lineage and survives lost executors.
    """
    pairs = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct().checkpoint()
    before = None
    while True:
        both = pairs.union(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        pairs = _toward_smallest(_toward_smallest(both, larger_only=True), larger_only=False).checkpoint()
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    stars = pairs.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.union(pairs.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def local_components(linked: np.ndarray) -> np.ndarray:
    """For a symmetric matrix of links: each member's smallest connected one."""
    label = np.arange(len(linked))
    while True:
        new = np.where(linked, label[None, :], len(label)).min(axis=1)
        new = np.minimum(new, label)
        new = new[new]
        if (new == label).all():
            return label
        label = new
