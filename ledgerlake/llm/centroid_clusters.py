"""Clusters of vectors by k-means in whole numbers, pruned by a pivot table.

Components are turned into integers, so every sum and distance is exact and
the clusters don't depend on how rows are spread over tasks.

The distance of every vector to a few fixed pivots is computed once and stored
beside it.  By the triangle inequality, the distances of a vector and of a
centroid to the same pivot differ by at most the distance between the two.  So
each round compares a vector in full only with those centroids that no pivot
rules out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.plans.workspace import new_run_root

PIVOTS = 8
#: Integer components lie below this size, so that squared distances fit 64 bits.
COMPONENT_LIMIT = 2**27
#: Share of a distance by which rounding may falsify a bound, generously.
ROUNDING = 1e-9


def squared_distances(vectors: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Exact squared distance of each vector to one other vector."""
    apart = vectors - other
    return np.einsum("ij,ij->i", apart, apart)


def choose_pivots(centroids: np.ndarray, count: int) -> np.ndarray:
    """Of the first centroids, the first one and then always the one farthest,
    in sum, from the pivots so far."""
    chosen, total = [0], np.zeros(len(centroids))
    while len(chosen) < min(count, len(centroids)):
        total += np.sqrt(squared_distances(centroids, centroids[chosen[-1]]))
        total[chosen] = -1
        chosen.append(int(total.argmax()))
    return centroids[chosen]


def distances_to_pivots(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(np.stack([squared_distances(vectors, p) for p in pivots], axis=1))


def nearest_centroids(
    vectors: np.ndarray, from_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The number of each vector's nearest centroid (the smallest of equally
    near ones) and its exact squared distance."""
    centroids_from_pivots = distances_to_pivots(centroids, pivots)
    at_least = np.zeros((len(vectors), len(centroids)))
    for of_vectors, of_centroids in zip(from_pivots.T, centroids_from_pivots.T):
        np.maximum(at_least, np.abs(of_vectors[:, None] - of_centroids[None, :]), out=at_least)
    at_least -= ROUNDING * (1 + from_pivots.max(axis=1, initial=0))[:, None]
    first = at_least.argmin(axis=1)
    nearest, distance = first.copy(), np.zeros(len(vectors), np.int64)
    for number, centroid in enumerate(centroids):
        rows = np.flatnonzero(first == number)
        distance[rows] = squared_distances(vectors[rows], centroid)
    reach = np.sqrt(distance)
    for number, centroid in enumerate(centroids):
        rows = np.flatnonzero((at_least[:, number] <= reach) & (first != number))
        found = squared_distances(vectors[rows], centroid)
        nearer = (found < distance[rows]) | ((found == distance[rows]) & (number < nearest[rows]))
        rows, found = rows[nearer], found[nearer]
        nearest[rows], distance[rows], reach[rows] = number, found, np.sqrt(found)
    return nearest, distance


# ---------------------------------------------------------------------------
# The stored table of vectors and their distances to the pivots
# ---------------------------------------------------------------------------


def integer_vectors(vectors: DataFrame, id_col: str, vector_col: str, dimensions: int, scale: int) -> DataFrame:
    """``id`` and ``vector``, each component x as floor(scale * x), of the rows
    with exactly ``dimensions`` components, none of them NULL, NaN or infinite."""
    whole = F.forall(vector_col, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    kept = vectors.where((F.size(vector_col) == dimensions) & whole)
    scaled = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("int"))
    return kept.select(F.col(id_col).alias("id"), scaled.alias("vector"))


def _packed(rows: np.ndarray) -> pa.Array:
    width = rows.shape[1] * rows.itemsize
    fixed = pa.FixedSizeBinaryArray.from_buffers(pa.binary(width), len(rows), [None, pa.py_buffer(rows.tobytes())])
    return fixed.cast(pa.binary())


def _unpacked(column: pa.Array, kind: type, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(-1, width)


def _with_pivots(vectors: DataFrame, dimensions: int, pivots: np.ndarray) -> DataFrame:
    """``id``, ``vector`` and ``from_pivots``, the last two as packed numbers."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column(1).flatten().to_numpy().reshape(-1, dimensions)
            if np.abs(rows.astype(np.int64)).max(initial=0) >= COMPONENT_LIMIT:
                raise ValueError(f"a scaled component is not below {COMPONENT_LIMIT}: use a smaller scale")
            measured = distances_to_pivots(rows.astype(np.int64), pivots)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), _packed(rows), _packed(measured)], ["id", "vector", "from_pivots"]
            )

    kind = vectors.schema["id"].dataType.simpleString()
    return vectors.mapInArrow(measure, f"id {kind}, vector binary, from_pivots binary")


def _assigner(centroids: np.ndarray, pivots: np.ndarray) -> Callable:
    def assign(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        vectors = _unpacked(batch.column("vector"), np.int32, centroids.shape[1]).astype(np.int64)
        from_pivots = _unpacked(batch.column("from_pivots"), np.float64, len(pivots))
        return vectors, *nearest_centroids(vectors, from_pivots, centroids, pivots)

    return assign


def _moved(table: DataFrame, centroids: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Every centroid as the rounded-down mean of the vectors nearest to it.

    A task returns one sum for each centroid and component, however many
    vectors it reads."""
    assign, (count, width) = _assigner(centroids, pivots), centroids.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((count, width + 1), np.int64)
        for batch in batches:
            vectors, nearest, _ = assign(batch)
            for number in np.unique(nearest):
                members = vectors[nearest == number]
                totals[number] += [*members.sum(axis=0), len(members)]
        some = np.flatnonzero(totals[:, width])
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.repeat(some, width + 1), pa.int32()),
                pa.array(np.tile(np.arange(width + 1), len(some)), pa.int32()),
                pa.array(totals[some].ravel(), pa.int64()),
            ],
            ["cluster", "place", "total"],
        )

    totals = table.mapInArrow(add_up, "cluster int, place int, total long")
    sums = np.zeros((count, width + 1), object)
    for row in totals.groupBy("cluster", "place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect():
        sums[row.cluster, row.place] = int(row.total)
    return np.array([[s // n for s in own] if n else old.tolist() for old, (*own, n) in zip(centroids, sums)], np.int64)


def cluster_vectors(
    vectors: DataFrame,
    clusters: int = 40,
    rounds: int = 5,
    dimensions: int = 64,
    scale: int = 256,
    seed: str = "2",
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Per vector: ``id_col``, ``cluster``, ``distance`` (squared, to the
    cluster's centroid), ``cluster_inertia`` and ``inertia`` (the distances
    summed over its cluster and over all) and ``centroid`` (its components).

    The centroids start as the vectors whose ids, after ``seed:``, have the
    smallest SHA-256; rows without an id never start one, and of rows with equal
    ids the one with the smaller vector comes first.  Fewer vectors than
    ``clusters`` give fewer clusters.  A centroid that no vector is nearest to
    stays where it is.  Rows whose vector is NULL, has another number of
    components or one that isn't finite are left out.  Repeated rows count as
    often as they occur; no rows give no rows.

    The vectors and their distances to the pivots are stored once in the
    session's shared folder, and each round reads that table.
    """
    spark, folder = vectors.sparkSession, new_run_root(vectors.sparkSession, "vector-clusters")
    whole = integer_vectors(vectors, id_col, vector_col, dimensions, scale)
    by_hash = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")).cast("binary"), 256)
    first = whole.where("id IS NOT NULL").orderBy(by_hash, "vector").limit(clusters).collect()
    centroids = np.array([row.vector for row in first], np.int64).reshape(-1, dimensions)
    if not first:
        kind = vectors.schema[id_col].dataType.simpleString()
        return spark.createDataFrame(
            [], f"{id_col} {kind}, cluster int, distance long, cluster_inertia long, inertia long, centroid array<int>"
        )
    pivots = choose_pivots(centroids, PIVOTS)
    _with_pivots(whole, dimensions, pivots).write.parquet(f"{folder}/pivots")
    table = spark.read.parquet(f"{folder}/pivots")
    for _ in range(rounds):
        centroids = _moved(table, centroids, pivots)

    assign = _assigner(centroids, pivots)

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, nearest, distance = assign(batch)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(nearest, pa.int32()), pa.array(distance)], ["id", "cluster", "distance"]
            )

    kind = table.schema["id"].dataType.simpleString()
    table.mapInArrow(assigned, f"id {kind}, cluster int, distance long").write.parquet(f"{folder}/clusters")
    found = spark.read.parquet(f"{folder}/clusters")
    inertia = {row.cluster: row.total for row in found.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    described = spark.createDataFrame(
        [(n, own, sum(inertia.values()), centroids[n].tolist()) for n, own in inertia.items()],
        "cluster int, cluster_inertia long, inertia long, centroid array<int>",
    )
    return found.join(F.broadcast(described), "cluster").select(
        F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid"
    )
