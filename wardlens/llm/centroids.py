"""Clustering of embedding vectors by k-means in whole numbers, sped up by a table of pivot distances.

Every vector's distances to a few fixed pivots are computed and stored once.  For a centroid, the largest
difference between its own pivot distances and a vector's is a lower bound of their distance, so most
centroids are ruled out from that table; only those left get an exact distance.  All results are exact
and don't depend on the pivots.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.llm.common import stored

PIVOTS = 12
# Vectors, those with the smallest hashes, among which the pivots are chosen.
PIVOT_CANDIDATES = 2048
# Components beyond this after scaling could give squared distances too large for a long.
LARGEST_COMPONENT = 1 << 26


def whole_vectors(vectors: DataFrame, vector_column: str, dimensions: int, scale: float) -> DataFrame:
    """``vectors`` with components ``floor(scale * x)`` in ``_vector``, without those that can't be used.

    Left out are vectors that are null, have another number of components, or have one that is null, not
    finite or beyond ``LARGEST_COMPONENT`` after scaling.
    """
    scaled = F.transform(vector_column, lambda x: x.cast("double") * F.lit(float(scale)))
    fits = F.forall("_scaled", lambda x: F.coalesce(F.abs(x) < LARGEST_COMPONENT, F.lit(False)))
    return (
        vectors.withColumn("_scaled", scaled).where((F.size("_scaled") == dimensions) & fits)
        .withColumn("_vector", F.transform("_scaled", lambda x: F.floor(x).cast("int"))).drop("_scaled")
    )


def spread_out(vectors: np.ndarray, n: int) -> np.ndarray:
    """Up to ``n`` of ``vectors``, each the farthest from those chosen before it."""
    chosen = vectors[:1]
    nearest = squared_distances(vectors, vectors[0])
    while len(chosen) < n and nearest.max(initial=0) > 0:
        chosen = np.concatenate([chosen, vectors[[nearest.argmax()]]])
        nearest = np.minimum(nearest, squared_distances(vectors, chosen[-1]))
    return chosen


def squared_distances(vectors: np.ndarray, point: np.ndarray) -> np.ndarray:
    gap = vectors - point
    return np.einsum("ij,ij->i", gap, gap)


def nearest_centroids(vectors: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray, centroid_to_pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of each vector's nearest centroid, the smallest of equally near ones, and the squared distance.

    ``vectors`` and ``centroids`` are whole numbers; the other two hold their distances to the pivots.
    """
    bound = np.zeros((len(vectors), len(centroids)))
    for pivot in range(to_pivots.shape[1]):
        np.maximum(bound, np.abs(to_pivots[:, pivot, None] - centroid_to_pivots[None, :, pivot]), out=bound)
    # Square roots are rounded, so a bound counts only where it is clearly larger.
    bound = (np.maximum(bound * (1 - 1e-9) - 1e-6, 0)) ** 2
    best = bound.argmin(axis=1)
    distance = np.empty(len(vectors), dtype=np.int64)
    for number, centroid in enumerate(centroids):
        rows = np.flatnonzero(best == number)
        distance[rows] = squared_distances(vectors[rows], centroid)
    first = best.copy()
    for number, centroid in enumerate(centroids):
        rows = np.flatnonzero((bound[:, number] <= distance) & (first != number))
        exact = squared_distances(vectors[rows], centroid)
        nearer = (exact < distance[rows]) | ((exact == distance[rows]) & (number < best[rows]))
        best[rows[nearer]], distance[rows[nearer]] = number, exact[nearer]
    return best, distance


def _matrix(column: pa.Array, kind) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(kind)


def _pivot_distances(pivots: np.ndarray):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _matrix(batch["_vector"], np.int64)
            table = np.sqrt(np.stack([squared_distances(vectors, p) for p in pivots], axis=1).astype(float))
            yield batch.append_column("_to_pivots", pa.FixedSizeListArray.from_arrays(table.ravel(), len(pivots)).cast(pa.list_(pa.float64())))
    return rows


def _assign(centroids: np.ndarray, pivots: np.ndarray, sums: bool):
    """Each vector's cluster and distance, or with ``sums`` only the sums of each cluster's components."""
    to_pivots = np.sqrt(np.stack([squared_distances(centroids, p) for p in pivots], axis=1).astype(float))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _matrix(batch["_vector"], np.int64)
            best, distance = nearest_centroids(vectors, _matrix(batch["_to_pivots"], float), centroids, to_pivots)
            if not sums:
                kept = batch.drop_columns(["_vector", "_to_pivots"])
                yield kept.append_column("cluster", pa.array(best, pa.int32())).append_column("distance", pa.array(distance))
                continue
            present = np.unique(best)
            totals = [vectors[best == number].sum(axis=0) for number in present]
            yield pa.RecordBatch.from_arrays(
                [pa.array(present, pa.int32()), pa.array(np.bincount(best)[present], pa.int64()), pa.array(totals, pa.list_(pa.int64()))],
                ["cluster", "n", "total"])
    return rows


def moved_centroids(table: DataFrame, centroids: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Componentwise ``floor(sum / count)`` of each centroid's vectors; a centroid without vectors stays.

    Each batch of vectors is summed where it lies; the driver gets one row per cluster and component.
    """
    sums = table.select("_vector", "_to_pivots").mapInArrow(_assign(centroids, pivots, True), "cluster int, n long, total array<long>")
    totals = (
        sums.select("cluster", "n", F.posexplode("total").alias("component", "part"))
        .groupBy("cluster", "component").agg(F.sum("n").alias("n"), F.sum(F.col("part").cast("decimal(38,0)")).alias("total"))
    )
    moved = centroids.copy()
    for row in totals.collect():
        moved[row.cluster, row.component] = int(row.total) // row.n
    return moved


def cluster_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", clusters: int = 16,
                    rounds: int = 3, dimensions: int = 64, scale: float = 64.0, seed: int = 1) -> DataFrame:
    """Each usable vector's id, ``cluster`` (int), squared ``distance`` (long) and final ``centroid`` (array of long).

    Vectors are turned into whole numbers first (see ``whole_vectors``).  The first centroids are the
    ``clusters`` vectors with the smallest SHA-256 of ``<seed>:<id>``, in that order; equal ids are ordered by
    their components, and a null id counts as empty.  Each round assigns all vectors and moves the centroids;
    then all are assigned once more.  Of equally near centroids the first counts.  Repeated rows each count.
    With fewer vectors than ``clusters`` there are as many clusters as vectors, and none for an empty table.
    """
    usable = whole_vectors(vectors.select(F.col(id_column).alias("_id"), F.col(vector_column).alias("_raw")), "_raw", dimensions, scale).drop("_raw")
    hashed = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("_id").cast("string"), F.lit(""))), 256)
    first = usable.select(hashed.alias("_hash"), "_vector").orderBy("_hash", "_vector").limit(max(PIVOT_CANDIDATES, clusters)).collect()
    start = np.array([row["_vector"] for row in first], dtype=np.int64).reshape(-1, dimensions)
    kind = usable.schema["_id"].dataType.simpleString()
    if not len(start):
        return usable.select(F.col("_id").alias(id_column), F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance"),
                             F.col("_vector").cast("array<long>").alias("centroid"))
    centroids, pivots = start[:clusters], spread_out(start, PIVOTS)
    table = stored(usable.mapInArrow(_pivot_distances(pivots), f"_id {kind}, _vector array<int>, _to_pivots array<double>"), "centroids")
    for _ in range(rounds):
        centroids = moved_centroids(table, centroids, pivots)
    assigned = table.mapInArrow(_assign(centroids, pivots, False), f"_id {kind}, cluster int, distance long")
    final = table.sparkSession.createDataFrame([(i, c.tolist()) for i, c in enumerate(centroids)], "cluster int, centroid array<long>")
    return assigned.join(F.broadcast(final), "cluster").select(F.col("_id").alias(id_column), "cluster", "distance", "centroid")
