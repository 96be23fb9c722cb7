"""k-means on integer vectors, exact, with centroids ruled out by stored distances to fixed pivots.

Each vector's distances to a few pivots are computed once and kept in a table. By
the triangle inequality, the difference between a vector's and a centroid's
distance to a pivot is a lower bound of the distance between the two. In every
round, only centroids that these bounds leave open are compared with the
vector itself, in integers. The bounds save work and never change a result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cyclewise.llm.storage import written

CLUSTERS = 40
ROUNDS = 5
DIMENSIONS = 64
SCALE = 256
#: Components beyond this would let a squared distance outgrow 64 bits.
LARGEST = float(1 << 18)
PIVOTS = 12
#: Pivots are chosen among this many vectors.
PIVOT_SAMPLE = 512
_ROWS = 4096
_SLACK = 1e-9


def to_integers(column: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Vectors as rows of ``floor(SCALE * x)``."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(values * SCALE).astype(np.int64).reshape(-1, dimensions)


def distances(vectors: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Distance of every vector to every point, as doubles."""
    return np.sqrt(np.column_stack([((vectors - p) ** 2).sum(axis=1) for p in points]).astype(float))


def spread_out(vectors: np.ndarray, count: int = PIVOTS) -> np.ndarray:
    """Choose pivots one by one, each as far as possible from those before."""
    chosen = [int(np.argmax(((vectors - vectors.mean(axis=0)) ** 2).sum(axis=1)))]
    nearest = distances(vectors, vectors[chosen])[:, 0]
    while len(chosen) < min(count, len(vectors)):
        chosen.append(int(np.argmax(nearest)))
        nearest = np.minimum(nearest, distances(vectors, vectors[chosen[-1:]])[:, 0])
    return vectors[chosen]


def nearest_centroids(vectors: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray,
                      centroids_to_pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest centroid of each vector, ties to the smaller number, and the exact squared distance."""
    bound = np.zeros((len(vectors), len(centroids)))
    for pivot in range(to_pivots.shape[1]):
        np.maximum(bound, np.abs(to_pivots[:, pivot, None] - centroids_to_pivots[:, pivot]), out=bound)
    cluster = bound.argmin(axis=1)
    best = ((vectors - centroids[cluster]) ** 2).sum(axis=1)
    guess = cluster.copy()
    # Rounding can lift a bound above the true distance by a tiny part of the distances it came from.
    bound = np.maximum(bound - _SLACK * (1 + to_pivots.max(axis=1, keepdims=True) + centroids_to_pivots.max()), 0) ** 2
    for number, centroid in enumerate(centroids):
        rows = np.flatnonzero((bound[:, number] <= best) & (guess != number))
        distance = ((vectors[rows] - centroid) ** 2).sum(axis=1)
        better = (distance < best[rows]) | ((distance == best[rows]) & (number < cluster[rows]))
        best[rows[better]], cluster[rows[better]] = distance[better], number
    return cluster, best


def cluster_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", clusters: int = CLUSTERS,
                    rounds: int = ROUNDS, dimensions: int = DIMENSIONS, seed: int = 2) -> DataFrame:
    """Assign every vector to one of ``clusters`` centroids after ``rounds`` rounds of k-means in exact integers.

    Components become ``floor(SCALE * x)``. The first centroids are the vectors
    with the smallest SHA-256 of ``<seed>:<key>``. Each round assigns all vectors, then moves
    each centroid to the floored mean of its vectors; one without vectors stays.

    Returns ``key``, ``cluster``, ``distance`` (squared), ``cluster_inertia`` and ``inertia`` (distances summed over
    the cluster and over all vectors) and ``centroid_sha256`` (of the components as decimals joined by commas).
    Vectors that are null, of another length, or hold a component that is null, not finite or beyond ``LARGEST`` take no part.
    Fewer vectors than clusters make one cluster each at the start. Repeated rows are clustered each for itself, as are rows without a key,
    which only start a centroid if there are too few others. Other columns are ignored. An empty table gives no rows.
    """
    spark = vectors.sparkSession
    usable = (F.size(vector) == dimensions) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) <= LARGEST))
    kept = vectors.where(usable).select(F.col(key).alias("id"), F.col(vector).alias("vector"))
    lot = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")).cast("binary"), 256)
    first = kept.orderBy(lot.asc_nulls_last(), "vector").limit(max(PIVOT_SAMPLE, clusters)).toArrow()
    schema = f"{key} {dict(vectors.dtypes)[key]}, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
    if not first.num_rows:
        return spark.createDataFrame([], schema)
    sample = to_integers(first["vector"], dimensions)
    centroids, pivots = sample[:clusters], spread_out(sample)

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                whole = to_integers(batch.column("vector"), dimensions)
                columns = [pa.FixedSizeListArray.from_arrays(pa.array(flat.ravel()), flat.shape[1]).cast(pa.list_(kind))
                           for flat, kind in ((whole, pa.int32()), (distances(whole, pivots), pa.float64()))]
                yield pa.RecordBatch.from_arrays([batch.column("id"), *columns], ["id", "vector", "to_pivots"])

    table = written(kept.mapInArrow(measured, f"id {dict(kept.dtypes)['id']}, vector array<int>, to_pivots array<double>"), "pivot-table")

    def assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray):
        to_pivots = distances(centroids, pivots)
        for batch in batches:
            for start in range(0, batch.num_rows, _ROWS):
                part = batch.slice(start, _ROWS)
                whole = part.column("vector").flatten().to_numpy().astype(np.int64).reshape(part.num_rows, dimensions)
                stored = part.column("to_pivots").flatten().to_numpy().reshape(part.num_rows, len(pivots))
                yield part, whole, *nearest_centroids(whole, stored, centroids, to_pivots)

    def moved(centroids: np.ndarray) -> np.ndarray:
        def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total, count = np.zeros(centroids.shape, np.int64), np.zeros(len(centroids), np.int64)
            for _, whole, cluster, _ in assigned(batches, centroids):
                count += np.bincount(cluster, minlength=len(centroids))
                for number in np.unique(cluster):
                    total[number] += whole[cluster == number].sum(axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(range(len(count)), pa.int32()), pa.array(count), pa.array(list(total))],
                                             ["cluster", "count", "total"])

        parts = table.select("vector", "to_pivots").mapInArrow(sums, "cluster int, count long, total array<long>")
        whole = parts.groupBy("cluster").agg(F.sum("count").alias("count"), F.array(*[F.sum(F.col("total")[k]) for k in range(dimensions)]).alias("total"))
        after = centroids.copy()
        for row in whole.where("count > 0").collect():
            after[row["cluster"]] = np.array(row["total"]) // row["count"]
        return after

    for _ in range(rounds):
        centroids = moved(centroids)

    def labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, _, cluster, distance in assigned(batches, centroids):
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(cluster, pa.int32()), pa.array(distance)], ["id", "cluster", "distance"])

    labels = written(table.mapInArrow(labelled, f"id {dict(kept.dtypes)['id']}, cluster int, distance long"), "clusters")
    inertia = {r["cluster"]: r["distance"] for r in labels.groupBy("cluster").agg(F.sum("distance").alias("distance")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids]
    reports = spark.createDataFrame([(k, v, sum(inertia.values()), digests[k]) for k, v in inertia.items()],
                                    "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    # One row per cluster, so the broadcast table holds ``clusters`` rows at most.
    return labels.join(F.broadcast(reports), "cluster").select(
        F.col("id").alias(key), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
