"""Clustering of vectors around centroids, with exact whole-number arithmetic.

A vector finds its nearest centroid by the threshold algorithm.  For each
dimension the centroids are sorted by their value there.  From the vector's own
value the search walks outward through all lists at once, and works out the
distance of every centroid it meets.  No centroid that it has not met can be
nearer than the walked distances together, so it stops when their sum exceeds
the best distance.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.store import Workspace
from sluice.llm.vectors import to_matrix, whole_numbers

_ROWS = 512  # vectors searched at once


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid, and the squared distance to it, of each
    row.  Of equally near ones the smaller number wins."""
    n, (k, dims) = len(vectors), centroids.shape
    order = np.argsort(centroids, axis=0)
    lists = np.take_along_axis(centroids, order, axis=0)
    dim = np.arange(dims)
    above = np.empty((n, dims), np.int64)
    for d in dim:
        above[:, d] = np.searchsorted(lists[:, d], vectors[:, d])
    below = above - 1
    far = np.iinfo(np.int64).max
    cluster, best = np.full(n, k), np.full(n, far)
    rows, seen = np.arange(n), np.zeros((n, k), bool)
    while len(rows):
        v = vectors[rows]
        up = np.where(above < k, lists[np.minimum(above, k - 1), dim] - v, far)
        down = np.where(below >= 0, v - lists[np.maximum(below, 0), dim], far)
        upward = up < down
        met = np.zeros((len(rows), k), bool)
        met[np.arange(len(rows))[:, None], order[np.where(upward, above, below), dim]] = True
        met &= ~seen
        seen |= met
        above += upward
        below -= ~upward

        r, c = np.nonzero(met)
        gap = v[r] - centroids[c]
        distance = np.full((len(rows), k), far)
        distance[r, c] = np.einsum("ij,ij->i", gap, gap)
        number = distance.argmin(axis=1)
        distance = distance[np.arange(len(rows)), number]
        closer = (distance < best[rows]) | ((distance == best[rows]) & (number < cluster[rows]))
        best[rows[closer]], cluster[rows[closer]] = distance[closer], number[closer]

        walked = np.minimum(up, down)
        go = (np.einsum("ij,ij->i", walked, walked) <= best[rows]) & ~seen.all(axis=1)
        rows, seen, above, below = rows[go], seen[go], above[go], below[go]
    return cluster, best


def _assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    for batch in batches:
        for i in range(0, len(batch), _ROWS):
            part = batch.slice(i, _ROWS)
            vectors = to_matrix(part.column("vector"), centroids.shape[1]).astype(np.int64)
            yield part, vectors, *nearest(vectors, centroids)


def _sums(centroids: np.ndarray):
    """Each task's number of vectors (dimension -1) and sums for each cluster."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k, dims = centroids.shape
        sums = np.zeros((k, dims + 1), np.int64)
        for _, vectors, cluster, _ in _assigned(batches, centroids):
            np.add.at(sums, cluster, np.pad(vectors, ((0, 0), (1, 0)), constant_values=1))
        cluster, dim = np.nonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(cluster), pa.array(dim - 1), pa.array(sums[cluster, dim])], ["cluster", "dim", "total"])

    return add_up


def _nearest_of(centroids: np.ndarray):
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, _, cluster, distance in _assigned(batches, centroids):
            yield pa.RecordBatch.from_arrays([part.column("vec_id"), pa.array(cluster.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    return assign


def cluster_vectors(vectors: DataFrame, k: int = 40, rounds: int = 5, dims: int = 64, seed: int = 2) -> DataFrame:
    """One row per vector of ``vectors`` (vec_id, embedding): vec_id, cluster,
    distance (squared, to the final centroid), cluster_inertia and inertia
    (distances summed over the cluster and over all), centroid_sha256 (of the
    centroid's components, joined by commas).

    Components count as ``floor(256 * x)``.  The first centroids are the ``k``
    vectors with the least sha256 of ``seed:vec_id``.  Each round assigns all
    vectors and moves every centroid to the mean of its own, rounded down; one
    without vectors stays.  A last assignment follows.

    Vectors of another length than ``dims``, or with a component that is null,
    not finite or beyond 32768 in size, are left out.  Rows that repeat a
    vec_id are vectors of their own.  Fewer than ``k`` vectors make as many
    centroids.
    """
    spark, space = vectors.sparkSession, Workspace(vectors, "centroids")
    rows = space.keep(
        vectors.select("vec_id", whole_numbers(F.col("embedding")).alias("vector")).where(F.size("vector") == dims), "vectors")
    kind = rows.schema["vec_id"].dataType.simpleString()
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = rows.orderBy(draw.asc_nulls_last(), "vector").limit(k).select("vector").collect()
    centroids = np.array([r.vector for r in first], np.int64).reshape(-1, dims)
    columns = f"vec_id {kind}, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
    if not len(centroids):
        return spark.createDataFrame([], columns)
    for _ in range(rounds):
        # One number for each centroid and dimension, whatever the number of vectors.
        sums = np.zeros((len(centroids), dims + 1), np.int64)
        moved = rows.mapInArrow(_sums(centroids), "cluster long, dim long, total long")
        for r in moved.groupBy("cluster", "dim").agg(F.sum("total").alias("total")).collect():
            sums[r.cluster, r.dim + 1] = r.total
        filled = sums[:, 0] > 0
        centroids[filled] = sums[filled, 1:] // sums[filled, :1]
    assigned = space.keep(rows.mapInArrow(_nearest_of(centroids), f"vec_id {kind}, cluster int, distance long"), "assigned")
    inertia = {r.cluster: r.total for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    clusters = spark.createDataFrame(
        [(i, total, digest[i]) for i, total in sorted(inertia.items())], "cluster int, cluster_inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", F.lit(sum(inertia.values())).cast("long").alias("inertia"), "centroid_sha256")


def document_clusters(spark, tables_dir: str) -> DataFrame:
    """Forty clusters of all embeddings."""
    return cluster_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
