"""Clustering vectors around centroids, with cheap lower bounds that spare most exact distances.

Vectors are rotated onto their principal axes.  Stored beside each vector are its coordinates on the
leading axes and the norm of what remains.  The distance between two vectors is at least that of
their leading coordinates together with the difference of those norms, so a centroid whose bound
exceeds the best distance found is passed over.  The others are measured in integers, which alone
decide.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.vectors import floor_mean, matrix, whole_vectors
from starmart.sources.sinks import materialize

LEADING = 16


def principal_axes(vectors: DataFrame, dimensions: int, leading: int) -> tuple[np.ndarray, np.ndarray]:
    """The mean of all vectors in ``whole`` and the axes (columns) along which they differ most."""
    def run(batches):
        moments = np.zeros((dimensions + 1, dimensions + 1))
        for batch in batches:
            rows = matrix(batch.column(0), dimensions).astype(float)
            rows = np.hstack([rows, np.ones((len(rows), 1))])
            moments += rows.T @ rows
        yield pa.record_batch([pa.array(np.arange(moments.size)), pa.array(moments.ravel())], names=["at", "value"])

    found = vectors.select("whole").mapInArrow(run, "at long, value double").groupBy("at").agg(F.sum("value")).collect()
    moments = np.zeros((dimensions + 1) ** 2)
    for at, value in found:  # one row for each pair of dimensions
        moments[at] = value
    moments = moments.reshape(dimensions + 1, -1)
    n = max(moments[-1, -1], 1.0)
    mean = moments[-1, :-1] / n
    _, axes = np.linalg.eigh(moments[:-1, :-1] / n - np.outer(mean, mean))
    return mean, axes[:, ::-1][:, :leading]


def rotated(vectors: np.ndarray, mean: np.ndarray, axes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Coordinates on the leading axes and the norm of the rest of each vector."""
    centred = vectors - mean
    lead = centred @ axes
    return lead, np.sqrt(np.maximum((centred ** 2).sum(1) - (lead ** 2).sum(1), 0.0))


def nearest_centroids(vectors: np.ndarray, lead: np.ndarray, rest: np.ndarray, centroids: np.ndarray,
                      mean: np.ndarray, axes: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """For each vector its nearest centroid, of equal ones the first, the squared distance, and how
    many exact distances that took in all."""
    c_lead, c_rest = rotated(centroids, mean, axes)
    bound = (((lead[:, None] - c_lead) ** 2).sum(2) + (rest[:, None] - c_rest) ** 2)
    # What rounding may add to a bound.
    bound -= 1e-9 * (((lead ** 2).sum(1) + rest ** 2)[:, None] + (c_lead ** 2).sum(1) + c_rest ** 2) + 1e-3
    best = bound.argmin(1)
    distance = ((vectors - centroids[best]) ** 2).sum(1)
    guess, measured = best.copy(), len(vectors)
    for c, centroid in enumerate(centroids):
        open_rows = np.flatnonzero((bound[:, c] <= distance) & (guess != c))
        exact = ((vectors[open_rows] - centroid) ** 2).sum(1)
        nearer = (exact < distance[open_rows]) | ((exact == distance[open_rows]) & (c < best[open_rows]))
        best[open_rows[nearer]], distance[open_rows[nearer]] = c, exact[nearer]
        measured += len(open_rows)
    return best, distance, measured


def clustered(vectors: DataFrame, k: int = 8, rounds: int = 10, dimensions: int = 64, scale: int = 1024,
              seed: int = 3) -> DataFrame:
    """One row per usable vector with the cluster it belongs to.

    ``vectors`` needs vec_id and embedding; other columns are ignored.  Vectors that are null, of
    another length than ``dimensions``, or that hold null or non-finite components are left out.
    Components are floored to multiples of 1 / ``scale``.  The first centroids are the ``k`` vectors
    whose ids come first in the order of the SHA-256 of ``<seed>:<vec_id>`` (of equal ids, the smaller
    vector first); with fewer vectors there are fewer clusters.  Returns vec_id, cluster, distance
    (squared), cluster_inertia and inertia (distances summed over the cluster and over all) and
    centroid_sha256.  Repeated rows each get a row.
    """
    whole = materialize(whole_vectors(vectors.select("vec_id", "embedding"), "embedding", scale, dimensions)
                        .select("vec_id", "whole"), "vectors")
    mean, axes = principal_axes(whole, dimensions, min(LEADING, dimensions))

    def stored(batches):
        for batch in batches:
            lead, rest = rotated(matrix(batch.column(1), dimensions), mean, axes)
            yield pa.record_batch([*batch.columns, pa.array(list(lead), pa.list_(pa.float64())), pa.array(rest)],
                                  names=["vec_id", "whole", "lead", "rest"])

    placed = materialize(whole.mapInArrow(stored, "vec_id long, whole array<int>, lead array<double>, rest double"), "rotated")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = [r.whole for r in placed.orderBy(order, "whole").select("whole").limit(k).collect()]
    centroids = np.array(first, np.int64).reshape(-1, dimensions)

    def assigned(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        rows = matrix(batch.column(1), dimensions).astype(np.int64)
        found = nearest_centroids(rows, matrix(batch.column(2), axes.shape[1]), batch.column(3).to_numpy(), centroids, mean, axes)
        return rows, found[0], found[1]

    def totals(batches):
        sums = np.zeros((len(centroids), dimensions + 1), np.int64)  # the last column counts
        for batch in batches:
            if batch.num_rows:
                rows, cluster, _ = assigned(batch)
                for c in range(len(centroids)):
                    members = rows[cluster == c]
                    sums[c] += np.append(members.sum(0), len(members))
        cluster, component = np.indices(sums.shape).reshape(2, -1)
        yield pa.record_batch([pa.array(cluster), pa.array(component), pa.array(sums.ravel())], names=["cluster", "component", "total"])

    for _ in range(rounds):
        sums = np.zeros((len(centroids), dimensions + 1), object)
        for r in (placed.mapInArrow(totals, "cluster long, component long, total long").groupBy("cluster", "component")
                  .agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect()):
            sums[r.cluster, r.component] = int(r.total)
        centroids = np.array([[floor_mean(t, s[-1]) for t in s[:-1]] if s[-1] else c for s, c in zip(sums, centroids)],
                             np.int64).reshape(-1, dimensions)

    def final(batches):
        for batch in batches:
            if batch.num_rows:
                _, cluster, distance = assigned(batch)
                yield pa.record_batch([batch.column(0), pa.array(cluster, pa.int32()), pa.array(distance)], names=["vec_id", "cluster", "distance"])

    found = materialize(placed.mapInArrow(final, "vec_id long, cluster int, distance long"), "clusters")
    digests = F.array(*(F.lit(hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for c in centroids))
    by_cluster = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    # One row for each of the k clusters.
    inertia = {r.cluster: r.cluster_inertia for r in by_cluster.collect()}
    per_cluster = F.array(*(F.lit(inertia.get(c, 0)).cast("long") for c in range(len(centroids))))
    return found.select("vec_id", "cluster", "distance", F.get(per_cluster, F.col("cluster")).alias("cluster_inertia"),
                        F.lit(sum(inertia.values())).cast("long").alias("inertia"), F.get(digests, F.col("cluster")).alias("centroid_sha256"))
