"""Groups of similar vectors around integer centroids (k-means), with exact and repeatable results.

Which of two centroids is nearer to a vector shows in one linear test: on which
side of the plane halfway between them it lies.  The planes between all pairs
of centroids are worked out once a round, and a vector's nearest centroid is the
winner of a tournament: it meets the centroids in turn, and each of the k - 1
tests eliminates one.  All numbers are integers, so sums do not depend on their
order, and ties are real ties.

The vectors stay where they are: each round reads them again, adds up those of
each cluster inside the tasks, and only sends the sums.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Vectors are multiplied by this before their components are rounded down.
SCALE = 64
#: Up to this size of components all products and sums of the tests fit 64-bit integers.
_SMALL = 1 << 26
_ROWS = 2048


class Bisectors(NamedTuple):
    """``normals[i, j]`` and ``thresholds[i, j]`` of the plane between centroids i and j; beyond it, j is nearer."""

    centroids: np.ndarray
    normals: np.ndarray
    thresholds: np.ndarray

    @staticmethod
    def of(centroids: list[list[int]]) -> "Bisectors":
        c = np.array(centroids, dtype=object)
        c = c.astype(np.int64) if abs(c).max() < _SMALL else c
        squares = (c * c).sum(axis=1)
        return Bisectors(c, 2 * (c[None] - c[:, None]), squares[None] - squares[:, None])

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of each vector's nearest centroid, the smaller one of equals, and the squared distance to it."""
        best = np.zeros(len(vectors), dtype=np.int64)
        for rival in range(1, len(self.centroids)):
            side = (vectors * self.normals[best, rival]).sum(axis=1) - self.thresholds[best, rival]
            best[side > 0] = rival
        apart = vectors - self.centroids[best]
        return best, (apart * apart).sum(axis=1)


def _integers(embeddings: pa.Array, dimensions: int) -> Iterator[np.ndarray]:
    """The scaled vectors, some thousand at a time; Python's integers where 64 bits could be too few."""
    for at in range(0, len(embeddings), _ROWS):
        part = np.floor(SCALE * embeddings[at : at + _ROWS].flatten().to_numpy(zero_copy_only=False).astype(float))
        small = np.abs(part).max() < _SMALL
        yield (part.astype(np.int64) if small else np.array([int(x) for x in part], dtype=object)).reshape(-1, dimensions)


def _usable(vectors: DataFrame, dimensions: int) -> DataFrame:
    """Vectors of the right length without null, NaN and infinite components."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.filter((F.size("embedding") == dimensions) & finite)


def _first_centroids(vectors: DataFrame, k: int, seed: int, dimensions: int) -> list[list[int]]:
    """The k vectors whose ids have the smallest hashes; equal ids are told apart by their vectors."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    first = vectors.filter("vec_id is not null").orderBy(digest, "embedding").limit(k).select("embedding").collect()
    return [part.tolist()[0] for r in first for part in _integers(pa.array([r[0]], pa.list_(pa.float64())), dimensions)]


def _totals(vectors: DataFrame, centroids: list[list[int]], dimensions: int) -> dict[int, list[int]]:
    """Per non-empty cluster, the sum of each component, the sum of squared distances, and the number of vectors."""
    planes = Bisectors.of(centroids)
    width = dimensions + 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(centroids), width), dtype=object)
        for batch in batches:
            for part in _integers(batch.column(0), dimensions):
                best, distance = planes.nearest(part)
                for cluster in np.unique(best):
                    own = best == cluster
                    sums[cluster] += np.array([*part[own].sum(axis=0).tolist(), sum(distance[own].tolist()), int(own.sum())], dtype=object)
        used = [c for c in range(len(centroids)) if sums[c, -1]]
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(sums[used].tolist(), pa.list_(pa.int64()))], ["cluster", "totals"])

    parts = vectors.select("embedding").mapInArrow(run, "cluster int, totals array<bigint>")
    added = parts.groupBy("cluster").agg(*[F.sum(F.get("totals", F.lit(i))) for i in range(width)])
    return {cluster: totals for cluster, *totals in added.collect()}  # k clusters of a few numbers each


def cluster_vectors(vectors: DataFrame, k: int = 16, rounds: int = 3, seed: int = 1, dimensions: int = 64) -> DataFrame:
    """The cluster of every usable row of ``vectors`` (``vec_id``, ``embedding``).

    Components are multiplied by ``SCALE`` and rounded down.  The first
    centroids are the vectors whose ids come first by hash.  In each round every
    vector goes to its nearest centroid, of equal ones to that with the smaller
    number, and a centroid with vectors moves to their mean, rounded down.

    Columns: ``vec_id``; ``cluster`` (int); ``distance`` (long), squared, to the
    centroid; ``cluster_inertia`` and ``inertia`` (long), the sums of the
    distances in the cluster and in all; ``centroid`` (array of long).

    Left out are null vectors and those with another number of components than
    ``dimensions``, or with null, NaN or infinite ones.  Rows with a null id take
    part but never start a cluster.  Repeated rows count as often as they stand.
    With fewer than ``k`` vectors each one starts a cluster.  A distance or sum
    beyond 64 bits is an error.
    """
    usable = _usable(vectors.select("vec_id", "embedding"), dimensions)
    centroids = _first_centroids(usable, k, seed, dimensions)
    columns = "vec_id bigint, cluster int, distance bigint, cluster_inertia bigint, inertia bigint, centroid array<bigint>"
    if not centroids:
        return vectors.sparkSession.createDataFrame([], columns)
    for _ in range(rounds):
        for cluster, totals in _totals(usable, centroids, dimensions).items():
            centroids[cluster] = [total // totals[-1] for total in totals[:dimensions]]
    inertia = {cluster: totals[-2] for cluster, totals in _totals(usable, centroids, dimensions).items()}
    planes = Bisectors.of(centroids)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = [planes.nearest(part) for part in _integers(batch, dimensions)]
            best, distance = (np.concatenate([f[i] for f in found] or [np.zeros(0, np.int64)]).tolist() for i in (0, 1))
            yield pa.StructArray.from_arrays([pa.array(best, pa.int32()), pa.array(distance, pa.int64())], ["cluster", "distance"])

    placed = usable.select("vec_id", F.arrow_udf(run, "struct<cluster:int,distance:bigint>")("embedding").alias("found"))
    rows = [(c, inertia[c], sum(inertia.values()), centroids[c]) for c in inertia]
    about = vectors.sparkSession.createDataFrame(rows, "cluster int, cluster_inertia bigint, inertia bigint, centroid array<bigint>")
    return placed.select("vec_id", "found.*").join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
