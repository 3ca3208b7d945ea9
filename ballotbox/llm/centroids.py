"""Clustering by nearest centroids, with a progressive search over Walsh-Hadamard coefficients.

Vectors and centroids are integers, and so are their transforms. The transform keeps distances
up to a constant factor and gathers what the entries have in common in the first, coarse
coefficients. Squared differences are added from coarse to fine; a centroid whose sum exceeds
the whole distance to another one is strictly worse and drops out. Those left are finished over
all coefficients, so that assignments and distances are exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotbox.llm.tables import stored
from ballotbox.llm.vectors import integers, matrix, parts, summed

MOST = 1 << 27  # in size of an entry, so that squared distances of 64 entries fit a long


def transform(x: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard coefficients of each row, those with fewer changes of sign first."""
    width, half = x.shape[1], 1
    signs = np.ones((1, 1), np.int64)
    while half < width:
        pairs = x.reshape(len(x), -1, 2, half)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2)
        signs = np.block([[signs, signs], [signs, -signs]])
        half *= 2
    changes = (signs[:, 1:] != signs[:, :-1]).sum(axis=1)
    return x.reshape(len(x), width)[:, np.argsort(changes)]


def nearest(x: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each row, the first of equally near ones, and its squared distance."""
    width = x.shape[1]
    own, other = transform(x), transform(centroids)
    if max(np.abs(own).max(), np.abs(other).max()) >= 1 << 27:
        own, other = own.astype(object), other.astype(object)  # squares that outgrow 64 bits
    coarse = max(1, width // 16)
    sums = sum((own[:, k, None] - other[None, :, k]) ** 2 for k in range(coarse))
    guess = other[np.argmin(sums, axis=1)]
    most = ((own - guess) ** 2).sum(axis=1)  # no nearest centroid is farther than this guess
    row, number = np.nonzero(sums <= most[:, None])
    sums, begin = sums[row, number], coarse
    while begin < width:
        end = 2 * begin
        sums = sums + ((own[row, begin:end] - other[number, begin:end]) ** 2).sum(axis=1)
        left = np.flatnonzero(sums <= most[row])
        row, number, sums, begin = row[left], number[left], sums[left], end
    distance = (sums // width).astype(np.int64)
    order = np.lexsort((number, distance, row))
    first = order[np.searchsorted(row, np.arange(len(x)))]
    return number[first], distance[first]


def first_centroids(vectors: DataFrame, count: int, seed: int) -> np.ndarray:
    """The vectors whose ids, after ``seed`` and a colon, have the smallest SHA-256 values."""
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = vectors.orderBy(key.asc_nulls_last(), "x").limit(count).select("x").collect()
    return np.array([r.x for r in rows], np.int64)


def cluster(vectors: DataFrame, count: int = 16, rounds: int = 3, width: int = 64, scale: int = 64,
            seed: int = 1) -> DataFrame:
    """Assign each row of ``vectors`` (``vec_id``, ``embedding``) to the nearest of ``count`` centroids.

    Entries become floor(scale * entry). The centroids start as vectors drawn by the hash of
    their ids; each of ``rounds`` assigns all vectors and moves every centroid that has some to
    the rounded-down mean of them. Returns ``vec_id``, ``cluster``, ``distance`` (squared),
    ``cluster_inertia`` and ``inertia`` (distances summed by cluster and over all) and
    ``centroid_sha256``, the hash of the centroid's entries joined by commas.

    ``width`` is a power of two. Vectors that are null, of another length, or that hold a null
    or non-finite entry aren't returned. Each repeated row counts; a null id is drawn last. With
    fewer vectors than ``count`` each starts a cluster. Other columns don't matter.
    """
    rows = stored(integers(vectors.where(F.size("embedding") == width), scale, 0, MOST), "integer-vectors")
    centroids = first_centroids(rows, count, seed)
    kinds = "vec_id " + rows.schema["vec_id"].dataType.simpleString() + ", cluster int, distance long"
    if not len(centroids):
        return rows.sparkSession.createDataFrame(
            [], kinds + ", cluster_inertia long, inertia long, centroid_sha256 string")

    def totals(x: np.ndarray) -> np.ndarray:
        """For each centroid how many vectors it has, and their sum."""
        found = nearest(x, centroids)[0]
        return np.stack([np.append((found == k).sum(), x[found == k].sum(axis=0))
                         for k in range(len(centroids))])

    for _ in range(rounds):
        sums = summed(rows, width, (len(centroids), 1 + width), totals, whole=True)
        held = np.flatnonzero(sums[:, 0])
        centroids = centroids.copy()
        centroids[held] = sums[held, 1:] // sums[held, :1]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches):
            found, distance = nearest(matrix(batch, width), centroids)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array(found.astype(np.int32)), pa.array(distance)],
                ["vec_id", "cluster", "distance"])

    assigned = stored(rows.mapInArrow(assign, kinds), "assigned-vectors")
    sums = {r.cluster: int(r.total) for r in assigned.groupBy("cluster").agg(
        F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    longest = (1 << 63) - 1  # larger sums than a long holds count as this
    of_clusters = rows.sparkSession.createDataFrame(
        [(k, min(total, longest), min(sum(sums.values()), longest),
          hashlib.sha256(",".join(map(str, centroids[k].tolist())).encode()).hexdigest())
         for k, total in sums.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return (assigned.join(F.broadcast(of_clusters), "cluster")
            .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"))
