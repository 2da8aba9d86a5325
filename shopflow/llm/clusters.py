"""Clustering around centroids in whole numbers, with distances ruled out by Ptolemy's inequality.

For four points, the product of the diagonals is at most the sum of the products of opposite sides. So with two
pivots p and s, the distance from x to c is at least |xp * cs - xs * cp| / ps. The distances of all vectors to a few
pivots are computed once and stored beside them; each round adds those of the centroids. A vector is compared
exactly only with the centroids that these bounds leave, after a margin for rounding.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.slabs import stored

LARGEST = 1 << 27  # larger components count as this much, so that squared distances fit 64 bits
PIVOTS = 4  # of which each pair gives a bound
_MARGIN = 1e-12  # relative; covers the rounding of a few operations in double precision


def cluster_vectors(
    embeddings: DataFrame, k: int = 40, rounds: int = 5, width: int = 64, scale: int = 256, seed: str = "2",
    value: str = "embedding", key: str = "vec_id",
) -> DataFrame:
    """``vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256`` for each vector of ``width`` components.

    Components are multiplied by ``scale`` and rounded down. The first centroids are the ``k`` vectors with the least
    SHA-256 of ``seed:id``. In each round, every vector goes to its nearest centroid (of equal ones the first), and
    each centroid that has vectors moves to their mean, rounded down. ``distance`` is squared and exact;
    ``cluster_inertia`` and ``inertia`` are its sums (null if beyond 64 bits). The digest is that of the final
    centroid's components, joined by commas.

    Vectors of another width, and those that are null or hold a null or non-finite component, are left out. Repeated
    rows count as often as they stand; rows without an id take part but are the last to become a centroid.
    """
    vector = F.col(f"`{value}`")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    within = lambda x: F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), F.floor(x.cast("double") * scale)))
    whole = embeddings.where(F.coalesce((F.size(vector) == width) & finite, F.lit(False))).select(
        F.col(f"`{key}`").cast("long").alias("vec_id"), F.transform(vector, lambda x: within(x).cast("int")).alias("vector")
    )
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = whole.orderBy(draw.asc_nulls_last(), "vector").limit(k).collect()
    centroids = np.array([row["vector"] for row in first], np.int64).reshape(-1, width)
    pivots = np.unique(centroids, axis=0)[:PIVOTS]
    vectors = stored(whole.mapInArrow(_measured(pivots), "vec_id long, vector array<int>, pivots array<double>"), "vectors")
    for _ in range(rounds):
        centroids = _moved(vectors, pivots, centroids)

    found = stored(vectors.mapInArrow(_assigned(pivots, centroids), "vec_id long, cluster int, distance long"), "clusters")
    sums = found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()
    total = sum(int(row["total"]) for row in sums)
    fits = lambda x: x if x < 2**63 else None
    digest = lambda c: hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest()
    known = [(row["cluster"], fits(int(row["total"])), fits(total), digest(centroids[row["cluster"]])) for row in sums]
    schema = "cluster int, cluster_inertia long, inertia long, centroid_sha256 string"
    clusters = F.broadcast(embeddings.sparkSession.createDataFrame(known, schema))  # at most k rows
    return found.join(clusters, "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def _moved(vectors: DataFrame, pivots: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Each centroid as the mean of its vectors, rounded down. Tasks return one sum for each cluster."""
    width = centroids.shape[1]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((len(centroids), width), np.int64), np.zeros(len(centroids), np.int64)
        for batch in batches:
            if len(batch):
                values, distances = _read(batch, width)
                cluster, _ = nearest(values, distances, pivots, centroids)
                order = np.argsort(cluster, kind="stable")
                held, heads, sizes = np.unique(cluster[order], return_index=True, return_counts=True)
                sums[held] += np.add.reduceat(values[order], heads)
                counts[held] += sizes
        held = np.flatnonzero(counts)
        yield pa.record_batch([pa.array(held, pa.int32()), pa.array(counts[held]), pa.array(list(sums[held]), pa.list_(pa.int64()))], ["cluster", "n", "sums"])

    each = vectors.mapInArrow(add, "cluster int, n long, sums array<long>")
    exact = [F.sum(F.col("sums")[i].cast("decimal(38,0)")) for i in range(width)]
    out = centroids.copy()
    for row in each.groupBy("cluster").agg(F.sum("n").alias("n"), F.array(*exact).alias("sums")).collect():
        out[row["cluster"]] = [int(x) // row["n"] for x in row["sums"]]
    return out


def _measured(pivots: np.ndarray) -> Callable:
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.asarray(batch["vector"].flatten()).reshape(len(batch), -1).astype(np.int64)
            distances = _lengths(values[:, None] - pivots) if len(batch) else np.zeros((0, len(pivots)))
            yield batch.append_column("pivots", pa.array(list(distances), pa.list_(pa.float64())))

    return measure


def _assigned(pivots: np.ndarray, centroids: np.ndarray) -> Callable:
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                cluster, distance = nearest(*_read(batch, centroids.shape[1]), pivots, centroids)
                yield pa.record_batch([batch["vec_id"], pa.array(cluster, pa.int32()), pa.array(distance)], ["vec_id", "cluster", "distance"])

    return assign


def _read(batch: pa.RecordBatch, width: int) -> tuple[np.ndarray, np.ndarray]:
    values = np.asarray(batch["vector"].flatten()).reshape(-1, width).astype(np.int64)
    return values, np.asarray(batch["pivots"].flatten()).reshape(len(values), -1)


def _lengths(x: np.ndarray) -> np.ndarray:
    return np.sqrt((x**2).sum(axis=-1).astype(float))


def bounds(distances: np.ndarray, pivots: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Lower bounds of the distance from each vector, given by its distances to ``pivots``, to each centroid."""
    own = _lengths(centroids[:, None] - pivots)
    out = np.zeros((len(distances), len(centroids)))
    for p, s in combinations(range(len(pivots)), 2):
        left, right = np.outer(distances[:, p], own[:, s]), np.outer(distances[:, s], own[:, p])
        across = _lengths(pivots[p] - pivots[s])
        np.maximum(out, (np.abs(left - right) - _MARGIN * (left + right)) / across, out=out)
    return out * (1 - _MARGIN)


def nearest(values: np.ndarray, distances: np.ndarray, pivots: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of the nearest centroid, ties to the smaller number."""
    least = bounds(distances, pivots, centroids)
    guess = least.argmin(axis=1)
    reached = _lengths(values - centroids[guess]) * (1 + _MARGIN)
    row, column = np.nonzero(least <= reached[:, None])
    exact = np.full(least.shape, np.iinfo(np.int64).max)
    for some in np.array_split(np.arange(len(row)), len(row) // 65536 + 1):
        exact[row[some], column[some]] = ((values[row[some]] - centroids[column[some]]) ** 2).sum(axis=1)
    cluster = exact.argmin(axis=1)
    return cluster, exact[np.arange(len(values)), cluster]
