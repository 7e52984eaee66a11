"""Centroid clustering that skips most distances by Ptolemy's inequality.

For any four points, ``|x - c| * |p - s| >= ||x - p| * |c - s| - |x - s| * |c - p||``.  With a few
fixed pivots ``p`` and ``s`` whose distances to every vector are stored once, this bounds the distance
from a vector to any centroid from below, however the centroids move.  Only centroids whose bound
lies within the distance to the most promising one are compared exactly.

Vectors are scaled to integers, so that distances, sums and centroids are exact and do not depend on
how the rows are dealt to tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.tables import stored

PIVOTS = 6
#: Components beyond this could overflow a squared distance of 64 bits.
LARGEST = 1 << 27
#: Vectors compared at a time in a task.
ROWS = 2048
#: Distances and products of them are off by a few roundings, of 2**-53 each.
SLACK = 1e-12


def scaled(vectors: DataFrame, dimensions: int, scale: int) -> DataFrame:
    """``vec_id`` and ``point``, ``floor(scale * x)`` of every component, of the usable vectors."""
    wide = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    usable = (F.size("embedding") == dimensions) & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double") * scale) < LARGEST)
    )
    return vectors.where(F.coalesce(usable, F.lit(False))).select("vec_id", wide.cast("array<int>").alias("point"))


def _rows(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, width)


def squared(one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """Exact squared distances between all rows of one and of two."""
    return np.stack([((one - row) ** 2).sum(1) for row in two], axis=1)


def spread_pivots(points: np.ndarray, count: int = PIVOTS) -> np.ndarray:
    """Different points, each as far as possible from those before."""
    chosen = points[:1]
    while len(chosen) < count:
        nearest = squared(points, chosen).min(1)
        if not nearest.any():
            break
        chosen = np.vstack([chosen, points[nearest.argmax()]])
    return chosen


def lower_bounds(to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Distances that no vector can have less of, for each vector and centroid."""
    from_centroids = np.sqrt(squared(centroids, pivots))
    between = np.sqrt(squared(pivots, pivots))
    bounds = np.zeros((len(to_pivots), len(centroids)))
    for p in range(len(pivots)):
        for s in range(p):
            one, two = np.outer(to_pivots[:, p], from_centroids[:, s]), np.outer(to_pivots[:, s], from_centroids[:, p])
            np.maximum(bounds, (np.abs(one - two) - SLACK * (one + two)) / between[p, s], out=bounds)
    return bounds


def nearest(points: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each point, the first of equally near ones, and its squared distance."""
    bounds = lower_bounds(to_pivots, centroids, pivots)
    guess = bounds.argmin(1)
    limit = np.sqrt(((points - centroids[guess]) ** 2).sum(1))
    row, centroid = np.nonzero(bounds * (1 - SLACK) <= (limit * (1 + SLACK))[:, None])
    distances = np.full(bounds.shape, np.iinfo(np.int64).max)
    distances[row, centroid] = ((points[row] - centroids[centroid]) ** 2).sum(1)
    best = distances.argmin(1)
    return best, distances[np.arange(len(best)), best]


def _measured(batches: Iterator[pa.RecordBatch], pivots: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Add the squared distance to every pivot."""
    for batch in batches:
        found = squared(_rows(batch.column("point"), pivots.shape[1]), pivots)
        edges = np.arange(len(found) + 1) * found.shape[1]
        column = pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(found.ravel()))
        yield pa.RecordBatch.from_arrays([*batch.columns, column], names=[*batch.schema.names, "to_pivots"])


def _assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray, pivots: np.ndarray) -> Iterator[tuple]:
    for batch in batches:
        for first in range(0, batch.num_rows, ROWS):
            piece = batch.slice(first, ROWS)
            points = _rows(piece.column("point"), centroids.shape[1])
            to_pivots = np.sqrt(_rows(piece.column("to_pivots"), len(pivots)))
            yield piece, points, *nearest(points, to_pivots, centroids, pivots)


def _sums(batches: Iterator[pa.RecordBatch], centroids: np.ndarray, pivots: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The sum of each component and the number of vectors of every cluster, at place -1."""
    total = np.zeros((len(centroids), centroids.shape[1] + 1), np.int64)
    for _, points, cluster, _ in _assigned(batches, centroids, pivots):
        np.add.at(total[:, 1:], cluster, points)
        total[:, 0] += np.bincount(cluster, minlength=len(total))
    cluster, place = np.nonzero(np.broadcast_to(total[:, :1], total.shape))
    columns = [pa.array(cluster, pa.int32()), pa.array(place - 1, pa.int32()), pa.array(total[cluster, place])]
    yield pa.RecordBatch.from_arrays(columns, names=["cluster", "place", "total"])


def _labelled(batches: Iterator[pa.RecordBatch], centroids: np.ndarray, pivots: np.ndarray) -> Iterator[pa.RecordBatch]:
    for piece, _, cluster, distance in _assigned(batches, centroids, pivots):
        columns = [piece.column("vec_id"), pa.array(cluster, pa.int32()), pa.array(distance)]
        yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "cluster", "distance"])


def cluster_vectors(
    vectors: DataFrame, clusters: int = 40, rounds: int = 5, dimensions: int = 64, scale: int = 256, seed: int = 2
) -> tuple[DataFrame, np.ndarray]:
    """Assign vectors to the nearest of ``clusters`` centroids, moved ``rounds`` times to their means.

    ``vectors`` needs ``vec_id`` (integer) and ``embedding`` (array of numbers); other columns are
    ignored.  Returns one row per usable vector with ``vec_id``, ``cluster`` and ``distance`` (squared),
    and the centroids as an array of integers.  Components are scaled to ``floor(scale * x)``.

    Vectors are left out if they are missing, have another number of components than ``dimensions``,
    or hold a component that is missing, not finite, or beyond 2**27 once scaled.  The first centroids
    are the vectors with the smallest SHA-256 of ``seed:vec_id``, then the smallest components; fewer
    vectors make fewer clusters.  Equally near centroids: the first one gets the vector.  A centroid
    without vectors stays where it is.  Repeated rows all count.

    The driver holds the centroids and their sums only.  Each round reads the stored vectors once.
    """
    points = stored(scaled(vectors, dimensions, scale), "scaled-vectors")
    by_hash = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = points.orderBy(by_hash.asc_nulls_last(), "point").select("point").limit(clusters).collect()
    centroids = np.array([row.point for row in first], np.int64).reshape(-1, dimensions)
    labels = "vec_id long, cluster int, distance long"
    if not len(centroids):
        return points.sparkSession.createDataFrame([], labels), centroids
    pivots = spread_pivots(centroids)
    measured = points.select(F.col("vec_id").cast("long").alias("vec_id"), "point").mapInArrow(
        partial(_measured, pivots=pivots), "vec_id long, point array<int>, to_pivots array<long>"
    )
    measured = stored(measured, "pivot-distances")
    for _ in range(rounds):
        summed = measured.mapInArrow(partial(_sums, centroids=centroids, pivots=pivots), "cluster int, place int, total long")
        moved = np.zeros((len(centroids), dimensions + 1), np.int64)
        for row in summed.groupBy("cluster", "place").agg(F.sum("total").alias("total")).collect():
            moved[row.cluster, row.place + 1] = row.total
        filled = moved[:, 0] > 0
        centroids = centroids.copy()
        centroids[filled] = moved[filled, 1:] // moved[filled, :1]
    return measured.mapInArrow(partial(_labelled, centroids=centroids, pivots=pivots), labels), centroids
