"""Cluster vectors around centroids, with exact whole-number distances.

A few rounds assign every vector to its nearest centroid and move the
centroids to the means. The starting centroids stay as pivots, and each
vector's distances to them are computed once. For a vector q, a centroid c and
a pair of pivots p, s, Ptolemy's inequality says

    |q - c| * |p - s|  >=  | |q - p| * |c - s| - |q - s| * |c - p| |

so the cached distances bound a vector's distance to every centroid from below,
wherever it has moved. Every centroid is bounded through the pivot that it
started from, paired with the two neighbouring ones: the bound is tight as long
as it is near its start. Bounds are rounded down, and every centroid that they
leave is measured exactly, so the result is that of comparing all.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from disputelens.session import Scratch

#: Numbers of a task's working matrices.
CELLS = 1 << 20
#: Far more than the rounding of a few double operations.
SLACK = 1e-14


def _points(column: pa.Array, width: int, kind: type = np.int64) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(-1, width)


def _squares(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Exact squared distances of rows to one point or to as many."""
    return np.square(x - y).sum(axis=1)


def lower_bounds(to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Lower bounds of the squared distances between vectors (rows) and centroids (columns).

    ``to_pivots`` has the exact squared distances of the vectors to the pivots.
    """
    k = len(pivots)
    near = np.sqrt(to_pivots.astype(float))
    moved = np.sqrt(np.stack([_squares(pivots, c) for c in centroids]).astype(float))
    bounds = np.zeros((len(near), k))
    for c in range(k):
        for other in {(c + 1) % k, (c - 1) % k} - {c}:
            apart = float(np.sqrt(_squares(pivots[c : c + 1], pivots[other])[0]))
            if apart:
                a, b = near[:, c] * moved[c, other], near[:, other] * moved[c, c]
                np.maximum(bounds[:, c], (np.abs(a - b) - SLACK * (a + b)) / apart, out=bounds[:, c])
    return np.square(bounds) * (1 - SLACK)


def nearest(
    points: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of every point and its squared distance; the smaller number wins a tie."""
    bounds = lower_bounds(to_pivots, centroids, pivots)
    label = bounds.argmin(axis=1)
    best = _squares(points, centroids[label])
    for c, centroid in enumerate(centroids):
        rows = np.flatnonzero((bounds[:, c] <= best) & (label != c))
        found = _squares(points[rows], centroid)
        closer = (found < best[rows]) | ((found == best[rows]) & (c < label[rows]))
        label[rows[closer]], best[rows[closer]] = c, found[closer]
    return label, best


def _slices(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, batch.num_rows, max(1, CELLS // k)):
            yield batch.slice(first, max(1, CELLS // k))


def cluster_vectors(
    vectors: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    width: int = 64,
    clusters: int = 16,
    rounds: int = 3,
    scale: int = 64,
    seed: int = 1,
) -> DataFrame:
    """Assign every vector to one of ``clusters`` centroids.

    Returns ``key``, ``cluster``, ``distance`` (squared), ``cluster_inertia``
    and ``inertia`` (distances summed over the cluster and over all; null if
    beyond a long) and ``centroid_sha256``, a digest of the final centroid.
    Components become whole numbers, ``floor(scale * x)``; those so large that
    squared distances would not fit a long are cut to the largest that do.
    Vectors that are null, of another width, or have a null or non-finite
    component are left out. The starting centroids are the vectors whose keys
    hash lowest with ``seed``; fewer vectors than that give fewer clusters, and
    none give no rows. Repeated rows count each. An empty cluster keeps its
    centroid.
    """
    spark, largest = vectors.sparkSession, int((2**62 / width) ** 0.5 / 2)

    def whole(x):
        return F.greatest(F.least(F.floor(x.cast("double") * scale), F.lit(largest)), F.lit(-largest)).cast("int")

    usable = (F.size(vector) == width) & F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    kept = vectors.where(F.col(vector).isNotNull() & usable)
    kept = kept.select(F.col(key).alias("id"), F.transform(vector, whole).alias("point"))
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = kept.select(drawn.alias("drawn"), "point").orderBy(F.asc_nulls_last("drawn"), "point").limit(clusters)
    pivots = np.array([r.point for r in first.collect()], np.int64).reshape(-1, width)
    k, id_type = len(pivots), kept.schema["id"].dataType.simpleString()

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches, max(k, width)):
            points = _points(batch.column(1), width)
            found = np.stack([_squares(points, p) for p in pivots], axis=1)
            lists = pa.FixedSizeListArray.from_arrays(pa.array(found.ravel()), k).cast(pa.list_(pa.int64()))
            yield pa.record_batch([*batch.columns, lists], names=["id", "point", "pivots"])

    def assign(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[tuple]:
        for batch in _slices(batches, max(k, width)):
            points = _points(batch.column("point"), width)
            yield batch, points, *nearest(points, _points(batch.column("pivots"), k), centroids, pivots)

    def add_up(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[pa.RecordBatch]:
        sums, sizes = np.zeros((k, width), np.int64), np.zeros(k, np.int64)
        for _, points, label, _ in assign(batches, centroids):
            sizes += np.bincount(label, minlength=k)
            for c in np.unique(label):
                sums[c] += points[label == c].sum(axis=0)
        cells = np.arange(k * width)
        yield pa.record_batch({"cell": cells, "total": sums.ravel(), "size": sizes[cells // width]})

    def label_rows(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[pa.RecordBatch]:
        for batch, _, label, distance in assign(batches, centroids):
            columns = [batch.column("id"), pa.array(label.astype(np.int32)), pa.array(distance)]
            yield pa.record_batch(columns, names=["id", "cluster", "distance"])

    labelled = f"id {id_type}, cluster int, distance long"
    with Scratch("clusters") as scratch:
        if k:
            stored = scratch.table(kept.mapInArrow(measure, f"id {id_type}, point array<int>, pivots array<long>"))
        centroids = pivots.copy()
        for _ in range(rounds if k else 0):
            sums = stored.select("point", "pivots").mapInArrow(
                partial(add_up, centroids=centroids), "cell long, total long, size long"
            )
            # one row for every component of a centroid
            for cell in sums.groupBy("cell").agg(F.sum("total").alias("total"), F.sum("size").alias("size")).collect():
                if cell.size:
                    centroids[divmod(cell.cell, width)] = cell.total // cell.size
        if k:
            found = scratch.result(stored.mapInArrow(partial(label_rows, centroids=centroids), labelled))
        else:
            found = spark.createDataFrame([], labelled)
    digests = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids]
    inertia = {r.cluster: r.inertia for r in found.groupBy("cluster").agg(F.try_sum("distance").alias("inertia")).collect()}
    total = None if None in inertia.values() or sum(inertia.values()) >= 1 << 63 else sum(inertia.values())
    summary = [(c, inertia[c], total, digests[c]) for c in inertia]
    summary = spark.createDataFrame(summary, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(summary), "cluster").select(
        F.col("id").alias(key), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
