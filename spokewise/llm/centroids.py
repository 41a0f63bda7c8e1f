"""Clusters of integer vectors around centroids, with exact distances where bounds leave a choice.

A few vectors serve as pivots and span a simplex. The distances of a vector to all pivots, computed
once and stored with it, place the vector as one more corner, an *apex*, on that simplex. The
Euclidean distance of two apexes is never more than the distance of their vectors; with one apex
mirrored at the pivots' plane, it is never less. So each round compares eight apex coordinates with
those of the centroids, and only centroids that these bounds can't rule out are compared in full, in
integers. Bounds are widened by more than rounding can shift them.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.sources.intermediate import stored

PIVOTS = 8
#: A pivot lies at least this share of its distance outside the plane of those before it.
LEAST_ALTITUDE = 0.1
#: What rounding may do to a bound, as a share of the squared distances that it comes from.
SLACK = 1e-5
#: Squared distances of vectors with larger components may not fit 64 bits.
LARGEST = 1 << 27


class Simplex:
    """Pivots chosen from some vectors, and the coordinates that distances to them give."""

    def __init__(self, vectors: np.ndarray):
        self.pivots = vectors[:1]
        self.corners = np.zeros((0, 0))  # of the second and later pivots; the first is the origin
        for vector in vectors[1:]:
            if len(self.pivots) == PIVOTS:
                break
            away = squared_distances(vector[None], self.pivots)
            apex = self.apexes(away)[0]
            if apex[-1] > LEAST_ALTITUDE * np.sqrt(away.max()):
                self.pivots = np.vstack([self.pivots, vector])
                self.corners = np.vstack([np.pad(self.corners, ((0, 0), (0, 1))), apex])

    def apexes(self, squared: np.ndarray) -> np.ndarray:
        """Coordinates of vectors from their squared distances to the pivots; the last is the altitude."""
        squared = squared.astype(np.float64)
        flat = (squared[:, :1] - squared[:, 1:] + (self.corners**2).sum(1)) / 2
        for i, corner in enumerate(self.corners):  # a corner has no coordinates beyond its own number
            flat[:, i] = (flat[:, i] - (flat[:, :i] * corner[:i]).sum(1)) / corner[i]
        return np.column_stack([flat, np.sqrt(np.maximum(0, squared[:, 0] - (flat**2).sum(1)))])


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distance of each row of ``a`` to each row of ``b``."""
    return np.stack([((a - x) ** 2).sum(1) for x in b], axis=1)


def nearest(vectors: np.ndarray, squared: np.ndarray, centroids: np.ndarray, simplex: Simplex) -> tuple[np.ndarray, np.ndarray, int]:
    """The nearest centroid of each vector, the smallest number among equals; its squared distance; and the full comparisons made.

    ``squared`` holds the vectors' squared distances to the pivots.
    """
    known = squared_distances(centroids, simplex.pivots)
    a, b = simplex.apexes(squared), simplex.apexes(known)
    flat = sum((a[:, i, None] - b[:, i]) ** 2 for i in range(a.shape[1] - 1))
    slack = SLACK * (squared[:, :1].astype(np.float64) + known[:, 0])
    lower = flat + (a[:, -1:] - b[:, -1]) ** 2 - slack
    upper = flat + (a[:, -1:] + b[:, -1]) ** 2 + slack
    every, likely = np.arange(len(vectors)), lower.argmin(1)
    distances = np.full(lower.shape, np.iinfo(np.int64).max)
    distances[every, likely] = ((vectors - centroids[likely]) ** 2).sum(1)
    within = np.minimum(upper.min(1), distances[every, likely])
    lower[every, likely] = np.inf
    rows, others = np.nonzero(lower <= within[:, None])
    distances[rows, others] = ((vectors[rows] - centroids[others]) ** 2).sum(1)
    found = distances.argmin(1)
    return found, distances[every, found], len(vectors) + len(rows)


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _lists(rows: np.ndarray) -> pa.Array:
    """Rows of a matrix as lists."""
    return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * rows.shape[1], pa.int32()), pa.array(rows.ravel(), pa.int64()))


def _whole_vectors(dimensions: int, scale: int):
    """Vectors of the right size without missing or infinite components, as integers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pc.equal(pc.list_value_length(batch["embedding"]), dimensions))
            values = np.floor(scale * _matrix(batch["embedding"], dimensions))
            whole = np.isfinite(values).all(1)
            if (np.abs(values[whole]) >= LARGEST).any():
                raise ValueError(f"a vector has a component of {LARGEST // scale} or more")
            yield pa.RecordBatch.from_arrays([batch["vec_id"].filter(pa.array(whole)), _lists(values[whole].astype(np.int64))], ["vec_id", "vector"])

    return run


def _with_pivot_distances(simplex):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pivots = simplex.value.pivots
        for batch in batches:
            squared = squared_distances(_matrix(batch["vector"], pivots.shape[1]), pivots)
            yield pa.RecordBatch.from_arrays([*batch.columns, _lists(squared)], ["vec_id", "vector", "squared"])

    return run


def _assigned(sent, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Each batch with its vectors, their clusters and their squared distances."""
    centroids, simplex = sent.value
    for batch in batches:
        if len(batch):
            vectors = _matrix(batch["vector"], centroids.shape[1])
            yield batch, vectors, *nearest(vectors, _matrix(batch["squared"], len(simplex.pivots)), centroids, simplex)[:2]


def _component_sums(sent):
    """For each cluster, the vectors of a task and the sum of each component."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = defaultdict(lambda: np.int64(0))
        members: dict[int, int] = defaultdict(int)
        for _, vectors, cluster, _ in _assigned(sent, batches):
            for number in np.unique(cluster):
                own = vectors[cluster == number]
                sums[number] = sums[number] + own.sum(0)
                members[number] += len(own)
        for number, total in sums.items():
            n = len(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([number] * n, pa.int32()), pa.array(range(n), pa.int32()), pa.array(total), pa.array([members[number]] * n, pa.int64())],
                ["cluster", "component", "total", "members"],
            )

    return run


def _memberships(sent):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, cluster, distance in _assigned(sent, batches):
            yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(cluster, pa.int32()), pa.array(distance)], ["vec_id", "cluster", "distance"])

    return run


def cluster_vectors(vectors: DataFrame, dimensions: int = 64, clusters: int = 16, rounds: int = 3, scale: int = 64, seed: int = 1) -> DataFrame:
    """Cluster ``vectors`` (``vec_id, embedding``) around ``clusters`` centroids.

    Components are multiplied by ``scale`` and rounded down. Vectors of another size, and those with a
    missing or infinite component, are left out; a component of 2^27 or more after scaling is an error. The
    first centroids are the vectors whose ids, after the ``seed`` and a colon, have the smallest SHA-256;
    among rows with one id, the smaller vector comes first, and rows without id come last. In each round
    every vector joins its nearest centroid (of several, the one with the smallest number), and centroids
    move to the mean of their vectors, rounded down; those without vectors stay.

    Returns a row for each vector: ``vec_id, cluster, distance`` (squared), ``cluster_inertia`` and
    ``inertia`` (squared distances summed over the cluster and over all) and ``centroid_sha256`` (of
    the components, joined by commas). Repeated rows count as often as they occur.
    """
    spark = vectors.sparkSession
    columns = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    whole = columns.mapInArrow(_whole_vectors(dimensions, scale), "vec_id long, vector array<long>")
    place = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = whole.orderBy(place.asc_nulls_last(), "vector").select("vector").limit(clusters).collect()
    centroids = np.array([r["vector"] for r in first], dtype=np.int64).reshape(-1, dimensions)
    if not len(centroids):
        centroids = np.zeros((1, dimensions), dtype=np.int64)  # there is no vector to join it
    simplex = Simplex(centroids)
    kept = stored(
        whole.mapInArrow(_with_pivot_distances(spark.sparkContext.broadcast(simplex)), "vec_id long, vector array<long>, squared array<long>"), "vectors"
    )
    for _ in range(rounds):
        parts = kept.mapInArrow(_component_sums(spark.sparkContext.broadcast((centroids, simplex))), "cluster int, component int, total long, members long")
        sums = parts.groupBy("cluster", "component").agg(F.sum("total").alias("total"), F.sum("members").alias("members"))
        for r in sums.collect():  # a row for each component of each centroid
            centroids[r["cluster"], r["component"]] = r["total"] // r["members"]
    joined = stored(kept.mapInArrow(_memberships(spark.sparkContext.broadcast((centroids, simplex))), "vec_id long, cluster int, distance long"), "clusters")
    inertia = {r["cluster"]: r["inertia"] for r in joined.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, x)).encode()).hexdigest() for x in centroids.tolist()]
    described = spark.createDataFrame(
        [(c, n, sum(inertia.values()), digests[c]) for c, n in inertia.items()], "cluster int, cluster_inertia long, inertia long, centroid_sha256 string"
    )
    return joined.join(F.broadcast(described), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
