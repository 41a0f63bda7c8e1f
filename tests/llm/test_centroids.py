"""Centroid clustering against a plain loop over all vectors and centroids."""

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql.types import ArrayType, FloatType, LongType, StringType, StructField, StructType

from spokewise.llm.centroids import Simplex, cluster_vectors, nearest, squared_distances

SCHEMA = StructType([
    StructField("vec_id", LongType()), StructField("embedding", ArrayType(FloatType())), StructField("cluster", StringType()),
])


def plainly(rows, dimensions, clusters, rounds):
    """Vector ids with cluster, squared distance, both sums and the centroid's digest."""
    kept = [
        (i, [math.floor(64 * float(x)) for x in v])
        for i, v in rows
        if v is not None and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)
    ]
    def place(row):
        return (row[0] is None, hashlib.sha256(f"1:{row[0]}".encode()).hexdigest() if row[0] is not None else "", row[1])

    centroids = [v for _, v in sorted(kept, key=place)[:clusters]]
    def closest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids))

    for _ in range(rounds):
        members = {}
        for _, v in kept:
            members.setdefault(closest(v)[1], []).append(v)
        for k, own in members.items():
            centroids[k] = [sum(x) // len(own) for x in zip(*own)]
    found = [(i, *closest(v)[::-1]) for i, v in kept]
    total = sum(d for *_, d in found)
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return [(i, k, d, sum(y for _, x, y in found if x == k), total, digests[k]) for i, k, d in found]


def in_order(rows):
    return sorted(map(tuple, rows), key=lambda r: (r[0] is None, *map(str, r)))


def test_equals_a_plain_loop_with_odd_rows(spark):
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(5, 6))
    rows = [(i, np.float32(centres[i % 5] + draw.normal(size=6) / 4).tolist()) for i in range(300)]
    rows += [rows[7], rows[7], (7, [0.0] * 6), (None, [1.0] * 6), (None, [0.5] * 6)]  # repeated rows, an id with two vectors, no id
    rows += [(900, None), (901, []), (902, [1.0] * 5), (903, [1.0] * 7), (904, [None] + [1.0] * 5)]
    rows += [(905, [math.nan] * 6), (906, [math.inf] + [0.0] * 5)]
    frame = spark.createDataFrame([(i, v, "own") for i, v in rows], SCHEMA).repartition(5)
    found = cluster_vectors(frame, dimensions=6, clusters=7)
    assert in_order(found.collect()) == in_order(plainly(rows, 6, 7, 3))


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [0.25, -0.01])], [(i, [1.0, 2.0]) for i in range(20)]])
def test_few_or_equal_vectors(spark, rows):
    frame = spark.createDataFrame([(i, v, None) for i, v in rows], SCHEMA)
    assert in_order(cluster_vectors(frame, dimensions=2, clusters=4).collect()) == in_order(plainly(rows, 2, 4, 3))


def test_too_large_components_are_an_error(spark):
    with pytest.raises(Exception, match="component of"):
        cluster_vectors(spark.createDataFrame([(1, [3e9], None)], SCHEMA), dimensions=1).collect()


@pytest.mark.parametrize("size", [3, 1_000, 1 << 26])
def test_bounds_never_lose_the_nearest(size):
    draw = np.random.default_rng(size)
    centroids = draw.integers(-size, size, (12, 20))
    vectors = np.concatenate([draw.integers(-size, size, (2_000, 20)), centroids + draw.integers(-1, 2, (12, 20)), centroids])
    simplex = Simplex(centroids)
    found, distance, compared = nearest(vectors, squared_distances(vectors, simplex.pivots), centroids, simplex)
    full = squared_distances(vectors, centroids)
    assert (found == full.argmin(1)).all() and (distance == full.min(1)).all()
    assert compared <= full.size


def test_bounds_rule_out_far_centroids():
    draw = np.random.default_rng(1)
    centroids = draw.integers(-1000, 1000, (12, 20))
    vectors = np.repeat(centroids, 50, axis=0) + draw.integers(-20, 20, (600, 20))
    simplex = Simplex(centroids)
    assert nearest(vectors, squared_distances(vectors, simplex.pivots), centroids, simplex)[2] < 1.2 * len(vectors)
