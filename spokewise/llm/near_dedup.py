"""Near-duplicate documents: MinHash bands propose, odd sketches sift, full shingle sets confirm.

Each text becomes its set of distinct word shingles. Documents that agree on all samples of a
MinHash band share a bucket. Documents with equal sets count as one. Inside the buckets, pairs are
first sifted by *odd sketches*: every MinHash sample flips one bit of a bitmap, so the number of ones
in the XOR of two bitmaps shows how many samples differ, most precisely for very similar sets. Pairs
that pass are confirmed on their full sets.

Large buckets are not expanded into all pairs. Every member is compared with its bucket's smallest
document first. The links of all buckets together make groups, and members of one group need no further
comparison, so the second pass only pairs members of different groups. A group of many near copies costs
little more than one comparison for each copy and bucket.

The bands miss a pair of similarity 0.8 with probability 1e-7, the sketches with 1e-5.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.llm.arrow_words import NOT_BLANK, cut_words, mix, slices
from spokewise.operators.components import connected_components
from spokewise.sources.intermediate import stored

BANDS, BAND_ROWS = 40, 5
SKETCH_SAMPLES, SKETCH_BITS = 1024, 2048
SKETCH_COLUMNS = [f"s{i}" for i in range(SKETCH_BITS // 64)]
#: Standard errors by which a sketch may fall short of the similarity asked for.
SKETCH_MARGIN = 4.5


def _multipliers(n: int, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(0, 1 << 63, n, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a text of fewer words is one shingle."""
    words = cut_words(texts, NOT_BLANK)
    factors, n = _multipliers(size, 7), len(words.hash)
    grams = np.zeros(max(0, n - size + 1), dtype=np.uint64)
    for i in range(size):
        grams += words.hash[i : n - size + 1 + i] * factors[i] if len(grams) else 0
    grams = mix(grams)
    for a, b in zip(words.first[:-1], words.first[1:], strict=True):
        if b - a >= size:
            yield np.unique(grams[a : b - size + 1])
        else:
            yield mix((words.hash[a:b] * factors[: b - a]).sum(keepdims=True) + np.uint64(b - a))[: b - a]


def minima(values: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """The smallest product of the set's values with each factor, modulo 2^64."""
    step = max(1, (1 << 17) // len(factors))
    return np.minimum.reduce([(values[i : i + step, None] * factors).min(0) for i in range(0, len(values), step)])


def _signatures(size: int):
    """Columns of each document: size and digest of its set, and its bucket in each band."""
    factors, turns = _multipliers(BANDS * BAND_ROWS, 11), _multipliers(BAND_ROWS, 13)
    band = np.arange(BANDS, dtype=np.uint64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                counts, digests, keys = [], [], []
                for values in shingle_sets(part["text"], size):
                    counts.append(len(values))
                    digests.append(hashlib.blake2b(values.tobytes(), digest_size=16).digest() if len(values) else None)
                    keys.append(
                        mix((minima(values, factors).reshape(BANDS, BAND_ROWS) * turns).sum(1) + band).view(np.int64)
                        if len(values)
                        else None
                    )
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(counts, pa.int64()), pa.array(digests, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
                    ["doc_id", "n_shingles", "set_id", "bands"],
                )

    return run


def _sketches(size: int):
    """The shingle set of each document and its odd sketch."""
    factors = _multipliers(SKETCH_SAMPLES, 17)
    sample = np.arange(SKETCH_SAMPLES, dtype=np.uint64) << np.uint64(32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                sets = list(shingle_sets(part["text"], size))
                bits = np.zeros((len(sets), SKETCH_BITS), dtype=bool)
                for row, values in zip(bits, sets, strict=True):
                    if len(values):
                        places = mix(minima(values, factors) + sample) % np.uint64(SKETCH_BITS)
                        row[:] = np.bincount(places.astype(np.int64), minlength=SKETCH_BITS) & 1
                columns = np.packbits(bits, axis=1).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [part["node"], pa.array([x.view(np.int64) for x in sets], pa.list_(pa.int64())), *(pa.array(x) for x in columns.T)],
                    ["node", "shingles", *SKETCH_COLUMNS],
                )

    return run


def most_ones(similarity: float) -> int:
    """The largest XOR count at which two sketches may still belong to sets of this similarity."""
    differing = SKETCH_SAMPLES * (1 - similarity)
    flips = 2 * (differing + SKETCH_MARGIN * math.sqrt(differing * similarity))
    ones = SKETCH_BITS / 2 * (1 - math.exp(-2 * flips / SKETCH_BITS))
    return math.ceil(ones + SKETCH_MARGIN / 3 * math.sqrt(ones * (1 - ones / SKETCH_BITS)))


def _ones(a: str, b: str) -> Column:
    """Ones in the XOR of two sketches."""
    return reduce(Column.__add__, [F.bit_count(F.col(f"{a}.{c}").bitwiseXOR(F.col(f"{b}.{c}"))) for c in SKETCH_COLUMNS])


def _confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose full sets reach the similarity."""
    left, right = (sets.select(F.col("node").alias(x), F.col("shingles").alias(f"{x}_set")) for x in "ab")
    both = F.size(F.array_intersect("a_set", "b_set"))
    return pairs.join(left, "a").join(right, "b").where(100 * both >= percent * (F.size("a_set") + F.size("b_set") - both)).select("a", "b")


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets overlap by ``percent`` or more, directly or through others.

    ``docs`` needs ``doc_id`` and ``text``. Returns a row per input row: ``doc_id``, ``n_shingles``,
    ``component_id`` (the group's smallest doc_id) and ``kept`` (whether the row is that document).
    Texts that are null or have no words have an empty set and are linked with nothing. Rows with the
    same doc_id count as one document; a row without doc_id is kept unless it copies another's text.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    signed = stored(
        docs.mapInArrow(_signatures(shingle_words), "doc_id long, n_shingles long, set_id binary, bands array<long>"),
        "signatures",
    )
    banded = signed.where("doc_id is not null").select("doc_id", "set_id", F.posexplode("bands").alias("band", "bucket"))
    shared = (
        banded.withColumn("h", F.xxhash64("set_id"))
        .groupBy("bucket")
        .agg(F.min("doc_id").alias("pivot"), F.min("h").alias("low"), F.max("h").alias("high"))
        .where("low != high")
        .select("bucket", "pivot")
    )
    members = stored(
        banded.join(shared, "bucket")
        .groupBy("bucket", "set_id")
        .agg(F.min("doc_id").alias("node"), F.min("pivot").alias("pivot"), F.min("band").alias("band")),
        "bucket-members",
    ).drop("set_id")
    chosen = members.select("node").distinct()
    sketched = stored(
        docs.join(chosen, docs["doc_id"] == chosen["node"]).select("node", "text").mapInArrow(
            _sketches(shingle_words), f"node long, shingles array<long>, {', '.join(f'{c} long' for c in SKETCH_COLUMNS)}"
        ),
        "sketches",
    )
    sets, sketches = sketched.select("node", "shingles"), sketched.drop("shingles")
    likely = most_ones(percent / 100)

    first = members.where("node != pivot").select("node", "pivot").distinct()
    first = (
        first.join(sketches.alias("x"), "node")
        .join(sketches.withColumnRenamed("node", "pivot").alias("y"), "pivot")
        .where(_ones("x", "y") <= likely)
        .select(F.col("node").alias("a"), F.col("pivot").alias("b"))
    )
    linked = stored(_confirm(first, sets, percent), "links")

    groups = connected_components(linked).withColumnRenamed("component", "group")
    bands = signed.where("doc_id is not null").select(F.col("doc_id").alias("node"), F.transform("bands", lambda x: F.shiftright(x, 33).cast("int")).alias("bands"))
    placed = members.join(groups, "node", "left").withColumn("group", F.coalesce("group", "node"))
    main = (
        placed.groupBy("bucket", "group").count()
        .groupBy("bucket").agg(F.max(F.struct("count", "group")).alias("main"), F.count("*").alias("groups"))
        .where("groups > 1").select("bucket", F.col("main.group").alias("main"))
    )
    open_members = stored(placed.join(main, "bucket"), "open-members")
    bands = bands.join(open_members.select("node").distinct(), "node", "left_semi").dropDuplicates(["node"])
    full = open_members.join(sketches, "node").join(bands, "node")
    x, y = full.where("group != main").alias("x"), full.alias("y")
    first_shared = F.array_position(F.zip_with("x.bands", "y.bands", lambda p, q: (p == q).cast("int")), 1) == F.col("x.band") + 1
    second = (
        x.join(
            y,
            (F.col("x.bucket") == F.col("y.bucket"))
            & (F.col("x.group") != F.col("y.group"))
            & ((F.col("y.group") == F.col("y.main")) | (F.col("x.node") < F.col("y.node")))
            & (F.col("x.node") != F.col("x.pivot"))
            & (F.col("y.node") != F.col("y.pivot"))
            & (_ones("x", "y") <= likely)
            & first_shared,
        )
        .select(F.col("x.node").alias("a"), F.col("y.node").alias("b"))
        .distinct()
    )
    more = stored(_confirm(second, sets, percent), "more-links")
    components = connected_components(more.unionByName(groups.select(F.col("node").alias("a"), F.col("group").alias("b"))))

    same = signed.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("node"))
    same = same.join(components, "node", "left").select("set_id", F.coalesce("component", "node").alias("component_id"))
    return (
        signed.join(same, "set_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )
