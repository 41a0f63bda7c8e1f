"""Exact duplicate texts, through an extendible-hash index on shared files.

Texts are indexed under a 64-bit hash. The index is cut into buckets by leading hash bits. A directory of
2^depth cells maps hash prefixes to buckets; it doubles until no bucket holds more hashes than its
capacity, while neighbouring cells with few hashes share a bucket. Texts are grouped inside their bucket,
by all their bytes, and each bucket, a range of hashes, is written by one owner task. Different texts with
the same hash form a chain there. A document finds its group through the directory: hash, cell, bucket,
chain, and in the chain the entry of its own text.

Everything is built-in DataFrame operations. Copies are combined before they leave the task that reads
them, so a text that fills a third of the table moves once for each task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.llm.texts import ascii_lower
from spokewise.sources.intermediate import stored

BUCKET_ENTRIES = 50_000
#: A directory of at most a million cells, a few MB, is sent to all tasks; a deeper one is joined.
BROADCAST_DEPTH = 20
#: One hash can't be parted, and prefixes this long hardly hold another.
MAX_DEPTH = 62


def _cell(depth: int) -> Column:
    """The directory cell of a hash: its leading ``depth`` bits."""
    return F.shiftrightunsigned("hash", 64 - depth) if depth else F.lit(0).cast("long")


def bucket_directory(entries: DataFrame, capacity: int = BUCKET_ENTRIES) -> tuple[DataFrame, int]:
    """Map the cells of the shallowest sufficient directory to buckets: ``(cell, bucket)`` and the depth.

    ``entries`` has a row for each ``hash``. A bucket is named by its first cell.
    """
    depth = min(MAX_DEPTH, max(0, math.ceil(math.log2(max(1, entries.count()) / capacity))))
    while True:
        cells = stored(
            entries.groupBy(_cell(depth).alias("cell")).agg(F.count("*").alias("n"), (F.min("hash") != F.max("hash")).alias("parts")),
            "directory",
        )
        if depth == MAX_DEPTH or not cells.where((F.col("n") > capacity) & F.col("parts")).limit(1).count():
            break
        depth += 1
    levels = cells.select("cell", "n", F.explode(F.sequence(F.lit(0), F.lit(depth))).alias("level"))
    levels = levels.withColumn("first", F.expr(f"shiftleft(shiftright(cell, {depth} - level), {depth} - level)"))
    roomy = levels.groupBy("level", "first").agg(F.sum("n").alias("n")).where((F.col("n") <= capacity) | (F.col("level") == depth))
    buckets = levels.drop("n").join(roomy, ["level", "first"]).groupBy("cell").agg(F.min("first").alias("bucket"))
    return buckets, depth


def exact_duplicates(docs: DataFrame, capacity: int = BUCKET_ENTRIES) -> DataFrame:
    """Group documents (``doc_id, text``) whose texts are equal after lower-casing A-Z.

    A null text counts as empty. The row with the largest ``doc_id`` stays. Returns a row per input row:
    ``doc_id, keep_id, group_size, kept, text_sha256``. Rows that repeat the staying doc_id are all
    marked as kept; a row without doc_id stays only where no copy has one.
    """
    texts = docs.select(F.col("doc_id").cast("long"), ascii_lower(F.col("text")).alias("norm"))
    texts = texts.withColumn("hash", F.xxhash64("norm"))
    probes = stored(texts.select("doc_id", "hash", F.sha2("norm", 256).alias("text_sha256")), "text-hashes")
    directory, depth = bucket_directory(probes.select("hash").distinct(), capacity)
    directory = F.broadcast(directory) if depth <= BROADCAST_DEPTH else directory

    def in_bucket(rows: DataFrame) -> DataFrame:
        return rows.withColumn("cell", _cell(depth)).join(directory, "cell").drop("cell")

    groups = in_bucket(texts).groupBy("bucket", "hash", "norm").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    entry = F.struct(F.sha2("norm", 256).alias("text_sha256"), "keep_id", "group_size")
    chains = groups.select("bucket", "hash", entry.alias("entry")).groupBy("bucket", "hash").agg(F.collect_list("entry").alias("chain"))
    index = stored(chains.repartition("bucket").sortWithinPartitions("bucket", "hash"), "text-index")

    found = in_bucket(probes).join(index, ["bucket", "hash"])
    own = F.filter("chain", lambda x: x["text_sha256"] == F.col("text_sha256"))[0]
    return found.select("doc_id", own.alias("entry"), "text_sha256").select(
        "doc_id", "entry.keep_id", "entry.group_size", F.col("doc_id").eqNullSafe(F.col("entry.keep_id")).alias("kept"), "text_sha256"
    )
