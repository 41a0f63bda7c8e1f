"""Where a job keeps its durable state: checkpoints and stored tables.

Both locations come from the session so that a cluster can point them at a
shared file system.  ``spark.checkpoint.dir`` names the checkpoint folder;
``spark.spokewise.output.root`` (default: a ``spokewise`` folder under
``spark.sql.warehouse.dir``) names where jobs store their tables.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

OUTPUT_ROOT_CONF = "spark.spokewise.output.root"
# Version of the stored layout (tables, stream state and checkpoints); a new
# layout gets a new folder instead of reading state it does not understand.
LAYOUT_VERSION = "layout-5"


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's reliable checkpoint folder, registering it with the context.

    The folder named by ``spark.checkpoint.dir`` is used as is.  A local session
    that names none gets a folder under the warehouse directory; on a cluster
    that folder may not be shared, so a missing setting is an error there.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def output_root(spark: SparkSession, source_root: str | None = None) -> str:
    """Folder under which jobs store tables, one sub-folder per input dataset."""
    base = spark.conf.get(OUTPUT_ROOT_CONF, None)
    if not base:
        base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/spokewise"
    base = base.rstrip("/")
    if source_root is None:
        return base
    tag = source_root.rstrip("/").rsplit("/", 1)[-1] or "root"
    digest = hashlib.sha1(source_root.encode("utf-8")).hexdigest()[:10]
    return f"{base}/{LAYOUT_VERSION}/{tag}-{digest}"


def run_token() -> str:
    """A fresh name for folders that belong to one run only."""
    return uuid.uuid4().hex


# Bytes of stored input per shuffle partition when a job starts, and the
# bounds of that count.  Shuffles carry pruned, partly combined rows, far
# fewer bytes than the input, and adaptive execution merges partitions that
# come out small, so the count only has to be large enough for the biggest
# shuffle; the upper bound keeps map × reduce block counts manageable.
INPUT_BYTES_PER_SHUFFLE_PARTITION = 1 << 30
MIN_SHUFFLE_PARTITIONS = 200
MAX_SHUFFLE_PARTITIONS = 20_000


def scale_settings(input_bytes: int) -> dict[str, str]:
    """Session settings for jobs over ``input_bytes`` of stored tables.

    Adaptive execution re-plans at each shuffle: it merges small partitions,
    splits skewed join partitions and turns joins with a small measured side
    into broadcasts.  Scan splits of 256 MiB keep the task count of a large
    scan moderate (column pruning makes each split read far less).
    """
    partitions = min(
        MAX_SHUFFLE_PARTITIONS,
        max(MIN_SHUFFLE_PARTITIONS, -(-input_bytes // INPUT_BYTES_PER_SHUFFLE_PARTITION)),
    )
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.files.maxPartitionBytes": "256m",
    }


def input_bytes(spark: SparkSession, root: str) -> int:
    """Total stored bytes under ``root``, from the file listing (no file is opened)."""
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(root)
        .select("length")
    )
    return int(listing.agg(F.coalesce(F.sum("length"), F.lit(0))).first()[0])


def apply_scale_settings(spark: SparkSession, root: str) -> dict[str, str]:
    """Apply :func:`scale_settings` for the tables under ``root``, except what the cluster set.

    A setting given when the session was built (``--conf`` at submit time or
    the builder's ``config``) is kept.  Returns the settings applied.
    """
    submitted = spark.sparkContext.getConf()
    applied = {}
    for key, value in scale_settings(input_bytes(spark, root)).items():
        if submitted.contains(key):
            continue
        spark.conf.set(key, value)
        applied[key] = value
    return applied
