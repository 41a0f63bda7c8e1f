"""Upserts into a keyed table: the row with the largest ``id`` wins for each key.

A batch is reduced to one row per key, and rows newer than the stored ones are
appended; stored rows are never rewritten, and of them only keys and ids are read.
A stop while writing loses nothing: files of a failed append stay invisible.
Readers pick the newest row of each key.  That choice doesn't depend on the
order or the split of batches, and a batch applied again appends nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from spokewise.sources.versions import exists


def latest_per_key(df: DataFrame, key: str, version: str = "id") -> DataFrame:
    """One row per key: the row with the largest ``version``.

    A ``max_by`` aggregation with map-side combining, so a key with very many
    versions is reduced inside each map task instead of sorted in one task.
    """
    others = [c for c in df.columns if c != key]
    latest = df.groupBy(key).agg(F.max_by(F.struct(*others), F.col(version)).alias("__row"))
    return latest.select(key, *[F.col("__row")[c].alias(c) for c in others]).select(*df.columns)


def merge_batch(batch: DataFrame, target: str, key: str, version: str = "id") -> dict[str, int]:
    """Upsert ``batch`` into the keyed table at ``target``; returns the counts of appended and skipped rows.

    Rows with a null key are skipped.
    """
    spark = batch.sparkSession
    fresh = latest_per_key(batch.where(F.col(key).isNotNull()), key, version)
    if exists(spark, target):
        stored = spark.read.schema(fresh.schema).parquet(target).groupBy(key).agg(F.max(version).alias("__stored"))
        fresh = fresh.join(stored, key, "left").where(F.col("__stored").isNull() | (F.col(version) > F.col("__stored"))).drop("__stored")
    seen = Observation("appended")
    fresh.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("append").parquet(target)
    return {"appended": seen.get["rows"], "skipped": batch.where(F.col(key).isNull()).count()}


def read_keyed(spark: SparkSession, target: str, key: str, version: str = "id") -> DataFrame:
    """The keyed table: the newest stored row of each key."""
    return latest_per_key(spark.read.parquet(target), key, version)


def compact(spark: SparkSession, source: str, target: str, key: str, version: str = "id") -> None:
    """Write the keyed table at ``source`` to the new folder ``target`` with one row per key.

    Point readers and later batches at ``target`` once this returns; ``source`` stays as it is.
    """
    read_keyed(spark, source, key, version).write.parquet(target)
