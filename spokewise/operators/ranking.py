"""Global ranking without a single-partition window.

``ntile``, ``row_number`` and ``dense_rank`` over a whole table need every
row's position in one total order.  Spark's window functions without
``partitionBy`` move all rows into one task; these helpers compute positions
in parallel instead:

1. range-partition the rows on the full sort key (as many ranges as the
   session's shuffle sizing gives) and sort each partition,
2. number rows within their partition (``monotonically_increasing_id``),
3. store that numbering reliably (``checkpoint``) so range bounds, which
   Spark samples, can never differ between two evaluations,
4. collect one count per partition (a list as long as the partition count)
   and add each partition's running offset.

The sort key must be total (unique per row) for results to be
deterministic; callers append tie-breaking columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from spokewise.session import checkpoint_dir

_LOCAL_BITS = 33
_LOCAL_MASK = (1 << _LOCAL_BITS) - 1


def with_global_position(
    df: DataFrame,
    order: Sequence[Column],
    name: str = "position",
    num_partitions: int | None = None,
) -> tuple[DataFrame, int]:
    """Add a 0-based ``name`` column giving each row's place in ``order``.

    Returns the new DataFrame and the total row count.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    # Without an explicit count the range shuffle takes the session's shuffle
    # sizing, and adaptive execution may merge neighbouring ranges, which keeps
    # partition ids in key order.
    ranged = df.repartitionByRange(num_partitions, *order) if num_partitions else df.repartitionByRange(*order)
    ranged = (
        ranged.sortWithinPartitions(*order)
        .withColumn("__rid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    part = F.shiftright(F.col("__rid"), _LOCAL_BITS)
    local = F.col("__rid").bitwiseAND(F.lit(_LOCAL_MASK))
    counts = sorted(
        (r["p"], r["n"])
        for r in ranged.groupBy(part.alias("p")).agg(F.count("*").alias("n")).collect()
    )
    offsets, running = [], 0
    for p, c in counts:
        offsets.append((p, running))
        running += c
    # One row per partition: a size known on the driver, safe to broadcast.
    offset_df = spark.createDataFrame(
        offsets, StructType([StructField("__p", LongType()), StructField("__off", LongType())])
    )
    out = (
        ranged.withColumn("__p", part)
        .join(F.broadcast(offset_df), "__p")
        .withColumn(name, F.col("__off") + local)
        .drop("__p", "__off", "__rid")
    )
    return out, running


def ntile_of(position: Column, total: int, tiles: int) -> Column:
    """SQL ``NTILE(tiles)`` from a 0-based position among ``total`` rows.

    Tiles differ in size by at most one and earlier tiles take the remainder.
    """
    q, r = divmod(total, tiles)
    big = r * (q + 1)
    return (
        F.when(position < F.lit(big), F.floor(position / F.lit(q + 1)) + 1)
        .otherwise(F.lit(r) + F.floor((position - F.lit(big)) / F.lit(max(q, 1))) + 1)
        .cast("int")
    )


def with_ntile(df: DataFrame, order: Sequence[Column], tiles: int, name: str) -> DataFrame:
    """Add ``NTILE(tiles) OVER (ORDER BY order)`` computed in parallel."""
    positioned, total = with_global_position(df, order, "__pos")
    return positioned.withColumn(name, ntile_of(F.col("__pos"), total, tiles)).drop("__pos")


def with_row_number(df: DataFrame, order: Sequence[Column], name: str = "row_number") -> DataFrame:
    """Add ``ROW_NUMBER() OVER (ORDER BY order)`` (from 1) computed in parallel."""
    positioned, _ = with_global_position(df, order, "__pos")
    return positioned.withColumn(name, (F.col("__pos") + 1).cast("long")).drop("__pos")


def with_dense_rank(df: DataFrame, value: str, name: str, descending: bool = True) -> DataFrame:
    """Add ``DENSE_RANK() OVER (ORDER BY value)``, nulls last, computed in parallel.

    The distinct values are ranked (they are unique, so the order is total)
    and joined back with a null-safe equality.
    """
    v = F.col("__v")
    distinct = df.select(F.col(value).alias("__v")).distinct()
    ranked, _ = with_global_position(
        distinct, [v.desc_nulls_last() if descending else v.asc_nulls_last()], "__pos"
    )
    ranked = ranked.select("__v", (F.col("__pos") + 1).cast("int").alias(name))
    return df.join(ranked, df[value].eqNullSafe(ranked["__v"])).drop("__v")
