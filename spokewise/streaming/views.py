"""Results over orders and lines that stay current as files arrive.

Each run takes all orders and lines that have arrived since the last one as one
batch, stores their few columns under the batch's id, and joins them with each
other and with the partners that came before, so each matching pair is joined
once, whichever side comes first.  These are ordinary joins, which spill to
disk: no row is kept in the memory of an executor to wait for its partner.
Every batch stores its sums per group under its own id (a retried batch
replaces its own folders), and readers add the stored sums up.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from spokewise.functions.dates import month_start
from spokewise.functions.text import relabel
from spokewise.operators.cleaning import clean_store_orders
from spokewise.plans.measures import REVENUE, with_line_revenue
from spokewise.schemas import Tables
from spokewise.streaming.sources import run_available, table_stream

UNITS = "units"
BATCH_ID = StructField("batch_id", LongType())


ORDER_COLUMNS = ["order_id", "customer_id", "store_id", "order_date"]
LINE_COLUMNS = ["order_id", "product_id", UNITS, REVENUE]


def arriving_rows(spark: SparkSession, root: str) -> DataFrame:
    """One stream of order rows and lines, told apart by ``is_line``; rows without an order id never join."""
    orders = clean_store_orders(table_stream(spark, root, "store_orders", files_per_batch=None))
    lines = with_line_revenue(table_stream(spark, root, "order_items", files_per_batch=None))
    lines = lines.withColumnRenamed("quantity", UNITS)
    return (
        orders.select(*ORDER_COLUMNS, F.lit(False).alias("is_line"))
        .unionByName(lines.select(*LINE_COLUMNS, F.lit(True).alias("is_line")), allowMissingColumns=True)
        .where(F.col("order_id").isNotNull())
    )


def new_order_lines(rows: DataFrame, batch_id: int) -> DataFrame:
    """Lines joined to their orders where either came with this batch; repeated keys multiply.

    ``rows`` are those of all batches up to this one.
    """
    orders = rows.where(~F.col("is_line")).select(*ORDER_COLUMNS, "batch_id")
    lines = rows.where("is_line").select(*LINE_COLUMNS, "batch_id")
    new = F.col("batch_id") == batch_id
    pairs = orders.where(new).drop("batch_id").join(lines.drop("batch_id"), "order_id")
    if batch_id == 0:
        return pairs
    return pairs.unionByName(orders.where(~new).drop("batch_id").join(lines.where(new).drop("batch_id"), "order_id"))


def stored_batches(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """What all batches stored under ``path``; empty before the first batch."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def keep_sums(
    spark: SparkSession,
    root: str,
    grouped: Callable[[DataFrame], DataFrame],
    groups: Sequence[str],
    distinct: Mapping[str, str],
    target: str,
    checkpoint: str,
) -> DataFrame:
    """Process the orders and lines that have arrived; return revenue, units and distinct counts per group so far.

    ``grouped`` adds the group columns to joined lines.  ``distinct`` maps the
    name of a count to the column whose different values it counts; a value
    counts in the batch that first brings it to a group.
    """
    arriving = arriving_rows(spark, root)

    def sums(df: DataFrame, keys: Sequence[str], *counts: str) -> DataFrame:
        return df.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in (REVENUE, UNITS, *counts)])

    def keep(df: DataFrame, name: str, batch_id: int) -> DataFrame:
        """Store a table's part of this batch; returns the parts of all batches up to it."""
        df.write.mode("overwrite").parquet(f"{target}/{name}/batch_id={batch_id}")
        parts = stored_batches(spark, f"{target}/{name}", StructType([*df.schema, BATCH_ID]))
        return parts.where(F.col("batch_id") <= batch_id)

    def store(batch: DataFrame, batch_id: int) -> None:
        pairs = grouped(new_order_lines(keep(batch, "arrived", batch_id), batch_id))
        if distinct:
            values = keep(sums(pairs, [*groups, *distinct.values()]), "values", batch_id)
            new = F.col("batch_id") == batch_id
            parts = values.where(new).select(*groups, REVENUE, UNITS)
            for name, column in distinct.items():
                firsts = first_values(values, [*groups, column], batch_id).select(*groups, F.lit(1).alias(name))
                parts = parts.unionByName(firsts, allowMissingColumns=True)
        else:
            parts = pairs
        # Sorted, so that readers of a range of the first group column skip files.
        keep(sums(parts, groups, *distinct).sortWithinPartitions(*groups), "sums", batch_id)

    run_available(arriving.writeStream.outputMode("append").foreachBatch(store), checkpoint)
    counts = [F.lit(0).cast("long").alias(name) for name in distinct]
    empty = grouped(new_order_lines(spark.createDataFrame([], StructType([*arriving.schema, BATCH_ID])), 0))
    return stored_batches(spark, f"{target}/sums", sums(empty.select("*", *counts), groups, *distinct).schema)


def first_values(values: DataFrame, columns: Sequence[str], batch_id: int) -> DataFrame:
    """The different values of ``columns`` that no batch before this one brought; null equals null."""
    new = F.col("batch_id") == batch_id
    brought = values.where(new).select(*columns).distinct()
    if batch_id == 0:
        return brought
    earlier = values.where(~new).select(*[F.col(c).alias(f"earlier_{c}") for c in columns])
    same = [F.col(c).eqNullSafe(F.col(f"earlier_{c}")) for c in columns]
    return brought.join(earlier, same, "left_anti")


def total(stored: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Add up the sums that the batches stored per group."""
    return stored.groupBy(*groups).agg(*[F.sum(c).alias(c) for c in stored.columns if c not in groups])


def monthly_sums(spark: SparkSession, root: str, target: str, checkpoint: str) -> DataFrame:
    """Revenue, units and distinct orders per order month."""
    groups = ["month_start"]

    def grouped(lines: DataFrame) -> DataFrame:
        return lines.withColumn("month_start", month_start("order_date"))

    return total(keep_sums(spark, root, grouped, groups, {"orders": "order_id"}, target, checkpoint), groups)


def daily_store_sums(spark: SparkSession, root: str, target: str, checkpoint: str) -> DataFrame:
    """Revenue, units and distinct orders per store and order day."""
    groups = ["store_id", "order_day"]

    def grouped(lines: DataFrame) -> DataFrame:
        return lines.withColumn("order_day", F.to_date("order_date"))

    return total(keep_sums(spark, root, grouped, groups, {"orders": "order_id"}, target, checkpoint), groups)


def category_sums(spark: SparkSession, root: str, fixed: Tables, target: str, checkpoint: str) -> DataFrame:
    """Revenue, units and distinct orders per category name."""
    categories = relabel(fixed.categories.select("category_id", "category_name"), "category_name")
    named = fixed.products.select("product_id", "category_id").join(categories, "category_id")
    groups = ["category_name"]

    def grouped(lines: DataFrame) -> DataFrame:
        return lines.join(named, "product_id")

    return total(keep_sums(spark, root, grouped, groups, {"orders": "order_id"}, target, checkpoint), groups)


def state_sums(spark: SparkSession, root: str, fixed: Tables, target: str, checkpoint: str) -> DataFrame:
    """Revenue, units, distinct buyers and distinct orders per customer state."""
    states = relabel(fixed.customers.select("customer_id", "state"), "state")
    groups = ["state"]
    counts = {"customers": "customer_id", "orders": "order_id"}

    def grouped(lines: DataFrame) -> DataFrame:
        return lines.join(states, "customer_id")

    return total(keep_sums(spark, root, grouped, groups, counts, target, checkpoint), groups)


def product_demand(spark: SparkSession, root: str, target: str, checkpoint: str) -> DataFrame:
    """Units and revenue per order time and product, one row per batch that brought some.

    Filter on ``order_date`` before adding them up: only files of that time are read.
    """
    return keep_sums(spark, root, lambda lines: lines, ["order_date", "product_id"], {}, target, checkpoint)


def repeat_customers(spark: SparkSession, root: str, target: str, checkpoint: str) -> DataFrame:
    """One row: all ordering customers (``total``), those with one order, and those with more.

    Spark keeps each customer's smallest and largest order id; they differ
    once the customer has two orders, however often order rows repeat.  A
    batch stores the standing of the customers it brings, which only rises.
    """
    orders = table_stream(spark, root, "store_orders").groupBy("customer_id").agg(
        F.min("order_id").alias("low"), F.max("order_id").alias("high")
    )
    standing = orders.select(
        "customer_id", F.when(F.col("low").isNull(), 0).when(F.col("low") == F.col("high"), 1).otherwise(2).alias("orders")
    )

    def store(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{target}/batch_id={batch_id}")

    run_available(standing.writeStream.outputMode("update").foreachBatch(store), checkpoint)
    latest = stored_batches(spark, target, standing.schema).groupBy("customer_id").agg(F.max("orders").alias("orders"))
    return latest.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("orders") == 1).alias("one_time"),
        F.count_if(F.col("orders") == 2).alias("repeat"),
    )
