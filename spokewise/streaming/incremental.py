"""Streaming jobs: exactly-once ingestion, running counts and results kept current.

Three patterns, all restartable from their checkpoint without loss or
repeats:

* **Append-only ingestion** (clean orders, lines, late-shipment alerts) uses
  the Parquet file sink, whose commit log makes every micro-batch appear
  exactly once.
* **Running counts over one stream** (order status, discount bands) are
  native streaming aggregations; the state store holds one row per group and
  each micro-batch replaces the small result table.
* **Sums over orders and lines** (by month, store-day, category, state, or
  order time and product for stock risk) come from joining each batch with
  itself and with the rows stored before (:mod:`spokewise.streaming.views`): a
  batch stores the sums it adds, and a retried batch replaces its own.

In every case a line counts once its order has arrived, whichever comes
first, and nothing is dropped for lateness.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.operators.cleaning import clean_store_orders, status_lookup
from spokewise.plans.measures import REVENUE, discount_band, fulfillment_status, with_line_revenue
from spokewise.plans.pipeline import CLEANERS
from spokewise.schemas import CLEAN_SCHEMAS, RAW_SCHEMAS
from spokewise.sources.dump import dumped_tables, ingest_dump_table
from spokewise.sources.sinks import overwrite_files
from spokewise.streaming.sources import run_available, table_stream
from spokewise.functions.money import round2

def ingest_table(spark: SparkSession, root: str, name: str, target: str, checkpoint: str) -> DataFrame:
    """Append every arriving row of a raw table, cleaned, to ``target`` exactly once."""
    stream = table_stream(spark, root, name)
    stream = CLEANERS.get(name, lambda d: d)(stream)
    run_available(stream.writeStream.format("parquet").option("path", target), checkpoint)
    return spark.read.schema(CLEAN_SCHEMAS[name]).parquet(target)


def ingest_dump(spark: SparkSession, root: str, target: str, checkpoint: str) -> DataFrame:
    """Parse arriving dump text into the clean tables it fills; returns the rows stored per table."""
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        for name in dumped_tables(batch):
            rows = CLEANERS.get(name, lambda d: d)(ingest_dump_table(batch, name))
            overwrite_files(rows, f"{target}/{name}/batch_id={batch_id}")

    run_available(table_stream(spark, root, "dump_lines").writeStream.foreachBatch(on_batch), checkpoint)
    rows = []
    for name in RAW_SCHEMAS:
        try:
            rows.append((name, spark.read.parquet(f"{target}/{name}").count()))
        except Exception as err:
            if "PATH_NOT_FOUND" not in str(err):
                raise
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def late_shipment_alerts(spark: SparkSession, root: str, stores: DataFrame, target: str, checkpoint: str) -> DataFrame:
    """Emit each order row as soon as it is known to be late; alerts are appended exactly once."""
    orders = clean_store_orders(table_stream(spark, root, "store_orders"))
    alerts = (
        orders.join(stores.select("store_id", "store_name"), "store_id")
        .join(F.broadcast(status_lookup(spark)), F.col("order_status") == F.col("status_id"))
        .where(fulfillment_status(F.col("shipped_date"), F.col("required_date")) == "Late")
        .select(
            "store_name",
            "order_id",
            "status_name",
            "required_date",
            "shipped_date",
            F.datediff("shipped_date", "required_date").cast("int").alias("days_late"),
        )
    )
    run_available(alerts.writeStream.format("parquet").option("path", target), checkpoint)
    return spark.read.schema(alerts.schema).parquet(target)


def running_status_counts(spark: SparkSession, root: str, target: str, checkpoint: str) -> DataFrame:
    """Running count of order rows per status code (unknown and null codes included)."""
    orders = table_stream(spark, root, "store_orders")
    counts = (
        orders.join(F.broadcast(status_lookup(spark)), F.col("order_status") == F.col("status_id"), "left")
        .groupBy("order_status", "status_name")
        .agg(F.count(F.lit(1)).alias("order_count"))
    )
    sink = counts.writeStream.outputMode("complete").foreachBatch(lambda df, _: overwrite_files(df, target))
    run_available(sink, checkpoint)
    return spark.read.parquet(target)


def running_discount_bands(spark: SparkSession, root: str, target: str, checkpoint: str) -> DataFrame:
    """Running line count, units and exact revenue per discount band."""
    lines = with_line_revenue(table_stream(spark, root, "order_items"))
    sums = lines.groupBy(discount_band().alias("discount_band")).agg(
        F.count(F.lit(1)).alias("line_items"),
        F.sum("quantity").alias("total_units_sold"),
        F.sum(REVENUE).alias(REVENUE),
    )
    sink = sums.writeStream.outputMode("complete").foreachBatch(lambda df, _: overwrite_files(df, target))
    run_available(sink, checkpoint)
    return spark.read.parquet(target).select(
        "discount_band", "line_items", F.col("total_units_sold").cast("long"), round2(REVENUE).alias("net_revenue")
    )


def latest_order_date(spark: SparkSession, root: str, target: str, checkpoint: str) -> datetime.datetime | None:
    """The latest order time seen so far, over all order rows."""
    latest = table_stream(spark, root, "store_orders").agg(F.max("order_date").alias("latest"))
    run_available(latest.writeStream.outputMode("complete").foreachBatch(lambda df, _: overwrite_files(df, target)), checkpoint)
    return spark.read.parquet(target).first()["latest"]  # one row
