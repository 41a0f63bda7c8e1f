"""Measures shared by the analyses: line revenue, per-order sums, discount bands, statuses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.functions.money import net_line_revenue

REVENUE = "revenue"


def with_line_revenue(items: DataFrame, name: str = REVENUE) -> DataFrame:
    """Order lines with their exact net revenue (``decimal(37,8)``)."""
    return items.withColumn(name, net_line_revenue())


def revenue_per_order(items: DataFrame, keep_null_order: bool = False) -> DataFrame:
    """Lines summed per ``order_id`` before any join: ``order_id, lines, units, revenue``.

    Analyses that only need an order's total revenue join this instead of the
    lines: the sum over joined lines equals the sum over joined per-order
    totals (a repeated order row multiplies both the same way), and the join
    then moves one row per order instead of one per line.  Null keys never
    join, so they are dropped unless ``keep_null_order``.
    """
    lines = items if keep_null_order else items.where(F.col("order_id").isNotNull())
    return lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("units"),
        F.sum(net_line_revenue()).alias(REVENUE),
    )


def order_totals(t) -> DataFrame:
    """Per-order line sums of a table bundle: the stored ones when present, else computed."""
    if t.order_totals is not None:
        return t.order_totals
    return revenue_per_order(t.order_items)


def discount_band(discount: str | Column = "discount") -> Column:
    """Discount band by first match; a null discount falls through to High."""
    d = F.col(discount) if isinstance(discount, str) else discount
    return (
        F.when(d == 0, "No Discount")
        .when(d <= F.lit(0.10).cast("decimal(3,2)"), "Low (1-10%)")
        .when(d <= F.lit(0.20).cast("decimal(3,2)"), "Medium (11-20%)")
        .otherwise("High (20%+)")
    )


def fulfillment_status(shipped_date: Column, required_date: Column) -> Column:
    """Not Shipped, Late (shipped after the required time) or On Time, by first match."""
    return (
        F.when(shipped_date.isNull(), "Not Shipped")
        .when(shipped_date.cast("timestamp_ntz") > required_date, "Late")
        .otherwise("On Time")
    )
