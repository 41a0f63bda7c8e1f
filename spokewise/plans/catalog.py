"""The twelve analyses, by name, and their publication as SQL views."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from spokewise.plans import customers, operations, products, sales
from spokewise.schemas import Tables
from spokewise.sources.tables import table_path
from spokewise.sources.versions import newest_rows_sql

# The twelve published analyses, in their usual reading order.
ANALYSES: dict[str, Callable[[Tables], DataFrame]] = {
    "monthly_revenue_trend": sales.monthly_revenue_trend,
    "category_performance": sales.category_performance,
    "product_velocity": products.product_velocity,
    "customer_rfm": customers.customer_rfm,
    "customer_retention_summary": customers.customer_retention_summary,
    "discount_effectiveness": sales.discount_effectiveness,
    "store_staff_performance": operations.store_staff_performance,
    "order_fulfillment": operations.order_fulfillment,
    "order_status_funnel": operations.order_status_funnel,
    "stock_risk": operations.stock_risk,
    "top_bottom_products": products.top_bottom_products,
    "revenue_by_state": customers.revenue_by_state,
}

VIEW_PREFIX = "vw_"


def register_views(spark: SparkSession, folder: str) -> list[str]:
    """Publish the analyses stored as ``<folder>/<analysis>.parquet`` as catalog views ``vw_<analysis>``; returns the names.

    A view finds the newest version whenever it is queried, so it shows what the latest refresh stored and
    never has to be published again. With a persistent catalog the views outlive the session.
    """
    names = []
    for name in ANALYSES:
        view = VIEW_PREFIX + name
        spark.sql(f"CREATE OR REPLACE VIEW {view} AS {newest_rows_sql(spark, table_path(folder, name))}")
        names.append(view)
    return names
