"""Analysis views that are published once and follow the stored tables as raw files arrive.

The views read stored analyses, which every intake computes anew from all that
is stored.  The analyses rank whole tables, so they can't be added up from parts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.operators.cleaning import status_lookup
from spokewise.plans.catalog import ANALYSES, register_views
from spokewise.plans.pipeline import layer_dir, store_analyses, table_dir
from spokewise.schemas import CLEAN_SCHEMAS, RAW_SCHEMAS, Tables
from spokewise.sources.versions import newest, write_table
from spokewise.streaming.incremental import ingest_table

# The column that sums up a view; all others have net_revenue.
MEASURES = {
    "vw_product_velocity": "total_units_sold",
    "vw_customer_rfm": "monetary",
    "vw_customer_retention_summary": "total_customers",
    "vw_order_fulfillment": "days_late",
    "vw_order_status_funnel": "order_count",
    "vw_stock_risk": "units_sold_last_90_days",
}


def publish(spark: SparkSession, out: str) -> list[str]:
    """Publish the twelve views over the analyses under ``out``, if they aren't yet; returns their names.

    Analyses not stored yet start as those of empty tables; stored ones stay as they are. Views that exist
    stay too, since each finds the newest results by itself.
    """
    empty = Tables(**{name: spark.createDataFrame([], CLEAN_SCHEMAS[name]) for name in RAW_SCHEMAS})
    empty = empty.with_tables(order_status_lookup=status_lookup(spark))
    for name, analysis in ANALYSES.items():
        path = table_dir(out, "analytics", name)
        if newest(spark, path) is None:
            write_table(analysis(empty), path)
    return register_views(spark, layer_dir(out, "analytics"))


def take_in(spark: SparkSession, root: str, out: str) -> None:
    """Clean the raw files that arrived under ``root``, add each row once, and bring the views up to date."""
    tables = {
        name: ingest_table(spark, root, name, table_dir(out, "clean", name), f"{out}/checkpoints/{name}")
        for name in RAW_SCHEMAS
    }
    store_analyses(Tables(**tables, order_status_lookup=status_lookup(spark)), out)


def measured(rows: DataFrame, view: str) -> DataFrame:
    """The number of a view's rows and the sum of its measure."""
    return rows.agg(
        F.lit(view).alias("view_name"),
        F.count(F.lit(1)).alias("row_count"),
        F.sum(MEASURES.get(view, "net_revenue")).cast("double").alias("total"),
    )


def totals(spark: SparkSession, views: list[str]) -> DataFrame:
    """Rows of each view and the sum of its measure."""
    return reduce(DataFrame.unionByName, [measured(spark.table(view), view) for view in views])
