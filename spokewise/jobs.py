"""Runnable jobs: each takes a session and the folder of raw tables and returns a DataFrame.

``root`` holds the raw tables as ``<root>/<table>.parquet``.  Jobs that store
tables write under :func:`spokewise.session.output_root` (a shared folder on
a cluster), in a sub-folder named after the input, and return what they
stored.  Every job reads the whole input.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.operators import cleaning, hierarchy, quality
from spokewise.operators.merge import merge_batch, read_keyed
from spokewise.plans import approx, catalog, customers, facts, forecasts, operations, pipeline, products, sales
from spokewise.functions.money import rounded_ratio, round2
from spokewise.schemas import CLEAN_SCHEMAS, Tables
from spokewise.session import output_root
from spokewise.sources.dump import ingest_dump_table
from spokewise.sources.tables import load_raw, load_raw_or_clean, read_table, table_path
from spokewise.sources.versions import replace_table as _replace_table
from spokewise.streaming import incremental, live_views, views
from spokewise.streaming.sources import dump_schema


log = logging.getLogger("spokewise")

# Order lines that one task joins and sums in a few hundred megabytes of memory.
LINES_PER_TASK = 1_000_000
MIN_ORDER_TASKS = 8


def raw_tables(spark: SparkSession, root: str) -> Tables:
    return load_raw(spark, root)


def clean(spark: SparkSession, root: str) -> Tables:
    """The clean tables, as a lazy projection over the raw scans."""
    return cleaning.clean_tables(load_raw(spark, root))


def clean_by_order(spark: SparkSession, root: str) -> Tables:
    """The clean tables, with orders and lines dealt by order_id to as many tasks as the lines need.

    For analyses that count distinct orders: each task keeps its orders in
    memory, and so needs the same memory however large the tables are.
    """
    t = clean(spark, root)
    tasks = max(MIN_ORDER_TASKS, -(-t.order_items.count() // LINES_PER_TASK))
    return t.with_tables(**{name: getattr(t, name).where("order_id is not null").repartition(tasks, "order_id") for name in pipeline.BY_ORDER})


def _out(spark: SparkSession, root: str) -> str:
    return output_root(spark, root)


# --- the twelve analyses -------------------------------------------------------------------

def monthly_revenue_trend(spark, root):
    return sales.monthly_revenue_trend(clean(spark, root))


def category_performance(spark, root):
    return sales.category_performance(clean_by_order(spark, root))


def product_velocity(spark, root):
    return products.product_velocity(clean(spark, root))


def customer_rfm(spark, root):
    return customers.customer_rfm(clean(spark, root))


def customer_retention_summary(spark, root):
    return customers.customer_retention_summary(clean(spark, root))


def discount_effectiveness(spark, root):
    return sales.discount_effectiveness(clean(spark, root))


def store_staff_performance(spark, root):
    return operations.store_staff_performance(clean(spark, root))


def order_fulfillment(spark, root):
    return operations.order_fulfillment(clean(spark, root))


def order_status_funnel(spark, root):
    return operations.order_status_funnel(clean(spark, root))


def stock_risk(spark, root):
    return operations.stock_risk(clean(spark, root))


def top_bottom_products(spark, root):
    return products.top_bottom_products(clean(spark, root))


def revenue_by_state(spark, root):
    return customers.revenue_by_state(clean(spark, root))


# --- further analyses -------------------------------------------------------------------------

def cohort_retention(spark, root):
    return customers.cohort_retention(clean(spark, root))


def customer_order_counts(spark, root):
    return customers.customer_order_counts(clean(spark, root))


def customer_segment_counts(spark, root):
    return customers.customer_segment_counts(clean(spark, root))


def repeat_rate_by_state(spark, root):
    return customers.repeat_rate_by_state(clean(spark, root))


def discount_by_category(spark, root):
    return sales.discount_by_category(clean(spark, root))


def monthly_category_revenue(spark, root):
    return sales.monthly_category_revenue(clean_by_order(spark, root))


def brand_price_bands(spark, root):
    return facts.brand_price_bands(clean(spark, root))


def category_brand_rollup(spark, root):
    return facts.category_brand_rollup(clean_by_order(spark, root))


def fulfillment_by_month(spark, root):
    return operations.fulfillment_by_month(clean(spark, root))


def fulfillment_by_store(spark, root):
    return operations.fulfillment_by_store(clean(spark, root))


def store_monthly_revenue(spark, root):
    return operations.store_monthly_revenue(clean(spark, root))


def daily_store_revenue(spark, root):
    return operations.daily_store_revenue(clean(spark, root))


def staff_cross_store_orders(spark, root):
    return operations.staff_cross_store_orders(clean(spark, root))


def stock_coverage_days(spark, root):
    return operations.stock_coverage_days(clean(spark, root))


def inactive_staff_orders(spark, root):
    return operations.inactive_staff_orders(clean(spark, root))


def price_deviation_lines(spark, root):
    return products.price_deviation_lines(clean(spark, root))


def customer_profile_conflicts(spark, root):
    return quality.customer_profile_conflicts(clean(spark, root).customers)


def first_purchase_category_retention(spark, root):
    return customers.first_purchase_category_retention(clean(spark, root))


def store_category_turnover(spark, root):
    return operations.store_category_turnover(clean(spark, root))


def recent_product_demand(spark, root):
    return products.recent_product_demand(clean(spark, root))


def product_name_collisions(spark, root):
    return products.product_name_collisions(clean(spark, root))


def name_label_groups(spark, root):
    return products.name_label_groups(clean(spark, root))


def net_line_revenue(spark, root):
    return facts.net_line_revenue(clean(spark, root))


def order_revenue(spark, root):
    return facts.order_revenue(clean(spark, root))


def order_line_facts(spark, root):
    return facts.order_line_facts(clean(spark, root))


def revenue_reconciliation(spark, root):
    return facts.revenue_reconciliation(clean(spark, root))


def staff_management_chain(spark, root):
    return hierarchy.staff_management_chain(clean(spark, root))


def staff_direct_reports(spark, root):
    return hierarchy.staff_direct_reports(clean(spark, root))


def team_revenue_rollup(spark, root):
    return hierarchy.team_revenue_rollup(clean(spark, root))


def manager_team_fulfillment(spark, root):
    return hierarchy.manager_team_fulfillment(clean(spark, root))


# --- approximate analyses ---------------------------------------------------------------------

def approx_customer_rfm_scores(spark, root):
    return approx.approx_customer_rfm_scores(clean(spark, root))


def approx_heavy_products(spark, root):
    return approx.approx_heavy_products(clean(spark, root))


def approx_monthly_buyers(spark, root):
    return approx.approx_monthly_buyers(clean(spark, root))


def approx_order_value_quantiles(spark, root):
    return approx.approx_order_value_quantiles(clean(spark, root))


def approx_revenue_by_state(spark, root):
    return approx.approx_revenue_by_state(clean(spark, root))


def approx_velocity_quartiles(spark, root):
    return approx.approx_velocity_quartiles(clean(spark, root))


# --- cleaning steps ---------------------------------------------------------------------------

def trim_columns(spark, root):
    c = raw_tables(spark, root).customers
    return cleaning.trim_columns(c, cleaning.TRIMMED_COLUMNS["customers"])


def nullify_sentinel(spark, root):
    return cleaning.nullify_sentinel(raw_tables(spark, root).customers, ["phone"])


def retype_manager_id(spark, root):
    return cleaning.retype_manager_id(raw_tables(spark, root).staffs)


def retype_shipped_date(spark, root):
    return cleaning.retype_shipped_date(raw_tables(spark, root).store_orders)


def clean_customers(spark, root):
    return pipeline.store_clean_table(raw_tables(spark, root), "customers", _out(spark, root))


def clean_staffs(spark, root):
    return pipeline.store_clean_table(raw_tables(spark, root), "staffs", _out(spark, root))


def clean_store_orders(spark, root):
    return pipeline.store_clean_table(raw_tables(spark, root), "store_orders", _out(spark, root))


def clean_products(spark, root):
    return pipeline.store_clean_table(raw_tables(spark, root), "products", _out(spark, root))


def clean_stores(spark, root):
    return pipeline.store_clean_table(raw_tables(spark, root), "stores", _out(spark, root))


def clean_tables(spark, root):
    return pipeline.store_clean_tables(load_raw_or_clean(spark, root), _out(spark, root))


# --- loading, storing and publishing ----------------------------------------------------------

def load_raw_tables(spark, root):
    return pipeline.store_raw_tables(spark, root, _out(spark, root))


def replace_table(spark, root):
    items = raw_tables(spark, root).order_items
    return _replace_table(items, pipeline.table_dir(_out(spark, root), "replaced", "order_items"))


def register_views(spark, root):
    pipeline.refresh_analytics(raw_tables(spark, root), _out(spark, root))
    names = catalog.register_views(spark, pipeline.layer_dir(_out(spark, root), "analytics"))
    rows = [(v, spark.table(v).count()) for v in names]
    return spark.createDataFrame(rows, "view_name string, row_count bigint")


def refresh_analytics(spark, root):
    return pipeline.refresh_analytics(raw_tables(spark, root), _out(spark, root))


def write_monthly_line_facts(spark, root):
    path = pipeline.table_dir(_out(spark, root), "facts", "order_line_facts_by_month")
    return pipeline.store_monthly_line_facts(clean(spark, root), path)


def _dump_lines(spark, root):
    return read_table(spark, table_path(root, "dump_lines"), dump_schema(), "dump_lines")


def ingest_dump_customers(spark, root):
    return ingest_dump_table(_dump_lines(spark, root), "customers")


def ingest_dump_order_items(spark, root):
    return ingest_dump_table(_dump_lines(spark, root), "order_items")


def load_legacy_dump(spark, root):
    return pipeline.store_legacy_dump(_dump_lines(spark, root), _out(spark, root))


# --- planning and forecasts ------------------------------------------------------------------

def products_bought_together(spark, root):
    return products.products_bought_together(clean(spark, root))


def resolve_customer_identities(spark, root):
    return customers.resolve_customer_identities(clean(spark, root))


def stock_transfer_plan(spark, root):
    return operations.stock_transfer_plan(clean(spark, root))


def discount_demand_effect(spark, root):
    return sales.discount_demand_effect(clean(spark, root))


def revenue_change_drivers(spark, root):
    return sales.revenue_change_drivers(clean(spark, root))


def category_demand_forecast(spark, root):
    return forecasts.category_demand_forecast(clean(spark, root))


def repeat_purchase_forecast(spark, root):
    return forecasts.repeat_purchase_forecast(clean(spark, root))


# --- data quality ----------------------------------------------------------------------------

def key_violations(spark, root):
    return quality.key_violations(raw_tables(spark, root))


def profile_raw_columns(spark, root):
    return quality.profile_columns(raw_tables(spark, root))


def orphan_references(spark, root):
    return quality.orphan_references(raw_tables(spark, root))


def quarantine_bad_lines(spark, root):
    rejected, counts = pipeline.store_quarantine(raw_tables(spark, root), _out(spark, root))
    log.info("order lines accepted: %d, quarantined: %d", counts["accepted"], counts["quarantined"])
    return rejected


def add_surrogate_key(spark, root):
    return quality.add_surrogate_key(raw_tables(spark, root).order_items)


# --- keyed merges -----------------------------------------------------------------------------

def _merge_whole_table(spark, root, table: str, key: str, cleaner) -> DataFrame:
    target = f"{_out(spark, root)}/keyed/{table}_by_{key}"
    rows = cleaner(getattr(raw_tables(spark, root), table))
    report = merge_batch(rows, target, key)
    log.info("merge into %s: %d rows appended, %d skipped for a null %s", table, report["appended"], report["skipped"], key)
    return read_keyed(spark, target, key)


def merge_customers_by_key(spark, root):
    df = _merge_whole_table(spark, root, "customers", "customer_id", cleaning.clean_customers)
    return df.select("customer_id", *[c for c in CLEAN_SCHEMAS["customers"].fieldNames() if c != "customer_id"])


def merge_orders_by_key(spark, root):
    df = _merge_whole_table(spark, root, "store_orders", "order_id", cleaning.clean_store_orders)
    return df.select("order_id", *[c for c in CLEAN_SCHEMAS["store_orders"].fieldNames() if c != "order_id"])


# --- streaming --------------------------------------------------------------------------------

def _stream_dirs(spark, root, name):
    base = f"{_out(spark, root)}/streams/{name}"
    return f"{base}/data", f"{base}/checkpoint"


def incremental_order_ingest(spark, root):
    data, ck = _stream_dirs(spark, root, "clean_orders")
    return incremental.ingest_table(spark, root, "store_orders", data, ck)


def incremental_line_ingest(spark, root):
    data, ck = _stream_dirs(spark, root, "clean_lines")
    return incremental.ingest_table(spark, root, "order_items", data, ck)


def incremental_dump_ingest(spark, root):
    data, ck = _stream_dirs(spark, root, "dump")
    return incremental.ingest_dump(spark, root, data, ck)


def late_shipment_alerts(spark, root):
    data, ck = _stream_dirs(spark, root, "late_shipment_alerts")
    return incremental.late_shipment_alerts(spark, root, clean(spark, root).stores, data, ck)


def streaming_order_status_counts(spark, root):
    data, ck = _stream_dirs(spark, root, "order_status_counts")
    return incremental.running_status_counts(spark, root, data, ck)


def streaming_discount_effectiveness(spark, root):
    data, ck = _stream_dirs(spark, root, "discount_bands")
    return incremental.running_discount_bands(spark, root, data, ck)


def streaming_customer_retention(spark, root):
    counts = views.repeat_customers(spark, root, *_stream_dirs(spark, root, "customer_retention"))
    return counts.select(
        F.col("total").alias("total_customers"),
        F.when(F.col("total") > 0, F.col("one_time")).alias("one_time_customers"),
        F.when(F.col("total") > 0, F.col("repeat")).alias("repeat_customers"),
        round2(rounded_ratio(F.when(F.col("total") > 0, F.col("repeat")), "total", 100)).alias("retention_rate_pct"),
    )


def streaming_category_performance(spark, root):
    dirs = _stream_dirs(spark, root, "category_performance")
    return views.category_sums(spark, root, clean(spark, root), *dirs).select(
        "category_name",
        F.col("orders").alias("orders_count"),
        F.col("units").alias("units_sold"),
        F.col("revenue").alias("net"),
    ).transform(sales.rank_and_share)


def streaming_daily_store_revenue(spark, root):
    sums = views.daily_store_sums(spark, root, *_stream_dirs(spark, root, "daily_store_revenue"))
    return sums.select("store_id", "order_day", F.col("revenue").cast("double").alias("net_revenue"), "orders")


def streaming_monthly_revenue(spark, root):
    sums = views.monthly_sums(spark, root, *_stream_dirs(spark, root, "monthly_revenue"))
    return sums.select("month_start", F.col("revenue").cast("double").alias("net_revenue"), F.col("orders").alias("total_orders"))


def streaming_revenue_by_state(spark, root):
    sums = views.state_sums(spark, root, clean(spark, root), *_stream_dirs(spark, root, "revenue_by_state"))
    return sums.orderBy(F.col("revenue").desc_nulls_last()).select(
        "state",
        "customers",
        "orders",
        round2("revenue").alias("net_revenue"),
        round2(rounded_ratio("revenue", "customers")).alias("revenue_per_customer"),
    )


def streaming_stock_risk(spark, root, days: int = 90):
    """Stock risk with the demand of the trailing window, which ends at the latest order seen so far."""
    demand = views.product_demand(spark, root, *_stream_dirs(spark, root, "product_demand"))
    latest = incremental.latest_order_date(spark, root, *_stream_dirs(spark, root, "latest_order"))
    start = F.lit(latest).cast("timestamp_ntz") - F.expr(f"INTERVAL {days} DAYS")
    recent = demand.where(F.col("order_date") >= start).groupBy("product_id")
    demand = recent.agg(F.sum("units").cast("long").alias(f"units_sold_last_{days}_days"))
    return operations.stock_risk_from_demand(clean(spark, root), demand, days)


def live_analysis_views(spark, root):
    """Publish the views, take in what has arrived, and report each view's rows and the sum of its measure."""
    out = f"{_out(spark, root)}/live"
    names = live_views.publish(spark, out)
    live_views.take_in(spark, root, out)
    return live_views.totals(spark, names)
