"""Streaming jobs resume from their checkpoint and end equal to the batch analyses."""

import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from spokewise import jobs
from spokewise.operators.cleaning import clean_tables
from spokewise.streaming import views
from spokewise.streaming.sources import run_available, table_stream
from tests.conftest import make_tables

STATIC = ["brands", "categories", "stores", "staffs", "products", "stocks", "customers"]


def _rows(df):
    return sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect()), key=repr)


def test_order_held_by_two_customers_of_a_state_counts_once(spark, tmp_path):
    root = str(tmp_path / "shared-order")
    day = datetime.datetime(2024, 5, 1)
    tables = make_tables(
        spark,
        customers=[(c, "A", "B", None, None, None, None, "NY", None) for c in (1, 2)],
        store_orders=[(7, c, 4, day, day, "NULL", 1, 1) for c in (1, 2)],
        order_items=[(7, 1, 5, 2, Decimal(10), Decimal(0))],
    )
    for name, df in tables.items():
        df.write.parquet(f"{root}/{name}.parquet")
    assert [tuple(r) for r in jobs.streaming_revenue_by_state(spark, root).collect()] == [("NY", 2, 1, 40.0, 20.0)]


def test_a_long_history_is_taken_in_several_batches(spark, tmp_path):
    root = str(tmp_path / "history")
    lines = make_tables(spark, order_items=[(n, 1, 5, 1, Decimal(10), Decimal(0)) for n in range(3)]).order_items
    for n in range(3):
        lines.where(F.col("order_id") == n).coalesce(1).write.mode("append").parquet(f"{root}/order_items.parquet")
    sizes = []
    stream = table_stream(spark, root, "order_items", files_per_batch=1)
    run_available(stream.writeStream.foreachBatch(lambda df, _: sizes.append(df.count())), str(tmp_path / "checkpoint"))
    assert sizes == [1] * 3


def test_orders_and_lines_wait_for_each_other_in_files_not_in_memory(spark, tmp_path):
    root, target, checkpoint = (str(tmp_path / name) for name in ("arriving", "sums", "checkpoint"))
    day = datetime.datetime(2024, 5, 1)
    orders = [(n, 1, 4, day, day, "NULL", None, 1) for n in (1, 2)]
    lines = [(n, item, 5, 2, Decimal(10), Decimal(0)) for n, item in ((1, 1), (2, 1), (1, 2))]
    tables = make_tables(spark, store_orders=orders, order_items=lines)
    found = []
    # The first order has a line at once and another later; the second comes after its line.
    for order, items in ((1, [1, 2]), (2, [3])):
        tables.store_orders.where(F.col("id") == order).write.mode("append").parquet(f"{root}/store_orders.parquet")
        tables.order_items.where(F.col("id").isin(items)).write.mode("append").parquet(f"{root}/order_items.parquet")
        sums = views.daily_store_sums(spark, root, target, checkpoint)
        found += sums.select("store_id", "order_day", "revenue", "units", "orders").collect()
    assert [tuple(r) for r in found] == [
        (None, day.date(), Decimal(20), 2, 1),
        (None, day.date(), Decimal(60), 6, 2),
    ]
    assert not (tmp_path / "checkpoint" / "state").exists()
