"""Orders and lines stored in buckets of order_id join without a shuffle and lose no row."""

import os
from threading import Barrier

import pytest
from pyspark.sql import functions as F

from spokewise.operators.cleaning import clean_tables
from spokewise.plans import pipeline, sales
from spokewise.plans.measures import revenue_per_order
from spokewise.schemas import CLEAN_SCHEMAS
from spokewise.sources.clustered import bucket_count, clustered_tables
from spokewise.sources.tables import load_raw


def test_bucket_count_follows_the_data():
    assert [bucket_count(n) for n in (0, 10**6, 10**9, 10**13)] == [8, 8, 200, 20_000]


@pytest.fixture
def large_joins(spark):
    """Plans as for tables too large to send to every executor."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.set(key, value)


def test_orders_join_their_lines_without_a_shuffle(spark, data_dir, tmp_path, large_joins):
    raw = load_raw(spark, os.path.join(data_dir, "sf0.001"))
    plain = clean_tables(raw)
    folders = pipeline.write_clean_tables(raw, str(tmp_path), order_buckets=4)
    stored = {name: (folders[name], CLEAN_SCHEMAS[name]) for name in pipeline.BY_ORDER}

    def joined(t):
        return t.order_items.join(t.store_orders.select("order_id", "order_date"), "order_id")

    def shuffles(df):
        return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")

    with clustered_tables(spark, stored, "order_id", 4) as by_order:
        t = plain.with_tables(**by_order)
        assert shuffles(joined(plain)) == 2 and shuffles(joined(t)) == 0
        assert shuffles(revenue_per_order(t.order_items)) == 0
        for name in pipeline.BY_ORDER:  # null and repeated keys included
            before, after = getattr(plain, name), getattr(t, name)
            assert before.exceptAll(after).count() == after.exceptAll(before).count() == 0
        assert sorted(map(tuple, sales.category_performance(t).collect())) == sorted(map(tuple, sales.category_performance(plain).collect()))
    assert not [table for table in spark.catalog.listTables() if table.name.startswith("clustered_")]
    assert spark.read.parquet(folders["order_items"]).agg(F.count("*")).first()[0] == plain.order_items.count()


def test_analyses_run_side_by_side_and_join_order_sums_without_a_shuffle(spark, data_dir, tmp_path, large_joins, monkeypatch):
    both_begun, plans = Barrier(2, timeout=60), []

    def analysis(t):
        both_begun.wait()
        joined = t.store_orders.join(t.order_totals, "order_id")
        plans.append(joined._jdf.queryExecution().executedPlan().toString())
        return joined.select("order_id", "revenue")

    monkeypatch.setattr(pipeline, "ANALYSES", {"first": analysis, "second": analysis})
    raw = load_raw(spark, os.path.join(data_dir, "sf0.001"))
    counts = {r["analysis_name"]: r["row_count"] for r in pipeline.refresh_analytics(raw, str(tmp_path)).collect()}
    expected = raw.store_orders.join(revenue_per_order(raw.order_items), "order_id").count()
    assert counts == {"first": expected, "second": expected}
    assert len(plans) == 2 and not any("Exchange hashpartitioning" in plan for plan in plans)
