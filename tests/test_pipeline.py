"""Storing jobs: schema checks, whole-table replacement, idempotent cleaning, partitioned facts."""

import os

import pytest
from pyspark.sql import functions as F

from spokewise import jobs
from spokewise.operators import cleaning
from spokewise.plans import pipeline
from spokewise.schemas import CLEAN_SCHEMAS, RAW_SCHEMAS
from spokewise.__main__ import main
from spokewise.session import apply_scale_settings, scale_settings
from spokewise.sources.tables import SchemaMismatch, load_raw, load_raw_or_clean
from spokewise.sources.versions import newest


@pytest.fixture()
def copied_root(spark, data_dir, tmp_path):
    """A private copy of the smallest tables that a test may alter."""
    src = os.path.join(data_dir, "sf0.001")
    root = str(tmp_path / "tables")
    for name in list(RAW_SCHEMAS) + ["dump_lines"]:
        spark.read.parquet(f"{src}/{name}.parquet").write.parquet(f"{root}/{name}.parquet")
    return root


def _sorted(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_load_checks_schema(spark, copied_root, tmp_path):
    root = str(tmp_path / "bad")
    for name in RAW_SCHEMAS:
        df = spark.read.parquet(f"{copied_root}/{name}.parquet")
        if name == "order_items":
            df = df.withColumn("quantity", F.col("quantity").cast("string"))
        if name == "stores":
            df = df.drop("zip_code")
        df.write.parquet(f"{root}/{name}.parquet")
    with pytest.raises(SchemaMismatch, match="order_items: column quantity is string|stores: missing column zip_code"):
        load_raw(spark, root)


def test_a_date_is_no_raw_ship_date(spark, copied_root, tmp_path):
    root = str(tmp_path / "dated")
    for name, df in load_raw(spark, copied_root).items():
        if name == "store_orders":
            df = df.withColumn("shipped_date", F.lit(None).cast("date"))
        df.write.parquet(f"{root}/{name}.parquet")
    with pytest.raises(SchemaMismatch, match="shipped_date is date, expected string"):
        jobs.load_raw_tables(spark, root)


def test_clean_tables_is_idempotent_and_keeps_every_row(spark, copied_root, tmp_path):
    out = str(tmp_path / "out")
    counts = {r["table_name"]: r["row_count"] for r in pipeline.store_clean_tables(load_raw(spark, copied_root), out).collect()}
    raw = load_raw(spark, copied_root)
    for name, df in raw.items():
        assert counts[name] == df.count()
    assert counts["order_status_lookup"] == 4
    stored = pipeline.read_stored(spark, out, "clean", CLEAN_SCHEMAS)
    again = cleaning.clean_tables(stored)
    for name, df in stored.items():
        assert _sorted(getattr(again, name)) == _sorted(df)


def test_malformed_values_store_nothing(spark, copied_root, tmp_path):
    out = str(tmp_path / "out")
    pipeline.store_clean_tables(load_raw(spark, copied_root), out)
    before = _sorted(spark.read.parquet(newest(spark, f"{out}/clean/store_orders.parquet")))
    bad_root = str(tmp_path / "bad")
    raw = load_raw(spark, copied_root)
    for name, df in raw.items():
        if name == "store_orders":
            df = df.withColumn("shipped_date", F.when(F.col("id") == 1, F.lit("2020-13-45")).otherwise(F.col("shipped_date")))
        df.write.parquet(f"{bad_root}/{name}.parquet")
    with pytest.raises(cleaning.MalformedValue):
        pipeline.store_clean_tables(load_raw(spark, bad_root), out)
    assert _sorted(spark.read.parquet(newest(spark, f"{out}/clean/store_orders.parquet"))) == before


def test_reruns_end_in_the_same_state(spark, copied_root):
    first = _sorted(jobs.refresh_analytics(spark, copied_root))
    assert _sorted(jobs.refresh_analytics(spark, copied_root)) == first
    a = _sorted(jobs.replace_table(spark, copied_root))
    assert _sorted(jobs.replace_table(spark, copied_root)) == a == _sorted(load_raw(spark, copied_root).order_items)


def test_rewriting_a_month_leaves_the_files_of_others(spark, copied_root, tmp_path):
    t = cleaning.clean_tables(load_raw(spark, copied_root))
    path = str(tmp_path / "facts")
    full = {r["month_start"]: r["row_count"] for r in pipeline.store_monthly_line_facts(t, path).collect()}
    first, second = sorted(m for m in full if m)[:2]

    def files():
        stored = spark.read.option("basePath", newest(spark, path)).parquet(newest(spark, path))
        return {r["f"] for r in stored.where(~F.col("month_start").cast("string").isin(first, second)).select(F.input_file_name().alias("f")).distinct().collect()}

    before = files()
    fewer = t.with_tables(store_orders=t.store_orders.where(F.date_format("order_date", "yyyy-MM-01") != first))
    again = {r["month_start"]: r["row_count"] for r in pipeline.store_monthly_line_facts(fewer, path, [first, second]).collect()}
    assert again == {m: n for m, n in full.items() if m != first}
    assert files() == before


def test_legacy_dump_loads_clean_tables(spark, copied_root):
    counts = {r["table_name"]: r["row_count"] for r in jobs.load_legacy_dump(spark, copied_root).collect()}
    assert counts == {
        "customers": jobs.ingest_dump_customers(spark, copied_root).count(),
        "order_items": jobs.ingest_dump_order_items(spark, copied_root).count(),
    }
    streamed = {r["table_name"]: r["row_count"] for r in jobs.incremental_dump_ingest(spark, copied_root).collect()}
    assert streamed == counts


def test_views_return_the_analyses(spark, copied_root):
    got = {r["view_name"]: r["row_count"] for r in jobs.register_views(spark, copied_root).collect()}
    assert len(got) == 12
    assert got["vw_order_status_funnel"] == jobs.order_status_funnel(spark, copied_root).count()
    assert _sorted(spark.sql("SELECT * FROM vw_discount_effectiveness")) == _sorted(jobs.discount_effectiveness(spark, copied_root))


def test_views_follow_the_latest_refresh(spark, copied_root, tmp_path):
    jobs.register_views(spark, copied_root)
    before = spark.sql("SELECT sum(order_count) FROM vw_order_status_funnel").first()[0]
    orders = f"{copied_root}/store_orders.parquet"
    spark.read.parquet(orders).write.parquet(str(tmp_path / "more"))
    spark.read.parquet(str(tmp_path / "more")).write.mode("append").parquet(orders)
    jobs.refresh_analytics(spark, copied_root)
    assert spark.sql("SELECT sum(order_count) FROM vw_order_status_funnel").first()[0] == 2 * before


def test_cleaning_accepts_its_own_stored_tables(spark, copied_root, tmp_path):
    first, second = str(tmp_path / "first"), str(tmp_path / "second")
    counts = _sorted(pipeline.store_clean_tables(load_raw(spark, copied_root), first))
    assert _sorted(pipeline.store_clean_tables(load_raw_or_clean(spark, f"{first}/clean"), second)) == counts
    for name in CLEAN_SCHEMAS:
        again, before = (spark.read.parquet(newest(spark, pipeline.table_dir(out, "clean", name))) for out in (second, first))
        assert _sorted(again) == _sorted(before)


def test_results_do_not_depend_on_partitioning(spark, copied_root):
    before = _sorted(jobs.customer_rfm(spark, copied_root))
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        assert _sorted(jobs.customer_rfm(spark, copied_root)) == before
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


def test_refresh_stores_what_the_analyses_return(spark, copied_root, tmp_path):
    out = str(tmp_path / "out")
    pipeline.refresh_analytics(load_raw(spark, copied_root), out)
    for name in ("monthly_revenue_trend", "customer_rfm", "store_staff_performance", "revenue_by_state"):
        stored = spark.read.parquet(newest(spark, pipeline.table_dir(out, "analytics", name)))
        assert _sorted(stored) == _sorted(getattr(jobs, name)(spark, copied_root))


def test_scale_settings_size_shuffles_from_the_input():
    small = scale_settings(10 << 20)
    assert small["spark.sql.adaptive.coalescePartitions.initialPartitionNum"] == "200"
    assert scale_settings(3000 << 30)["spark.sql.adaptive.coalescePartitions.initialPartitionNum"] == "3000"
    huge = scale_settings(100 << 40)
    assert huge["spark.sql.adaptive.coalescePartitions.initialPartitionNum"] == "20000"
    assert huge["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_scale_settings_keep_what_the_session_was_built_with(spark, sf001):
    session = spark.newSession()
    applied = apply_scale_settings(session, sf001)
    # The test session was built with spark.sql.shuffle.partitions only; every sizing key applies.
    assert applied["spark.sql.adaptive.coalescePartitions.initialPartitionNum"] == "200"
    assert session.conf.get("spark.sql.files.maxPartitionBytes") == "256m"
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") != "256m"


def test_command_line_runs_a_job(spark, sf001, capsys):
    main(["order_status_funnel", sf001, "--keep-settings", "--show", "3"])
    assert "status_name" in capsys.readouterr().out
