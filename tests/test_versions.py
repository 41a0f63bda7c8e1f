"""Tables replaced while others read them: whole versions, also beside other jobs and after failed writes."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from spokewise import jobs
from spokewise.operators.cleaning import clean_tables
from spokewise.sources.tables import load_raw
from spokewise.sources.versions import newest, newest_rows_sql, superseded, write_table


def _sorted(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_readers_keep_the_version_they_began_with(spark, tmp_path):
    path = str(tmp_path / "table")
    assert newest(spark, path) is None and superseded(spark, path) == []
    first = write_table(spark.range(5), path)
    begun = spark.read.parquet(newest(spark, path))
    spark.sql(f"CREATE OR REPLACE TEMP VIEW newest_ids AS {newest_rows_sql(spark, path)}")
    write_table(begun.withColumn("id", F.col("id") * 10), path)  # a table may be replaced by what is read from it
    assert _sorted(begun) == [(i,) for i in range(5)]
    assert _sorted(spark.read.parquet(newest(spark, path))) == _sorted(spark.table("newest_ids")) == [(i * 10,) for i in range(5)]
    assert superseded(spark, path) == [first]


def test_a_failed_write_leaves_the_version_before(spark, tmp_path):
    path = str(tmp_path / "table")
    kept = write_table(spark.range(5), path)
    with pytest.raises(Exception, match="stopped here"):
        write_table(spark.range(9).withColumn("id", F.when(F.col("id") == 7, F.raise_error(F.lit("stopped here"))).otherwise(F.col("id"))), path)
    assert newest(spark, path) == kept
    assert write_table(spark.range(2), path) == newest(spark, path) != kept


def test_jobs_that_write_the_same_tables_run_side_by_side(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    with ThreadPoolExecutor(4) as pool:
        runs = [pool.submit(job, spark, root) for job in (jobs.refresh_analytics, jobs.clean_store_orders, jobs.clean_tables, jobs.clean_store_orders)]
        refreshed, orders, counts, again = [run.result() for run in runs]
    clean = clean_tables(load_raw(spark, root))
    assert refreshed.count() == 12 and counts.count() == 10
    assert _sorted(orders) == _sorted(again) == _sorted(clean.store_orders)
