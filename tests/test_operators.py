"""Distributed ranking, dump parsing, keyed merges, hierarchy walks and plan shapes."""

import random
from decimal import Decimal as D

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from spokewise.operators.hierarchy import staff_management_chain, staff_direct_reports
from spokewise.operators.merge import merge_batch, read_keyed
from spokewise.operators.ranking import with_dense_rank, with_ntile, with_row_number
from spokewise.sources.dump import ingest_dump_table
from tests.conftest import make_clean


@pytest.mark.parametrize("n,distinct", [(1, 1), (3, 2), (4, 4), (10, 3), (1445, 7), (5003, 40)])
def test_parallel_ranks_equal_window_functions(spark, n, distinct):
    rng = random.Random(n)
    rows = [(i, rng.randrange(distinct) if rng.random() > 0.05 else None) for i in range(n)]
    df = spark.createDataFrame(rows, "k long, v long").repartition(5)
    order = [F.col("v").desc_nulls_last(), F.col("k").asc()]
    w = Window.orderBy(*order)
    expected = df.select(
        "k",
        F.ntile(4).over(w).alias("tile"),
        F.row_number().over(w).alias("rn"),
        F.dense_rank().over(Window.orderBy(F.col("v").desc_nulls_last())).alias("dr"),
    )
    got = with_ntile(df, order, 4, "tile")
    got = with_row_number(got, order, "rn")
    got = with_dense_rank(got, "v", "dr")
    assert sorted(map(tuple, got.select("k", "tile", "rn", "dr").collect())) == sorted(
        map(tuple, expected.collect())
    )


def test_dump_parsing_keeps_quoted_separators_and_nulls(spark):
    # A made-up dump line with escapes, a quoted ),( and quoted and bare NULLs.
    line = (
        "INSERT INTO `customers` VALUES (1,10,'O\\'Neil','Say \\\"hi\\\"','NULL',NULL,'a),(b ',"
        "'c\\\\d','NY',100),(2,NULL,'x','y',NULL,'e','s','c',NULL,NULL);"
    )
    lines = spark.createDataFrame(
        [(1, "f.sql", 1, "-- comment"), (2, "f.sql", 2, line), (3, "f.sql", 3, "INSERT INTO `other` VALUES (1);")],
        "id long, file_name string, line_no long, line string",
    )
    rows = {r["id"]: r for r in ingest_dump_table(lines, "customers").collect()}
    assert rows[1]["first_name"] == "O'Neil"
    assert rows[1]["last_name"] == 'Say "hi"'
    assert rows[1]["phone"] == "NULL" and rows[1]["email"] is None
    assert rows[1]["street"] == "a),(b " and rows[1]["city"] == "c\\d" and rows[1]["zip_code"] == 100
    assert rows[2]["customer_id"] is None and rows[2]["zip_code"] is None
    items_line = "INSERT INTO `order_items` VALUES (5,1,1,2,3,12.3457,0.0733),(6,1,2,NULL,1,NULL,NULL);"
    items = spark.createDataFrame([(1, "g.sql", 1, items_line)], "id long, file_name string, line_no long, line string")
    got = {r["id"]: r for r in ingest_dump_table(items, "order_items").collect()}
    assert got[5]["list_price"] == D("12.3457") and got[5]["discount"] == D("0.0733")
    assert got[6]["product_id"] is None and got[6]["list_price"] is None


def test_merge_is_order_and_split_independent(spark, tmp_path):
    schema = "id long, customer_id long, city string"
    # Made-up customer versions: the largest id per customer must win.
    rows = [(1, 7, "a"), (5, 7, "b"), (3, 7, "c"), (2, 8, "x"), (4, None, "skip"), (6, 9, "z")]
    expected = {(5, 7, "b"), (2, 8, "x"), (6, 9, "z")}
    for trial, order in enumerate([[0, 1, 2, 3, 4, 5], [5, 4, 3, 2, 1, 0], [2, 0, 5, 1, 3, 4]]):
        target = str(tmp_path / f"keyed{trial}")
        batches = [[rows[i] for i in order[:3]], [rows[i] for i in order[3:]]]
        for b in batches + batches[:1]:  # the first batch is applied twice
            report = merge_batch(spark.createDataFrame(b, schema), target, "customer_id")
        got = {tuple(r) for r in read_keyed(spark, target, "customer_id").select("id", "customer_id", "city").collect()}
        assert got == expected
        assert report["skipped"] in (0, 1)


def test_management_chain_handles_cycles_and_broken_links(spark):
    staffs = [
        (1, "A", "A", None, None, 1, 1, "NULL"), (2, "B", "B", None, None, 1, 1, "1"),
        (3, "C", "C", None, None, 1, 1, "2"), (4, "D", "D", None, None, 1, 1, "99"),
        (5, "E", "E", None, None, 1, 1, "6"), (6, "F", "F", None, None, 1, 1, "5"),
    ]
    t = make_clean(spark, staffs=staffs)
    got = {r["staff_id"]: (r["chain"], r["depth"], r["top_id"], r["broken_link"], r["in_cycle"]) for r in staff_management_chain(t).collect()}
    assert got[3] == ("3>2>1", 2, 1, False, False)
    assert got[4] == ("4", 0, 4, True, False)
    assert got[5] == ("5>6", 1, 6, False, True)
    reports = {r["staff_id"]: (r["direct_reports"], r["all_reports"]) for r in staff_direct_reports(t).collect()}
    assert reports == {1: (1, 2), 2: (1, 1), 5: (1, 1), 6: (1, 1)}


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
