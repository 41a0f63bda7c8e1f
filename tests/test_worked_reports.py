"""Reports worked by hand on one small made-up shop, and values at the edge of their types."""

from decimal import Decimal as D

import pytest

from spokewise.functions.money import rounded_ratio
from spokewise.operators.quality import key_violations, orphan_references
from spokewise.plans.measures import with_line_revenue
from spokewise.sources.dump import ingest_dump_table
from tests.conftest import make_clean, make_tables
from tests.test_edge_cases import BASE, T, line, order

LINE = "quantity bigint, list_price decimal(18,4), discount decimal(18,4)"


@pytest.mark.parametrize(
    "quantity, price, discount, revenue",
    [
        (1, "50.0000", "100.0000", "-4950"),  # a percentage typed as a number
        (10**10, "2.5000", "0.1000", "22500000000"),
        (-(10**10), "0.0001", "0.0001", "-999900"),
        (3, "0.3333", "-0.0500", "1.049895"),
        (None, "1.0000", "0.0000", None),
    ],
)
def test_line_revenue_is_exact_for_every_legal_value(spark, quantity, price, discount, revenue):
    row = with_line_revenue(spark.createDataFrame([(quantity, D(price), D(discount))], LINE)).first()
    assert row["revenue"] == (None if revenue is None else D(revenue))


def test_ratios_are_rounded_once(spark):
    rows = [(2009999999, 2000000000), (1, 8), (-1, 8), (1, -8), (5, 0), (None, 1), (0, 3)]
    df = spark.createDataFrame(rows, "n long, d long")
    got = [r[0] for r in df.select(rounded_ratio("n", "d").cast("double")).collect()]
    assert got == [1.0, 0.13, -0.13, -0.13, None, None, 0.0]


@pytest.fixture(scope="module")
def shop(spark):
    # Made up: Ada buys twice, Bob once in the month after; product 2 has no brand.
    tables = BASE | {
        "customers": [*BASE["customers"], (2, "Bob", "Ray", "NULL", None, "x ", "y ", "CA", 1)],
        "staffs": [*BASE["staffs"], (2, "Cy", "Fox", None, None, 1, 1, "1")],
        "products": [*BASE["products"], (2, "Bell", None, 1, 2020, D("10.0000"))],
        "store_orders": [order(1), order(2, date=T(2020, 2, 3), staff=2, shipped="2020-02-04"), order(3, cid=2, date=T(2020, 2, 9), shipped="2020-02-20")],
        "order_items": [line(1), line(1, item=2, pid=2, price="10", qty=2), line(2, disc="0.1"), line(3, pid=2, price="10"), line(9, price="7")],
    }
    return make_tables(spark, **tables), make_clean(spark, **tables)


def rows(df):
    return {tuple(r) for r in df.collect()}


def test_key_reports(spark, shop):
    orphans = {tuple(r)[:2] for r in orphan_references(shop[0]).collect()}
    assert len(orphans) == 12
    repeated = make_tables(spark, **BASE | {"products": BASE["products"] * 2})
    assert key_violations(shop[0]).count() == 0 and key_violations(repeated).count() == 1


def test_dump_fields_may_have_blanks_around_them(spark):
    schema = "id long, file_name string, line_no long, line string"
    text = "INSERT INTO `order_items` VALUES ( 5, 1 ,1,2, 3,12.5, NULL ), (6,1,2,3,1,1.5,0.1);"
    got = ingest_dump_table(spark.createDataFrame([(1, "x.sql", 1, text)], schema), "order_items").collect()
    assert [(r["id"], r["quantity"], r["discount"]) for r in got] == [(5, 3, None), (6, 1, D("0.1000"))]
    broken = "INSERT INTO `order_items` VALUES (5,1,1,2,3,12.5,0.1) oops (6,1,2,3,1,1.5,0.1);"
    with pytest.raises(Exception, match="between or after"):
        ingest_dump_table(spark.createDataFrame([(1, "x.sql", 1, broken)], schema), "order_items").collect()
