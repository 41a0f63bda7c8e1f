"""Hand-worked cases for the rules of each analysis, on small made-up tables."""

import datetime as dt
from decimal import Decimal as D

import pytest

from spokewise.operators import cleaning, quality
from spokewise.plans import  sales
from spokewise.plans.measures import discount_band, with_line_revenue
from tests.conftest import make_clean, make_tables

T = dt.datetime


def order(oid, cid=1, status=4, date=T(2020, 1, 15), req=None, shipped="NULL", store=1, staff=1):
    return (oid, cid, status, date, req or date + dt.timedelta(days=2), shipped, store, staff)


def line(oid, item=1, pid=1, qty=1, price="100.0000", disc="0.0000"):
    return (oid, item, pid, qty, None if price is None else D(price), None if disc is None else D(disc))


BASE = dict(
    brands=[(1, "Norvale")],
    categories=[(1, "Road")],
    stores=[(1, "Main", None, None, "1 St ", "Town ", "NY", 1)],
    staffs=[(1, "Ann", "Lee", None, None, 1, 1, "NULL")],
    customers=[(1, "Ada", "Byron", "NULL", None, "x ", "y ", "NY", 1)],
    products=[(1, "Bike ", 1, 1, 2020, D("100.0000"))],
)


def test_line_revenue_keeps_eight_places(spark):
    df = spark.createDataFrame([(3, D("12.3457"), D("0.0733"))], "quantity bigint, list_price decimal(18,4), discount decimal(18,4)")
    assert with_line_revenue(df).first()["revenue"] == D("34.32228057")


def test_monthly_growth_skips_gaps_and_zero_months(spark):
    # Made-up orders: Jan 100, Mar 150, Apr 0, May 20; no February.
    orders = [order(1, date=T(2020, 1, 5)), order(2, date=T(2020, 3, 5)), order(3, date=T(2020, 4, 5)), order(4, date=T(2020, 5, 5), status=3)]
    lines = [line(1, price="100"), line(2, price="150"), line(3, price="0"), line(4, price="20")]
    t = make_clean(spark, **BASE, store_orders=orders, order_items=lines)
    got = {r["month_start"]: r for r in sales.monthly_revenue_trend(t).collect()}
    assert sorted(got) == ["2020-01-01", "2020-03-01", "2020-04-01", "2020-05-01"]
    assert got["2020-01-01"]["mom_growth_pct"] is None
    assert got["2020-03-01"]["mom_growth_pct"] == 50.0
    assert got["2020-04-01"]["mom_growth_pct"] == -100.0
    assert got["2020-05-01"]["mom_growth_pct"] is None  # previous month had zero revenue
    assert got["2020-05-01"]["net_revenue"] == 20.0  # a rejected order counts


def test_category_ranks_and_shares(spark):
    cats = [(1, "A"), (2, "B"), (3, "C")]
    prods = [(1, "p1", 1, 1, 2020, D("1")), (2, "p2", 1, 2, 2020, D("1")), (3, "p3", 1, 3, 2020, D("1"))]
    lines = [line(1, 1, 1, price="100"), line(1, 2, 2, price="100"), line(1, 3, 3, price="50")]
    t = make_clean(spark, **{**BASE, "categories": cats, "products": prods}, store_orders=[order(1)], order_items=lines)
    got = {r["category_name"]: (r["revenue_rank"], r["pct_of_total_revenue"]) for r in sales.category_performance(t).collect()}
    assert got == {"A": (1, 40.0), "B": (1, 40.0), "C": (3, 20.0)}


def test_discount_bands_by_first_match(spark):
    discs = ["0", "0.10", "0.1001", "0.20", "0.2001", "-0.05", None]
    lines = [line(1, i + 1, disc=d) for i, d in enumerate(discs)]
    t = make_clean(spark, **BASE, store_orders=[order(1)], order_items=lines)
    banded = with_line_revenue(t.order_items).select("item_id", discount_band().alias("b"))
    got = [r["b"] for r in banded.orderBy("item_id").collect()]
    assert got == ["No Discount", "Low (1-10%)", "Medium (11-20%)", "Medium (11-20%)", "High (20%+)", "Low (1-10%)", "High (20%+)"]
    assert [r["discount_band"] for r in sales.discount_effectiveness(t).collect()] == [
        "High (20%+)", "Low (1-10%)", "Medium (11-20%)", "No Discount"
    ]


def test_cleaning_rules(spark):
    # Made-up contact rows with padded and placeholder values.
    custs = [(1, "  Ann ", "Lee\t", "NULL", " mail ", " 1 St ", "   ", "NY", 1), (2, "B", "C", "null", None, "s", "c", "NY", 1),
             (3, "B", "C", "NULL ", None, "s", "c", "NY", 1), (4, "B", "C", "", None, "s", "c", "NY", 1)]
    t = make_clean(spark, customers=custs)
    rows = {r["customer_id"]: r for r in t.customers.collect()}
    assert (rows[1]["first_name"], rows[1]["last_name"], rows[1]["email"], rows[1]["city"]) == ("Ann", "Lee\t", " mail ", "")
    assert [rows[i]["phone"] for i in (1, 2, 3, 4)] == [None, None, "NULL ", ""]
    again = cleaning.clean_customers(t.customers)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, t.customers.collect()))


def test_strict_retyping(spark):
    staffs = [(1, "A", "B", None, None, 1, 1, "7"), (2, "A", "B", None, None, 1, 1, "NULL")]
    t = make_clean(spark, staffs=staffs, store_orders=[order(1, shipped="2020-02-29")])
    assert sorted(r["manager_id"] or 0 for r in t.staffs.collect()) == [0, 7]
    assert t.store_orders.first()["shipped_date"] == dt.date(2020, 2, 29)
    for bad in ("oops", "2020", "2020-01-02 junk"):
        raw = make_tables(spark, store_orders=[order(1, shipped=bad)])
        with pytest.raises(Exception):
            cleaning.clean_store_orders(raw.store_orders).collect()
        with pytest.raises(cleaning.MalformedValue):
            cleaning.assert_cleanable(raw)
    raw = make_tables(spark, staffs=[(1, "A", "B", None, None, 1, 1, "oops")])
    with pytest.raises(Exception):
        cleaning.clean_staffs(raw.staffs).collect()


def test_profile_conflicts_compare_clean_values_and_nulls(spark):
    # Made-up customers: id 1 moved city, id 2 differs only by trailing spaces (equal once trimmed),
    # id 3 has a phone on one row and a placeholder on the other, id 4 is stored once.
    custs = [
        (1, "Ada", "Byron", "NULL", None, "1 St", "Oldtown", "NY", 1),
        (1, "Ada", "Byron", "NULL", None, "1 St", "Newtown", "NY", 1),
        (2, "Bo", "Chan", "NULL", None, "2 St ", "Town ", "TX", 2),
        (2, "Bo", "Chan", "NULL", None, "2 St", "Town", "TX", 2),
        (3, "Cy", "Dunn", "(555) 000-0000", None, "3 St", "Town", "CA", 3),
        (3, "Cy", "Dunn", "NULL", None, "3 St", "Town", "CA", 4),
        (3, "Cy", "Dunn", "NULL", None, "3 St", "Town", "CA", 4),
        (4, "Di", "Eze", "NULL", None, "4 St", "Town", "CA", 5),
        (None, "No", "Key", "NULL", None, "x", "y", "CA", 6),
        (None, "No", "Key", "NULL", None, "z", "y", "CA", 6),
    ]
    t = make_clean(spark, **{**BASE, "customers": custs})
    got = {r["customer_id"]: (r["rows"], list(r["conflicting_fields"]), r["field_count"])
           for r in quality.customer_profile_conflicts(t.customers).collect()}
    assert got == {1: (2, ["city"], 1), 3: (3, ["phone", "zip_code"], 2)}
