"""Planning reports and forecasts, worked by hand on small made-up shops."""

import datetime
from decimal import Decimal as D

import pytest

from spokewise.operators.components import connected_components
from spokewise.plans import forecasts, sales
from tests.conftest import make_clean

DAY = datetime.datetime(2024, 6, 1)


def order(order_id, customer=1, date=DAY, store=1):
    return (order_id, customer, 4, date, None, "NULL", store, 1)


def line(order_id, product, quantity=1, discount="0", item=1):
    return (order_id, item, product, quantity, D(10), None if discount is None else D(discount))


def person(customer_id, email, phone):
    return (customer_id, "A", "B", phone, email, None, None, "NY", None)


def product(product_id, category=1):
    return (product_id, f"P{product_id}", 1, category, 2024, D(10))


def store(store_id):
    return (store_id, f"S{store_id}", None, None, None, None, "NY", None)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_a_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(n, n + 1) for n in range(300)] + [(1000, 1001), (5000, 5000)], "a long, b long")
    found = dict(rows(connected_components(links)))
    assert found == dict.fromkeys(range(301), 0) | {1000: 1000, 1001: 1000}


def test_discount_effect_compares_lines_of_one_product(spark):
    # Both products sell 1 unit more per 10 points; the dear one sells fewer and is discounted more.
    cheap = [line(n, 5, 10 + n, f"0.{n}") for n in range(3)]
    dear = [line(n, 6, 1 + n, f"0.{n + 5}") for n in range(3)]
    same = [line(1, 7, 2, "0.1"), line(2, 7, 4, "0.1"), line(3, 7, None, "0.5"), line(3, 7, 9, None)]
    t = make_clean(
        spark, categories=[(1, "Road"), (2, "Kids")], products=[product(5), product(6), product(7, 2)], order_items=cheap + dear + same
    )
    assert rows(sales.discount_demand_effect(t)) == [("Kids", 2, 1, None, None), ("Road", 6, 2, 1.0, 0.0)]


def test_demand_forecast_follows_season_and_growth(spark):
    # Two products of one category sell twice as much each June as in other months, and double each year.
    months = [datetime.datetime(2021 + n // 12, n % 12 + 1, 3) for n in range(48)]
    units = [(20 if m.month == 6 else 10) * 2 ** (m.year - 2021) for m in months]
    t = make_clean(
        spark,
        categories=[(1, "Road"), (2, "Unsold")],
        products=[product(5), product(6, 2)],
        store_orders=[order(n, date=m) for n, m in enumerate(months)],
        order_items=[line(n, 5, u) for n, u in enumerate(units)],
    )
    found = {r["month_start"]: r for r in forecasts.category_demand_forecast(t).collect()}
    assert len(found) == 24 and min(found) == "2024-01-01" and max(found) == "2025-12-01"
    assert [found[f"2024-{m:02}-01"]["actual_units"] for m in (5, 6)] == [80, 160]
    assert found["2025-06-01"]["actual_units"] is None
    assert found["2024-06-01"]["forecast_units"] == pytest.approx(80 * 2**0.5)
    assert found["2025-05-01"]["forecast_units"] == pytest.approx(80 * 2**0.5)


def test_repeat_chance_rises_with_orders_and_is_tested_on_earlier_ones(spark):
    day = lambda back: DAY - datetime.timedelta(days=back)
    t = make_clean(
        spark,
        store_orders=[order(1, 1, day(450)), order(2, 1, day(300)), order(2, 1, day(300)), order(3, 2, day(200)), order(4, 2, day(90)),
                      order(5, 3, DAY), order(6, None), order(None, 4)],
    )
    found = {r[0]: tuple(r)[1:] for r in forecasts.repeat_purchase_forecast(t).collect()}
    assert set(found) == {1, 2, 3}
    assert found[1][0] == found[2][0] > found[3][0] > 0
    assert found[1][1] > found[2][1] > 0 and found[3][1] is None
    assert [found[c][2] for c in (1, 2, 3)] == [False, True, None]
