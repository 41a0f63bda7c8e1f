"""Revenue drivers against exact fractions, and column profiles against a plain loop, over all rows of small tables."""

import datetime
import os
import re
from collections import defaultdict
from fractions import Fraction

import pytest

from spokewise.operators.cleaning import clean_tables
from spokewise.operators.quality import profile_columns
from spokewise.plans.sales import revenue_change_drivers
from spokewise.schemas import RAW_SCHEMAS
from spokewise.sources.tables import load_raw
from tests.conftest import make_tables


@pytest.fixture(scope="module")
def raw(spark, data_dir):
    return load_raw(spark, os.path.join(data_dir, "sf0.001"))


def test_effects_equal_exact_fractions(raw):
    t = clean_tables(raw)
    dates = defaultdict(list)
    for r in t.store_orders.select("order_id", "order_date").collect():
        dates[r[0]] += [r[1].strftime("%Y-%m-01")] if r[1] and r[0] is not None else []
    sums = defaultdict(lambda: defaultdict(lambda: [Fraction(0)] * 3))
    for order, product, q, price, discount in t.order_items.select("order_id", "product_id", "quantity", "list_price", "discount").collect():
        if None not in (q, price, discount):
            for month in dates[order]:
                gross = q * Fraction(price)
                sums[month][product] = [a + b for a, b in zip(sums[month][product], (q, gross, gross * (1 - Fraction(discount))))]
    got = {r[0]: r[1:] for r in revenue_change_drivers(t).collect()}
    months = sorted(sums)
    assert sorted(got) == months[1:]
    for before, month in zip(months, months[1:]):
        a, b, none = sums[before], sums[month], [Fraction(0)] * 3
        change = {p: b.get(p, none)[2] - a.get(p, none)[2] for p in {*a, *b}}
        kept = [p for p in change if a.get(p, none)[0] > 0 and b.get(p, none)[0] > 0]
        u, n = ([sum(x[p][i] for p in kept) for x in (a, b)] for i in (0, 2))
        volume = (u[1] - u[0]) * (n[0] / u[0] + n[1] / u[1]) / 2 if kept else 0
        price = sum((b[p][1] / b[p][0] - a[p][1] / a[p][0]) * (a[p][0] + b[p][0]) / 2 for p in kept)
        discount = sum(((b[p][2] - b[p][1]) / b[p][0] - (a[p][2] - a[p][1]) / a[p][0]) * (a[p][0] + b[p][0]) / 2 for p in kept)
        total, inner = sum(change.values()), sum(change[p] for p in kept)
        assert list(map(float, (total, total - inner, volume, inner - volume - price - discount, price, discount))) == pytest.approx(list(got[month]), abs=0.00501)


def is_date(text):
    try:
        return bool(re.fullmatch("[0-9]{4}-[0-9]{2}-[0-9]{2}", text)) and bool(datetime.date.fromisoformat(text))
    except ValueError:
        return False


def test_profiles_equal_a_plain_loop(spark, raw):
    # Made-up values: signs, too many digits, dates that don't exist, line breaks and other blanks.
    odd = ["NULL", "null", "NULL ", " x", "\tx", "-12", "+1", "12\n", "9" * 19, "1" * 18, "2023-02-29", "2024-02-29", "2024-02-29\n", "", None, "é", "e"]
    customers = [(1, text, text, text, None, "s", "c", "NY", None) for text in odd]
    for tables in (raw, make_tables(spark, customers=customers)):
        got = {(r[0], r[1]): tuple(r[2:]) for r in profile_columns(tables).collect()}
        assert len(got) == sum(len(schema.fields) for schema in RAW_SCHEMAS.values())
        for name, schema in RAW_SCHEMAS.items():
            rows = getattr(tables, name).collect()
            for i, field in enumerate(schema.fields):
                values = [r[i] for r in rows if r[i] is not None]
                expected = (len(rows), len(rows) - len(values), len(set(values)))
                if field.dataType.simpleString() == "string":
                    checks = (lambda x: x.upper() == "NULL", lambda x: x[:1] == " " or x[-1:] == " ", lambda x: re.fullmatch("-?[0-9]+", x) and -(2**63) <= int(x) < 2**63, is_date)
                    expected += tuple(sum(bool(check(x)) for x in values) for check in checks)
                else:
                    expected += (None,) * 4
                assert got[name, field.name] == expected, (name, field.name)
