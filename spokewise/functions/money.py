"""Exact money arithmetic.

Revenue is ``quantity × list_price × (1 − discount)`` on the order line, kept
as an exact decimal with eight places.  Operands of ordinary size are narrowed
so that Spark's decimal product needs no rounding; a line with a larger
quantity or discount is multiplied in whole units of 1e-8 instead, so every
result below 10^30 is exact.  Ratios are rounded once, by integer division.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

QUANTITY = DecimalType(10, 0)
PRICE = DecimalType(18, 4)
DISCOUNT = DecimalType(6, 4)
REVENUE = DecimalType(38, 8)
UNITS = DecimalType(22, 0)
RATIO_OPERAND = DecimalType(30, 8)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def net_line_revenue(
    quantity: str | Column = "quantity",
    list_price: str | Column = "list_price",
    discount: str | Column = "discount",
) -> Column:
    """Exact net revenue of an order line; null when any input is null."""
    q, p, d = _col(quantity), _col(list_price).cast(PRICE), _col(discount)
    narrow = q.cast(QUANTITY) * p * (F.lit(1) - d.cast(DISCOUNT))
    units = q.cast(DecimalType(19, 0)) * (p * 10_000).cast(UNITS) * ((F.lit(1) - d.cast(PRICE)) * 10_000).cast(UNITS)
    wide = F.concat(units.cast("string"), F.lit("E-8"))
    ordinary = q.between(-9_999_999_999, 9_999_999_999) & d.between(-99, 99)
    return F.when(ordinary, narrow.cast(REVENUE)).otherwise(wide.cast(REVENUE))


def rounded_ratio(numerator: str | Column, denominator: str | Column, factor: int = 1) -> Column:
    """``factor × numerator ÷ denominator``, rounded once to two places, half away from zero.

    Null on a zero or null divisor.  The hundredths are found by integer
    division of twice the scaled numerator plus the divisor.
    """
    num, den = _col(numerator).cast(RATIO_OPERAND), _col(denominator).cast(RATIO_OPERAND)
    sign = F.signum(num).cast("int") * F.signum(den).cast("int")
    twice = F.abs(num) * F.lit(200 * factor) + F.abs(den)
    hundredths = F.call_function("div", twice, F.nullif(F.abs(den) * 2, F.lit(0)))
    return (hundredths * sign).cast(DecimalType(20, 0)) * F.lit("0.01").cast(DecimalType(2, 2))


def round2(c: str | Column) -> Column:
    """Round half away from zero to two places and publish as a double."""
    return F.round(_col(c), 2).cast("double")


def as_double(c: str | Column) -> Column:
    return _col(c).cast("double")


def mean_of(values: str | Column) -> Column:
    """Exact mean of the non-null values of an integer column (null when there are none)."""
    v = _col(values)
    return rounded_ratio(F.sum(v), F.count(v))
