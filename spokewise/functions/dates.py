"""Calendar helpers: month labels, the anchor date and trailing windows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def month_start(ts: str | Column) -> Column:
    """The month of a timestamp or date as text ``yyyy-MM-01``."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(c, "yyyy-MM-01")


def anchor(orders: DataFrame, column: str = "order_date") -> Column:
    """The analyses' "now": the latest order date over all orders, as a scalar subquery.

    Catalyst evaluates it once per query; it never reads the wall clock.
    """
    return orders.agg(F.max(column)).scalar()


def trailing_window_start(anchor_col: Column, days: int) -> Column:
    """``anchor − days`` keeping the time of day (not ``date_sub``, which drops it)."""
    return anchor_col - F.make_dt_interval(F.lit(days))


def days_between(later: str | Column, earlier: str | Column) -> Column:
    """Calendar days from ``earlier`` to ``later``, ignoring the time of day."""
    a = F.col(later) if isinstance(later, str) else later
    b = F.col(earlier) if isinstance(earlier, str) else earlier
    return F.datediff(a, b)
