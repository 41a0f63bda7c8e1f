"""Forecasts for purchasing and win-back: units per category and month, repeat purchases per customer.

Both come with a test on the latest past period, forecast from earlier orders alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.functions.dates import month_start, trailing_window_start
from spokewise.plans.sales import product_categories
from spokewise.schemas import Tables
from spokewise.sources.intermediate import stored


def month_number(ts: str | Column) -> Column:
    """Months since year 0, so that months can be subtracted."""
    return F.year(ts) * 12 + F.month(ts) - 1


def forecast_year(monthly: DataFrame, first: int) -> DataFrame:
    """Units per category for the twelve months from month number ``first``, from earlier months only.

    ``monthly`` holds ``category_name, month, units``.  A month's forecast is

    * the category's level: its units of the last twelve months over what the season
      lets expect of the months in which anything was sold,
    * times the season: the month's usual share of its year over all categories,
      from full years back from ``first``,
    * times the growth between the last two years, halved on the logarithmic scale.

    Months in which nothing at all was sold say nothing about season or growth.
    """
    past = monthly.where(F.col("month") < first).withColumns(
        {
            "years_back": F.floor((first - 1 - F.col("month")) / 12),
            "offset": F.pmod(F.col("month") - first, F.lit(12)),
        }
    )
    chain = past.groupBy("years_back", "offset").agg(F.sum("units").alias("units")).where("units > 0")
    oldest = past.agg(F.min("month")).scalar()
    years = (
        chain.where(oldest <= first - 12 * (F.col("years_back") + 1))
        .groupBy("years_back").agg(F.avg("units").alias("mean_units"))
    )
    season = chain.join(years, "years_back").groupBy("offset").agg(F.avg(F.col("units") / F.col("mean_units")).alias("season"))
    months = monthly.sparkSession.range(12).select(F.col("id").alias("offset")).join(season, "offset", "left")
    # Without a full year every month counts alike; with one, a month that never sold expects nothing.
    months = months.withColumn("season", F.coalesce("season", F.when(years.select("years_back").exists(), 0.0).otherwise(1.0)))

    latest = years.agg(F.max(F.when(F.col("years_back") == 0, F.col("mean_units")))).scalar()
    before = years.agg(F.max(F.when(F.col("years_back") == 1, F.col("mean_units")))).scalar()
    growth = F.coalesce(F.sqrt(latest / before), F.lit(1.0))

    sold = chain.where("years_back = 0").join(months, "offset").agg(F.sum("season")).scalar()
    levels = monthly.groupBy("category_name").agg(
        F.sum(F.when(F.col("month").between(first - 12, first - 1), F.col("units"))).alias("units")
    )
    forecast = F.coalesce(F.col("units") / F.nullif(sold, F.lit(0.0)) * F.col("season") * growth, F.lit(0.0))
    return levels.crossJoin(F.broadcast(months)).select(
        "category_name", (F.lit(first) + F.col("offset")).alias("month"), F.greatest(forecast, F.lit(0.0)).alias("forecast_units")
    )


def category_demand_forecast(t: Tables) -> DataFrame:
    """Units per category name for the last twelve months (a test) and the next twelve.

    The last month is that of the latest order.  Test months are forecast from orders before them.
    ``actual_units`` is null for months to come.
    """
    orders = t.store_orders.where(F.col("order_date").isNotNull())
    last = orders.agg(month_number(F.max("order_date"))).first()[0]  # one value
    monthly = (
        t.order_items.select("order_id", "product_id", "quantity")
        .join(orders.select("order_id", month_number("order_date").alias("month")), "order_id")
        .join(product_categories(t), "product_id")
        .groupBy("category_name", "month")
        .agg(F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("units"))
    )
    monthly = stored(monthly, "monthly-category-units")
    last = last or 0  # without orders there are no categories to forecast
    forecasts = forecast_year(monthly, last - 11).unionByName(forecast_year(monthly, last + 1))
    joined = forecasts.alias("f").join(
        monthly.alias("m"),
        F.col("f.category_name").eqNullSafe(F.col("m.category_name")) & (F.col("f.month") == F.col("m.month")),
        "left",
    )
    month = F.col("f.month")
    return joined.select(
        "f.category_name",
        month_start(F.make_date(F.floor(month / 12).cast("int"), (month % 12 + 1).cast("int"), F.lit(1))).alias("month_start"),
        F.when(month <= last, F.coalesce("units", F.lit(0).cast("long"))).alias("actual_units"),
        "forecast_units",
    )


def chance_of_order(orders: Column, history_days: Column, days: int) -> Column:
    """Chance of an order within ``days`` for a customer who placed ``orders`` in ``history_days``.

    Orders are taken to arrive at random at the customer's own mean rate.
    """
    return 1 - F.exp(-orders * days / F.greatest(history_days, F.lit(days)))


def repeat_purchase_forecast(t: Tables, days: int = 90) -> DataFrame:
    """Each customer's chance of ordering within ``days`` after the latest order, with a test.

    ``tested_chance`` is the same chance as seen ``days`` earlier, and ``ordered_again`` what came of
    it; both are null for customers without orders by then.
    """
    orders = t.store_orders.select("customer_id", "order_id", "order_date").dropna()
    end = orders.agg(F.max("order_date")).scalar()
    start = orders.agg(F.min("order_date")).scalar()
    cut = trailing_window_start(end, days)
    per_order = orders.groupBy("customer_id", "order_id").agg(
        F.min("order_date").alias("first_date"), F.max("order_date").alias("last_date")
    )
    customers = per_order.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("first_date") < cut).alias("orders_before"),
        F.max(F.col("last_date") >= cut).alias("ordered_again"),
    )
    known = F.col("orders_before") > 0
    return customers.select(
        "customer_id",
        chance_of_order(F.col("orders"), F.datediff(end, start), days).alias("repeat_chance"),
        F.when(known, chance_of_order(F.col("orders_before"), F.datediff(cut, start), days)).alias("tested_chance"),
        F.when(known, F.col("ordered_again")).alias("ordered_again"),
    )
