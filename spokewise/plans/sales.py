"""Revenue analyses: monthly trend, categories, discounts and the line-level facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokewise.functions.dates import month_start
from spokewise.functions.money import as_double, mean_of, net_line_revenue, rounded_ratio, round2, RATIO_OPERAND
from spokewise.functions.text import relabel
from spokewise.plans.measures import REVENUE, discount_band, order_totals, with_line_revenue
from spokewise.schemas import Tables


def monthly_revenue_trend(t: Tables) -> DataFrame:
    """Net revenue, distinct orders, average order value and growth per month of order date.

    Orders join their lines (orders without lines and orphan lines drop; a
    repeated order row doubles its lines).  No status filter: rejected orders
    count.  "Previous" is the previous month *with sales*: months without
    joined lines have no row, so growth skips gaps.  The window runs over one
    row per month, a set bounded by the calendar.
    """
    per_order = order_totals(t)
    monthly = (
        t.store_orders.select("order_id", month_start("order_date").alias("month_start"))
        .join(per_order.select("order_id", REVENUE), "order_id")
        .groupBy("month_start")
        .agg(F.sum(REVENUE).alias("net"), F.count_distinct("order_id").alias("total_orders"))
    )
    prev = F.lag("net").over(Window.orderBy(F.col("month_start").asc_nulls_first()))
    return monthly.withColumn("prev", prev).select(
        "month_start",
        as_double("net").alias("net_revenue"),
        F.col("total_orders").cast("long"),
        round2(rounded_ratio("net", "total_orders")).alias("avg_order_value"),
        as_double("prev").alias("prev_month_revenue"),
        round2(
            rounded_ratio(
                F.col("net").cast(RATIO_OPERAND) - F.col("prev").cast(RATIO_OPERAND), "prev", 100
            )
        ).alias("mom_growth_pct"),
    )


def product_categories(t: Tables) -> DataFrame:
    """``product_id → category_name`` (category names merged by label); inner join."""
    categories = relabel(t.categories.select("category_id", "category_name"), "category_name")
    return t.products.select("product_id", "category_id").join(categories, "category_id")


def category_lines(t: Tables) -> DataFrame:
    """Lines joined to their order, product and category, as every category analysis reads them."""
    return (
        with_line_revenue(t.order_items.select("order_id", "product_id", "quantity", "list_price", "discount"))
        .join(t.store_orders.select("order_id", "order_date"), "order_id")
        .join(product_categories(t), "product_id")
    )


def category_performance(t: Tables) -> DataFrame:
    """Orders, units, revenue, revenue rank and share of revenue per category name.

    The rank and the share use unrounded revenue; the share's total covers the
    lines that survive the joins.  The window runs over one row per category.
    """
    g = category_lines(t).groupBy("category_name").agg(
        F.count_distinct("order_id").alias("orders_count"),
        F.sum("quantity").alias("units_sold"),
        F.sum(REVENUE).alias("net"),
    )
    return rank_and_share(g)


def rank_and_share(g: DataFrame) -> DataFrame:
    """Revenue rank and share of total over per-category rows ``category_name, orders_count, units_sold, net``."""
    everything = Window.partitionBy()
    return g.select(
        "category_name",
        F.col("orders_count").cast("long"),
        F.col("units_sold").cast("long"),
        round2("net").alias("net_revenue"),
        F.rank().over(Window.orderBy(F.col("net").desc_nulls_last())).alias("revenue_rank"),
        round2(rounded_ratio("net", F.sum("net").over(everything), 100)).alias("pct_of_total_revenue"),
    )


def _band_measures(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("line_items"),
        F.sum("quantity").alias("total_units_sold"),
        round2(mean_of("quantity")).alias("avg_units_per_order_line"),
        round2(F.sum(REVENUE)).alias("net_revenue"),
    )


def discount_effectiveness(t: Tables) -> DataFrame:
    """Lines, units, units per line and revenue per discount band, over every line.

    A null discount falls into High, by first match.  Rows are ordered by band.
    """
    lines = with_line_revenue(t.order_items).withColumn("discount_band", discount_band())
    return _band_measures(lines, "discount_band").orderBy("discount_band")


def discount_by_category(t: Tables) -> DataFrame:
    """Discount-band measures split by category, over the category analysis' joins."""
    lines = category_lines(t).withColumn("discount_band", discount_band())
    return _band_measures(lines, "category_name", "discount_band")


def monthly_category_revenue(t: Tables) -> DataFrame:
    """Orders, units and revenue per order month and category name."""
    lines = category_lines(t).withColumn("month_start", month_start("order_date"))
    return lines.groupBy("month_start", "category_name").agg(
        F.count_distinct("order_id").cast("long").alias("orders"),
        F.sum("quantity").cast("long").alias("units"),
        round2(F.sum(REVENUE)).alias("net_revenue"),
    )


def discount_demand_effect(t: Tables) -> DataFrame:
    """How many more units a line sells per 10 points more discount, per category, within products.

    Each line is compared with the mean quantity and discount of its own
    product, so a mix of cheap and dear products neither hides nor fakes an
    effect.  ``standard_error`` is that of the slope.  Both are null where no
    product's discount varies.
    """
    lines = t.order_items.select("product_id", F.col("quantity").cast("double"), F.col("discount").cast("double")).dropna()
    within = (
        lines.join(product_categories(t), "product_id")
        .groupBy("category_name", "product_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.regr_sxx("quantity", "discount").alias("dd"),
            F.regr_sxy("quantity", "discount").alias("dq"),
            F.regr_syy("quantity", "discount").alias("qq"),
        )
    )
    g = within.groupBy("category_name").agg(
        F.sum("lines").alias("lines"), F.count(F.lit(1)).alias("products"), *[F.sum(c).alias(c) for c in ("dd", "dq", "qq")]
    )
    dd, dq, free = F.nullif("dd", F.lit(0.0)), F.col("dq"), F.col("lines") - F.col("products") - 1
    unexplained = F.greatest(F.col("qq") - dq * dq / dd, F.lit(0.0))
    return g.select(
        "category_name",
        "lines",
        "products",
        F.round(0.1 * dq / dd, 6).alias("units_per_10_points"),
        F.when((free > 0) & dd.isNotNull(), F.round(0.1 * F.sqrt(unexplained / (F.nullif(free, F.lit(0)) * dd)), 6)).alias("standard_error"),
    )


def revenue_change_drivers(t: Tables) -> DataFrame:
    """Why revenue moved against the month before: products that came or went, volume, mix, prices and discounts.

    ``range_effect`` is the change of products sold in only one of the two months. For all others, the
    change splits into more or fewer units at the mean revenue per unit (``volume_effect``), other
    catalogue prices and other discounts at each product's mean units, and what is left: a shift
    between dear and cheap products (``mix_effect``). The five effects add up to ``revenue_change``. Months without
    sales are skipped, and lines without a date, quantity, price or discount are left out.

    Lines are summed per month and product once. Each sum then counts for its own month and as the
    earlier side of the next one, so no month is joined with another.
    """
    lines = t.order_items.select("order_id", "product_id", "quantity", "list_price", "discount").dropna(subset=["quantity", "list_price", "discount"])
    orders = t.store_orders.where("order_date is not null").select("order_id", month_start("order_date").alias("month_start"))
    sums = lines.join(orders, "order_id").groupBy("month_start", "product_id").agg(
        F.sum("quantity").alias("u"), F.sum(net_line_revenue(discount=F.lit(0))).alias("g"), F.sum(net_line_revenue()).alias("n")
    )
    months = sums.select("month_start").distinct()
    months = months.select("month_start", F.lead("month_start").over(Window.orderBy("month_start")).alias("following"))
    sides = [
        F.struct(F.col(month).alias("month"), *[F.when(F.lit(side == kept), F.col(c)).alias(f"{c}{kept}") for kept in (0, 1) for c in "ugn"])
        for side, month in ((1, "month_start"), (0, "following"))
    ]
    both = sums.join(months, "month_start").select("product_id", F.inline(F.array(*sides))).where("month is not null")
    both = both.groupBy("month", "product_id").agg(*[F.coalesce(F.sum(f"{c}{side}"), F.lit(0)).alias(f"{c}{side}") for side in (0, 1) for c in "ugn"])
    continuing = (F.col("u0") > 0) & (F.col("u1") > 0)
    u0, g0, n0, u1, g1, n1 = (F.col(c).cast("double") for c in ("u0", "g0", "n0", "u1", "g1", "n1"))
    mean_units = (u0 + u1) / 2

    def total(value):
        return F.coalesce(F.sum(F.when(continuing, value)), F.lit(0))

    totals = both.groupBy("month").agg(
        (F.sum("n1") - F.sum("n0")).alias("revenue_change"),
        (total(F.col("n1")) - total(F.col("n0"))).alias("kept_change"),
        *[total(F.col(c)).cast("double").alias(f"all_{c}") for c in ("u0", "u1", "n0", "n1")],
        total(F.try_divide(g1, u1) * mean_units - F.try_divide(g0, u0) * mean_units).alias("price_effect"),
        total((F.try_divide(n1 - g1, u1) - F.try_divide(n0 - g0, u0)) * mean_units).alias("discount_effect"),
    )
    per_unit = (F.try_divide("all_n0", "all_u0") + F.try_divide("all_n1", "all_u1")) / 2
    totals = totals.withColumn("volume_effect", F.coalesce((F.col("all_u1") - F.col("all_u0")) * per_unit, F.lit(0.0)))
    mix = F.col("kept_change").cast("double") - F.col("volume_effect") - F.col("price_effect") - F.col("discount_effect")
    later = months.select(F.col("following").alias("month")).dropna()
    return totals.join(later, "month").select(
        F.col("month").alias("month_start"),
        round2("revenue_change").alias("revenue_change"),
        round2(F.col("revenue_change") - F.col("kept_change")).alias("range_effect"),
        round2("volume_effect").alias("volume_effect"),
        round2(mix).alias("mix_effect"),
        round2("price_effect").alias("price_effect"),
        round2("discount_effect").alias("discount_effect"),
    )
