"""Raw and clean schemas of the retail tables, and the table bundle.

Raw tables arrive as the till system exports them: untrimmed text, the word
``NULL`` stored as text, ship dates and manager ids as text.  Cleaning
(:mod:`spokewise.operators.cleaning`) retypes two columns; every other column
keeps its raw type.
"""

from __future__ import annotations

from dataclasses import dataclass, fields, replace

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(18, 4)


def _struct(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in cols])


_ID = ("id", LongType())

RAW_SCHEMAS: dict[str, StructType] = {
    "brands": _struct(_ID, ("brand_id", LongType()), ("brand_name", StringType())),
    "categories": _struct(_ID, ("category_id", LongType()), ("category_name", StringType())),
    "stores": _struct(
        _ID,
        ("store_id", LongType()),
        ("store_name", StringType()),
        ("phone", StringType()),
        ("email", StringType()),
        ("street", StringType()),
        ("city", StringType()),
        ("state", StringType()),
        ("zip_code", LongType()),
    ),
    "staffs": _struct(
        _ID,
        ("staff_id", LongType()),
        ("first_name", StringType()),
        ("last_name", StringType()),
        ("email", StringType()),
        ("phone", StringType()),
        ("active", LongType()),
        ("store_id", LongType()),
        ("manager_id", StringType()),
    ),
    "customers": _struct(
        _ID,
        ("customer_id", LongType()),
        ("first_name", StringType()),
        ("last_name", StringType()),
        ("phone", StringType()),
        ("email", StringType()),
        ("street", StringType()),
        ("city", StringType()),
        ("state", StringType()),
        ("zip_code", LongType()),
    ),
    "products": _struct(
        _ID,
        ("product_id", LongType()),
        ("product_name", StringType()),
        ("brand_id", LongType()),
        ("category_id", LongType()),
        ("model_year", LongType()),
        ("list_price", MONEY),
    ),
    "stocks": _struct(
        _ID, ("store_id", LongType()), ("product_id", LongType()), ("quantity", LongType())
    ),
    "store_orders": _struct(
        _ID,
        ("order_id", LongType()),
        ("customer_id", LongType()),
        ("order_status", LongType()),
        ("order_date", TimestampNTZType()),
        ("required_date", TimestampNTZType()),
        ("shipped_date", StringType()),
        ("store_id", LongType()),
        ("staff_id", LongType()),
    ),
    "order_items": _struct(
        _ID,
        ("order_id", LongType()),
        ("item_id", LongType()),
        ("product_id", LongType()),
        ("quantity", LongType()),
        ("list_price", MONEY),
        ("discount", MONEY),
    ),
}

RAW_TABLES: tuple[str, ...] = tuple(RAW_SCHEMAS)


def _retyped(schema: StructType, **types) -> StructType:
    return StructType(
        [StructField(f.name, types.get(f.name, f.dataType), True) for f in schema.fields]
    )


STATUS_LOOKUP_SCHEMA = StructType(
    [StructField("status_id", IntegerType(), False), StructField("status_name", StringType(), False)]
)

CLEAN_SCHEMAS: dict[str, StructType] = {
    **RAW_SCHEMAS,
    "staffs": _retyped(RAW_SCHEMAS["staffs"], manager_id=LongType()),
    "store_orders": _retyped(RAW_SCHEMAS["store_orders"], shipped_date=DateType()),
    "order_status_lookup": STATUS_LOOKUP_SCHEMA,
}

CLEAN_TABLES: tuple[str, ...] = tuple(CLEAN_SCHEMAS)

# Order status codes and their names, as the till system defines them.
ORDER_STATUSES: tuple[tuple[int, str], ...] = (
    (1, "Pending"),
    (2, "Processing"),
    (3, "Rejected"),
    (4, "Completed"),
)

# Business key of each raw table.
BUSINESS_KEYS: dict[str, tuple[str, ...]] = {
    "brands": ("brand_id",),
    "categories": ("category_id",),
    "stores": ("store_id",),
    "staffs": ("staff_id",),
    "customers": ("customer_id",),
    "products": ("product_id",),
    "stocks": ("store_id", "product_id"),
    "store_orders": ("order_id",),
    "order_items": ("order_id", "item_id"),
}


@dataclass(frozen=True)
class Tables:
    """The retail tables as lazy DataFrames (raw or clean, by convention of the caller)."""

    brands: DataFrame
    categories: DataFrame
    stores: DataFrame
    staffs: DataFrame
    customers: DataFrame
    products: DataFrame
    stocks: DataFrame
    store_orders: DataFrame
    order_items: DataFrame
    order_status_lookup: DataFrame | None = None
    # Optional precomputed per-order line sums (order_id, lines, units, revenue),
    # shared by the analyses that need only an order's total.
    order_totals: DataFrame | None = None

    def items(self) -> list[tuple[str, DataFrame]]:
        return [
            (f.name, getattr(self, f.name))
            for f in fields(self)
            if getattr(self, f.name) is not None
        ]

    def with_tables(self, **tables: DataFrame) -> "Tables":
        return replace(self, **tables)
