"""Cleaning of the raw tables.

Each step is a single projection (no shuffle), never drops or merges a row,
and is idempotent: a column that already has its clean type is left alone,
and trimming or nulling a clean value changes nothing.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType

from spokewise.functions.text import CASE_ACCENT_INSENSITIVE
from spokewise.schemas import ORDER_STATUSES, STATUS_LOOKUP_SCHEMA, Tables

SENTINEL = "NULL"

# Text columns whose outer spaces are stripped, per table.
TRIMMED_COLUMNS: dict[str, tuple[str, ...]] = {
    "customers": ("first_name", "last_name", "street", "city"),
    "stores": ("street", "city"),
    "products": ("product_name",),
    "staffs": ("first_name", "last_name"),
}

# Text columns in which the placeholder word NULL stands for a missing value.
SENTINEL_COLUMNS: dict[str, tuple[str, ...]] = {
    "customers": ("phone",),
    "staffs": ("manager_id",),
    "store_orders": ("shipped_date",),
}


class MalformedValue(ValueError):
    """A text value could not be read under its clean type."""


def _is_string(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, StringType)


def trim_spaces(c: Column) -> Column:
    """Strip leading and trailing U+0020 only; tabs and other white space stay."""
    return F.btrim(c, F.lit(" "))


def trim_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Strip outer spaces from the named text columns and no other column."""
    return df.withColumns({c: trim_spaces(F.col(c)) for c in columns})


def is_sentinel(c: Column, token: str = SENTINEL) -> Column:
    """True where the text equals ``token`` ignoring case and accents, without padding."""
    return F.collate(c, CASE_ACCENT_INSENSITIVE) == F.lit(token)


def nullify_sentinel(df: DataFrame, columns: Iterable[str], token: str = SENTINEL) -> DataFrame:
    """Turn the placeholder text (``NULL`` in any case) into a real null."""
    out = {}
    for c in columns:
        if _is_string(df, c):
            out[c] = F.when(is_sentinel(F.col(c), token), F.lit(None)).otherwise(F.col(c))
    return df.withColumns(out) if out else df


def strict_long(c: Column, name: str) -> Column:
    """Read text as a decimal integer; any other text fails the job."""
    parsed = c.try_cast("bigint")
    return F.when(
        c.isNull() | parsed.isNotNull(), parsed
    ).otherwise(F.raise_error(F.concat(F.lit(f"malformed integer in {name}: "), c)).cast("bigint"))


def strict_date(c: Column, name: str) -> Column:
    """Read text strictly as ``yyyy-MM-dd``; any other form fails the job."""
    well_formed = c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
    parsed = F.try_to_date(c, "yyyy-MM-dd")
    return F.when(c.isNull(), F.lit(None).cast("date")).when(
        well_formed & parsed.isNotNull(), parsed
    ).otherwise(F.raise_error(F.concat(F.lit(f"malformed date in {name}: "), c)).cast("date"))


def retype_manager_id(staffs: DataFrame) -> DataFrame:
    """Null the placeholder in ``manager_id`` and retype it to bigint."""
    if isinstance(staffs.schema["manager_id"].dataType, LongType):
        return staffs
    cleaned = nullify_sentinel(staffs, ["manager_id"])
    return cleaned.withColumn("manager_id", strict_long(F.col("manager_id"), "staffs.manager_id"))


def retype_shipped_date(orders: DataFrame) -> DataFrame:
    """Null the placeholder in ``shipped_date`` and retype it to a calendar date."""
    if isinstance(orders.schema["shipped_date"].dataType, DateType):
        return orders
    cleaned = nullify_sentinel(orders, ["shipped_date"])
    return cleaned.withColumn(
        "shipped_date", strict_date(F.col("shipped_date"), "store_orders.shipped_date")
    )


def clean_customers(customers: DataFrame) -> DataFrame:
    return nullify_sentinel(
        trim_columns(customers, TRIMMED_COLUMNS["customers"]), SENTINEL_COLUMNS["customers"]
    )


def clean_stores(stores: DataFrame) -> DataFrame:
    return trim_columns(stores, TRIMMED_COLUMNS["stores"])


def clean_products(products: DataFrame) -> DataFrame:
    return trim_columns(products, TRIMMED_COLUMNS["products"])


def clean_staffs(staffs: DataFrame) -> DataFrame:
    return retype_manager_id(trim_columns(staffs, TRIMMED_COLUMNS["staffs"]))


def clean_store_orders(orders: DataFrame) -> DataFrame:
    return retype_shipped_date(orders)


def status_lookup(spark: SparkSession) -> DataFrame:
    """The four-row order status dimension."""
    return spark.createDataFrame(list(ORDER_STATUSES), STATUS_LOOKUP_SCHEMA)


def clean_tables(raw: Tables) -> Tables:
    """Apply every cleaning step, one projection per table, and add the status lookup."""
    spark = raw.store_orders.sparkSession
    return raw.with_tables(
        customers=clean_customers(raw.customers),
        stores=clean_stores(raw.stores),
        products=clean_products(raw.products),
        staffs=clean_staffs(raw.staffs),
        store_orders=clean_store_orders(raw.store_orders),
        order_status_lookup=status_lookup(spark),
    )


def malformed_value_checks(raw: Tables) -> list[DataFrame]:
    """One-row counts of values that strict retyping would reject, one per retyped column.

    Reads only the two retyped text columns, so a job can refuse bad input
    before it replaces any stored table.
    """
    staffs = raw.staffs
    orders = raw.store_orders
    parts = []
    if _is_string(staffs, "manager_id"):
        m = F.col("manager_id")
        parts.append(
            staffs.select(
                F.count_if(
                    m.isNotNull() & ~is_sentinel(m) & m.try_cast("bigint").isNull()
                ).alias("bad")
            )
        )
    if _is_string(orders, "shipped_date"):
        s = F.col("shipped_date")
        parts.append(
            orders.select(
                F.count_if(
                    s.isNotNull()
                    & ~is_sentinel(s)
                    & ~(s.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & F.try_to_date(s, "yyyy-MM-dd").isNotNull())
                ).alias("bad")
            )
        )
    return parts


def assert_cleanable(raw: Tables) -> None:
    """Raise :class:`MalformedValue` if cleaning would fail, before anything is written."""
    for part in malformed_value_checks(raw):
        bad = part.first()["bad"]
        if bad:
            raise MalformedValue(f"{bad} malformed values; nothing was written")
