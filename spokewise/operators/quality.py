"""Data-quality checks on the raw tables: key violations, orphan references, line quarantine."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from spokewise.operators.cleaning import is_sentinel, retype_manager_id, status_lookup
from spokewise.operators.ranking import with_row_number
from spokewise.schemas import BUSINESS_KEYS, Tables
from spokewise.sources.intermediate import stored


def key_violations(raw: Tables) -> DataFrame:
    """Null or repeated business keys in the nine raw tables.

    ``key_text`` joins the key parts as decimal text with ``|`` (a null part
    is the empty string).  A key with a null part is a ``null key``; a
    complete key on more than one row is a ``repeated key``.  Each table is a
    hash aggregation with map-side combining, so a hot key costs one row per
    map task.
    """
    parts = []
    for name, keys in BUSINESS_KEYS.items():
        df = getattr(raw, name)
        # Group on the typed key (nulls group together, as their empty text would);
        # the text is built only for the violating keys.
        g = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count"))
        has_null = F.lit(False)
        for k in keys:
            has_null = has_null | F.col(k).isNull()
        text = F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys])
        parts.append(
            g.where(has_null | (F.col("row_count") > 1)).select(
                F.lit(name).alias("table_name"),
                text.alias("key_text"),
                F.when(has_null, "null key").otherwise("repeated key").alias("violation"),
                F.col("row_count").cast("long"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Every relation the analyses join on: (child table, child column, parent table, parent column).
RELATIONS: tuple[tuple[str, str, str, str], ...] = (
    ("order_items", "order_id", "store_orders", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("stocks", "product_id", "products", "product_id"),
    ("store_orders", "customer_id", "customers", "customer_id"),
    ("store_orders", "store_id", "stores", "store_id"),
    ("stocks", "store_id", "stores", "store_id"),
    ("staffs", "store_id", "stores", "store_id"),
    ("store_orders", "staff_id", "staffs", "staff_id"),
    ("store_orders", "order_status", "order_status_lookup", "status_id"),
    ("staffs", "manager_id", "staffs", "staff_id"),
    ("products", "brand_id", "brands", "brand_id"),
    ("products", "category_id", "categories", "category_id"),
)


def orphan_references(raw: Tables) -> DataFrame:
    """Rows whose reference is null or names no parent row, for every joined relation.

    The child column is first counted per value (map-side combined), so the
    anti-join moves one row per distinct reference rather than one per row.
    """
    tables = dict(raw.items())
    tables["staffs"] = retype_manager_id(raw.staffs)
    tables["order_status_lookup"] = status_lookup(raw.staffs.sparkSession)
    parts = []
    for child, column, parent, parent_column in RELATIONS:
        refs = tables[child].groupBy(F.col(column).alias("ref")).agg(F.count(F.lit(1)).alias("n"))
        parents = tables[parent].select(F.col(parent_column).alias("ref")).where(F.col("ref").isNotNull()).distinct()
        found = refs.join(parents.withColumn("hit", F.lit(True)), "ref", "left")
        parts.append(
            found.agg(
                F.lit(f"{child}.{column}").alias("relation"),
                F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("checked_rows"),
                F.coalesce(F.sum(F.when(F.col("ref").isNull(), F.col("n"))), F.lit(0)).cast("long").alias("null_rows"),
                F.coalesce(
                    F.sum(F.when(F.col("ref").isNotNull() & F.col("hit").isNull(), F.col("n"))), F.lit(0)
                ).cast("long").alias("orphan_rows"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


QUARANTINE_REASONS = ("null key", "unknown order", "unknown product", "repeated line", "bad value")


def classify_order_lines(raw: Tables) -> DataFrame:
    """Every raw order line with the first rule it breaks as ``reason`` (null when accepted).

    Rules in order: null key; unknown order; unknown product; repeated line
    (another row of the same order and item has a smaller id); bad value.
    The repeat check compares each line with the smallest id of its (order,
    item) key, found by an aggregation rather than a window so that a heavily
    repeated key is not sorted in one task.  Only keys with several ids are kept,
    and they are stored, so that Spark knows how few they are and sends them to
    the lines instead of dealing all lines anew.
    """
    items = raw.order_items
    orders = raw.store_orders.select(F.col("order_id").alias("__o")).where(F.col("__o").isNotNull()).distinct()
    products = raw.products.select(F.col("product_id").alias("__p")).where(F.col("__p").isNotNull()).distinct()
    # Smallest id per complete (order, item) key: a hash aggregation with map-side
    # combining, so a key repeated on many rows costs one row per map task.
    firsts = (
        items.where(F.col("order_id").isNotNull() & F.col("item_id").isNotNull())
        .groupBy(F.col("order_id").alias("__fo"), F.col("item_id").alias("__fi"))
        .agg(F.min("id").alias("__first"), F.max("id").alias("__last"))
        .where("__first < __last")
    )
    firsts = stored(firsts, "repeated-lines")
    joined = (
        items.join(orders, items["order_id"] == orders["__o"], "left")
        .join(products, F.col("product_id") == products["__p"], "left")
        .join(firsts, (F.col("order_id") == F.col("__fo")) & (F.col("item_id") == F.col("__fi")), "left")
    )
    q, p, d = F.col("quantity"), F.col("list_price"), F.col("discount")
    bad_value = (
        q.isNull() | p.isNull() | d.isNull() | (q < 1) | (p < 0) | (d < 0) | (d > 1)
    )
    reason = (
        F.when(F.col("order_id").isNull() | F.col("item_id").isNull() | F.col("product_id").isNull(), "null key")
        .when(F.col("__o").isNull(), "unknown order")
        .when(F.col("__p").isNull(), "unknown product")
        .when(F.col("id") > F.col("__first"), "repeated line")
        .when(bad_value, "bad value")
    )
    return joined.withColumn("reason", reason).select(*items.columns, "reason")


def quarantined_lines(raw: Tables) -> DataFrame:
    """The rejected lines: ``id, order_id, item_id, reason``."""
    return classify_order_lines(raw).where(F.col("reason").isNotNull()).select("id", "order_id", "item_id", "reason")


def add_surrogate_key(order_items: DataFrame) -> DataFrame:
    """Every line with a dense ``row_id`` from 1 in (order_id, item_id, id) order, nulls first.

    Numbered in parallel (see :mod:`spokewise.operators.ranking`); ``id`` is
    unique, so the order is total and the numbering fully determined.
    """
    order = [F.col(c).asc_nulls_first() for c in ("order_id", "item_id", "id")]
    numbered = with_row_number(order_items, order, "row_id")
    return numbered.select("row_id", *order_items.columns)


# Contact and address columns of a customer that every row of one customer id should agree on.
PROFILE_FIELDS = ("first_name", "last_name", "phone", "email", "street", "city", "state", "zip_code")


def customer_profile_conflicts(customers: DataFrame) -> DataFrame:
    """Customer ids stored on several rows whose contact or address values disagree.

    Read over the clean customers (trimmed text, placeholder phones as
    nulls), values compare exactly; a null beside a value is a conflict.
    Returns ``customer_id, rows, conflicting_fields, field_count`` with the
    fields in :data:`PROFILE_FIELDS` order.  A field disagrees when its
    smallest and largest values differ or when it is null on some rows only,
    so the check aggregates minima, maxima and counts with map-side
    combining: no values are collected, and a customer id repeated on very
    many rows costs one row per map task.  Text minima need a sort-based
    aggregation, so the ids stored more than once are found first by a hash
    aggregation on the id alone, and only their rows are compared.
    """
    keyed = customers.where(F.col("customer_id").isNotNull())
    repeated = (
        keyed.groupBy(F.col("customer_id").alias("__id")).count().where(F.col("count") > 1).select("__id")
    )
    candidates = keyed.join(repeated, keyed["customer_id"] == repeated["__id"], "left_semi")
    aggs = [F.count(F.lit(1)).alias("rows")]
    for f in PROFILE_FIELDS:
        aggs += [F.min(f).alias(f"__min_{f}"), F.max(f).alias(f"__max_{f}"), F.count(f).alias(f"__n_{f}")]
    g = candidates.groupBy("customer_id").agg(*aggs)
    rows = F.col("rows")
    flagged = []
    for f in PROFILE_FIELDS:
        n = F.col(f"__n_{f}")
        differs = (F.col(f"__min_{f}") != F.col(f"__max_{f}")) | ((n > 0) & (n < rows))
        flagged.append(F.when(differs, F.lit(f)))
    fields = F.array_compact(F.array(*flagged))
    return (
        g.where(rows > 1)
        .select("customer_id", rows.cast("long").alias("rows"), fields.alias("conflicting_fields"))
        .where(F.size("conflicting_fields") > 0)
        .withColumn("field_count", F.size("conflicting_fields"))
    )


def profile_columns(raw: Tables) -> DataFrame:
    """What each column of the nine raw tables holds: rows, nulls, distinct values, and what text columns need cleaned.

    Text values are counted that are the word NULL (in any case), begin or end with a space, are wholly
    an integer of 64 bits, or wholly an existing date ``yyyy-MM-dd``; these counts are null for other types.

    Every distinct value of a column is counted first, with map-side combining, and then looked at once.
    That needs one shuffle for all columns of a table, and a value on very many rows costs one row per map task.
    """
    value, n = F.col("value"), F.col("rows")
    checks = {
        "sentinel_count": is_sentinel(value),
        "padded_count": value.startswith(" ") | value.endswith(" "),
        "integer_count": value.rlike(r"\A-?[0-9]+\z") & value.try_cast("long").isNotNull(),
        "date_count": value.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z") & value.try_cast("date").isNotNull(),
    }
    profiles, listed = [], []
    for name in BUSINESS_KEYS:
        df = getattr(raw, name)
        listed += [(name, f.name, isinstance(f.dataType, StringType)) for f in df.schema.fields]
        columns = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in df.columns]
        values = df.select(F.inline(F.array(*columns))).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
        profiles.append(
            values.groupBy(F.lit(name).alias("table_name"), "column_name").agg(
                F.sum("rows").alias("row_count"),
                F.sum(F.when(value.isNull(), n)).alias("null_count"),
                F.count("value").alias("distinct_count"),
                *[F.sum(F.when(found, n)).alias(count) for count, found in checks.items()],
            )
        )
    spark = raw.store_orders.sparkSession
    every_column = spark.createDataFrame(listed, "table_name string, column_name string, is_text boolean")
    found = every_column.join(reduce(DataFrame.unionByName, profiles), ["table_name", "column_name"], "left")
    zero = F.lit(0).cast("long")
    return found.select(
        "table_name",
        "column_name",
        *[F.coalesce(c, zero).alias(c) for c in ("row_count", "null_count", "distinct_count")],
        *[F.when(F.col("is_text"), F.coalesce(c, zero)).alias(c) for c in checks],
    )
