"""End-to-end jobs that store tables: raw load, cleaning, analyses, facts and the legacy dump.

Every job writes new versions of whole tables, so rerunning a job (also after a
stop part way) ends in the same stored state, and jobs that write the same tables
can run side by side.  Cleaning is validated before anything is written: a
malformed ship date or manager id fails the job with no table replaced.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.functions.dates import month_start
from spokewise.operators import cleaning
from spokewise.operators.quality import classify_order_lines
from spokewise.plans.catalog import ANALYSES
from spokewise.plans.facts import order_line_facts
from spokewise.plans.measures import revenue_per_order
from spokewise.schemas import CLEAN_SCHEMAS, RAW_SCHEMAS, Tables
from spokewise.sources.clustered import bucket_count, clustered_tables, write_clustered
from spokewise.sources.dump import dumped_tables, ingest_dump_table
from spokewise.sources.sinks import overwrite_files, stored_counts
from spokewise.sources.tables import load_raw, table_path
from spokewise.sources.versions import newest, publish, replace_table, resolve, write_table

CLEANERS = {
    "customers": cleaning.clean_customers,
    "stores": cleaning.clean_stores,
    "products": cleaning.clean_products,
    "staffs": cleaning.clean_staffs,
    "store_orders": cleaning.clean_store_orders,
}


# Analyses computed side by side.
ANALYSES_AT_ONCE = 4


def layer_dir(out_root: str, layer: str) -> str:
    return f"{out_root.rstrip('/')}/{layer}"


def table_dir(out_root: str, layer: str, name: str) -> str:
    """Where a table of a layer is stored; a stored layer can be read like a folder of raw tables."""
    return table_path(layer_dir(out_root, layer), name)


def store_raw_tables(spark: SparkSession, root: str, out_root: str) -> DataFrame:
    """Read the nine raw tables under their fixed schemas and store them unchanged."""
    raw = load_raw(spark, root)
    paths = {}
    for name, df in raw.items():
        paths[name] = write_table(df, table_dir(out_root, "raw", name))
    return stored_counts(spark, paths)


def read_stored(spark: SparkSession, out_root: str, layer: str, schemas: dict) -> Tables:
    return Tables(
        **{
            name: spark.read.schema(schema).parquet(resolve(spark, table_dir(out_root, layer, name)))
            for name, schema in schemas.items()
        }
    )


# Tables that the analyses join on order_id.
BY_ORDER = ("store_orders", "order_items")


def write_clean_tables(raw: Tables, out_root: str, order_buckets: int | None = None) -> dict[str, str]:
    """Clean every table and store the ten clean tables; returns their folders. Nothing is written if a value is malformed.

    With ``order_buckets``, orders and their lines are stored in so many buckets of order_id.
    """
    cleaning.assert_cleanable(raw)
    folders = {}
    for name, df in cleaning.clean_tables(raw).items():
        path = table_dir(out_root, "clean", name)
        if order_buckets and name in BY_ORDER:
            folders[name] = publish(df.sparkSession, path, partial(write_clustered, df, column="order_id", buckets=order_buckets))
        else:
            folders[name] = write_table(df, path)
    return folders


def store_clean_tables(raw: Tables, out_root: str) -> DataFrame:
    """Clean and store every table; returns the rows stored per table."""
    return stored_counts(raw.store_orders.sparkSession, write_clean_tables(raw, out_root))


def store_clean_table(raw: Tables, name: str, out_root: str) -> DataFrame:
    """Clean one table, store it, and return the stored rows."""
    df = CLEANERS.get(name, lambda d: d)(getattr(raw, name))
    return replace_table(df, table_dir(out_root, "clean", name))


def refresh_analytics(raw: Tables, out_root: str) -> DataFrame:
    """Clean and store the tables, then compute and store all twelve analyses.

    The raw tables are read where they are (copying them first would only
    double the input I/O); cleaning is validated before anything is written.

    Analyses read the stored clean tables, so each starts from Parquet with
    statistics and pruning, and share one stored table of per-order line
    sums.  Orders, lines and these sums are stored in buckets of order_id:
    they are shuffled once, when they are written, and then joined by every
    analysis as they lie.  Returns the rows stored per analysis.
    """
    spark = raw.store_orders.sparkSession
    buckets = bucket_count(raw.order_items.count())
    folders = write_clean_tables(raw, out_root, buckets)
    clean = Tables(**{name: spark.read.schema(CLEAN_SCHEMAS[name]).parquet(folder) for name, folder in folders.items()})
    with clustered_tables(spark, {name: (folders[name], CLEAN_SCHEMAS[name]) for name in BY_ORDER}, "order_id", buckets) as by_order:
        clean = clean.with_tables(**by_order)
        totals = revenue_per_order(clean.order_items)
        folder = publish(spark, table_dir(out_root, "derived", "order_totals"), partial(write_clustered, totals, column="order_id", buckets=buckets))
        with clustered_tables(spark, {"order_totals": (folder, totals.schema)}, "order_id", buckets) as sums:
            return store_analyses(clean.with_tables(**sums), out_root)


def publish_release(raw: Tables, out_root: str) -> str:
    """Store the clean tables and all analyses of ``raw`` as one release; returns its folder.

    The release becomes the newest at ``out_root`` once every table of it is complete. Earlier
    releases stay as they were; :func:`release_folder` finds the newest.
    """
    return publish(raw.store_orders.sparkSession, out_root, lambda folder: refresh_analytics(raw, folder))


def release_folder(spark: SparkSession, out_root: str) -> str | None:
    """The folder of the newest release at ``out_root``, for as long as its reader wants; None if there is none."""
    return newest(spark, out_root)


def release_analysis(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One of the analyses of a release."""
    return spark.read.parquet(resolve(spark, table_dir(folder, "analytics", name)))


def store_analyses(clean: Tables, out_root: str) -> DataFrame:
    """Compute and store all twelve analyses of the clean tables; returns the rows stored per analysis.

    Several are computed side by side: most have steps with fewer tasks than a cluster has cores.
    """
    spark = clean.store_orders.sparkSession
    if clean.order_totals is None:
        # Lines summed per order once, stored, and shared by every analysis that
        # needs only order totals, instead of re-aggregating the lines for each.
        totals_path = write_table(revenue_per_order(clean.order_items), table_dir(out_root, "derived", "order_totals"))
        clean = clean.with_tables(order_totals=spark.read.parquet(totals_path))

    def store(name: str) -> str:
        return write_table(ANALYSES[name](clean), table_dir(out_root, "analytics", name))

    with ThreadPoolExecutor(ANALYSES_AT_ONCE) as pool:
        running = {name: pool.submit(inheritable_thread_target(spark)(store), name) for name in ANALYSES}
    return stored_counts(spark, {name: run.result() for name, run in running.items()}, "analysis_name")


def store_monthly_line_facts(t: Tables, path: str, months: list[str] | None = None) -> DataFrame:
    """Store the order-line fact split by order month (``yyyy-MM-01``), all of it or only some ``months``.

    Month-bounded reads then prune to their partitions.  Without ``months`` the whole
    table is replaced, so no month keeps rows of an order that has since moved to another
    one.  With them, only these months' orders are joined and only their files are replaced
    in the newest version.  Rows are dealt by month before they are written, large months to
    several tasks, so a month has few files.  Returns the rows stored per month.
    """
    spark = t.store_orders.sparkSession
    folder = newest(spark, path)
    if months is None or folder is None:
        facts = order_line_facts(t).withColumn("month_start", month_start("order_date"))
        folder = write_table(facts.hint("rebalance", "month_start"), path, ["month_start"])
    else:
        orders = t.store_orders.where(month_start("order_date").isin(months))
        facts = order_line_facts(t.with_tables(store_orders=orders)).withColumn("month_start", month_start("order_date"))
        for month in months:
            overwrite_files(facts.where(F.col("month_start") == month).drop("month_start"), f"{folder}/month_start={month}")
    stored = spark.read.schema(facts.schema).parquet(folder)  # keeps month_start as text
    return stored.groupBy("month_start").agg(F.count(F.lit(1)).cast("long").alias("row_count"))


def store_legacy_dump(lines: DataFrame, out_root: str) -> DataFrame:
    """Parse every table found in the dump text, clean it like the live tables and store it."""
    spark = lines.sparkSession
    paths = {}
    for name in dumped_tables(lines):
        if name not in RAW_SCHEMAS:
            raise ValueError(f"the dump fills an unknown table {name!r}")
        rows = ingest_dump_table(lines, name)
        paths[name] = write_table(CLEANERS.get(name, lambda d: d)(rows), table_dir(out_root, "dump", name))
    return stored_counts(spark, paths)


def store_quarantine(raw: Tables, out_root: str) -> tuple[DataFrame, dict[str, int]]:
    """Store accepted and quarantined order lines; returns the quarantined rows and both counts."""
    spark = raw.store_orders.sparkSession
    classified = classify_order_lines(raw)
    classified = replace_table(classified, table_dir(out_root, "quality", "classified_order_items"))
    accepted_path = write_table(
        classified.where(F.col("reason").isNull()).drop("reason"), table_dir(out_root, "quality", "accepted_order_items")
    )
    rejected_path = write_table(
        classified.where(F.col("reason").isNotNull()).select("id", "order_id", "item_id", "reason"),
        table_dir(out_root, "quality", "quarantined_order_items"),
    )
    counts = {
        "accepted": spark.read.parquet(accepted_path).count(),
        "quarantined": spark.read.parquet(rejected_path).count(),
    }
    return spark.read.parquet(rejected_path), counts
