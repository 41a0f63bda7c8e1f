"""Tables stored in buckets of one column, so that joins and sums over it need no shuffle.

The files are ordinary Parquet and can be read like any others. To have Spark use their layout, read
them inside :func:`clustered_tables`.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Rows of the largest table in a bucket: one or two hundred megabytes of short rows.
ROWS_PER_BUCKET = 5_000_000
MIN_BUCKETS, MAX_BUCKETS = 8, 20_000


def bucket_count(rows: int) -> int:
    """Buckets for tables of which the largest has so many rows. Tables that are joined need the same number."""
    return min(MAX_BUCKETS, max(MIN_BUCKETS, -(-rows // ROWS_PER_BUCKET)))


def _new_name() -> str:
    return f"clustered_{uuid.uuid4().hex}"


def write_clustered(df: DataFrame, folder: str, column: str, buckets: int) -> None:
    """Write ``df`` to the new ``folder``, a sorted file for each bucket of ``column``."""
    name = _new_name()  # Spark buckets only what it writes as a table; dropping its name leaves the files
    df.repartition(buckets, column).write.bucketBy(buckets, column).sortBy(column).option("path", folder).saveAsTable(name)
    df.sparkSession.sql(f"DROP TABLE {name}")


@contextmanager
def clustered_tables(spark: SparkSession, folders: Mapping[str, tuple[str, StructType]], column: str, buckets: int) -> Iterator[dict[str, DataFrame]]:
    """Read tables that :func:`write_clustered` stored, given each one's folder and schema; for use within the block."""
    tables = {name: _new_name() for name in folders}
    try:
        for name, (folder, schema) in folders.items():
            columns = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in schema.fields)
            spark.sql(
                f"CREATE TABLE {tables[name]} ({columns}) USING parquet LOCATION '{folder}' "
                f"CLUSTERED BY (`{column}`) SORTED BY (`{column}`) INTO {buckets} BUCKETS"
            )
        yield {name: spark.table(table) for name, table in tables.items()}
    finally:
        for table in tables.values():
            spark.sql(f"DROP TABLE IF EXISTS {table}")
