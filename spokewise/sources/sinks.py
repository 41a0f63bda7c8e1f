"""Files that a stream overwrites, and row counts of stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

COUNT_SCHEMA = StructType([StructField("table_name", StringType()), StructField("row_count", LongType())])


def overwrite_files(df: DataFrame, path: str) -> None:
    """Replace the files of a folder that only one stream writes; a retried batch replaces its own.

    Tables that others read meanwhile belong to :mod:`spokewise.sources.versions`.
    """
    df.write.mode("overwrite").parquet(path)


def stored_counts(spark: SparkSession, paths: dict[str, str], name_column: str = "table_name") -> DataFrame:
    """Rows stored under each named path, as a small table (one count job per table)."""
    rows = [(name, spark.read.parquet(path).count()) for name, path in paths.items()]
    schema = StructType([StructField(name_column, StringType()), StructField("row_count", LongType())])
    return spark.createDataFrame(rows, schema)
