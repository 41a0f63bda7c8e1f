"""Arriving files of a raw table as a stream, under the table's fixed schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import LongType, StringType, StructField, StructType

from spokewise.schemas import RAW_SCHEMAS


# Files of each table that one micro-batch takes, so a long history is worked off in steps.
FILES_PER_BATCH = 256


def table_stream(spark: SparkSession, root: str, name: str, files_per_batch: int | None = FILES_PER_BATCH) -> DataFrame:
    """Stream the files of ``<root>/<name>.parquet`` (a file or a folder of files).

    The schema is fixed, never inferred; a glob with an explicit base path
    accepts both a single file and a folder that new files land in.  A batch
    takes ``files_per_batch`` files at most, or all that have arrived if None.
    """
    reader = spark.readStream.schema(RAW_SCHEMAS.get(name) or dump_schema()).option(
        "basePath", root.rstrip("/")
    )
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(f"{root.rstrip('/')}/{name}.parque[t]")


def run_available(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything that has arrived since the last run, then stop."""
    writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()


def dump_schema() -> StructType:
    """Schema of the dump text table: one row per line of a dump file."""
    return StructType(
        [
            StructField("id", LongType()),
            StructField("file_name", StringType()),
            StructField("line_no", LongType()),
            StructField("line", StringType()),
        ]
    )
