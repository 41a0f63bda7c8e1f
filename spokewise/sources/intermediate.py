"""Intermediate tables, written once to the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from spokewise.session import checkpoint_dir


def new_path(spark: SparkSession, name: str) -> str:
    """A folder that doesn't exist yet, under the session's checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write a table under the session's checkpoint folder and read it back.

    What follows then starts from files: a lost executor costs a reread, not the work before.
    """
    path = new_path(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
