"""Whole tables that are replaced while others read them.

Every write goes to a new folder. Once that is complete, one row added to a small list makes it the
newest version, and whoever starts reading then gets it. Earlier versions stay as they are, so readers
that have begun, jobs that run side by side and stopped writes never disturb each other. Of two writers
that begin at the same time, one counts as the later.

Superseded versions take space until someone deletes their folders; :func:`superseded` names them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION_COLUMN = "stored_version"
LIST_SCHEMA = f"number long, {VERSION_COLUMN} string"


def _versions(path: str) -> str:
    return f"{path.rstrip('/')}/versions"


def _list(path: str) -> str:
    """The list of versions, a small file for each in a folder of its own, so that writers don't meet."""
    return f"{path.rstrip('/')}/published"


def _folder(path: str, version: str) -> str:
    return f"{_versions(path)}/{VERSION_COLUMN}={version}"


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``, in whatever file system."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def newest(spark: SparkSession, path: str) -> str | None:
    """The folder of the newest version at ``path``; None if none was published."""
    if not exists(spark, _list(path)):
        return None
    last = spark.read.schema(LIST_SCHEMA).parquet(_list(path)).agg(F.max(F.struct("number", VERSION_COLUMN)).alias("last")).first()["last"]
    return _folder(path, last[VERSION_COLUMN]) if last else None


def resolve(spark: SparkSession, path: str) -> str:
    """Where to read the table at ``path``: its newest version, or ``path`` itself for a table without versions."""
    return newest(spark, path) or path


def publish(spark: SparkSession, path: str, write: Callable[[str], object]) -> str:
    """Let ``write`` fill a new folder, then make it the newest version at ``path``; returns the folder.

    If ``write`` fails or is stopped, the version before stays the newest.
    """
    known = spark.read.schema(LIST_SCHEMA).parquet(_list(path)).agg(F.max("number")).first()[0] if exists(spark, _list(path)) else None
    number = 1 + (known or 0)
    version = f"v{number}-{uuid.uuid4().hex}"
    write(_folder(path, version))
    spark.createDataFrame([(number,)], "number long").coalesce(1).write.parquet(f"{_list(path)}/{VERSION_COLUMN}={version}")
    return _folder(path, version)


def write_table(df: DataFrame, path: str, partition_by: Iterable[str] = ()) -> str:
    """Replace the table at ``path`` by ``df`` as a whole; returns the folder of the new version."""
    return publish(df.sparkSession, path, df.write.partitionBy(*partition_by).parquet)


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Replace the table at ``path`` by ``df`` and read the stored rows back."""
    return df.sparkSession.read.schema(df.schema).parquet(write_table(df, path))


def newest_rows_sql(spark: SparkSession, path: str) -> str:
    """A query for the rows of the newest version at ``path``, whichever that is when the query runs.

    The list is read before the folders, so a version that is published meanwhile can't be half there.
    """
    columns = ", ".join(f"`{c}`" for c in spark.read.parquet(newest(spark, path)).columns)
    return (
        f"SELECT {columns} FROM (SELECT max_by({VERSION_COLUMN}, struct(number, {VERSION_COLUMN})) AS newest_version FROM parquet.`{_list(path)}`) "
        f"JOIN parquet.`{_versions(path)}` ON {VERSION_COLUMN} = newest_version"
    )


def superseded(spark: SparkSession, path: str) -> list[str]:
    """Folders of published versions at ``path`` that are no longer the newest, oldest first."""
    if not exists(spark, _list(path)):
        return []
    rows = spark.read.schema(LIST_SCHEMA).parquet(_list(path)).orderBy("number", VERSION_COLUMN).collect()  # a row for each write
    folders = [_folder(path, r[VERSION_COLUMN]) for r in rows[:-1]]
    return [folder for folder in folders if exists(spark, folder)]
