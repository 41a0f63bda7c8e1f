"""Read the raw retail tables under their fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from spokewise.schemas import CLEAN_SCHEMAS, RAW_SCHEMAS, Tables
from spokewise.sources.versions import resolve


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it under another type."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def check_schema(found: StructType, declared: StructType, name: str) -> None:
    """Fail when a declared column is missing or has another type (extra columns are ignored)."""
    have = {f.name.lower(): f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        dtype = have.get(field.name.lower())
        if dtype is None:
            problems.append(f"missing column {field.name}")
        elif dtype != field.dataType:
            problems.append(
                f"column {field.name} is {dtype.simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"table {name}: " + "; ".join(problems))


# Stored tables already checked in this process: (path, declared schema, file version).
_CHECKED: set[tuple[str, str, tuple[int, int]]] = set()


def _file_version(spark: SparkSession, path: str) -> tuple[int, int] | None:
    """Modification time and length of the file or folder at ``path``, as the Hadoop file system reports them."""
    try:
        jvm = spark.sparkContext._jvm
        hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
        fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        status = fs.getFileStatus(hadoop_path)
        return int(status.getModificationTime()), int(status.getLen())
    except Exception:
        return None


def read_table(
    spark: SparkSession, path: str, schema: StructType, name: str, validate: bool = True
) -> DataFrame:
    """Scan Parquet at ``path`` under ``schema``, never inferring it.

    Validation reads only the file footers (the stored schema), so it costs no
    data scan, and it is remembered per path and file version for the
    life of the process; the scan itself then uses the declared schema, which
    lets Catalyst prune columns and push filters into the Parquet reader.
    Of a table stored in versions, the newest is read.
    """
    path = resolve(spark, path)
    if validate:
        version = _file_version(spark, path)
        key = (path, schema.json(), version) if version is not None else None
        if key is None or key not in _CHECKED:
            check_schema(spark.read.parquet(path).schema, schema, name)
            if key is not None:
                _CHECKED.add(key)
    return spark.read.schema(schema).parquet(path)


def load_raw(spark: SparkSession, root: str, validate: bool = True) -> Tables:
    """The nine raw tables stored as ``<root>/<table>.parquet``; a missing or mistyped column is an error."""
    return Tables(**{name: read_table(spark, table_path(root, name), RAW_SCHEMAS[name], name, validate) for name in RAW_SCHEMAS})


def load_raw_or_clean(spark: SparkSession, root: str) -> Tables:
    """Like :func:`load_raw`, for tables that may have been cleaned before."""

    def load(name: str) -> DataFrame:
        try:
            return read_table(spark, table_path(root, name), RAW_SCHEMAS[name], name)
        except SchemaMismatch:
            return read_table(spark, table_path(root, name), CLEAN_SCHEMAS[name], name)

    return Tables(**{name: load(name) for name in RAW_SCHEMAS})
