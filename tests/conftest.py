import os

import pytest
from pyspark.sql import SparkSession

from spokewise.operators.cleaning import clean_tables
from spokewise.schemas import RAW_SCHEMAS, Tables
from spokewise.sources.tables import load_raw


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch = tmp_path_factory.mktemp("spark")
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("spokewise-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.spokewise.output.root", str(scratch / "out"))
        .config("spark.sql.warehouse.dir", str(scratch / "warehouse"))
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(scratch / "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(spark, data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def clean_sf001(spark, sf001):
    return clean_tables(load_raw(spark, sf001))


def make_tables(spark, **rows) -> Tables:
    """Raw tables from small lists of tuples (without the ``id`` column, which is numbered here)."""
    frames = {}
    for name, schema in RAW_SCHEMAS.items():
        data = rows.get(name, [])
        numbered = [(i + 1, *r) for i, r in enumerate(data)]
        frames[name] = spark.createDataFrame(numbered, schema)
    return Tables(**frames)


def make_clean(spark, **rows) -> Tables:
    return clean_tables(make_tables(spark, **rows))
