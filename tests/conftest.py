"""Shared fixtures: a local Spark session and sample tables with edge-case rows, available to Spark and DuckDB."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from tests.support.odd_rows import ROWS_BY_TABLE
from tillroll.definitions import build_query
from tillroll.runtime import CHECKPOINT_DIR_KEY


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.log.level", "ERROR")
        # Results must not depend on the session time zone, so test in one with daylight saving time.
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )
    if session.conf.get(CHECKPOINT_DIR_KEY, None) is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir(tmp_path_factory) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01/."
        )
    tables_dir = tmp_path_factory.mktemp("tables")
    for name, edge_case_rows in ROWS_BY_TABLE.items():
        sample = pq.read_table(
            Path(os.environ["TEST_DATA_DIR"], "sf0.01", f"{name}.parquet")
        )
        combined = pa.concat_tables(
            [sample, pa.Table.from_pylist(edge_case_rows, sample.schema)]
        )
        pq.write_table(combined, tables_dir / f"{name}.parquet")
    return str(tables_dir)


@pytest.fixture(scope="session")
def duck(data_dir) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in ROWS_BY_TABLE:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


@pytest.fixture(scope="session")
def defined(duck) -> Callable[[str], duckdb.DuckDBPyRelation]:
    """Return a function that evaluates a named SQL definition in DuckDB."""
    return lambda name: duck.sql(build_query(name))


@pytest.fixture
def target(tmp_path) -> str:
    """Return an output path that does not exist yet."""
    return str(tmp_path / "target")
