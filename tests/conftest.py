"""Shared fixtures for the SparkSession and input tables."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cardshelf.operators import joins
from cardshelf.session import build_session
from cardshelf.sources.jdbc import ServingTable, scratch_table
from cardshelf.sources.tables import TABLE_SCHEMAS
from cardshelf.workspace import CHECKPOINT_SETTING, create_small_df
from tests.awkward_tables import generate_edge_case_rows, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    tmp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": f"-Dderby.stream.error.file={tmp_dir}/derby.log",
        "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
        CHECKPOINT_SETTING: str(tmp_dir / "shared"),
    }
    # Allow one retry per task to mimic cluster behavior.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing ``sf0.001``, ``sf0.01`` and ``sf0.1``."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_rows(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def table(spark: SparkSession) -> Callable[..., DataFrame]:
    """Return a factory that builds an input table from dicts, filling missing columns with null."""

    def build_table(name: str, rows: list[dict]) -> DataFrame:
        columns = StructType.fromDDL(TABLE_SCHEMAS[name]).names
        return create_small_df(
            spark,
            [[row.get(column) for column in columns] for row in rows],
            TABLE_SCHEMAS[name],
        )

    return build_table


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Yield a function that overrides a Spark config value for the duration of the test."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in reversed(original_conf.items()):
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(
    configure: Callable[[str, str], None], monkeypatch: pytest.MonkeyPatch
) -> None:
    """Force the large-input code paths on small data: no broadcast joins, salted keys and multiple range partitions."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    monkeypatch.setattr(joins, "MIN_SLICE_ROWS", 1)


@pytest.fixture
def serving(spark: SparkSession) -> Iterator[ServingTable]:
    """Yield a handle to a not-yet-created serving table in an embedded, in-process database."""
    with scratch_table(spark) as serving_table:
        yield serving_table
