"""Shared fixtures for the SparkSession, input data directories and a preloaded warehouse."""

import os
import shutil
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from tests.awkward import write_edge_case_tables, write_empty_tables
from tests.plans import get_query_plan
from tests.shop import FakeBranchSource
from tillhouse.session import build_session
from tillhouse.storage.store import TableStore
from tillhouse.warehouse.load import create_temp_warehouse

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    local_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", local_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def settings(spark: SparkSession) -> Iterator:
    """Yield a function that overrides Spark config values for the duration of the test."""
    original_conf = {}

    def override_conf(overrides: dict[str, str]) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def written(monkeypatch: pytest.MonkeyPatch) -> list[str]:
    """Capture the query plan of each Parquet write, since reading the output back loses it."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_and_write(
        writer: DataFrameWriter, *args: object, **kwargs: object
    ) -> None:
        plans.append(get_query_plan(writer._df))
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_and_write)
    return plans


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables at three scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root: Path) -> str:
    """Return the path of a sample dataset large enough to evaluate estimates and models."""
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir, seed=1)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    write_empty_tables(data_dir)
    return str(data_dir)


@pytest.fixture
def shop(spark: SparkSession) -> FakeBranchSource:
    return FakeBranchSource(spark)


@pytest.fixture
def store(spark: SparkSession, tmp_path: Path) -> TableStore:
    """Return an empty table store."""
    return TableStore(spark, str(tmp_path / "store"))


@pytest.fixture(scope="session")
def loaded_once(spark: SparkSession) -> TableStore:
    return create_temp_warehouse(spark, FakeBranchSource(spark))


@pytest.fixture
def warehouse(
    spark: SparkSession, loaded_once: TableStore, tmp_path: Path
) -> TableStore:
    """Return a per-test copy of the warehouse after a full load from ``FakeBranchSource``."""
    return TableStore(
        spark, shutil.copytree(loaded_once.folder.location, tmp_path / "warehouse")
    )
