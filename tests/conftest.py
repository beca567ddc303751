from __future__ import annotations

import itertools
import os
from pathlib import Path

import pytest

from lendwright import Library, Warehouse, build_session
from tests.awkward_library import generate_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
            "spark.driver.memory": "4g",
            "spark.log.level": "ERROR",
            "spark.sql.shuffle.partitions": "8",
            # A zone with daylight saving exposes unintended time zone conversion of desk timestamps.
            "spark.sql.session.timeZone": "America/Santiago",
            "spark.sql.warehouse.dir": str(temp_dir / "catalog"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def data_dir_of(tmp_path):
    """Return a factory that creates a data directory from rows keyed by table name."""
    counter = itertools.count()
    return lambda **tables: write_tables(tmp_path / f"data-{next(counter)}", tables)


@pytest.fixture
def library_of(spark, data_dir_of):
    """Return a factory that creates a `Library` from rows keyed by table name."""
    return lambda **tables: Library.open(spark, data_dir_of(**tables))


@pytest.fixture
def out_dir(tmp_path) -> str:
    return str(tmp_path / "warehouse")


@pytest.fixture
def saved(spark, out_dir):
    """Return a function that reads a table from the latest warehouse version at `out_dir`."""
    return lambda name: Warehouse(spark, out_dir).read(name)


@pytest.fixture
def configure(spark):
    """Yield a function that overrides session settings for the duration of one test."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)
