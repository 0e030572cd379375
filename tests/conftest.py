"""Shared fixtures. TEST_DATA_DIR points to the directory containing sf0.001, sf0.01 and sf0.1."""

import os
from pathlib import Path

import pytest

from tests.support.crowding import write_low_cardinality_copy
from tests.support.damage import write_corrupted_copy
from tests.support.datasets import Dataset, Inputs
from touchline.session import build_session


def pytest_addoption(parser):
    parser.addoption(
        "--datasets",
        default="damaged",
        help="Comma-separated data to compare queries on: folders under TEST_DATA_DIR, "
        "'empty', 'crowded' or 'damaged' (altered copies of sf0.01; 'damaged-7' picks a seed).",
    )


def pytest_generate_tests(metafunc):
    if "dataset" in metafunc.fixturenames:
        dataset_names = metafunc.config.getoption("datasets").split(",")
        metafunc.parametrize("dataset", dataset_names, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # Deliberately far from UTC: results must not depend on the session time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def crowded(spark, data_root, tmp_path_factory) -> Dataset:
    data_dir = tmp_path_factory.mktemp("crowded")
    write_low_cardinality_copy(data_root / "sf0.01", data_dir)
    return Dataset(spark, data_dir)


@pytest.fixture(scope="session")
def dataset(request, spark, data_root, tmp_path_factory) -> Dataset:
    """Return the full set of input tables for the requested dataset."""
    kind, _, seed = request.param.partition("-")
    if kind == "empty":
        return Inputs(spark, tmp_path_factory.mktemp(kind))
    if kind == "crowded":
        return request.getfixturevalue("crowded")
    if kind != "damaged":
        return Dataset(spark, data_root / request.param)
    data_dir = tmp_path_factory.mktemp(kind)
    write_corrupted_copy(data_root / "sf0.01", data_dir, int(seed or 0))
    return Dataset(spark, data_dir)


@pytest.fixture
def inputs(spark, tmp_path) -> Inputs:
    """Return empty input tables for a test to populate, along with a warehouse."""
    return Inputs(spark, tmp_path)
