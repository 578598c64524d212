"""Shared Spark session and dataset fixtures."""

import os
from contextlib import ExitStack

import pytest
from pyspark.sql import SparkSession

from gavel.session import LAUNCH_SETTINGS
from gavel.sources.store import Store
from tests import datasets, sessions


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a Spark session with a non-UTC time zone to expose timezone-dependent behavior."""
    session = (
        SparkSession.builder.master("local[8, 2]")
        .config(map=LAUNCH_SETTINGS)
        .config("spark.driver.memory", "4g")
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:+UseParallelGC -Xms2g -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.stage.maxConsecutiveAttempts", "1000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.retainedExecutions", "1")
        .config("spark.sql.shuffle.partitions", "3")
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def settings(spark):
    """Yield a function that overrides session settings until the end of the test."""
    with ExitStack() as stack:
        yield lambda overrides: stack.enter_context(
            sessions.changed_settings(spark, overrides)
        )


@pytest.fixture
def like_a_cluster(spark):
    with sessions.cluster_conditions(spark):
        yield


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


def dataset_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds the dataset {name}.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir():
    return dataset_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return dataset_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return datasets.write_dataset(
        tmp_path_factory.mktemp("awkward"), datasets.make_edge_case_tables(seed=7)
    )


@pytest.fixture(scope="session")
def extreme_dir(tmp_path_factory):
    return datasets.write_dataset(
        tmp_path_factory.mktemp("extreme"), datasets.make_boundary_value_tables(seed=9)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return datasets.write_dataset(tmp_path_factory.mktemp("empty"), {})
