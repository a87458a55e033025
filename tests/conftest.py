from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession

from seatledger.__main__ import main
from seatledger.runtime import STARTUP_SETTINGS, configure_session
from seatledger.sources.store import TableStore

# The tests compile thousands of small query plans, which overflow the default JVM code cache.
JVM_OPTIONS = (
    "-XX:ReservedCodeCacheSize=600m -XX:+UseParallelGC -XX:+UseTransparentHugePages"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "6g")
        .config("spark.driver.extraJavaOptions", JVM_OPTIONS)
        .config(map=STARTUP_SETTINGS)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return configure_session(session)


@pytest.fixture(scope="session")
def tiny_data() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def small_data() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_data() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd_data() -> str:
    """Return the path to the small edge-case dataset with nulls, duplicate rows and duplicate keys."""
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    if not os.path.isdir(data_dir):
        pytest.skip("the sample folder has no odd tables")
    return data_dir


@pytest.fixture(scope="session")
def first_run(spark, tiny_data, tmp_path_factory) -> TableStore:
    """Return the store after one daily run on the smallest dataset. Tests that write must use a copy."""
    store = TableStore(spark, str(tmp_path_factory.mktemp("daily")))
    assert (
        main(
            [
                "daily",
                "--data",
                tiny_data,
                "--store",
                store.folder.root,
                "--as-of",
                "2026-11-10T12:00",
            ]
        )
        == 0
    )
    return store


@pytest.fixture
def store(spark, tmp_path) -> TableStore:
    return TableStore(spark, str(tmp_path / "store"))
