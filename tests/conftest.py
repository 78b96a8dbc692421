import os
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from pricelens.session import run_concurrently
from tests import awkward
from tests.tables import InputTables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A SparkSession in a non-UTC time zone, to verify that results are time zone independent."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Directory of sample tables with 30,000 raw listings."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def small_dir():
    """Directory of sample tables with 3,000 raw listings."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Directory of small tables covering edge cases."""
    return awkward.populate_tables(InputTables(tmp_path_factory.mktemp("awkward"))).dir


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Directory in which every input table is empty."""
    return InputTables(tmp_path_factory.mktemp("empty")).complete().dir


@pytest.fixture
def on_all_tables(spark, sample_dir, awkward_dir, empty_dir):
    """A function that runs a check concurrently on the sample, edge-case and empty datasets."""

    def run_with_error_context(check, data_dir):
        try:
            check(data_dir)
        except Exception as exc:
            exc.add_note(f"on the tables in {data_dir}")
            raise

    def run(check, *extra_dirs):
        data_dirs = (sample_dir, awkward_dir, empty_dir, *extra_dirs)
        run_concurrently(
            spark,
            *[
                partial(run_with_error_context, check, data_dir)
                for data_dir in data_dirs
            ],
        )

    return run


@pytest.fixture
def tables(tmp_path):
    """An empty input table directory for the test to populate."""
    return InputTables(tmp_path / "input")


@pytest.fixture
def out(tmp_path):
    """An output directory that doesn't exist yet."""
    return tmp_path / "output"
