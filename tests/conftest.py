import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward import write_edge_case_dataset
from tests.helpers import make_readings_df


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a session in a time zone far from UTC to expose any session time zone dependency."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.maxMetadataStringLength", "2000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the folder containing the sample datasets for each scale factor."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(data_root, tmp_path_factory) -> str:
    """Return the path to a sample dataset with edge-case rows added to every table."""
    return str(
        write_edge_case_dataset(
            data_root / "sf0.01", tmp_path_factory.mktemp("awkward")
        )
    )


@pytest.fixture
def archive_of(spark, tmp_path_factory):
    """Return a factory that writes ``(sensor, second, value)`` rows as a new dataset's archive."""

    def write_archive(rows) -> str:
        dataset_dir = tmp_path_factory.mktemp("dataset")
        make_readings_df(spark, rows).write.parquet(
            str(dataset_dir / "measurements_history.parquet")
        )
        return str(dataset_dir)

    return write_archive
