import os
from pathlib import Path

import pytest

from tailback.session import build_session
from tests.building import TABLE_SCHEMAS, read_rows, write_dataset
from tests.comparing import connect
from tests.odd_rows import generate_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "3",
        "spark.sql.ui.explainMode": "simple",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a large, fractional-hour UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.driver.memory": "3g",
        # Disable the optimizing JIT compiler, whose overhead outweighs its benefit on small inputs.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    """Root folder containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(spark, samples, tmp_path_factory) -> str:
    """Path to the smallest sample dataset, with edge-case rows appended."""
    edge_cases = generate_edge_case_tables()
    tables = {
        name: read_rows(samples / "sf0.001", name) + edge_cases.get(name, [])
        for name in TABLE_SCHEMAS
    }
    return write_dataset(tmp_path_factory.mktemp("tables"), **tables)


@pytest.fixture
def duck(data_dir):
    with connect(data_dir) as connection:
        yield connection


@pytest.fixture(scope="session")
def larger_dir(samples) -> str:
    """Path to a sample dataset large enough for statistical tests."""
    return str(samples / "sf0.01")


@pytest.fixture
def larger_duck(larger_dir):
    with connect(larger_dir) as connection:
        yield connection
