import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from skyledger.operators.skew import HOT_KEY_ROWS_SETTING
from skyledger.session import build_session, get_local_mode_settings
from tests.awkward import write_edge_case_tables
from tests.builders import configured


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = get_local_mode_settings(8) | {
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Use a non-UTC zone with DST to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _get_data_dir(name: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return _get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return _get_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"), seed=1)


@pytest.fixture(scope="session", params=["sample_dir", "awkward_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize tests over realistic data and edge cases (ties, boundaries and dirty data)."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def hot_keys(spark: SparkSession) -> Iterator[None]:
    """Lower the hot key threshold to three rows so that small inputs exercise skew handling."""
    settings = {
        HOT_KEY_ROWS_SETTING: "3",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with configured(spark, settings):
        yield
