import os

import pytest
from hypothesis import HealthCheck, Phase, settings

from tests.awkward import write_edge_case_tables
from trackmill import workspace
from trackmill.operators import skew
from trackmill.session import get_session
from trackmill.sources import deliveries

# Each example runs a Spark job over a batch of cases, so a few examples are enough.
settings.register_profile(
    "spark",
    max_examples=5,
    deadline=None,
    derandomize=True,
    phases=[Phase.explicit, Phase.generate],
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a local SparkSession in a time zone far from UTC, to catch time-zone-dependent results."""
    session = get_session(
        "trackmill-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "3g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Pacific/Kiritimati",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        },
    )
    yield session
    session.stop()


@pytest.fixture
def plain_session(spark):
    """Provide a session with AQE and auto-broadcast disabled, so only the operators broadcast or rebalance."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def data_root() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_data(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def medium_data(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture
def location(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def as_if_large(monkeypatch):
    """Lower the size thresholds so that small tables exercise the code paths for large and skewed data."""
    monkeypatch.setattr(workspace, "SMALL_TABLE_ROWS", 1)
    monkeypatch.setattr(workspace, "CHEAP_INPUT_BYTES", 0)
    monkeypatch.setattr(deliveries, "LARGE_FILE_BYTES", 2500)
    monkeypatch.setattr(skew, "MAX_KEY_SET_BYTES", 0)
    monkeypatch.setattr(skew, "PROBE_RATE", 1.0)
    monkeypatch.setattr(skew, "ROWS_PER_SLICE", 20)
