from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from skyledger.session import HOT_KEY_ROWS_CONF, build_session
from skyledger.sources.warehouse import Warehouse
from skyledger.storage import table
from tests.awkward_data import write_edge_case_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.retainedExecutions": "10",
    }
    session = build_session("local[4]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    data_dir = str(tmp_path_factory.mktemp("awkward"))
    write_edge_case_dataset(data_dir)
    return data_dir


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def start_new_run(monkeypatch) -> Callable[[], None]:
    """Return a function that simulates a new process by clearing the record of written files."""
    return lambda: monkeypatch.setattr(table, "_writes_of_this_run", set())


@pytest.fixture
def change_setting(spark) -> Iterator[Callable[[str, str], None]]:
    """Yield a function that overrides a Spark config value until the end of the test."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_huge(change_setting) -> None:
    """Force the large-input code paths by disabling broadcasts and lowering the hot key threshold."""
    change_setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    change_setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    change_setting("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    change_setting(HOT_KEY_ROWS_CONF, "5")


@pytest.fixture
def away_from_utc(change_setting) -> None:
    change_setting("spark.sql.session.timeZone", "America/New_York")
