from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from feedmill import file_tasks
from feedmill.session import build_session
from tests.awkward_tables import write_tables
from tests.support import LARGE_DATA_CONF, session_settings, get_tables_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Provide a local session in a DST time zone far from UTC. Results must not depend on the session time zone."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Pacific/Chatham",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.driver.memory": "6g",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def many_partitions(spark: SparkSession) -> Iterator[None]:
    with session_settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture(params=["few files", "many files", "unknown file system"])
def file_worker(
    request: pytest.FixtureRequest, monkeypatch: pytest.MonkeyPatch
) -> None:
    """Parametrize over the conditions that determine whether file operations run on executors or the driver."""
    if request.param != "few files":
        monkeypatch.setattr(file_tasks, "FEW_FILES", 1)
    if request.param == "unknown file system":
        monkeypatch.setattr(file_tasks.ArrowFiles, "reaching", lambda *_: None)


@pytest.fixture(scope="session")
def tables() -> str:
    return get_tables_dir("sf0.01")


@pytest.fixture(scope="session")
def small_tables() -> str:
    return get_tables_dir("sf0.001")


@pytest.fixture(scope="session")
def awkward_tables(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> str:
    return write_tables(spark, str(tmp_path_factory.mktemp("awkward")))
