from __future__ import annotations

import logging
import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from keeplake.operators.skew import HOT_KEY_ROWS
from keeplake.session import build_session
from tests.awkward_shop import write_edge_case_shop
from tests.support import GrowingLog, session_settings

_OUTCOME_KEY = pytest.StashKey[Future]()


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        "spark.driver.memory": "8g",
        # Thousands of generated classes would overflow the JVM's default code cache.
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("keeplake-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_shop(data_root: Path) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def shop(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_shop(data_root: Path) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_shop(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_shop(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def as_if_huge(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> Iterator[None]:
    """Force large-table code paths: disable auto-broadcast and lower the skew and chunk limits."""
    monkeypatch.setattr("keeplake.operators.components.CHUNK_EDGES", 20)
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", HOT_KEY_ROWS: "20"}
    with session_settings(spark, settings):
        yield


@pytest.fixture
def log(tmp_path: Path) -> GrowingLog:
    return GrowingLog(tmp_path / "growing" / "change_log.parquet")


@pytest.fixture
def output(tmp_path: Path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def reports(caplog: pytest.LogCaptureFixture) -> pytest.LogCaptureFixture:
    caplog.set_level(logging.INFO, logger="keeplake")
    return caplog


@pytest.fixture
def shared_folder(
    spark: SparkSession, tmp_path: Path, monkeypatch: pytest.MonkeyPatch
) -> Path:
    """A new folder as the session's ``spark.checkpoint.dir``, which cannot be set at run time."""
    folder = tmp_path / "shared"
    original_get = spark.conf.get

    def get_conf(name: str, *default: str | None) -> str | None:
        return (
            str(folder)
            if name == "spark.checkpoint.dir"
            else original_get(name, *default)
        )

    monkeypatch.setattr(spark.conf, "get", get_conf)
    return folder


@pytest.fixture
def side_by_side(
    request: pytest.FixtureRequest,
) -> Callable[[Callable[..., None]], None]:
    """Run a check concurrently for each case of a parametrized test, on the shared Spark session.

    Small jobs leave most cores idle, so the first case runs the check for all selected cases using
    its own fixtures. Each case then passes or fails based on its own result.
    """

    def run(check: Callable[..., None]) -> None:
        if _OUTCOME_KEY not in request.node.stash:
            with ThreadPoolExecutor(4) as pool:
                for case in request.session.items:
                    if case.function is request.function:
                        case.stash[_OUTCOME_KEY] = pool.submit(
                            check, **case.callspec.params
                        )
        request.node.stash[_OUTCOME_KEY].result()

    return run
