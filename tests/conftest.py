import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from chaindesk.session import build_session
from tests.support.awkward import generate_edge_case_tables
from tests.support.rows import write_tables
from tests.support.sessions import FORCE_SKEW_CONF


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Provide a Spark session in a time zone with daylight saving, to expose any dependence on the session time zone."""
    config = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.ui.explainMode": "simple",
    }
    session = build_session("local[*]", config)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="module")
def started_cases() -> Iterator[tuple[ThreadPoolExecutor, dict[str, Future]]]:
    pool = ThreadPoolExecutor(6)
    yield pool, {}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def beside_other_cases(
    request: pytest.FixtureRequest, started_cases
) -> Callable[[Callable], object]:
    """Run a function concurrently for all selected parametrizations of this test and return the current case's result.

    Jobs on small tables spend most of their time in query planning, which is single-threaded.
    """
    pool, futures = started_cases

    def run_cases(func: Callable) -> object:
        for item in request.session.items:
            if item.function is request.function and item.nodeid not in futures:
                futures[item.nodeid] = pool.submit(func, **item.callspec.params)
        return futures[request.node.nodeid].result()

    return run_cases


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def apply_overrides(overrides: dict[str, str]) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_overrides
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def crowded(configure) -> None:
    configure(FORCE_SKEW_CONF)


@pytest.fixture(params=["calm", "crowded"])
def either_plan(request: pytest.FixtureRequest) -> None:
    """Run a test with both the default and the skew-handling query plans."""
    if request.param == "crowded":
        request.getfixturevalue("crowded")


@pytest.fixture(scope="session")
def recorded_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )
