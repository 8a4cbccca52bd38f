from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from hearthcast import build_session
from tests.odd_tables import generate_edge_case_tables
from tests.support import LARGE_SCALE_CONF, get_sample_dir, write_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    config = {
        "spark.driver.memory": "4g",
        # The tests run many tiny query plans, so the optimising JIT compiler is not worth its overhead.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", config)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure) -> None:
    configure(LARGE_SCALE_CONF)


@pytest.fixture(scope="session")
def sample() -> str:
    return get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def odd(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))
