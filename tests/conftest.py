"""Shared fixtures for the Spark session and the datasets used to test every job."""

import os
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest

from steadyfit import build_session
from steadyfit.catalog import get_all_jobs
from steadyfit.settings import BROADCAST_BYTES_KEY, GROUP_ROWS_KEY
from tests.awkward_tables import write_edge_case_tables
from tests.support import Tables, session_settings

# Each case is a dataset directory, optionally followed by group row and broadcast byte thresholds.
# Low thresholds exercise the large-data code paths on small datasets.
DEFAULT_CASES = ["awkward", "awkward:60", "sf0.001"]

MANY_TESTS_THRESHOLD = 40


def pytest_addoption(parser):
    parser.addoption(
        "--tables", action="append", help="FOLDER[:GROUP_ROWS[:BROADCAST_BYTES]]"
    )


def pytest_generate_tests(metafunc):
    if "tables" in metafunc.fixturenames:
        cases = metafunc.config.getoption("tables", None) or DEFAULT_CASES
        metafunc.parametrize("tables", cases, indirect=True)


@pytest.fixture(scope="session")
def spark():
    # The jobs are too short to benefit from the JVM's optimising JIT compiler.
    # Hadoop spawns a process for each local file, so checksum files would double that overhead.
    # A time zone with daylight saving time exposes any step that treats UTC timestamps as local.
    spark_conf = {
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.driver.memory": "4g",
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "8",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> Path:
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return data_dir


@pytest.fixture
def awkward(spark, awkward_dir) -> Tables:
    return Tables(spark, awkward_dir)


@pytest.fixture
def sample_tables(spark) -> Callable[[str], Tables]:
    return lambda name: Tables(spark, Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def opened_cases() -> dict[str, Tables]:
    return {}


@pytest.fixture
def case_named(request, spark, awkward_dir, sample_tables, opened_cases):
    """Return a case loader. Large test runs execute jobs concurrently, as Spark idles on small data."""

    @contextmanager
    def load_case(case: str, run_ahead: Iterable[Callable]) -> Iterator[Tables]:
        name, *thresholds = case.split(":")
        with session_settings(
            spark, dict(zip([GROUP_ROWS_KEY, BROADCAST_BYTES_KEY], thresholds))
        ):
            if case not in opened_cases:
                tables = (
                    Tables(spark, awkward_dir)
                    if name == "awkward"
                    else sample_tables(name)
                )
                n_tests = sum(
                    "case_named" in test.fixturenames for test in request.session.items
                )
                if n_tests > MANY_TESTS_THRESHOLD:
                    tables.run_side_by_side(run_ahead)
                opened_cases[case] = tables
            yield opened_cases[case]
        spark.catalog.clearCache()

    return load_case


@pytest.fixture
def tables(request, case_named):
    with case_named(request.param, run_ahead=get_all_jobs().values()) as case_tables:
        yield case_tables


@pytest.fixture(params=[{}, {GROUP_ROWS_KEY: "4"}], ids=["small", "large"])
def either_size(request, spark):
    """Run the test on both the small-group and large-group code paths."""
    with session_settings(spark, request.param):
        yield
