"""Shared fixtures. Tests that use ``data_dir`` are parametrized over the datasets listed in ``--datasets``."""

import os
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from forecourt.queries import catalogue
from forecourt.session import local_session
from tests.awkward_tables import write_edge_case_tables, write_tables


def pytest_addoption(parser):
    parser.addoption(
        "--datasets",
        default="sf0.01,odd,awkward",
        help="folders of TEST_DATA_DIR, 'awkward' or 'awkward<seed>' for tables built by the tests, and 'empty'",
    )
    parser.addoption(
        "--spark-conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark SQL option to set",
    )


def pytest_generate_tests(metafunc):
    if "data_dir" in metafunc.fixturenames:
        datasets = metafunc.config.getoption("datasets").split(",")
        metafunc.parametrize("data_dir", datasets, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark(request) -> Iterator[SparkSession]:
    session = local_session(4)
    session.sparkContext.setLogLevel("ERROR")
    # Results must not depend on the session time zone, so use one with DST and a half-hour UTC offset.
    session.conf.set("spark.sql.session.timeZone", "America/St_Johns")
    for option in request.config.getoption("spark_conf"):
        session.conf.set(*option.split("=", 1))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir(request, tmp_path_factory) -> str:
    dataset = request.param
    if dataset == "empty":
        return write_tables(tmp_path_factory.mktemp(dataset), {})
    if dataset.startswith("awkward"):
        return write_edge_case_tables(tmp_path_factory.mktemp(dataset), seed=dataset)
    path = os.path.join(os.environ["TEST_DATA_DIR"], dataset)
    if dataset == "odd" and not os.path.isdir(path):
        pytest.skip("TEST_DATA_DIR has no data set with odd rows")
    return path


@pytest.fixture(scope="session")
def result_of(spark, data_dir):
    """Provide query results for the dataset, prefetched in parallel as one small query leaves most cores idle."""

    def run_query(query):
        result = query(spark, data_dir)
        return spark.createDataFrame(result.toArrow(), result.schema)

    pool = ThreadPoolExecutor(4)
    futures = {query: pool.submit(run_query, query) for query in catalogue().values()}
    yield lambda query: (
        run_query(query) if futures[query].cancel() else futures[query].result()
    )
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture
def settings(spark):
    """Override Spark config options for one test and restore them on teardown."""
    original_conf = {}

    def set_conf(options):
        for key, value in options.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
