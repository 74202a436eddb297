"""Shared fixtures for Spark sessions, input table directories and query results."""

import os
from concurrent.futures import ThreadPoolExecutor, wait

import pytest
from pyspark.sql import SparkSession

from skyledger import queries
from skyledger.session import configure_session, start
from tests.awkward import write_edge_case_tables, write_co_moving_tables
from tests.builders import write_tables
from tests.compare import records


@pytest.fixture(scope="session")
def spark():
    """Create a session with AQE disabled, since replanning only adds overhead on tiny inputs."""
    session = start(
        SparkSession.builder.master("local[*]")
        .config("spark.default.parallelism", "2")
        .config("spark.sql.adaptive.enabled", "false")
        .config("spark.driver.memory", "6g")
        .config("spark.driver.extraJavaOptions", "-XX:ReservedCodeCacheSize=512m")
        .config("spark.ui.showConsoleProgress", "false")
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def adaptive_spark(spark):
    """Create a second session with AQE enabled, matching the Spark default."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", True)
    session.conf.set("spark.sql.shuffle.partitions", 4)
    return configure_session(session)


@pytest.fixture(scope="session")
def tiny_tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def sample_tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def folders(sample_tables, tmp_path_factory):
    return {
        "sample": sample_tables,
        "awkward": write_edge_case_tables(tmp_path_factory.mktemp("awkward")),
        "crowded": write_co_moving_tables(tmp_path_factory.mktemp("crowded")),
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="session", autouse=True)
def results(request, adaptive_spark, folders):
    """Yield result futures for tests parametrized by ``world`` (dataset) and ``name`` (query).

    Small jobs spend most of their time waiting, so they are submitted to a thread pool up front.
    """
    queries_by_name = queries.discover_queries()

    def run_query(dataset, name):
        return records(queries_by_name[name](adaptive_spark, folders[dataset]))

    test_params = (
        item.callspec.params
        for item in request.session.items
        if hasattr(item, "callspec")
    )
    cases = (
        (params["world"], params["name"])
        for params in test_params
        if {"world", "name"} <= params.keys()
    )
    with ThreadPoolExecutor(4) as pool:
        yield {case: pool.submit(run_query, *case) for case in dict.fromkeys(cases)}
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def alone(results):
    """Wait for background queries to finish so a test can safely spy on or patch shared code."""
    wait(results.values())


@pytest.fixture
def monkeypatch(alone, monkeypatch):
    return monkeypatch
