import logging
import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from fridaycast.plans.workspace import Workspace
from fridaycast.session import get_session
from tests.odd_tables import write_edge_case_tables

CHECKPOINTING_PACKAGE = "org.apache.spark.sql.execution.streaming.checkpointing"


@pytest.fixture(scope="session")
def spark():
    """Create a Spark session in a time zone far from UTC to expose any dependence on the session time zone."""
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.buffer.pageSize": "1m",
        # The tests run thousands of short jobs, which are faster with only the JVM's C1 compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        # Without Hadoop's native library, the default manager spawns several processes per checkpoint file.
        "spark.sql.streaming.checkpointFileManagerClass": f"{CHECKPOINTING_PACKAGE}.FileSystemBasedCheckpointFileManager",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.ui.showConsoleProgress": "false",
    }
    session = get_session("tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def test_data():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def landing(test_data):
    return f"{test_data}/sf0.001"


@pytest.fixture(scope="session")
def larger_landing(test_data):
    return f"{test_data}/sf0.01"


@pytest.fixture(scope="session")
def odd_landing(spark, tmp_path_factory):
    landing_dir = str(tmp_path_factory.mktemp("odd"))
    write_edge_case_tables(landing_dir)
    return landing_dir


@pytest.fixture
def caplog(caplog, monkeypatch):
    """Capture logs as plain text. Otherwise PySpark formats them as JSON, escaping quotes, once it has logged an error."""
    monkeypatch.setattr(caplog.handler, "format", logging.Formatter().format)
    return caplog


@pytest.fixture
def workspace(spark, tmp_path):
    return Workspace(spark, str(tmp_path / "workspace"))


@pytest.fixture
def folder(request, tables):
    """Resolve the landing directory fixture named by the test's ``tables`` parameter."""
    return request.getfixturevalue(tables)


@pytest.fixture(scope="module")
def running_queries(request, spark):
    """Run the queries for a module's selected tests concurrently, since a single query leaves most cores idle."""
    tests = [
        test
        for test in request.session.items
        if test.module is request.module and "result" in test.fixturenames
    ]
    cases = [
        (test.callspec.params["query"], test.callspec.params["tables"])
        for test in tests
    ]
    landing_dirs = {tables: request.getfixturevalue(tables) for _, tables in cases}

    def run_query(query, tables):
        return query(spark, landing_dirs[tables]).toArrow()

    pool = ThreadPoolExecutor(6)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(running_queries, query, tables):
    """Return the result of running the test's ``query`` on ``tables`` as an Arrow table."""
    return running_queries[query, tables].result()
