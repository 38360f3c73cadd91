"""Shared fixtures. TEST_DATA_DIR must point to the directory containing the sample datasets."""

import os
from concurrent.futures import ThreadPoolExecutor
from uuid import uuid4

import pytest

from surveystar.catalog import get_all_queries, get_package_queries
from surveystar.session import build_session
from surveystar.sources.warehouse import FileWarehouse
from tests import awkward_tables
from tests.helpers import AT_SCALE_SETTINGS, POPULATED_DATASETS, settings, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    options = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # A time zone with daylight saving time exposes code that treats local times as instants.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.stage.maxConsecutiveAttempts": "100",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    # Retry failed tasks once to mimic a cluster.
    session = build_session("surveystar-tests", "local[*,2]", options)
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **awkward_tables.build_tables()
    )


@pytest.fixture(scope="session")
def skewed_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("skewed"),
        files=4,
        **awkward_tables.build_skewed_tables(),
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=POPULATED_DATASETS)
def data_dir(request):
    """Return the sample, edge-case or skewed dataset directory. The skewed dataset also enables ``at_scale``."""
    if request.param == "skewed":
        request.getfixturevalue("at_scale")
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def at_scale(spark):
    """Simulate large tables by disabling automatic broadcast joins and lowering the hot key threshold."""
    with settings(spark, AT_SCALE_SETTINGS):
        yield


@pytest.fixture(scope="module")
def started_queries(request, spark):
    """Run a module's selected ``parametrize_queries`` cases concurrently, as planning dominates their runtime."""
    default_session = spark.newSession()
    at_scale_session = spark.newSession()
    for key, value in AT_SCALE_SETTINGS.items():
        at_scale_session.conf.set(key, value)
    # PySpark can't start its first two streams concurrently, so streams run on a single dedicated thread.
    batch_pool = ThreadPoolExecutor(4)
    stream_pool = ThreadPoolExecutor(1)

    def submit_query(name, tables):
        session = at_scale_session if tables == "skewed" else default_session
        input_dir = request.getfixturevalue(f"{tables}_dir")
        pool = stream_pool if name in get_package_queries("streaming") else batch_pool
        return pool.submit(
            lambda: get_all_queries()[name](session, input_dir).toArrow()
        )

    module_tests = [
        test for test in request.session.items if test.module is request.module
    ]
    cases = [
        test.callspec.params for test in module_tests if "result" in test.fixturenames
    ]
    yield {(case["name"], case["tables"]): submit_query(**case) for case in cases}
    for pool in (batch_pool, stream_pool):
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(started_queries, name, tables):
    return started_queries[name, tables].result()


@pytest.fixture
def folder(request, tables):
    return request.getfixturevalue(f"{tables}_dir")


@pytest.fixture
def warehouse(spark, tmp_path):
    return FileWarehouse(spark, str(tmp_path / "warehouse"))
