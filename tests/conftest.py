import os
from pathlib import Path
from types import SimpleNamespace

import pytest

from pagequarry.session import build_session
from pagequarry.sources import task_files
from tests.support import awkward


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "8",
        # Use a large UTC offset to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.sql.maxMetadataStringLength": "2000",
        # Let workers import the stub models.
        "spark.executorEnv.PYTHONPATH": str(Path(__file__).parents[1]),
        # These settings only speed up the many small jobs in a test run.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "4000",
        "spark.buffer.pageSize": "1m",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn1g -XX:ReservedCodeCacheSize=512m",
        "spark.driver.memory": "3g",
    }
    # Allow two attempts per task so that tests can exercise task retries.
    session = build_session("pagequarry-tests", "local[4,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample():
    """Return the path of a realistic sample collection."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample collection sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd(tmp_path_factory):
    """Return the path of a collection of edge-case rows."""
    return awkward.write_collection(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    """Return the path of a collection with no pages or queries."""
    return awkward.write_collection(tmp_path_factory.mktemp("empty"), empty=True)


@pytest.fixture(params=["sample", "odd", "empty"])
def folder(request):
    """Parametrize a test over the paths of all test collections."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcast joins to simulate large tables."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture(params=[True, False], ids=["small tables", "large tables"])
def broadcasting(request):
    """Run a test with and without broadcast joins, and return whether they are enabled."""
    if not request.param:
        request.getfixturevalue("no_broadcast")
    return request.param


@pytest.fixture
def closed_storage(monkeypatch):
    """Simulate a file system that Spark can access but Arrow cannot."""

    def raise_unsupported_filesystem():
        raise OSError("no such file system")

    monkeypatch.setattr(
        task_files, "fs", SimpleNamespace(LocalFileSystem=raise_unsupported_filesystem)
    )


@pytest.fixture(params=[True, False], ids=["open storage", "closed storage"])
def tasks_open_files(request):
    """Run a test with and without direct file access from tasks, and return whether it is available."""
    if not request.param:
        request.getfixturevalue("closed_storage")
    return request.param
