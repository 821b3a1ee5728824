"""Shared Spark session and dataset fixtures.

On tables this small, a Spark job is dominated by planning and uses only one core. Tests that need only the shared
fixtures are therefore submitted to a thread pool up front, and their results are reported in the usual order. Pass
``--threads 1`` to run them serially, for example when debugging.
"""

from __future__ import annotations

import inspect
import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from uuid import uuid4

import pytest
from pyspark.java_gateway import ensure_callback_server_started

from caseflow import Warehouse, build_session
from caseflow.operators.keyed import BROADCAST_LIMIT_SETTING
from caseflow.operators.ordered import GROUP_LIMIT_SETTING
from tests.awkward import generate_edge_case_rows
from tests.building import create_session_with_settings, write_tables

# Force a few hundred rows through the large-table code paths, in a time zone far from UTC.
LARGE_SCALE_SETTINGS = {
    GROUP_LIMIT_SETTING: "6",
    BROADCAST_LIMIT_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.session.timeZone": "Australia/Lord_Howe",
}
SHARED_FIXTURES = {"spark", "as_if_huge", "folders", "given"}
THREADS = min(os.cpu_count(), 8)


def pytest_addoption(parser):
    parser.addoption(
        "--threads", type=int, default=THREADS, help="tests to run side by side"
    )


def pytest_collection_modifyitems(items):
    items.sort(key=lambda item: (item.path.parent, _must_run_serially(item)))


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem):
    future = pyfuncitem.funcargs["started_tests"].get(pyfuncitem)
    if future is None:
        return None
    future.result()
    return True


def _get_parameters(item) -> dict:
    return item.callspec.params if hasattr(item, "callspec") else {}


def _get_fixtures(item) -> set[str]:
    return set(inspect.signature(item.obj).parameters) - set(_get_parameters(item))


def _must_run_serially(item) -> bool:
    return (
        bool(item.get_closest_marker("alone"))
        or not _get_fixtures(item) <= SHARED_FIXTURES
    )


@pytest.fixture(scope="package", autouse=True)
def started_tests(request):
    """Submit the selected tests that can run concurrently and yield their futures, keyed by test item."""
    num_threads = request.config.getoption("--threads", THREADS)
    fixtures = {name: request.getfixturevalue(name) for name in SHARED_FIXTURES}
    pool = ThreadPoolExecutor(num_threads)
    yield {
        item: pool.submit(
            item.obj,
            **_get_parameters(item),
            **{name: fixtures[name] for name in _get_fixtures(item)},
        )
        for item in request.session.items
        if num_threads > 1
        and request.node in item.listchain()
        and not _must_run_serially(item)
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
        # The JVM's optimizing JIT compiler is not worth its overhead for thousands of tiny jobs.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.ui.retainedExecutions": "50",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    # The first streaming query would start the callback server, but concurrent queries would race to do so.
    ensure_callback_server_started(session.sparkContext._gateway)
    return session


@pytest.fixture(scope="session")
def as_if_huge(spark):
    """Return a second session that forces the large-table code paths."""
    return create_session_with_settings(spark, LARGE_SCALE_SETTINGS)


@pytest.fixture(scope="session")
def folders(spark, tmp_path_factory) -> dict[str, str]:
    """Map each dataset name to the folder containing its tables."""
    data_dir = Path(os.environ["TEST_DATA_DIR"])
    return {
        "sample": str(data_dir / "sf0.01"),
        "large": str(data_dir / "sf0.1"),
        "awkward": write_tables(
            tmp_path_factory.mktemp("awkward"), generate_edge_case_rows(seed=7)
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty"), []),
    }


@pytest.fixture(scope="session")
def given(spark, tmp_path_factory):
    """Return a factory for new warehouses whose base tables contain the given rows and are otherwise empty."""
    lenders_dir = tmp_path_factory.mktemp("lenders")

    def create_warehouse(*rows) -> Warehouse:
        root = lenders_dir / uuid4().hex
        return Warehouse(
            spark, str(root / "warehouse"), base=write_tables(root / "base", rows)
        )

    return create_warehouse
