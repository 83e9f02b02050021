import os
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest

from tests.awkward_tables import write_edge_case_tables
from tests.recording import install_recorder
from wattledger.session import local_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = local_session(
        cores=8,
        settings={
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Use a large UTC offset to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.sql.maxMetadataStringLength": "10000",
            "spark.sql.debug.maxToStringFields": "100",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    with pytest.MonkeyPatch.context() as patch:
        install_recorder(patch)
        yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the root directory of the test datasets, one per scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    """Return the directory of the small standard dataset."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_data_dir(data_root) -> str:
    """Return the directory of a dataset large enough to evaluate models and estimates."""
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    """Write the synthetic edge-case tables and return their directory."""
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def session_settings(spark):
    """Override the Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="module")
def check_ahead(request):
    """Yield a function that submits a check to a thread pool for each query ``name`` in the module's selected tests.

    A query on small tables leaves most cores idle, so running checks concurrently is considerably faster.
    """
    tests = [item for item in request.session.items if item.module is request.module]
    cases = [test.callspec for test in tests if hasattr(test, "callspec")]
    query_names = dict.fromkeys(
        case.params["name"] for case in cases if "name" in case.params
    )
    pool = ThreadPoolExecutor(4)

    def submit_checks(check: Callable[[str], None]) -> dict[str, Future]:
        return {name: pool.submit(check, name) for name in query_names}

    yield submit_checks
    pool.shutdown(cancel_futures=True)
