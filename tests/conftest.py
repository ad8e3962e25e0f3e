import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tests.rough_data import generate_dirty_tables
from tests.support import write_tables
from tickloom.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a Spark session in a non-UTC time zone to expose any dependence on the session time zone."""
    spark_conf = {
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("tickloom-tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def rough() -> dict[str, list[dict]]:
    return generate_dirty_tables(seed=1)


@pytest.fixture(scope="session")
def rough_dir(tmp_path_factory, rough) -> str:
    return write_tables(tmp_path_factory.mktemp("rough"), **rough)


@pytest.fixture(scope="module")
def run_ahead(request):
    """Run ``run_case(**params)`` in a thread pool for every selected case of a parametrised test.

    Query planning dominates Spark's runtime on small data, so running cases concurrently makes the suite several
    times faster. Calling the fixture returns a function that looks up a case's result by its parameters.
    """
    pool = ThreadPoolExecutor(6)

    def submit_cases(test, run_case):
        cases = [
            item.callspec.params
            for item in request.session.items
            if getattr(item, "function", None) is test
        ]
        futures = {
            frozenset(params.items()): pool.submit(run_case, **params)
            for params in cases
        }
        return lambda **params: futures[frozenset(params.items())].result()

    yield submit_cases
    pool.shutdown(cancel_futures=True)
