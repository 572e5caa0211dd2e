import inspect
import os
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest

from chandlery import Lake, build_session
from tests import odd_inputs
from tests.support import Landing

_FUTURE_KEY = pytest.StashKey[Future]()


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem):
    """Run all cases of a test marked `concurrent` in parallel, as one query on small inputs leaves most cores idle."""
    if not pyfuncitem.get_closest_marker("concurrent"):
        return None
    if _FUTURE_KEY not in pyfuncitem.stash:
        test_func = pyfuncitem.function
        kwargs = {
            name: pyfuncitem.funcargs[name]
            for name in inspect.signature(test_func).parameters
        }
        with ThreadPoolExecutor(5) as pool:
            for item in pyfuncitem.session.items:
                if item.function is test_func:
                    item.stash[_FUTURE_KEY] = pool.submit(
                        test_func, **kwargs | item.callspec.params
                    )
    pyfuncitem.stash[_FUTURE_KEY].result()
    return True


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession in a time zone with a half-hour offset and DST, to expose any reliance on local time."""
    session = build_session(
        cores=min(os.cpu_count(), 8),
        settings={
            "spark.driver.memory": "4g",
            # Tests run many code paths only a few times each, so the optimizing JIT compiler isn't worth its overhead.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir():
    """Return the path to the sample dataset used to verify results."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    """Return a landing directory populated with malformed and edge-case rows."""
    return odd_inputs.populate_landing(Landing(tmp_path_factory.mktemp("odd")), seed=1)


@pytest.fixture
def landing(spark, tmp_path):
    """Return an empty landing directory for a test to populate."""
    return Landing(tmp_path / "landing")


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))
