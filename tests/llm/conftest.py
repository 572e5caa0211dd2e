import inspect
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

_FUTURE_KEY = pytest.StashKey[Future]()
_SHARED_FIXTURES = {"spark", "data_dir"}


def _parameters(item) -> dict:
    return item.callspec.params if hasattr(item, "callspec") else {}


def _fixtures(item) -> set[str]:
    return inspect.signature(item.function).parameters.keys() - _parameters(item).keys()


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem):
    """Run this directory's Spark tests in parallel if they use only shared fixtures, as each runs many small jobs."""
    if not {"spark"} <= _fixtures(pyfuncitem) <= _SHARED_FIXTURES:
        return None
    if _FUTURE_KEY not in pyfuncitem.stash:
        with ThreadPoolExecutor(6) as pool:
            for item in pyfuncitem.session.items:
                if (
                    item.path.parent == pyfuncitem.path.parent
                    and {"spark"} <= _fixtures(item) <= _SHARED_FIXTURES
                ):
                    fixtures = {
                        name: pyfuncitem._request.getfixturevalue(name)
                        for name in _fixtures(item)
                    }
                    item.stash[_FUTURE_KEY] = pool.submit(
                        item.function, **fixtures | _parameters(item)
                    )
    pyfuncitem.stash[_FUTURE_KEY].result()
    return True
