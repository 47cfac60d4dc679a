"""Run parametrized test cases concurrently, since small Spark jobs mostly wait on query planning."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

WORKERS = 6


def run_selected_cases(
    request: pytest.FixtureRequest, check: Callable[..., None]
) -> Iterator[dict[str, Future]]:
    """Submit ``check`` with the parameters of each selected test that uses the calling fixture.

    Yields a dict of futures keyed by test node ID. Each test waits on its own future, which re-raises any failure.
    """
    cases = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(WORKERS)
    yield {case.nodeid: pool.submit(check, **case.callspec.params) for case in cases}
    pool.shutdown(cancel_futures=True)
