"""Helpers for tests that are parametrized by query."""

from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from churnmill.queries.common import Query

_MAX_WORKERS = 6


def each(queries: Iterable[Query]):
    """Parametrize a test with one case per ``query``."""
    return pytest.mark.parametrize("query", queries, ids=lambda query: query.__name__)


def run_cases_concurrently(
    request: pytest.FixtureRequest, job: Callable[[Query], object]
) -> dict[Query, Future]:
    """Run ``job`` on the query of each selected test in the module that uses the fixture, and return the futures.

    On small tables, query time is dominated by planning and scheduling, so several can run concurrently.
    """
    queries = [
        item.callspec.params["query"]
        for item in request.session.items
        if item.module is request.module and request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(_MAX_WORKERS) as executor:
        return {query: executor.submit(job, query) for query in queries}
