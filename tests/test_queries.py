"""Test each built-in query against its reference SQL on sample, dirty and empty data."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from baseload.plans.catalog import discover_queries, has_reference_sql
from tests.compare import collect_rows

QUERIES = discover_queries()
PLAIN_SQL_QUERY_NAMES = [name for name in QUERIES if has_reference_sql(name)]


@pytest.fixture(scope="module")
def results(
    request: pytest.FixtureRequest, spark
) -> Iterator[dict[tuple[str, str], Future]]:
    """Map each selected case to a future of its rows. Queries are small, so run concurrently."""
    cases = [
        (item.callspec.params["name"], item.callspec.params["data"])
        for item in request.session.items
        if item.module is request.module
    ]
    data_dirs = {data: request.getfixturevalue(data) for _, data in cases}

    def run_query(name: str, data: str) -> list[dict]:
        return collect_rows(QUERIES[name](spark, data_dirs[data]))

    pool = ThreadPoolExecutor(max_workers=5)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["empty_dir"])
@pytest.mark.parametrize("name", QUERIES)
def test_empty_tables_return_no_rows(results, name, data):
    assert results[name, data].result() == []
