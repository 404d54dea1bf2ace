"""Check each query that has a reference SQL statement against it on sample, edge-case and empty data."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from signalcast.queries.catalog import all_queries
from signalcast.queries.statements import has_statement
from tests.comparing import assert_same_rows, run_reference_sql

QUERIES = {name: query for name, query in all_queries().items() if has_statement(name)}


@pytest.fixture(scope="module")
def comparisons(request, spark) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected cases concurrently, since a single query on such small tables leaves most cores idle."""

    def assert_matches_reference(name: str, data_dir: str) -> None:
        assert_same_rows(
            QUERIES[name](spark, data_dir), run_reference_sql(name, data_dir)
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(
            assert_matches_reference,
            case["name"],
            request.getfixturevalue(case["tables"]),
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir", "empty_dir"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()
