"""Check that every query with reference SQL exactly matches the result of that SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from rowferry.queries.catalog import all_queries, get_reference_sql
from tests.helpers import assert_equals_sql

QUERIES = {
    name: query for name, query in all_queries().items() if get_reference_sql(query)
}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Yield futures for the selected tests' queries, which are small enough to run concurrently."""

    def run_query(folder, name):
        return QUERIES[name](spark, folders[folder]).toArrow()

    selected = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["folder"], case["name"]): pool.submit(run_query, **case)
        for case in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("folder", ["sample", "awkward", "empty"])
def test_query_matches_reference_sql(results, folders, folder, name):
    assert_equals_sql(
        results[folder, name].result(),
        get_reference_sql(QUERIES[name]),
        folders[folder],
    )
