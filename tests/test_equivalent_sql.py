"""Compare each named query's result with its equivalent SQL, where defined."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from pricetide.catalog import equivalent_sql, discover_queries
from tests.support import assert_same_table, run_sql

QUERIES = discover_queries()
SQL = equivalent_sql()


@pytest.fixture(scope="module", params=["sample_folder", "awkward_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(request, spark, folder):
    """Return a future per selected query. Run concurrently, as one query leaves most cores idle."""

    def run_query(name):
        return QUERIES[name](spark, folder).toArrow()

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    names = {item.callspec.params["name"] for item in selected_tests}
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {name: pool.submit(run_query, name) for name in QUERIES if name in names}


@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_equivalent_sql(folder, results, name):
    expected = run_sql(folder, SQL[name])
    assert expected.num_rows > 0
    assert_same_table(results[name].result(), expected)
