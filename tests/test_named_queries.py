"""Compare named queries with their DuckDB reference SQL, if any, on typical and edge-case data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparison import assert_same_table, run_sql
from zonewatt.plans.catalog import discover_queries, get_reference_sql

QUERIES = {
    name: query
    for name, query in discover_queries().items()
    if get_reference_sql(query)
}


@pytest.fixture(scope="module")
def results(request, spark, awkward_spark, tiny_tables, odd_tables):
    """Run the selected cases concurrently, since one small query leaves most cores idle."""
    setups = {"ordinary": (spark, tiny_tables), "odd": (awkward_spark, odd_tables)}

    def run_case(name, dataset):
        session, data_dir = setups[dataset]
        return QUERIES[name](session, data_dir).toArrow(), run_sql(
            get_reference_sql(QUERIES[name]), data_dir
        )

    selected = (
        item
        for item in request.session.items
        if item.function is test_query_matches_sql
    )
    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in selected
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {case: pool.submit(run_case, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["ordinary", "odd"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_sql(results, name, tables):
    actual, expected = results[name, tables].result()
    assert_same_table(actual, expected)
    assert expected.num_rows > 0 or tables == "ordinary"


def test_every_query_has_a_docstring():
    assert all(query.__doc__ for query in discover_queries().values())
