"""Check that every query with a reference SQL statement returns the same rows as DuckDB."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from cupel.registry import Query, all_queries
from tests.helpers import assert_matches_sql


def get_reference_sql(query: Query) -> str | None:
    module_name = query.__module__.removesuffix("queries") + "sql"
    return find_spec(module_name) and getattr(
        import_module(module_name), query.__name__.upper(), None
    )


QUERIES_WITH_SQL = {
    name: query for name, query in all_queries().items() if get_reference_sql(query)
}


@pytest.fixture(scope="module")
def comparisons(request, spark, source_dir):
    """Run the selected comparisons concurrently, since a single one leaves most cores idle."""

    def compare(query: Query) -> None:
        assert_matches_sql(
            query(spark, source_dir), get_reference_sql(query), source_dir
        )

    selected_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(compare, QUERIES_WITH_SQL[name])
        for name in dict.fromkeys(selected_names)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
