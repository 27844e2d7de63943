"""Compare rows and column types against DuckDB for every query that has a SQL equivalent."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from loanmart.queries.catalog import QUERIES
from loanmart.queries.statements import load_statement, list_statement_names
from tests.comparing import assert_matches_sql


@pytest.fixture(scope="module")
def comparisons(request, spark, medium_tables, awkward_tables):
    """Run the selected comparisons in a thread pool, since a single one leaves most cores idle."""
    table_dirs = {"medium": medium_tables, "awkward": awkward_tables}

    def compare(name, data):
        assert_matches_sql(
            QUERIES[name](spark, table_dirs[data]),
            load_statement(name),
            table_dirs[data],
        )

    selected_tests = [
        item for item in request.session.items if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        item.nodeid: pool.submit(compare, **item.callspec.params)
        for item in selected_tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["medium", "awkward"])
@pytest.mark.parametrize("name", list_statement_names())
def test_query_matches_reference_sql(request, comparisons, name, data):
    comparisons[request.node.nodeid].result()


def test_bad_rate_curve_is_sorted_by_mob(spark, small_tables):
    mobs = [row.mob for row in QUERIES["bad_rate_curve"](spark, small_tables).collect()]
    assert len(mobs) > 10 and mobs == sorted(mobs)
