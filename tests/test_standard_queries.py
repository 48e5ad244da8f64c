"""Validate each standard query against an independent reference implementation on three warehouses."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from marketloom.registry import sql_statement, standard_queries
from tests.brute_force import BRUTE_FORCE
from tests.support import assert_matches_sql, assert_rows

QUERIES = standard_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if sql_statement(query)]
# These queries have multiple valid results or need multi-step validation, so they are tested separately.
QUERIES_WITHOUT_EXACT_RESULTS = {
    "approx_price_quantiles",
    "approx_shop_counts",
    "configured_query_check",
    "documents_inferred_text_load",
    "learned_item_category",
    "monthly_summary_refresh",
    "resumable_keyset_copy",
    "stream_listing_ingest",
}


def check(spark, warehouse, name):
    result_df = QUERIES[name](spark, warehouse)
    if name in BRUTE_FORCE:
        assert_rows(result_df, BRUTE_FORCE[name](warehouse))
    else:
        assert_matches_sql(result_df, sql_statement(QUERIES[name]), warehouse)


@pytest.fixture(scope="module")
def checks(request, spark, warehouse):
    """Run the selected checks concurrently, since a single small query leaves most cores idle."""
    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "checks" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(check, spark, warehouse, name)
        for name in dict.fromkeys(query_names)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [*QUERIES_WITH_SQL, *BRUTE_FORCE])
def test_query_matches_sql_or_brute_force_reference(checks, name):
    checks[name].result()
