"""Check every query with an exact result against its SQL spec, using dirty and skewed data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from marginflow import settings
from marginflow.catalogue import QUERIES
from marginflow.specs import get_dependencies, spec_sql, statements
from tests.compare import assert_matches_sql

# SQL statements are named after their output; these queries are named after the job producing it.
STATEMENT_OVERRIDES = {
    "monthly_close": "close_control_totals",
    "full_statement_publish": "statement_item_totals",
    "reporting_view_refresh": "management_statement",
    "layered_incremental_refresh": "record_layer_summary",
    "stream_ledger_balances": "account_balances",
    "stream_condition_matching": "daily_condition_matches",
    "stream_daily_volume_mix": "daily_volume_mix",
    "stream_negative_revenue_alerts": "negative_revenue_alerts",
}
STATEMENT_BY_QUERY = {
    name: name for name in QUERIES if name in statements()
} | STATEMENT_OVERRIDES


@pytest.fixture(scope="module")
def comparisons(request, spark, untidy):
    """Run the selected comparisons in a thread pool, since a single one leaves most cores idle."""

    def assert_matches_spec(name: str) -> None:
        result = QUERIES[name](spark, untidy)
        assert_matches_sql(result, spec_sql(STATEMENT_BY_QUERY[name]), untidy)

    selected_queries = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.originalname == "test_query_equals_its_statement"
    ]
    # Lower the limit so that hot keys in the small test tables trigger skew handling.
    with settings.default_setting(spark, settings.MAX_GROUP_ROWS, "500"):
        pool = ThreadPoolExecutor(4)
        yield {
            name: pool.submit(assert_matches_spec, name) for name in selected_queries
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", STATEMENT_BY_QUERY)
def test_query_equals_its_statement(comparisons, name):
    comparisons[name].result()


def test_every_statement_is_compared_or_is_a_dependency():
    dependencies = {
        dependency for name in statements() for dependency in get_dependencies(name)
    }
    assert set(statements()) == dependencies | set(STATEMENT_BY_QUERY.values())
