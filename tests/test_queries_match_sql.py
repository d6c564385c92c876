"""Compare each exact-result query with its reference SQL on sample, edge-case and empty tables."""

import pytest

from loanflow.catalog import discover_queries
from loanflow.operators import keyed
from loanflow.sql import sql_for
from tests.support import assert_matches_sql, side_by_side

_QUERIES_WITH_SQL = {
    name: query for name, query in discover_queries().items() if sql_for(query)
}


@pytest.fixture(scope="module")
def await_comparison(request, spark, sample_dir, odd_dir, empty_dir):
    def compare_with_sql(name, tables):
        data_dir = {"sample": sample_dir, "odd": odd_dir, "empty": empty_dir}[tables]
        assert_matches_sql(
            _QUERIES_WITH_SQL[name](spark.newSession(), data_dir),
            _QUERIES_WITH_SQL[name],
            data_dir,
        )

    with side_by_side(request, compare_with_sql) as wait_for:
        yield wait_for


@pytest.mark.parametrize("name", _QUERIES_WITH_SQL)
@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
def test_query_matches_reference_sql(request, await_comparison, name, tables):
    await_comparison(request.node)


@pytest.mark.parametrize(
    "name",
    [
        "application_change_log",
        "applications_update_merge",
        "duplicate_application_ids",
        "linked_customer_groups",
        "region_mart_incremental",
        "review_resolution_curve",
        "stratified_audit_sample",
    ],
)
def test_query_matches_reference_sql_without_broadcast_lookups(
    spark, odd_dir, monkeypatch, name
):
    monkeypatch.setattr(keyed, "MAX_BROADCAST_BYTES", -1)
    query = _QUERIES_WITH_SQL[name]
    assert_matches_sql(query(spark, odd_dir), query, odd_dir)
