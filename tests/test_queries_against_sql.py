"""Tests that every query with a reference SQL statement returns the same result as that statement."""

import pytest

from closebook.background import BackgroundExecutor
from closebook.queries import all_queries, sql
from tests.support.compare import assert_matches_sql


@pytest.fixture(scope="module")
def comparisons(request, spark, scalable_plans):
    """Run all selected comparisons concurrently, since a query on small tables leaves most cores idle."""

    def compare_with_sql(name, snapshot_dir):
        assert_matches_sql(
            all_queries()[name](spark, snapshot_dir), sql.render_sql(name), snapshot_dir
        )

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with BackgroundExecutor(spark) as executor:
        yield {
            (name, snapshot): executor.start(
                compare_with_sql, name, request.getfixturevalue(snapshot)
            )
            for name, snapshot in ((case["name"], case["snapshot"]) for case in cases)
        }
        executor.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", sql.names())
@pytest.mark.parametrize("snapshot", ["awkward_dir", "sample_dir"])
def test_query_matches_reference_sql(comparisons, name, snapshot):
    comparisons[name, snapshot].result()
