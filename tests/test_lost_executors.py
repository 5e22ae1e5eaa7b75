"""Tests that job results are unchanged when shuffle output is lost mid-run, simulating executor loss."""

import pytest

from closebook.queries import all_queries, sql
from tests.support.compare import assert_matches_sql


@pytest.mark.slow
@pytest.mark.parametrize(
    "name",
    [
        "assign_bar_ids",
        "ingest_daily_files",
        "load_ticker_files",
        "deduplicate_bars",
        "company_groups",
    ],
)
def test_result_matches_sql_after_shuffle_output_loss(
    spark, awkward_dir, many_partitions, losing_shuffle_output, name
):
    assert_matches_sql(
        all_queries()[name](spark, awkward_dir), sql.render_sql(name), awkward_dir
    )
