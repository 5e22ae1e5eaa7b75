"""Test that corpus jobs return the same results when shuffle output is lost, as happens on executor failure."""

import pytest

from closebook.llm import queries
from tests.support.compare import values

SHUFFLE_QUERIES = [
    queries.simhash_duplicates,
    queries.stored_tokens,
    queries.source_mix,
    queries.archived_pages,
    queries.embedding_duplicates,
    queries.without_recurring_lines,
    queries.document_shards,
]


@pytest.mark.slow
@pytest.mark.parametrize("query", SHUFFLE_QUERIES)
def test_result_is_unchanged_after_shuffle_output_loss(
    request, spark, sample_dir, many_partitions, query
):
    expected = values(query(spark, sample_dir))
    request.getfixturevalue("losing_shuffle_output")
    assert values(query(spark, sample_dir)) == expected
