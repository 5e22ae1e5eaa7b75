"""Tests that physical plans are scalable and that queries handle empty tables."""

import re

import pytest

from closebook.queries import all_queries, reports
from closebook.schema import HAND_ENTRY_SOURCE
from tests.support.compare import assert_scalable, get_query_plan
from tests.support.rows import exchange, write_snapshot

# The snapshot contains only one source and one exchange.
EMPTY_INPUT_ROW_COUNTS = {
    "bar_count": 1,
    "check_row_constraints": 91,
    "create_warehouse": 8,
    "ingest_exchange_lists": 1,
    "load_exchanges": 1,
    "lock_coverage": 1,
    "source_tree_rollup": 1,
}


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    sources = [{"source_id": HAND_ENTRY_SOURCE, "name": "Other"}]
    return write_snapshot(
        tmp_path_factory.mktemp("empty"),
        sources=sources,
        exchanges=[exchange(1, "NASDAQ")],
    )


@pytest.mark.slow
@pytest.mark.parametrize("name", all_queries())
def test_query_handles_empty_tables(spark, empty_dir, scalable_plans, name):
    assert len(
        all_queries()[name](spark, empty_dir).collect()
    ) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)


def test_assert_scalable_rejects_cross_joins_and_unpartitioned_windows(spark):
    input_df = spark.range(9)
    for df in (
        input_df.crossJoin(input_df),
        input_df.selectExpr("row_number() OVER (ORDER BY id)"),
    ):
        with pytest.raises(AssertionError):
            assert_scalable(df)


def test_top_movers_reads_prices_for_two_days_only(spark, sample_dir):
    plan = get_query_plan(reports.top_movers(spark, sample_dir))
    assert re.search(r"PushedFilters: .*In\(trade_date, \[[\d-]+,[\d-]+\]\)", plan)
    assert "TakeOrderedAndProject" in plan


def test_top_movers_all_exchanges_applies_partial_top_n_before_shuffle(
    spark, sample_dir
):
    assert re.search(
        r"row_number\(\), 37, Partial",
        get_query_plan(reports.top_movers_all_exchanges(spark, sample_dir)),
    )


def test_price_history_pushes_down_symbol_filter(spark, sample_dir):
    assert re.search(
        r"PushedFilters: .*In\(symbol_id",
        get_query_plan(reports.price_history(spark, sample_dir)),
    )
