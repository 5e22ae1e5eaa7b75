import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from closebook.llm import queries, sharding
from tests.llm.corpus import documents, edge_case_texts, with_conflicting_columns
from tests.support.compare import get_query_plan, values
from tests.support.rows import read_rows


def assert_balanced_and_contiguous(shard_slots, num_rows, num_shards):
    assert sorted(shard_slots) == sorted(
        (index % num_shards, index // num_shards) for index in range(num_rows)
    )


def assert_chi_square_fit(observed, expected):
    """Assert that Pearson's chi-square statistic is less than five standard deviations above its mean."""
    statistic = (
        (np.ravel(observed) - np.ravel(expected)) ** 2 / np.ravel(expected)
    ).sum()
    assert statistic < np.size(expected) + 5 * math.sqrt(2 * np.size(expected))


def test_each_sample_document_is_stored_in_exactly_one_slot(spark, sample_dir):
    texts = {
        row["doc_id"]: (row["text"] or "").encode()
        for row in read_rows(sample_dir, "documents")
    }
    actual = values(queries.document_shards(spark, sample_dir))
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "rows")
        for doc_id, text in sorted(texts.items())
    ]
    assert [row[:4] for row in actual] == expected
    assert_balanced_and_contiguous([row[4:6] for row in actual], len(texts), 16)


def test_samples_follow_multivariate_hypergeometric_distribution(spark):
    group_sizes = (5, 0, 3, 4)
    draws = 6
    trials = 20_000
    sample_col = sharding._sample_multivariate_hypergeometric(
        F.lit(list(group_sizes)).cast("array<long>"),
        F.lit(draws).cast("long"),
        F.col("id"),
    )
    observed = {
        tuple(counts): freq
        for counts, freq in spark.range(trials).groupBy(sample_col).count().collect()
    }
    probs = [
        math.prod(map(math.comb, group_sizes, counts))
        / math.comb(sum(group_sizes), draws)
        for counts in observed
    ]
    assert all(sum(counts) == draws for counts in observed) and sum(
        probs
    ) == pytest.approx(1)
    assert_chi_square_fit(list(observed.values()), trials * np.array(probs))


def test_large_population_samples_have_expected_mean_and_stddev(spark):
    population = 10**12
    successes = 10**6
    draws = 10**11
    sample_col = sharding._sample_hypergeometric(
        *(F.lit(value).cast("long") for value in (population, successes, draws)),
        F.col("id"),
    )
    samples = np.ravel(values(spark.range(400).select(sample_col)))
    assert samples.mean() == pytest.approx(
        100_000, abs=75
    ) and samples.std() == pytest.approx(300, rel=0.15)


def test_communication_matrix_has_exact_marginals_and_expected_variance(
    spark, many_partitions
):
    partition_sizes = {0: 30_000, 1: 1, 2: 4000, 5: 9000, 6: 2500, 10: 14_502}
    sizes_df = spark.createDataFrame(partition_sizes.items(), "part int, rows long")
    matrix = np.array(
        [
            counts
            for _, counts in values(sharding.sample_communication_matrix(sizes_df, 7))
        ]
    )
    assert matrix.min() >= 0 and matrix.sum(axis=0).tolist() == [8572] * 6 + [8571]
    assert matrix.sum(axis=1).tolist() == [
        partition_sizes.get(partition_id, 0) for partition_id in range(16)
    ]
    large_partitions = matrix[matrix.sum(axis=1) > 1]
    assert_chi_square_fit(large_partitions, np.repeat(large_partitions.mean(axis=1), 7))
    assert np.ptp(large_partitions, axis=1).min() > 10


def test_output_position_is_independent_of_input_position(spark, many_partitions):
    df = spark.range(0, 4000, numPartitions=1).union(
        spark.range(4000, 12_000, numPartitions=5)
    )
    sharded_df = sharding.shuffle_into_shards(df, 3, seed=1)
    actual = np.array(
        values(sharded_df, "document.id", "shard", "slot", "spark_partition_id()")
    )
    assert actual[:, 0].tolist() == list(range(12_000))
    assert_balanced_and_contiguous(map(tuple, actual[:, 1:3].tolist()), 12_000, 3)
    joint_counts, *_ = np.histogram2d(
        actual[:, 0], actual[:, 1] * 4000 + actual[:, 2], bins=12
    )
    assert_chi_square_fit(joint_counts, np.full(144, 12_000 / 144))
    assert max(Counter(map(tuple, actual[:, [1, 3]].tolist())).values()) < 4000

    same_seed_slots, other_seed_slots = (
        values(sharding.shuffle_into_shards(df, 3, seed), "document.id", "slot")
        for seed in (1, 2)
    )
    assert (
        same_seed_slots
        == list(map(tuple, actual[:, [0, 2]].tolist()))
        != other_seed_slots
    )


def test_plan_has_one_shuffle_and_no_python_udfs(spark, sample_dir):
    plan = get_query_plan(
        sharding.shuffle_into_shards(
            queries.read_table(spark, sample_dir, "documents"), 16
        )
    )
    assert len(re.findall(r"\) Exchange\n", plan)) == 1
    assert not re.search("Python|Arrow|Pandas|ExistingRDD", plan)


def test_broadcast_threshold_changes_join_strategy_but_not_shards(
    spark, monkeypatch, many_partitions
):
    df = spark.range(500, numPartitions=3)
    broadcast_join_df = sharding.shuffle_into_shards(df, 5)
    monkeypatch.setattr(sharding, "_MAX_BROADCAST_BYTES", 300)
    shuffle_join_df = sharding.shuffle_into_shards(df, 5)
    assert [
        len(re.findall(r"\) Exchange\n.*document#", get_query_plan(result)))
        for result in (broadcast_join_df, shuffle_join_df)
    ] == [1, 2]
    assert "Broadcast" not in get_query_plan(shuffle_join_df) and values(
        broadcast_join_df
    ) == values(shuffle_join_df)


@pytest.mark.parametrize("shards", [1, 4, 20])
def test_edge_case_rows_round_trip(spark, tmp_path, shards):
    docs = with_conflicting_columns(
        documents(spark, edge_case_texts()),
        "document",
        "shard",
        "slot",
        "part",
        "place",
        "piece",
    )
    written_df = sharding.write_shards(docs, str(tmp_path / "shards"), shards)
    assert values(written_df, "document.*") == values(docs)
    assert_balanced_and_contiguous(
        values(written_df, "shard", "slot"), len(edge_case_texts()), shards
    )


def test_empty_input(spark, tmp_path):
    written_df = sharding.write_shards(
        documents(spark, []), str(tmp_path / "shards"), 4
    )
    assert (
        written_df.columns == ["document", "shard", "slot"] and values(written_df) == []
    )
