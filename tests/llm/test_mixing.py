import math
import re
from collections import Counter
from itertools import cycle

import pytest
import xxhash
from pyspark.sql import functions as F

from closebook.llm import mixing, queries
from tests.llm.corpus import documents, edge_case_texts, with_conflicting_columns
from tests.support.compare import get_query_plan, values
from tests.support.rows import read_rows

SIZED_DOCUMENTS_SCHEMA = "doc_id long, source string, size long, quality double"
WEIGHTS_SCHEMA = "source string, weight double"


def reference_targets(sizes, weights, max_epochs=3):
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining_budget = sum(sizes.values()) - sum(capped.values())
        targets = {
            source: remaining_budget * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        if not (
            newly_capped := {
                source: max_epochs * sizes[source]
                for source in uncapped
                if targets[source] > max_epochs * sizes[source]
            }
        ):
            return targets | capped
        capped |= newly_capped


def reference_mix(rows, weights):
    """Return copies per document, sampling each source in exponential-key order while the document's midpoint fits."""

    def sampling_key(row):
        hashed = xxhash.xxh64_intdigest(
            bytes(4), xxhash.xxh64_intdigest(row[0].to_bytes(8, "little"), 42)
        )
        return -math.log(((hashed >> 12) + 0.5) / 2**52) / row[3]

    sizes = Counter()
    cumulative_sizes = Counter()
    copies = {}
    for _, source, size, _ in rows:
        sizes[source] += size
    targets = reference_targets(sizes, weights)
    for doc_id, source, size, _ in sorted(rows, key=sampling_key):
        epochs, remainder = divmod(targets[source], sizes[source])
        copies[doc_id] = int(epochs) + (cumulative_sizes[source] + size / 2 < remainder)
        cumulative_sizes[source] += size
    return copies


def run_mix_sources(spark, rows, weights, **options):
    docs = spark.createDataFrame(rows, SIZED_DOCUMENTS_SCHEMA)
    return mixing.mix_sources(
        docs,
        spark.createDataFrame(weights, WEIGHTS_SCHEMA),
        F.col("size"),
        F.col("quality"),
        **options,
    )


def test_mix_matches_full_sort_reference(spark, many_partitions):
    sources = ["hot"] * 120 + ["middling"] * 40 + [None] * 18 + ["small"] * 2
    rows = [
        (doc_id, sources[doc_id % 180], 1 + doc_id * 7 % 90, 0.5 + doc_id % 7)
        for doc_id in range(5400)
    ]
    weights = {"hot": 1.0, "middling": 2.0, None: 2.0, "small": 3.0}
    mixed_df = run_mix_sources(spark, rows, list(weights.items()))
    assert dict(values(mixed_df, "document.doc_id", "copies")) == reference_mix(
        rows, weights
    )
    assert values(mixed_df.select("document.source", "copies").distinct()) == [
        *[("hot", 0), ("hot", 1), ("middling", 1), ("middling", 2)],
        *[("small", 3), (None, 3)],
    ]


def test_sampling_is_quality_weighted_and_varies_by_seed(spark):
    rows = [(doc_id, "a", 1, 4.0 if doc_id % 2 else 1.0) for doc_id in range(8000)]
    mixes = (
        run_mix_sources(spark, rows, [("a", 1.0)], budget=400, seed=seed)
        for seed in (1, 2)
    )
    samples = [
        {doc_id for (doc_id,) in values(mix.where("copies = 1"), "document.doc_id")}
        for mix in mixes
    ]
    assert all(
        len(sample) == 400 and 0.73 < sum(doc_id % 2 for doc_id in sample) / 400 < 0.86
        for sample in samples
    )
    assert len(samples[0] & samples[1]) < 80


def test_sample_corpus_meets_targets_without_python_udfs(spark, sample_dir):
    expected_docs = {
        row["doc_id"]: (row["source"], len(row["text"].encode().split()))
        for row in read_rows(sample_dir, "documents")
    }
    sizes = Counter()
    for source, size in expected_docs.values():
        sizes[source] += size
    targets = reference_targets(sizes, dict(zip(sorted(sizes), cycle([1, 2, 3]))))
    mixed_df = queries.source_mix(spark, sample_dir)
    rows = mixed_df.collect()
    assert {row.doc_id: (row.source, row.size) for row in rows} == expected_docs
    for source, target in targets.items():
        source_rows = [row for row in rows if row.source == source]
        assert all(
            (row.source_size, row.target) == pytest.approx((sizes[source], target))
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        assert {row.copies - target // sizes[source] for row in source_rows} <= {0, 1}
    assert not re.search("Python|Arrow|Pandas", get_query_plan(mixed_df))


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    docs = spark.createDataFrame(
        [(name,) for name in ("b", None, "😀", "B", "", "\uffee", "b")], "source string"
    )
    expected = [("", 1), ("B", 2), ("b", 3), ("\uffee", 1), ("😀", 2), (None, 3)]
    assert values(mixing.assign_cyclic_weights(docs, (1, 2, 3))) == expected


def test_handles_edge_case_sizes_qualities_and_weights(spark):
    rows = [
        (1, "a", 10, None),
        (2, "a", 10, math.nan),
        (3, "a", 10, 0.0),
        (4, "a", 10, -1.0),
        (None, "a", 10, math.inf),
    ]
    rows += [
        (5, "empty", None, 1.0),
        (6, "empty", -3, 1.0),
        (7, "unweighed", 5, 1.0),
        (8, "negative", 5, 1.0),
    ]
    weights = [
        ("a", 1.0),
        ("a", None),
        ("empty", 9.0),
        ("negative", -1.0),
        ("absent", 9.0),
    ]
    actual = values(
        run_mix_sources(spark, rows, weights, budget=30),
        "document.doc_id",
        "target",
        "taken",
    )
    assert actual == [
        (1, 30, 10),
        (2, 30, 10),
        (3, 30, 0),
        (4, 30, 0),
        *((doc_id, 0, 0) for doc_id in range(5, 9)),
        (None, 30, 10),
    ]


def test_repeating_edge_case_documents_preserves_all_columns(spark):
    docs = with_conflicting_columns(
        documents(spark, edge_case_texts()), "size", "copies", "document", "weight"
    )
    metrics = mixing.word_count(F.col("text")), mixing.prose_weight(F.col("text"))
    repeated_df = mixing.repeat_documents(
        mixing.mix_sources(
            docs, mixing.assign_cyclic_weights(docs, [1]), *metrics, budget=1e9
        )
    )
    assert repeated_df.columns == docs.columns and values(repeated_df) == values(
        docs.union(docs).union(docs)
    )


def test_empty_input(spark):
    assert run_mix_sources(spark, [], []).collect() == []
