import random
import re
from itertools import combinations, combinations_with_replacement, product

import numpy as np
import pytest
import xxhash

from closebook.llm import queries
from closebook.llm.simhash import (
    SegmentGrids,
    drop_near_duplicates,
    link_fingerprints,
    find_simhash_groups,
)
from tests.llm.corpus import (
    documents,
    edge_case_texts,
    generate_text,
    reference_connected_components,
    with_conflicting_columns,
)
from tests.support.compare import values
from tests.support.rows import read_rows


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * (hashes >> np.uint64(bit) & np.uint64(1)).sum() > len(hashes)
    )


def reference_hamming_pairs(fingerprints: dict, radius: int):
    return [
        (a, b)
        for (a, x), (b, y) in combinations(fingerprints.items(), 2)
        if ((x ^ y) % 2**64).bit_count() <= radius
    ]


def test_sample_corpus_matches_all_pairs_reference(spark, sample_dir):
    fingerprints = {
        row["doc_id"]: reference_fingerprint(row["text"])
        for row in read_rows(sample_dir, "documents")
    }
    components = reference_connected_components(
        fingerprints, reference_hamming_pairs(fingerprints, 4)
    )
    expected = sorted(
        (doc_id, f"{value:016x}", components[doc_id])
        for doc_id, value in fingerprints.items()
    )
    assert values(queries.simhash_duplicates(spark, sample_dir)) == expected
    assert len(set(components.values())) < len(set(fingerprints.values()))


@pytest.mark.parametrize(
    "grids",
    [
        SegmentGrids.for_corpus(4, points=1000),
        SegmentGrids.for_corpus(4, points=10**9),
        SegmentGrids(4, groups=3, tile_side=8),
        SegmentGrids(4, groups=2, segment_bits=8),
        SegmentGrids(6, groups=5, spanned=2, segment_bits=4),
    ],
    ids=str,
)
def test_range_join_preserves_connected_components(spark, configure, grids):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "500"})
    rng, fingerprints = random.Random(1), {0, -1, 1 - 2**63}
    for num_variants, bits in [(1, range(64))] * 500 + [
        (150, range(12)),
        (150, range(0, 64, 5)),
    ]:
        original = rng.randrange(2**64)
        flip_masks = (
            sum(
                1 << bit
                for bit in rng.sample(bits, grids.radius + rng.choice([-1, 0, 0, 1]))
            )
            for _ in range(num_variants)
        )
        fingerprints |= {(original ^ mask) - 2**63 for mask in (0, *flip_masks)}
    edges = values(
        link_fingerprints(
            spark.createDataFrame(
                [(value,) for value in fingerprints], "fingerprint long"
            ),
            grids,
        )
    )
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(
        fingerprints,
        reference_hamming_pairs({value: value for value in fingerprints}, grids.radius),
    )


def test_reach_equals_worst_case_minimum_distance_across_grids():
    for radius, groups in product(range(7), range(1, 8)):
        distributions = [
            sorted(map(assignment.count, range(groups)))
            for assignment in combinations_with_replacement(range(groups), radius)
        ]
        for spanned in range(1, groups + 1):
            assert SegmentGrids(radius, groups, spanned).reach == max(
                sum(distances[:spanned]) for distances in distributions
            )


def test_cost_per_document_grows_sublinearly_with_corpus_size():
    layouts = {
        points: SegmentGrids.for_corpus(4, points)
        for points in (10**6, 10**7, 10**9, 10**11)
    }
    assert [len(grids.grids()) for grids in layouts.values()] == [3, 35, 70, 210]
    assert layouts[10**11].cost(10**11) < 20 * layouts[10**7].cost(10**7)


@pytest.mark.parametrize("segment_bits", [2, 8, 32])
def test_unary_counts_give_manhattan_lower_bound_on_hamming_distance(segment_bits):
    grids = SegmentGrids(4, groups=1, segment_bits=segment_bits)
    left, right = np.random.default_rng(1).integers(
        2**64, size=(2, 999), dtype=np.uint64
    )
    manhattan = np.abs(grids.counts(left).astype(int) - grids.counts(right)).sum(axis=1)
    assert np.array_equal(
        np.bitwise_count(grids.unary_counts(left) ^ grids.unary_counts(right)),
        manhattan,
    )
    assert np.all(manhattan <= np.bitwise_count(left ^ right))


def test_deduplicates_edge_case_rows_and_skewed_group(spark, many_partitions):
    duplicates = [
        (
            doc_id,
            (
                generate_text(1, 500).upper().replace("É", "é").replace("Ñ", "ñ")
                if doc_id % 2
                else generate_text(1, 500)
            ),
        )
        for doc_id in range(5, 11)
    ]
    docs = with_conflicting_columns(
        documents(spark, edge_case_texts() + duplicates),
        "fingerprint",
        "component_id",
        "row",
        "repeat",
    )
    groups = values(find_simhash_groups(docs), "doc_id", "fingerprint", "component_id")
    assert {(doc_id, value % 2**64) for doc_id, value, _ in groups} == {
        (doc_id, reference_fingerprint(text))
        for doc_id, text in edge_case_texts() + duplicates
    }
    assert [component for *_, component in groups] == [
        -8,
        -8,
        -7,
        -7,
        -6,
        -5,
        -4,
        -3,
        -3,
        -3,
        *[5] * 6,
        None,
    ]
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert [doc_id for (doc_id,) in values(deduplicated_df, "doc_id")] == [
        -8,
        -8,
        -7,
        -6,
        -5,
        -4,
        -3,
        5,
        None,
    ]


def test_empty_input(spark):
    assert drop_near_duplicates(documents(spark, {})).collect() == []
