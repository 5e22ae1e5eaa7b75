import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from closebook.operators.graphs import connected_components
from closebook.operators.lineage import roll_up_sources
from closebook.operators.near_names import find_similar_names
from closebook.operators.numbering import number_in_groups, number_rows
from closebook.operators.reconcile import company_groups
from closebook.operators.relational import prefilter_by_ids
from closebook.operators.skew import lookup_join
from closebook.schema import BARS, DATA_FILES, SOURCES, SYMBOLS
from tests.support.compare import values
from tests.support.rows import bar, day, symbol


@pytest.mark.parametrize("partitions", [1, 5])
def test_row_numbers_are_consecutive_regardless_of_partitioning(
    spark, many_partitions, partitions
):
    df = (
        spark.range(5000)
        .selectExpr("id", "if(id % 3 = 0, 7, id % 11) AS hot")
        .repartition(partitions)
    )
    numbered, row_count = number_rows(df, "n", ["hot", F.desc("id")], after=40)
    sorted_rows = sorted(numbered.collect(), key=lambda row: (row.hot, -row.id))
    assert row_count == 5000
    assert [row.n for row in sorted_rows] == list(range(41, 5041))
    assert len(numbered.inputFiles()) > 1


def test_row_numbers_restart_in_each_group(spark, many_partitions):
    df = spark.range(900).selectExpr("id", "int(id >= 600) AS part")
    expected = [
        (index, index % 600 + 1, 300 if index >= 600 else 600) for index in range(900)
    ]
    assert (
        values(number_in_groups(df, "n", ["part"], ["id"]), "id", "n", "group_size")
        == expected
    )


def test_lookup_join_distributes_hot_and_null_keys_across_partitions(
    spark, many_partitions
):
    df = spark.range(9000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    )
    key_counts = df.filter("key < 8000").groupBy("key").count()
    joined = lookup_join(df, key_counts, "key", spread_by="id", how="left")
    assert values(joined) == values(df.join(key_counts, "key", "left"))
    assert (
        max(
            row_count
            for _, row_count in values(joined.groupBy(F.spark_partition_id()).count())
        )
        < 9000 / 4
    )


@pytest.mark.parametrize(("ids", "kept"), [(0, 0), (3, 3), (1001, 2000)])
def test_id_prefilter_is_skipped_for_large_id_sets(spark, ids, kept):
    assert prefilter_by_ids(spark.range(2000), spark.range(ids)).count() == kept


def test_connected_components_on_long_chain_star_and_random_edges(spark):
    rng = random.Random(3)
    nodes = rng.sample(range(-500, 500), 700)
    edges = [
        *zip(nodes[:199], nodes[1:200]),
        *((nodes[200], neighbor) for neighbor in nodes[200:400]),
    ]
    edges += [tuple(rng.sample(nodes[400:], 2)) for _ in range(150)]
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    expected = sorted(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )
    assert (
        values(connected_components(spark.createDataFrame(edges, "a long, b long")))
        == expected
    )


def test_company_grouping_ignores_names_shared_by_over_twenty_symbols(snapshot_of):
    names = ["Twenty"] * 20 + ["Stand-in"] * 21
    snapshot = snapshot_of(
        symbols=[
            symbol(index, f"T{index}", name=name) for index, name in enumerate(names)
        ]
    )
    expected = [(index, 0, 20) for index in range(20)] + [
        (index, index, 1) for index in range(20, 41)
    ]
    assert values(company_groups(snapshot.read(SYMBOLS))) == expected


def test_source_rollup_handles_deep_trees_cycles_and_missing_parents(snapshot_of):
    parents = {
        0: None,
        **{node: node - 1 for node in range(1, 20)},
        30: 31,
        31: 32,
        32: 30,
        33: 30,
        40: 40,
        50: 99,
    }
    snapshot = snapshot_of(
        sources=[
            {"source_id": node, "parent_id": parent, "name": "Feed"}
            for node, parent in parents.items()
        ],
        bars=[bar(node, 1, day(0), 1, source_id=node) for node in [*parents, 99]],
    )
    rollup = roll_up_sources(*map(snapshot.read, (SOURCES, DATA_FILES, BARS)))
    rootless = [
        (node, None, None, 1, total)
        for node, total in {30: 4, 31: 4, 32: 4, 33: 1, 40: 1, 50: 1}.items()
    ]
    chain = [(node, 0, node, 1, 20 - node) for node in range(20)]
    assert (
        values(rollup, "source_id", "root_id", "depth", "own_bars", "total_bars")
        == chain + rootless
    )


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        previous_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(
                    previous_row[j] + (char_a != char_b),
                    previous_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


@pytest.mark.parametrize("crowded_above", [0, 2, 64])
def test_similar_names_match_brute_force_comparison(
    spark, scalable_plans, crowded_above
):
    rng = random.Random(5)
    names = {"SEVEN C", "SEVEN D"}
    for base_name in [
        "ABABABAB",
        "AAAAAAAAAA",
        "É電機😀 MINING",
        "XY AIRWAYS INCOME FUND",
        "ALPHA BETA GAMMA DELTA HOLDINGS INC",
    ]:
        for _ in range(60):
            chars = list(base_name)
            for _ in range(rng.randrange(3)):
                position = rng.randrange(len(chars) + 1)
                chars[position : position + rng.randrange(2)] = rng.sample(
                    "AB電😀", rng.randrange(2)
                )
            names.add("".join(chars))
    pairs = (
        pair
        for pair in combinations(sorted(names), 2)
        if min(map(len, pair)) >= max(8, max(map(len, pair)) - 2)
    )
    expected = [
        (*pair, distance) for pair in pairs if (distance := edit_distance(*pair)) <= 2
    ]
    actual = find_similar_names(
        spark.createDataFrame([(name,) for name in names], "name string"),
        crowded_above=crowded_above,
    )
    assert len(expected) > 500
    assert values(actual, "name_a", "name_b", "distance") == expected
