"""Corpus pipeline tests on synthetic data with low-quality text, duplicates and benchmark contamination."""

from collections import Counter

import pytest

import corpus_pipeline
from closebook.scratch import materialize
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    edge_case_texts,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import values

CLEAN, JUNK = range(60), range(100, 120)
BENCHMARK_ITEM = generate_text(7000, 40)


def write_corpus(spark, folder, rows):
    labels = [
        (doc_id, int(doc_id in CLEAN), 0) for doc_id in (*CLEAN, *JUNK) if doc_id % 2
    ] + [(4, None, None)]
    tables = {
        "documents": with_conflicting_columns(
            spark.createDataFrame(rows, DOCUMENTS_SCHEMA),
            "size",
            "leaks",
            "score",
            "row",
        ),
        "labels": spark.createDataFrame(labels, "doc_id long, quality int, toxic int"),
        "benchmark": spark.createDataFrame(
            [(1, BENCHMARK_ITEM), (2, None)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.coalesce(2).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def test_each_stage_transforms_rows_and_preserves_schema(spark, tmp_path):
    rows = [
        (doc_id, generate_text(doc_id, 300), "small" if doc_id < 10 else "large")
        for doc_id in CLEAN
    ]
    rows += [
        (doc_id, " | ".join(generate_text(doc_id, 100).upper().split()), "large")
        for doc_id in JUNK
    ]
    rows += [
        (200, generate_text(1, 300), "large"),
        (201, generate_text(2, 300) + " ba", "large"),
        (202, f"{generate_text(202, 200)} {BENCHMARK_ITEM}", "large"),
    ]
    rows += [
        (doc_id, text, None)
        for doc_id, text in edge_case_texts()
        if doc_id not in (-4, -5, -6)
    ]
    folder = write_corpus(spark, tmp_path, rows)
    docs = input_df = spark.read.parquet(f"{folder}/documents.parquet")
    id_counts = [Counter(doc_id for doc_id, *_ in rows)]
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_df.dtypes
        docs = materialize(stage(spark, docs, folder))
        id_counts.append(Counter(doc_id for (doc_id,) in values(docs, "doc_id")))

    assert set(id_counts[0] - id_counts[1]) == {*JUNK, -1, -2, -3}
    assert id_counts[1] - id_counts[2] == {200: 1, 201: 1, -7: 1}
    assert id_counts[2] - id_counts[3] == {202: 1}
    assert {id_counts[4][doc_id] for doc_id in range(10)} == {3} and {
        id_counts[4][doc_id] for doc_id in range(10, 60)
    } == {0, 1}
    assert id_counts[5] == id_counts[4]
    starts, lengths = zip(*values(docs, "start", "n_tokens"))
    assert all(
        start + length == next_start
        for start, length, next_start in zip(starts, lengths, starts[1:])
    )


def test_each_stage_handles_edge_case_rows_without_modifying_them(spark, tmp_path):
    rows = [(doc_id, generate_text(doc_id, 50), "web") for doc_id in CLEAN] + [
        (doc_id, text, None) for doc_id, text in edge_case_texts()
    ]
    folder = write_corpus(spark, tmp_path, rows)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    input_counts = Counter(values(docs))
    results = (stage(spark, docs, folder) for _, stage in corpus_pipeline.STAGES)
    filtered, deduplicated, decontaminated, mixed, tokenized = map(
        Counter, map(values, results)
    )
    assert filtered <= input_counts and {row[0] for row in input_counts - filtered} == {
        -1,
        -2,
        -3,
    }
    assert deduplicated <= input_counts and sorted(
        row[0] for row in input_counts - deduplicated
    ) == [-7, -2, -1]
    assert decontaminated == input_counts
    assert set(mixed) <= set(input_counts) and all(
        count <= 3 * input_counts[row] for row, count in mixed.items()
    )
    assert Counter(row[0] for row in tokenized) == Counter(
        doc_id for doc_id, *_ in rows
    )


@pytest.mark.parametrize(
    "rows", [[], pytest.param([(1, None, None)], marks=pytest.mark.slow)]
)
def test_corpus_without_text_returns_no_rows(spark, tmp_path, rows):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, rows)).collect() == []
    )
