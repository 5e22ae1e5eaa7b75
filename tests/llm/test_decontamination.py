"""Tests for benchmark decontamination. All benchmark items here are synthetic."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from closebook.llm import decontamination, queries
from closebook.llm.decontamination import (
    to_continuation_items,
    drop_contaminated,
    find_exempt_items,
    find_leaks,
    build_index_shards,
)
from closebook.llm.wand import BlockMaxIndex
from tests.llm.corpus import (
    documents,
    edge_case_texts,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import values
from tests.support.rows import read_rows

ITEMS_SCHEMA = "item_id long, question string, answer string"


@pytest.mark.parametrize("threshold", [0.05, 0.4, 0.8])
def test_index_search_matches_brute_force(threshold):
    rng = np.random.default_rng(1)
    term_probs = 2 / (2 + np.arange(300))
    impacts = rng.random((101, 300)) * (rng.random((101, 300)) < term_probs)
    impacts = impacts[:, impacts.any(axis=0)] / impacts.sum(axis=1, keepdims=True)
    query_mask = rng.random((2000, impacts.shape[1])) < rng.random((2000, 1)) ** 2
    entries, terms = np.nonzero(impacts)
    index = BlockMaxIndex(terms, entries, impacts[entries, terms])
    hits = sorted(
        index.search(np.nonzero(query_mask)[1], query_mask.sum(axis=1), threshold)
    )
    scores = query_mask @ impacts.T
    assert [[query, entry] for query, entry, _ in hits] == np.argwhere(
        scores >= threshold
    ).tolist()
    assert np.allclose([score for *_, score in hits], scores[scores >= threshold])


def test_impacts_are_bm25_weights_normalized_per_item(spark):
    texts = ["a a b", "a c", "a c d d d"]
    items = spark.createDataFrame(
        [(item_id, text, None) for item_id, text in enumerate(texts)], ITEMS_SCHEMA
    )
    [(postings, _)] = build_index_shards(items, 1000)
    expected = []
    for words in map(str.split, texts):
        idf = {
            word: math.log(4 / (sum(word in text for text in texts) + 0.5))
            for word in words
        }
        weights = [
            idf[word] * tf / (tf + 0.3 + 0.9 * len(words) / (10 / 3))
            for word, tf in Counter(words).items()
        ]
        expected += [weight / sum(weights) for weight in weights]
    assert sorted(postings["impact"].to_pylist()) == pytest.approx(sorted(expected))


def test_sample_corpus_leaks_match_substring_search(spark, sample_dir):
    def normalize(text):
        return " " + " ".join(re.findall(r"[^\W_]+", text.lower())) + " "

    items = [
        (item["item_id"], normalize(item["text"]))
        for item in read_rows(sample_dir, "benchmark")
    ]
    texts = sorted(
        (row["doc_id"], normalize(row["text"]))
        for row in read_rows(sample_dir, "documents")
    )
    expected = [
        (doc_id, [item_id for item_id, item in items if item in text])
        for doc_id, text in texts
    ]
    assert (
        values(queries.benchmark_leaks(spark, sample_dir), "doc_id", "leaks.item_id")
        == expected
    )
    assert any(leaked_ids for _, leaked_ids in expected)


@pytest.mark.parametrize("shard_words", [1_000_000, 700])
def test_detects_exact_and_fuzzy_leaks_at_any_offset(spark, shard_words):
    question = generate_text(901, 40)
    answer = generate_text(902, 20)
    long_question = generate_text(903, 300)
    items = [
        (1, question, answer),
        (2, long_question, "yes"),
        (3, "What is the colour of zinc?", "Bluish white"),
    ]
    items += [
        (item_id, generate_text(item_id, 20), generate_text(-item_id - 500, 10))
        for item_id in range(10, 40)
    ]
    edited_words = question.split()
    edited_words[10::12] = ["changed"] * 3
    texts = {
        offset: f"{generate_text(2000 + offset, offset)} {question} {answer} {generate_text(3000 + offset, offset % 5)}"
        for offset in range(200)
    }
    texts[200] = f"Q: «{question.upper().replace(' ', ',\n')}»—{answer}"
    texts[201] = " ".join([*edited_words, "Answer:", answer])
    texts[202] = f"{generate_text(4000, 30_000)} {question}"
    texts[203] = f"{generate_text(4001, 50)} {long_question} Yes."
    texts[204] = "what is the colour of zinc? bluish-white."
    texts[205] = "What is the colour of zinc? Nobody knows."
    texts[206] = " ".join(sorted(f"{question} {answer}".split()))
    leaks_df = find_leaks(
        documents(spark, texts),
        spark.createDataFrame(items, ITEMS_SCHEMA),
        shard_words=shard_words,
    )
    leaks = [leaks for _, leaks in values(leaks_df, "doc_id", "leaks")]
    assert [[leak.item_id for leak in doc_leaks] for doc_leaks in leaks] == [
        [1]
    ] * 203 + [[2], [3], [], []]
    assert all(
        tuple(doc_leaks[0]) == pytest.approx((1, 1, 1, 1)) for doc_leaks in leaks[:201]
    )
    assert (leaks[201][0].question_overlap, leaks[202][0].answer_overlap) == (
        37 / 40,
        0,
    )


def test_detects_lower_weight_question_or_answer_alone_at_any_offset(spark):
    question = generate_text(901, 8)
    answer = generate_text(902, 12)
    long_question = generate_text(903, 70)
    short_question = generate_text(904, 7)
    items = [
        (1, question, generate_text(905, 50)),
        (2, generate_text(906, 300), answer),
        (3, long_question, generate_text(907, 400)),
    ]
    items.append((4, short_question, generate_text(908, 50)))
    cases = [
        (part, offset)
        for part in (question, answer, long_question, short_question)
        for offset in range(130)
    ]
    texts = {
        doc_id: f"{generate_text(2000 + doc_id, offset)} {part} {generate_text(3000 + doc_id, 90)}"
        for doc_id, (part, offset) in enumerate(cases)
    }
    leaks_df = find_leaks(
        documents(spark, texts), spark.createDataFrame(items, ITEMS_SCHEMA)
    )
    leaks = [leaks for _, leaks in values(leaks_df, "doc_id", "leaks")]
    assert [[leak.item_id for leak in doc_leaks] for doc_leaks in leaks] == [
        [1]
    ] * 130 + [[2]] * 130 + [[3]] * 130 + [[]] * 130
    assert all(doc_leaks[0].score == pytest.approx(1) for doc_leaks in leaks[:390])


def test_prefers_full_match_over_partial_match(spark):
    question = generate_text(901, 10)
    answer = generate_text(902, 40)
    filler = generate_text(903, 600)
    texts = {
        1: f"{question} {filler} {question} {answer}",
        2: f"{question} {answer} {filler} {answer}",
    }
    leaks_df = find_leaks(
        documents(spark, texts),
        spark.createDataFrame([(1, question, answer)], ITEMS_SCHEMA),
    )
    assert [tuple(leak) for _, [leak] in values(leaks_df, "doc_id", "leaks")] == [
        pytest.approx((1, 1, 1, 1))
    ] * 2


def test_handles_edge_case_rows(spark):
    leaked_text = generate_text(10_007, 80)
    items = [
        (1, leaked_text, None),
        (1, leaked_text, None),
        (None, "", generate_text(10_009, 80)),
        (2, None, None),
        (3, "?", " "),
    ]
    items.append((4, generate_text(-4, 2), None))
    docs = with_conflicting_columns(
        documents(spark, edge_case_texts()), "leaks", "document", "contaminated"
    )
    items = with_conflicting_columns(
        spark.createDataFrame(items, ITEMS_SCHEMA), "text", "item"
    )
    leaks_df = find_leaks(docs, items)
    assert values(leaks_df.filter("contaminated"), "doc_id", "leaks.item_id") == [
        (-8, [None]),
        (-7, [1]),
        (-7, [1]),
    ]
    clean_df = drop_contaminated(docs, items)
    assert clean_df.columns == docs.columns
    assert [doc_id for (doc_id,) in values(clean_df, "doc_id")] == [
        -8,
        -6,
        -5,
        -4,
        -3,
        -2,
        -1,
        None,
    ]


def test_handles_empty_items_or_no_documents(spark):
    items = to_continuation_items(
        spark.createDataFrame(
            [(1, "a b\nc"), (2, None), (3, "")], "item_id long, text string"
        )
    )
    assert values(items) == [(1, "a b", "c"), (2, None, None), (3, "", "")]
    assert values(
        find_leaks(documents(spark, {1: "a b c"}), items.filter("item_id > 1"))
    ) == [(1, False, [])]
    assert find_leaks(documents(spark, {}), items).collect() == []


def test_reports_short_items_as_exempt(spark):
    items = spark.createDataFrame(
        [(1, "Who, me?", "Yes."), (2, "One two three", "four five"), (3, None, None)],
        ITEMS_SCHEMA,
    )
    assert values(find_exempt_items(items)) == [(1, 3), (3, 0)]


def test_multiple_shards_handle_duplicates_and_nulls_without_materializing_text(
    spark, monkeypatch, many_partitions
):
    items = [
        (item_id, generate_text(item_id, 20), generate_text(-item_id - 500, 10))
        for item_id in range(10, 20)
    ]
    leaked_text = " ".join(f"{question} {answer}" for _, question, answer in items)
    rows = [(doc_id, leaked_text) for doc_id in (None, 1, *range(30))] + [
        (1, generate_text(1, 50)),
        (None, None),
        (40, ""),
    ]
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, text string"),
        "digest",
        "more",
        "spread",
    )
    materialized_columns = []
    original_materialize = decontamination.materialize
    monkeypatch.setattr(
        decontamination,
        "materialize",
        lambda df: materialized_columns.append(df.columns) or original_materialize(df),
    )

    actual = values(
        find_leaks(docs, spark.createDataFrame(items, ITEMS_SCHEMA), shard_words=250),
        "doc_id",
        "leaks.item_id",
    )
    assert [ids for _, ids in actual if ids] == [list(range(10, 20))] * 32 and len(
        actual
    ) == len(rows)
    clean_df = drop_contaminated(
        docs, spark.createDataFrame(items, ITEMS_SCHEMA), shard_words=250
    )
    assert values(clean_df) == [row for row in values(docs) if row[1] != leaked_text]
    assert ["digest", "place", "leak"] in materialized_columns and not any(
        "document" in columns for columns in materialized_columns
    )
