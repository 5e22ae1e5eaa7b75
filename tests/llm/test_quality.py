import math
import re
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
import regex

from closebook.llm import quality, queries
from closebook.llm.words import find_terms, find_words, splitmix64
from tests.llm.corpus import (
    documents,
    edge_case_texts,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import values

RATINGS_SCHEMA = "doc_id long, grade int"


def generate_graded_text(seed, grade):
    """Generate synthetic text for a grade from 1 to 5, with more spam at lower grades."""
    return generate_text(seed, 80) + " BUY!! cheap" * 3 * (5 - grade) ** 2


@pytest.fixture(scope="module")
def model(spark):
    grades = {doc_id: 1 + doc_id % 5 for doc_id in range(400)}
    docs = documents(
        spark,
        [
            *(
                (doc_id, generate_graded_text(doc_id, grade))
                for doc_id, grade in grades.items()
            ),
            *edge_case_texts(),
        ],
    )
    ratings = spark.createDataFrame(
        [*grades.items(), (None, 1), (7, None), (8, 4), (-1, 5), (999, 2)],
        RATINGS_SCHEMA,
    )
    return quality.fit_quality_model(
        with_conflicting_columns(docs, "grade", "buckets"), ratings, buckets=1 << 16
    )


def test_predicts_five_grades_on_unseen_texts(model):
    grades = np.tile(np.arange(1, 6), 40)
    texts = pa.array(
        [
            generate_graded_text(1000 + index, grade)
            for index, grade in enumerate(grades)
        ]
    )
    tail_probs = np.array(
        [
            model.assess(texts, grade).field("tail_probability").to_numpy()
            for grade in range(1, 7)
        ]
    )
    expected_grades = model.assess(texts, 1).field("expected_grade").to_numpy()
    assert list(model.grades) == [1, 2, 3, 4, 5] and np.all(
        np.diff(model.thresholds) > 0
    )
    assert np.mean(np.rint(expected_grades) == grades) > 0.9
    assert (
        np.all(tail_probs[0] == 1)
        and np.all(np.diff(tail_probs, axis=0) <= 0)
        and np.all(tail_probs[-1] == 0)
    )
    assert expected_grades == pytest.approx(tail_probs.sum(axis=0))


def test_fit_recovers_known_cumulative_link_model():
    rng = np.random.default_rng(1)
    weights = [2, -1, 0]
    thresholds = [-1, 0.5, 2]
    features = rng.normal(size=(20_000, 3))
    levels = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    chunks = np.split(features, [1, 7000])
    blocks = [
        quality.SparseFeatures(
            np.tile([0, 1, 2], len(chunk)), chunk.ravel(), np.full(len(chunk), 3)
        )
        for chunk in chunks
    ]
    fitted = quality._maximize_likelihood(blocks, 3, levels, sparsity=0, steps=150)
    assert np.concatenate(fitted) == pytest.approx(weights + thresholds, abs=0.08)


def test_model_is_independent_of_block_size_and_partitioning(
    spark, configure, monkeypatch
):
    grades = {doc_id: 1 + doc_id % 5 for doc_id in range(60)}
    docs = documents(
        spark,
        [
            (doc_id, generate_graded_text(doc_id, grade))
            for doc_id, grade in grades.items()
        ],
    )
    ratings = spark.createDataFrame(list(grades.items()), RATINGS_SCHEMA)

    def fit_parameters():
        fitted = quality.fit_quality_model(docs, ratings, buckets=1 << 12)
        return np.concatenate([fitted.weights, fitted.thresholds])

    baseline = fit_parameters()
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    assert np.count_nonzero(baseline) > 50 and np.array_equal(
        fit_parameters(), baseline
    )
    monkeypatch.setattr(quality, "_FEATURES_AT_ONCE", 500)
    assert fit_parameters() == pytest.approx(baseline, abs=1e-4)


def test_features_are_independent_of_batch_position():
    texts = ["it ends in it", "a b c a b c", None, "Größe", "", "last"]
    batched = quality.extract_text_features(pa.array(texts), 1 << 16)
    per_text = [
        quality.extract_text_features(pa.array([text], pa.string()), 1 << 16)
        for text in texts
    ]
    assert all(map(np.array_equal, batched, map(np.concatenate, zip(*per_text))))


def test_held_out_accuracy_on_sample_corpus(spark, sample_dir):
    docs = queries.read_table(spark, sample_dir, "documents")
    grades = quality.grades_from_flags(queries.read_table(spark, sample_dir, "labels"))
    fitted = quality.fit_quality_model(docs, grades.filter("doc_id % 4 != 0"))
    scored_df = quality.score_quality(docs, fitted, queries.CLEAN_GRADE).join(
        grades.filter("doc_id % 4 = 0"), "doc_id"
    )
    keep_rates = dict(
        values(
            scored_df.selectExpr("grade", "int(keep) AS keep")
            .groupBy("grade")
            .avg("keep")
        )
    )
    assert keep_rates[2] >= 0.95 and keep_rates[1] < 0.4 and keep_rates[0] <= 0.1


def test_stem_length_is_measured_in_characters():
    [stems] = find_terms(
        pa.array(["Größenwahn ist groß", None, "", "a Привет abc", "last"])
    ).stems([4])
    decoded = [
        stems.data[start:end].decode() for start, end in zip(stems.starts, stems.ends)
    ]
    assert decoded == ["größ", "groß", "прив", "last"] and stems.counts.tolist() == [
        2,
        0,
        0,
        1,
        1,
    ]


def test_generalizes_to_unseen_forms_of_predictive_word(spark):
    def build_text(doc_id):
        """Generate text, appending three document-specific forms of a synthetic toxic word for odd IDs."""
        return generate_text(doc_id, 120) + "".join(
            f" grümble{doc_id}{suffix}" for suffix in "abc" * (doc_id % 2)
        )

    docs = documents(spark, {doc_id: build_text(doc_id) for doc_id in range(200)})
    ratings = spark.createDataFrame(
        [(doc_id, 1 - doc_id % 2) for doc_id in range(200)], RATINGS_SCHEMA
    )
    fitted = quality.fit_quality_model(docs, ratings, buckets=1 << 16)
    tail_probs = (
        fitted.assess(pa.array(map(build_text, range(1000, 1100))), 1)
        .field("tail_probability")
        .to_numpy()
    )
    assert np.all(tail_probs[0::2] > 0.5) and np.all(tail_probs[1::2] < 0.5)


def test_scores_and_filters_edge_case_rows(spark, model):
    docs = with_conflicting_columns(
        documents(spark, edge_case_texts()), "score", "keep", "assessment"
    )
    scored_df = quality.score_quality(docs, model, min_grade=4)
    blank_text_scores = values(
        scored_df.filter("doc_id >= -3"),
        "score",
        "expected_grade",
        "tail_probability",
        "keep",
    )
    assert blank_text_scores == [(None, 1, 0, False)] * 3
    assert values(scored_df, "doc_id") == values(docs, "doc_id")
    filtered_df = quality.filter_by_quality(docs, model, min_grade=4)
    assert filtered_df.columns == docs.columns and values(
        filtered_df, "doc_id"
    ) == values(scored_df.filter("keep"), "doc_id")
    assert {(-4,), (-7,), (None,)} <= set(values(filtered_df, "doc_id"))


def test_long_text_is_not_truncated(model):
    texts = pa.array(
        [generate_text(1, 30_000), generate_text(1, 30_000) + " BUY!! cheap" * 20_000]
    )
    assert np.rint(
        model.assess(texts, 1).field("expected_grade").to_numpy()
    ).tolist() == [5, 1]


@pytest.mark.parametrize(
    ("ratings", "expected"),
    [([], (None, True)), ([(1, 0)], (0, False)), ([(1, 3)], (3, True))],
)
def test_fit_with_fewer_than_two_grades(spark, ratings, expected):
    docs = documents(spark, {1: "some words", 2: None})
    fitted = quality.fit_quality_model(
        docs, spark.createDataFrame(ratings, RATINGS_SCHEMA), buckets=64
    )
    actual = values(
        quality.score_quality(docs, fitted, 2), "doc_id", "expected_grade", "keep"
    )
    assert actual == [(1, *expected), (2, expected[0], False)]
    assert quality.score_quality(documents(spark, {}), fitted, 2).isEmpty()


def test_training_set_is_capped_at_max_rows(spark):
    docs = documents(spark, dict.fromkeys(range(50), "word"))
    ratings = spark.range(50).selectExpr("id AS doc_id", "id AS grade")
    assert (
        len(quality.fit_quality_model(docs, ratings, max_rows=7, buckets=64).grades)
        == 7
    )


@cache
def hash_of(feature):
    """Hash a term or a three-byte word shape."""
    if isinstance(feature, str):
        return int(find_words(pa.array([feature])).hashes()[0])
    return int(splitmix64(np.uint64([int.from_bytes(feature)]))[0])


def reference_quality_score(model, text, min_grade):
    def classify_char(char):
        return ord(
            re.sub(
                r"[a-z\x80-\U0010ffff]",
                "a",
                re.sub("[A-Z]", "A", re.sub("[0-9]", "0", char)),
            )
        )

    terms = regex.findall(r"[\p{L}\p{M}\p{N}]+", text.lower())
    words = re.findall(r"\S+", text, re.ASCII)
    ngrams = [tuple(words[max(end - 2, 0) : end + 1]) for end in range(len(words))]
    ngram_counts = Counter(ngrams)
    shapes = [
        (classify_char(word[0]), classify_char(word[-1]), ngram_counts[ngram] > 1)
        for word, ngram in zip(words, ngrams)
    ]
    stems = [term[:size] for term in terms for size in (4, 5, 6) if len(term) >= size]
    counts = Counter(
        hash_of(feature) % len(model.weights) for feature in terms + stems + shapes
    )
    freqs = {
        bucket: count / (len(terms) + len(words)) for bucket, count in counts.items()
    }
    score = sum(
        float(model.weights[bucket]) * freq / math.sqrt(max(freq, 0.002))
        for bucket, freq in freqs.items()
    )
    tail_probs = [
        1,
        *(1 / (1 + math.exp(threshold - score)) for threshold in model.thresholds),
        0,
    ]
    grade_probs = {
        grade: tail - next_tail
        for grade, tail, next_tail in zip(model.grades, tail_probs, tail_probs[1:])
    }
    tail_prob = sum(prob for grade, prob in grade_probs.items() if grade >= min_grade)
    return score, sum(grade * prob for grade, prob in grade_probs.items()), tail_prob


def test_scores_match_reference_implementation(spark, model):
    texts = [generate_graded_text(900 + index, 1 + index % 5) for index in range(20)]
    texts += [
        generate_text(1, 5000),
        "Ünï\x0bCÖDÉ\u00a0電機電機電 😀 x-42 ...",
        "a b c a b c d",
        "!",
    ]
    actual = values(
        quality.score_quality(documents(spark, enumerate(texts)), model, min_grade=4)
    )
    for text, row in zip(texts, actual, strict=True):
        assert row[1:4] == pytest.approx(
            reference_quality_score(model, text, 4), abs=1e-3
        )
