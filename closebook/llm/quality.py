"""A quality classifier for graded ratings: ordinal regression with a cumulative logit link (McCullagh, 1980).

All grades share one weight per hashed text feature. Given a text's score ``s`` and ordered thresholds ``t``, the
probability of exceeding the k-th grade is ``sigmoid(s - t[k])``. The model outputs an expected grade for ranking
and the probability of meeting a minimum grade for filtering.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.llm.ragged import (
    from_lists,
    lengths_to_offsets,
    parent_indices,
    slice_by_size,
    sums,
    text_chunks,
    text_slices,
    to_lists,
)
from closebook.llm.words import Words, find_terms, find_words, hash_pairs, splitmix64

_PREDICTION_SCHEMA = "score double, expected_grade double, tail_probability double"
_STEM_SIZES = 4, 5, 6
_RARE_FEATURE_THRESHOLD = 0.002
# Training processes the sample in blocks of about this many features to bound the size of temporary arrays.
_FEATURES_AT_ONCE = 1 << 19


class SparseFeatures(NamedTuple):
    """A sparse feature matrix: hash bucket indices, their values, and the number of entries per row."""

    buckets: np.ndarray
    values: np.ndarray
    lengths: np.ndarray

    def dot(self, weights: np.ndarray) -> np.ndarray:
        scores = np.zeros(len(self.lengths))
        is_nonempty = self.lengths > 0
        products = weights.take(self.buckets) * self.values
        scores[is_nonempty] = np.add.reduceat(
            products, lengths_to_offsets(self.lengths)[:-1][is_nonempty]
        )
        return scores

    def bucket_sums(self, row_weights: np.ndarray, num_features: int) -> np.ndarray:
        """Sum each bucket's values weighted by ``row_weights`` (the transpose of ``dot``)."""
        return np.bincount(
            self.buckets,
            np.repeat(row_weights, self.lengths) * self.values,
            num_features,
        )


@dataclass(frozen=True)
class OrdinalModel:
    """Model parameters: a weight per hash bucket, grades in ascending order, and thresholds between adjacent grades."""

    weights: np.ndarray
    grades: np.ndarray
    thresholds: np.ndarray

    def assess(self, texts: pa.Array, min_grade: float) -> pa.StructArray:
        features = extract_text_features(texts, len(self.weights))
        scores = features.dot(self.weights)
        is_empty = features.lengths == 0
        if len(self.grades):
            tail_probs = _tail_probabilities(
                np.where(is_empty, -np.inf, scores), self.thresholds
            )
            expected_grades = pa.array(-np.diff(tail_probs) @ self.grades)
            pass_probs = tail_probs[:, np.searchsorted(self.grades, min_grade)]
        else:
            expected_grades = pa.nulls(len(texts), pa.float64())
            pass_probs = 1.0
        columns = [
            pa.array(scores, mask=is_empty),
            expected_grades,
            pa.array(np.where(is_empty, 0.0, pass_probs)),
        ]
        return pa.StructArray.from_arrays(
            columns, ["score", "expected_grade", "tail_probability"]
        )


def grades_from_flags(labels: DataFrame) -> DataFrame:
    """Map ``quality`` and ``toxic`` flags to a ``grade``: 0 for low quality, 1 for toxic prose, 2 for clean prose.

    The grade is null if a flag needed to determine it is missing.
    """
    grade_expr = "CASE quality WHEN 0 THEN 0 WHEN 1 THEN 2 - toxic END"
    return labels.selectExpr("doc_id", f"{grade_expr} AS grade")


def fit_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    max_rows: int = 8000,
    buckets: int = 1 << 20,
    sparsity: float = 0.001,
    steps: int = 150,
) -> OrdinalModel:
    """Fit a model that predicts ``ratings.grade`` from ``docs.text``, joined on ``doc_id``.

    Up to ``max_rows`` rated documents are sampled by id hash and featurized on the executors; training runs on the
    driver. ``sparsity`` scales the L1 penalty. Ratings with a null id or grade and texts without words are ignored.
    Duplicate ids are deduplicated to their lowest grade and their first text in sort order. If there are no
    ratings, the model accepts every text that contains a word.
    """
    doc_grades = (
        ratings.groupBy("doc_id")
        .agg(F.min("grade").cast("double").alias("grade"))
        .dropna()
    )
    sample = (
        doc_grades.join(docs.select("doc_id"), "doc_id", "semi")
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_rows)
    )
    rated_docs = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    training_docs = rated_docs.groupBy("doc_id", "grade").agg(
        F.min("text").alias("text")
    )

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            features = extract_text_features(chunk["text"], buckets)
            batch = chunk.drop_columns("text").append_column(
                "buckets", to_lists(np.int32(features.buckets), features.lengths)
            )
            yield batch.append_column(
                "values", to_lists(features.values, features.lengths)
            ).filter(features.lengths > 0)

    schema = f"{training_docs.drop('text').schema.toDDL()}, buckets array<int>, values array<float>"
    table = training_docs.mapInArrow(featurize, schema).toArrow()
    order = np.argsort(table["doc_id"].to_numpy())
    grades, labels = np.unique(table["grade"].to_numpy()[order], return_inverse=True)
    weights = np.zeros(buckets, np.float32)
    thresholds = np.empty(0)
    if len(grades) > 1:
        selected_buckets, blocks = _select_frequent_features(table, order, buckets)
        weights[selected_buckets], thresholds = _maximize_likelihood(
            blocks, len(selected_buckets), labels, sparsity, steps
        )
    return OrdinalModel(weights, grades, thresholds)


def score_quality(
    docs: DataFrame, model: OrdinalModel, min_grade: float, min_probability: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, ``score``, ``expected_grade``, ``tail_probability`` and ``keep`` for each row of ``docs``.

    ``tail_probability`` is ``P(grade >= min_grade)``, and ``keep`` is true when it is at least ``min_probability``.
    Texts are never truncated. Null or blank text gets a null score, the lowest grade and probability 0.
    Null and duplicate ids are passed through, other columns are ignored, and empty input produces empty output.
    """
    predictions = docs.select(
        "doc_id",
        _predict_quality(docs.sparkSession, model, min_grade).alias("assessment"),
    )
    return predictions.select("doc_id", "assessment.*").withColumn(
        "keep", F.col("tail_probability") >= min_probability
    )


def filter_by_quality(
    docs: DataFrame, model: OrdinalModel, min_grade: float, min_probability: float = 0.5
) -> DataFrame:
    """Filter ``docs`` to the rows that ``score_quality`` marks ``keep``. Preserves all columns and needs no shuffle."""
    return docs.filter(
        _predict_quality(docs.sparkSession, model, min_grade)["tail_probability"]
        >= min_probability
    )


def _predict_quality(
    spark: SparkSession, model: OrdinalModel, min_grade: float
) -> Column:
    broadcast_params = spark.sparkContext.broadcast(vars(model))

    @F.arrow_udf(_PREDICTION_SCHEMA)
    def predict(texts: pa.Array) -> pa.Array:
        local_model = OrdinalModel(**broadcast_params.value)
        return pa.concat_arrays(
            [
                local_model.assess(texts[row_slice], min_grade)
                for row_slice in text_slices(texts)
            ]
        )

    return predict("text")


def extract_text_features(texts: pa.Array, buckets: int) -> SparseFeatures:
    """Extract hashed term, stem and word shape features. Stems let rare forms of a word share weights.

    Each value is the square root of the feature's relative frequency. Rare features scale linearly instead,
    because long texts have so many of them that the sum of their square roots would bias the score.
    """
    terms = find_terms(texts)
    words = find_words(texts)
    term_groups = terms, *terms.stems(_STEM_SIZES)
    hashes = np.concatenate(
        [*(group.hashes() for group in term_groups), _hash_word_shapes(words)]
    ) % np.uint64(buckets)
    rows = np.concatenate(
        [parent_indices(group.counts) for group in (*term_groups, words)]
    )
    flat_indices, counts = np.unique(
        rows * buckets + hashes.view(np.int64), return_counts=True
    )
    rows, columns = np.divmod(flat_indices, buckets)
    frequencies = np.float32(counts / (terms.counts + words.counts)[rows])
    values = frequencies / np.sqrt(np.maximum(frequencies, _RARE_FEATURE_THRESHOLD))
    return SparseFeatures(columns, values, np.bincount(rows, minlength=len(texts)))


def _build_char_class_table() -> np.ndarray:
    char_classes = np.arange(256, dtype=np.uint64)
    for first, last in ("az", "AZ", "09"):
        char_classes[ord(first) : ord(last) + 1] = ord(first)
    char_classes[128:] = ord("a")
    return char_classes


def _hash_word_shapes(words: Words) -> np.ndarray:
    """Hash each word's first and last character classes, and whether it ends a trigram repeated within its text."""
    data = np.frombuffer(words.data, np.uint8)
    char_classes = _build_char_class_table()
    hashes = words.hashes()
    rows = parent_indices(words.counts)
    trigrams = hash_pairs(rows, hashes)
    for lag in (1, 2):
        trigrams[lag:] = hash_pairs(
            trigrams[lag:], hashes[:-lag] * (rows[lag:] == rows[:-lag])
        )
    _, inverse, counts = np.unique(trigrams, return_inverse=True, return_counts=True)
    return splitmix64(
        char_classes[data[words.starts]] << 16
        | char_classes[data[words.ends - 1]] << 8
        | (counts > 1)[inverse]
    )


def _select_frequent_features(
    table: pa.Table, order: np.ndarray, num_buckets: int, min_doc_freq: int = 3
) -> tuple[np.ndarray, list[SparseFeatures]]:
    """Return the buckets that meet ``min_doc_freq``, and blocks of rows reindexed to those buckets, in ``order``."""
    doc_freq = np.zeros(num_buckets, np.int32)
    for chunk in table["buckets"].chunks:
        np.add.at(doc_freq, from_lists(chunk)[0], np.int32(1))
    is_frequent = doc_freq >= min_doc_freq
    feature_indices = np.cumsum(is_frequent, dtype=np.int32) - 1
    blocks = []
    for row_slice in slice_by_size(
        pc.list_value_length(table["buckets"]).to_numpy()[order], _FEATURES_AT_ONCE
    ):
        # Slices are zero-copy, whereas ``take`` would copy the entire table first.
        rows = pa.concat_tables(table.slice(row, 1) for row in order[row_slice])
        (buckets, lengths), (values, _) = from_lists(rows["buckets"]), from_lists(
            rows["values"]
        )
        mask = is_frequent[buckets]
        blocks.append(
            SparseFeatures(
                feature_indices[buckets[mask]], values[mask], sums(mask, lengths)
            )
        )
    return np.flatnonzero(is_frequent), blocks


def _tail_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return a matrix whose column k is the probability of the k-th grade or higher, plus a trailing zero column."""
    probs = 0.5 + 0.5 * np.tanh(0.5 * (scores[:, None] - thresholds))
    return np.pad(probs, ((0, 0), (1, 1)), constant_values=((0, 0), (1, 0)))


def _maximize_likelihood(
    blocks: list[SparseFeatures],
    num_features: int,
    labels: np.ndarray,
    sparsity: float,
    steps: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit using Adam with a proximal L1 step. Thresholds are parameterized as a first value followed by log gaps."""
    rows = np.arange(len(labels))
    l1_penalty = sparsity / np.sqrt(len(labels))
    label_cdf = np.cumsum(np.bincount(labels))[:-1] / len(labels)
    initial_thresholds = np.log(label_cdf / (1 - label_cdf))
    parameters = np.concatenate(
        [
            np.zeros(num_features),
            initial_thresholds[:1],
            np.log(np.diff(initial_thresholds)),
        ]
    )
    weights = parameters[:num_features]
    threshold_params = parameters[num_features:]
    learning_rate = np.concatenate(
        [np.full(num_features, 2.0), np.full(len(threshold_params), 0.1)]
    )
    momentum = np.zeros_like(parameters)
    variance = np.zeros_like(parameters)
    block_ends = np.cumsum([len(block.lengths) for block in blocks])

    def compute_thresholds() -> np.ndarray:
        return np.cumsum([threshold_params[0], *np.exp(threshold_params[1:])])

    for step in range(1, steps + 1):
        weights_f32 = np.float32(weights)
        tail_probs = _tail_probabilities(
            np.concatenate([block.dot(weights_f32) for block in blocks]),
            compute_thresholds(),
        )
        upper = tail_probs[rows, labels]
        lower = tail_probs[rows, labels + 1]
        likelihood = np.maximum(upper - lower, 1e-12)
        logit_grads = np.zeros_like(tail_probs)
        logit_grads[rows, labels] = upper * (1 - upper) / likelihood
        logit_grads[rows, labels + 1] = -lower * (1 - lower) / likelihood
        score_grads = np.split(np.float32(-logit_grads.sum(axis=1)), block_ends[:-1])
        weight_grads = sum(
            block.bucket_sums(grads, num_features)
            for block, grads in zip(blocks, score_grads)
        )
        threshold_grads = np.cumsum(logit_grads.sum(axis=0)[-2:0:-1])[::-1] * [
            1,
            *np.exp(threshold_params[1:]),
        ]
        gradient = np.concatenate([weight_grads, threshold_grads]) / len(labels)

        momentum += 0.1 * (gradient - momentum)
        variance += 0.1 * (gradient**2 - variance)
        step_size = (
            learning_rate
            * (1 - (step - 1) / steps)
            / (np.sqrt(variance / (1 - 0.9**step)) + l1_penalty + 1e-12)
        )
        parameters -= step_size * momentum / (1 - 0.9**step)
        weights[:] = np.sign(weights) * np.maximum(
            np.abs(weights) - step_size[:num_features] * l1_penalty, 0
        )
    return weights, compute_thresholds()
