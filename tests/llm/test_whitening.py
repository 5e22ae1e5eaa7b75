import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from closebook.llm import queries
from closebook.llm.whitening import fit_whitening, load_whitening, save_whitening
from tests.llm.corpus import with_conflicting_columns
from tests.support.compare import get_query_plan, values
from tests.support.rows import read_rows


def table(spark, vectors, element_type="double"):
    return spark.createDataFrame(
        list(enumerate(vectors)), f"vec_id long, embedding array<{element_type}>"
    ).coalesce(3)


def test_integer_vectors_with_large_offset_match_numpy_svd(spark, sample_dir):
    embeddings = np.array(
        [row["embedding"] for row in read_rows(sample_dir, "embeddings")]
    )
    distinct = np.floor(64 * embeddings).astype(np.int64) + 10**12
    points = np.concatenate([distinct, np.repeat(distinct[:1], 250, axis=0)])
    report_df = queries.whitened_components(table(spark, points.tolist(), "long"))
    actual = np.array(values(report_df), dtype=object).reshape(len(points), 16, -1)

    n = len(distinct)
    scaled_deviations = n * points - distinct.sum(axis=0)
    _, singular_values, components = np.linalg.svd(
        scaled_deviations[:n] / n, full_matrices=False
    )
    expected = (
        scaled_deviations / n @ components[:16].T / singular_values[:16] * math.sqrt(n)
    )
    whitened = actual[:, :, 4].astype(float)
    assert (actual[:, :, 1] == np.arange(1, 17)).all() and (actual[:, :, 2] == n).all()
    assert (actual[:, :, 3] == (scaled_deviations**2).sum(axis=1, keepdims=True)).all()
    assert (
        np.abs(whitened * np.sign((whitened * expected).sum(axis=0)) - expected).max()
        < 1e-10
    )
    assert list(actual[0, :, 5]) == pytest.approx(
        singular_values[:16] ** 2 / (singular_values**2).sum(), rel=1e-12
    )
    assert actual[:, :, 6].max() < 1e-12
    assert get_query_plan(report_df).count(") ArrowEvalPython") == 1


def test_fit_recovers_small_components_lost_by_covariance_eigendecomposition(spark):
    rng = np.random.default_rng(1)
    singular_values = np.logspace(0, -11, 20)
    noise = rng.normal(size=(400, 20))
    left = np.linalg.qr(noise - noise.mean(axis=0))[0]
    right = np.linalg.qr(rng.normal(size=(20, 20)))[0]
    points = left * singular_values @ right
    assert np.linalg.eigvalsh(points.T @ points)[0] != pytest.approx(
        singular_values[-1] ** 2, rel=0.5, abs=0
    )

    model = fit_whitening(table(spark, points.tolist()), F.col("embedding"))
    assert model.variances == pytest.approx(singular_values**2 / 400, rel=1e-4, abs=0)
    assert np.abs((model.components * right).sum(axis=1)) == pytest.approx(1)
    covariance = np.cov(model.project(points).T, bias=True)
    assert max(model.identity_error, np.abs(covariance - np.eye(20)).max()) < 1e-4


@pytest.mark.parametrize(("count", "rank"), [(2, 1), (3, 2), (60, 3)])
def test_fit_drops_zero_variance_components(spark, count, rank):
    features = np.random.default_rng(count).integers(-50, 50, size=(count, 3))
    points = np.column_stack(
        [features, features[:, 0] + features[:, 1], np.full(count, 7), features[:, 2]]
    )
    model = fit_whitening(table(spark, points.tolist(), "int"), F.col("embedding"))
    assert model.variances == pytest.approx(
        np.linalg.eigvalsh(np.cov(points.T, bias=True))[::-1][:rank]
    )
    assert model.explained.sum() == pytest.approx(1) and model.identity_error < 1e-9


def test_invalid_vectors_are_excluded_from_fit_and_whiten_to_null(spark):
    valid = [[1.0, 1.0], [1.0, -1.0], [-1.0, 1.0], [-1.0, -1.0]]
    invalid = [
        None,
        [],
        [1.0],
        [1.0, 2.0, 3.0],
        *([1.0, x] for x in (None, math.nan, math.inf, -1e300)),
    ]
    df = with_conflicting_columns(
        table(spark, valid + valid[:1] + invalid),
        "vector",
        "width",
        "pos",
        "col",
        "whitened",
    )
    model = fit_whitening(df, F.col("embedding"))
    assert (model.count, model.sums) == (
        4,
        [0, 0],
    ) and model.variances == pytest.approx([1, 1])

    whitened = [
        vector
        for _, vector in values(df.select("vec_id", model.whiten(F.col("embedding"))))
    ]
    assert np.linalg.norm(whitened[:5], axis=1) == pytest.approx(math.sqrt(2))
    assert whitened[0] == pytest.approx(whitened[4]) and whitened[5:] == [None] * len(
        invalid
    )


@pytest.mark.parametrize("vectors", [[], [None], [[1, 2]] * 3])
def test_fewer_than_two_distinct_vectors_return_no_rows(spark, vectors):
    assert values(queries.whitened_components(table(spark, vectors, "long"))) == []


def test_deviation_is_null_on_long_overflow(spark):
    actual = values(
        queries.whitened_components(table(spark, [[0], [2**40]], "long")),
        "whitened",
        "deviation",
    )
    assert actual == [(pytest.approx(-1), None), (pytest.approx(1), None)]


@pytest.mark.parametrize(
    "vectors", [[], [[2**62, 1], [2**62, 4], [2**62 - 2**12, 3], [2**62, 9]]]
)
def test_saved_model_round_trips_exactly_and_cannot_be_overwritten(
    spark, tmp_path, vectors
):
    model = fit_whitening(table(spark, vectors, "long"), F.col("embedding"))
    path = str(tmp_path / "fit.json")
    save_whitening(spark, model, path)
    loaded = load_whitening(spark, path)
    assert loaded.sums == model.sums == [sum(column) for column in zip(*vectors)]
    assert all(
        np.array_equal(value, getattr(loaded, name))
        for name, value in vars(model).items()
    )
    with pytest.raises(FileExistsError):
        save_whitening(spark, model, path)
