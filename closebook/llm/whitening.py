"""Whiten embeddings with shifted CholeskyQR (Fukaya, Kannan, Nakatsukasa, Yamamoto and Yanagisawa, 2020).

Eigendecomposition of the covariance matrix loses the small components, since forming it squares the condition number.
Instead, each pass solves the centred rows against the current triangular factor, aggregates their Gram matrix, and
multiplies in its Cholesky factor, until orthonormality is reached. R then has the data's singular values and vectors.
A pass shuffles no input rows and collects only a matrix of about width x width to the driver.
"""

import json
import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from closebook.filesystem import Location
from closebook.llm import ragged
from closebook.scratch import materialize

# Sums of squares don't overflow for values up to this magnitude.
_MAX_ABS_VALUE = 1e100
_EPSILON = np.finfo(np.float64).eps
_SOLVE_BLOCK_SIZE = 16


@dataclass(frozen=True)
class WhiteningModel:
    """A whitening transform fitted to ``count`` vectors. The per-dimension ``sums`` are exact for integer input.

    The mean is ``origin + offset``, preserving precision that one double would lose at large magnitudes. ``components``
    holds unit eigenvectors of the population covariance as rows, and ``variances`` their eigenvalues, largest first.
    ``identity_error`` is the maximum absolute difference between the whitened training covariance and the identity.
    """

    count: int
    sums: list[int] | list[float]
    origin: np.ndarray
    offset: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float = 0.0
    identity_error: float = 0.0

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def project(self, rows: np.ndarray) -> np.ndarray:
        """Project the rows of a matrix into the whitened space."""
        return (
            (rows - self.origin - self.offset)
            @ self.components.T
            / np.sqrt(self.variances)
        )

    def fits(self, vector: Column) -> Column:
        """Return a predicate that is true for valid vectors of the model's dimension."""
        return _is_valid_vector(vector) & (F.size(vector) == len(self.sums))

    def whiten(self, vector: Column) -> Column:
        """Whiten a vector column, returning null for vectors that are invalid or have the wrong dimension."""

        @F.arrow_udf("array<double>")
        def whitened(vectors: pa.Array) -> pa.Array:
            projected = self.project(_to_matrix(vectors.drop_null(), len(self.sums)))
            lengths = vectors.is_valid().to_numpy(zero_copy_only=False) * len(
                self.variances
            )
            return pc.if_else(
                vectors.is_valid(), ragged.to_lists(projected.ravel(), lengths), None
            )

        return whitened(F.when(self.fits(vector), vector))


def fit_whitening(
    df: DataFrame, vector: Column, num_components: int | None = None
) -> WhiteningModel:
    """Fit the top ``num_components`` (default all) to distinct ``vector`` values, so duplicates don't bias the model.

    A vector is skipped if it is null or empty, or if an element is null, non-finite or above 1e100 in magnitude. If
    dimensions differ, only the most frequent is used, with ties going to the larger. Zero-variance directions can't be
    whitened, so the component count is capped at the rank of the centred data, which is zero for under two vectors.
    Signs are chosen so that each component's largest element is positive. Components with equal variance form an
    arbitrary basis of their subspace. Other columns are ignored.
    """
    distinct_vectors = materialize(
        df.select(vector.alias("vector"))
        .filter(_is_valid_vector(F.col("vector")))
        .distinct()
    )
    count, sums = _count_and_sum_vectors(distinct_vectors)
    origin = np.array([total / count for total in sums])
    if count < 2:
        return WhiteningModel(
            count,
            sums,
            origin,
            np.zeros_like(origin),
            np.zeros((0, len(sums))),
            np.zeros(0),
        )
    get_moments = partial(
        _compute_moments,
        distinct_vectors.filter(F.size("vector") == len(sums)),
        len(sums),
    )

    offset, gram = get_moments(lambda block: block - origin)
    factor = _compute_r_factor(
        gram,
        count,
        lambda r: get_moments(
            lambda block: _solve_triangular(block - origin - offset, r)
        )[1],
    )
    _, singular_values, directions = np.linalg.svd(factor)
    rank = np.count_nonzero(
        singular_values
        > singular_values[0] * _estimate_rounding_error(count, len(sums))
    )
    basis = directions[:rank][:num_components]
    basis = basis * np.sign(
        np.take_along_axis(basis, np.abs(basis).argmax(axis=1, keepdims=True), axis=1)
    )
    variances = singular_values**2 / count
    model = WhiteningModel(
        count,
        sums,
        origin,
        offset,
        basis,
        variances[: len(basis)],
        float(variances.sum()),
    )

    _, whitened_gram = get_moments(model.project)
    return replace(
        model,
        identity_error=float(
            np.abs(whitened_gram / count - np.eye(len(basis))).max(initial=0)
        ),
    )


def save_whitening(spark: SparkSession, model: WhiteningModel, path: str) -> None:
    """Save a model losslessly to a new JSON file, so later batches and search queries are whitened identically."""
    if not Location(spark, path).create_text(
        json.dumps(vars(model), default=np.ndarray.tolist)
    ):
        raise FileExistsError(f"{path} already exists.")


def load_whitening(spark: SparkSession, path: str) -> WhiteningModel:
    """Load a model saved by ``save_whitening``."""
    fields = json.loads(Location(spark, path).read_text())
    arrays = {
        name: np.array(fields[name], np.float64)
        for name in ("origin", "offset", "variances")
    }
    components = np.reshape(
        fields["components"], (len(fields["variances"]), len(fields["sums"]))
    )
    return WhiteningModel(**fields | arrays | {"components": components})


def _is_valid_vector(vector: Column) -> Column:
    return (F.size(vector) > 0) & F.forall(
        vector, lambda x: F.abs(x.cast("double")) <= _MAX_ABS_VALUE
    )


def _count_and_sum_vectors(vectors: DataFrame) -> tuple[int, list]:
    """Return the count and element-wise sum of the vectors with the most frequent dimension."""
    is_integral = isinstance(
        vectors.schema["vector"].dataType.elementType, IntegralType
    )
    exploded = vectors.selectExpr("size(vector) AS width", "posexplode(vector)")
    total = F.sum(F.col("col").cast("decimal(28)" if is_integral else "double"))
    totals = exploded.groupBy("width", "pos").agg(
        F.count("*").alias("rows"), total.alias("total")
    )
    by_width = totals.groupBy("rows", "width").agg(
        F.expr("array_sort(collect_list(struct(pos, total))).total AS sums")
    )
    most_common = by_width.orderBy(F.desc("rows"), F.desc("width")).first()
    return (
        (most_common.rows, list(map(int if is_integral else float, most_common.sums)))
        if most_common
        else (0, [])
    )


def _estimate_rounding_error(count: int, width: int) -> float:
    """Estimate the relative rounding error of one pass."""
    return (math.sqrt(count) + width) * _EPSILON


def _compute_r_factor(
    gram: np.ndarray, count: int, compute_gram: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Compute R in the centred data's QR decomposition. ``compute_gram`` runs one pass, preconditioned by a factor.

    The diagonal shift keeps Cholesky from failing on a matrix made indefinite by rounding. It is always applied on the
    first pass, and afterwards only as needed. Each shifted pass resolves directions smaller by the shift's square root,
    so once the product of those roots reaches the rounding error, any remaining directions have zero variance.
    """
    identity = np.eye(len(gram))
    relative_shift = 11 * len(gram) * _estimate_rounding_error(count, len(gram))
    remaining_shifts = math.ceil(2 * math.log(_EPSILON) / math.log(relative_shift))
    factor = identity
    for iteration in range(remaining_shifts + 2):
        if iteration:
            gram = compute_gram(factor)
        min_eigenvalue, max_eigenvalue = np.linalg.eigvalsh(gram)[[0, -1]]
        if max_eigenvalue <= 0:
            return np.zeros_like(gram)
        is_well_conditioned = (
            iteration > 0 and min_eigenvalue > relative_shift * max_eigenvalue
        )
        shift = (
            0
            if is_well_conditioned
            else relative_shift * max_eigenvalue - min(min_eigenvalue, 0)
        )
        factor = np.linalg.cholesky(gram + shift * identity, upper=True) @ factor
        remaining_shifts -= not is_well_conditioned
        if not remaining_shifts or (
            is_well_conditioned and max_eigenvalue < 2 * min_eigenvalue
        ):
            break
    return factor


def _solve_triangular(rows: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """Solve ``result @ factor = rows`` for an upper triangular factor, using blocked forward substitution."""
    solution = np.array(rows.T, order="C")
    for start in range(0, len(factor), _SOLVE_BLOCK_SIZE):
        stop = min(start + _SOLVE_BLOCK_SIZE, len(factor))
        solution[start:stop] -= factor[:start, start:stop].T @ solution[:start]
        for column in range(start, stop):
            solution[column] -= factor[start:column, column] @ solution[start:column]
            solution[column] /= factor[column, column]
    return solution.T


def _compute_moments(
    vectors: DataFrame, width: int, transform: Callable[[np.ndarray], np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the mean and centred Gram matrix of the transformed vectors. The mean must be close to zero."""

    def compute_partial_sums(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        blocks = (transform(_to_matrix(batch["vector"], width)) for batch in batches)
        # Prepend a column of ones so that the Gram matrix also contains the count and the sums.
        augmented = (np.column_stack([np.ones(len(block)), block]) for block in blocks)
        flat_gram = np.ravel(sum((block.T @ block for block in augmented), 0.0))
        yield pa.record_batch({"cell": np.arange(len(flat_gram)), "value": flat_gram})

    totals = (
        vectors.mapInArrow(compute_partial_sums, "cell long, value double")
        .groupBy("cell")
        .sum("value")
    )
    flat_gram = np.array([value for _, value in sorted(totals.collect())])
    gram = flat_gram.reshape(math.isqrt(len(flat_gram)), -1)
    count, mean = gram[0, 0], gram[0, 1:] / gram[0, 0]
    return mean, gram[1:, 1:] - count * np.outer(mean, mean)


def _to_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    return ragged.from_lists(vectors)[0].astype(np.float64).reshape(len(vectors), width)
