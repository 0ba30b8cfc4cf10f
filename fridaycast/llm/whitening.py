"""PCA whitening: project embeddings onto their leading principal components and scale each to unit variance.

Spark aggregates the mean and covariance exactly over all rows, in one scan each. The covariance matrix is quadratic in
the vector dimension and independent of the row count; :mod:`fridaycast.llm.spectrum` computes its eigenpairs.
See :mod:`fridaycast.llm.vectors` for how invalid and short vectors are handled.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, covar_pop

from fridaycast.llm.spectrum import Spectrum
from fridaycast.llm.vectors import (
    EXACT_DECIMAL_TYPE,
    Grid,
    exact_sum,
    load_model,
    save_model,
    filter_valid_vectors,
)


@dataclass(frozen=True)
class Whitening:
    """A whitening transform fitted to ``n`` points on the ``grid``, with per-dimension totals in ``sums``.

    Each row of ``components`` is a unit eigenvector of the covariance. ``variances`` holds the eigenvalues in
    descending order, and ``explained`` the explained variance ratios. Both are 0 for a zero-variance direction.
    """

    grid: Grid
    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Whitening":
        grid, n, *rest = load_model(
            spark,
            path,
            n=int,
            sums=object,
            components=float,
            variances=float,
            explained=float,
        )
        return cls(grid, n.item(), *rest)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the transform to a new file, so that future vectors can be projected into the same space."""
        save_model(spark, path, **vars(self))

    def transform(self, embeddings: DataFrame) -> DataFrame:
        """Return each valid row's ``vec_id``, ``whitened`` vector and ``deviation``.

        The deviation is an exact integer: n squared times the squared distance from the mean on the grid.
        Zero-variance components are 0 in every row. Duplicate rows and null ids pass through. Other columns are
        ignored, so their names cannot collide. The job fails if a vector exceeds the grid's limits, e.g. in length.
        """
        stddev = np.sqrt(np.where(self.variances > 0, self.variances, np.inf))
        projection, (floor_mean, remainder) = (
            self.components.T / stddev,
            _floor_mean_and_remainder(self.sums, self.n),
        )

        def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                points = self.grid.points(batch) - floor_mean
                whitened = np.einsum(
                    "ij,jk->ik", points - remainder / max(self.n, 1), projection
                )
                vectors = pa.ListArray.from_arrays(
                    np.arange(len(batch) + 1) * len(stddev), whitened.ravel()
                )
                squared_norms = (points**2).sum(axis=1).astype(object)
                cross_terms = _exact_matmul(points, remainder)
                deviation = self.n * (
                    self.n * squared_norms - 2 * cross_terms
                ) + _exact_matmul(remainder, remainder)
                yield pa.record_batch(
                    [
                        batch["vec_id"],
                        vectors,
                        pa.array(deviation.tolist(), EXACT_DECIMAL_TYPE),
                    ],
                    columns,
                )

        vectors = filter_valid_vectors(embeddings)
        columns = ["vec_id", "whitened", "deviation"]
        schema = f"{vectors.select('vec_id').schema.toDDL()}, whitened array<double>, deviation decimal(38, 0)"
        return vectors.mapInArrow(whiten, schema)

    def identity_error(self, transformed: DataFrame) -> float:
        """Return the whitened covariance's maximum absolute error from the identity, ignoring zero-variance components."""
        whitened = col("whitened")
        rank = np.count_nonzero(self.variances)
        errors = [
            F.abs(covar_pop(whitened[i], whitened[j]) - int(i == j))
            for i in range(rank)
            for j in range(i + 1)
        ]
        return max(
            filter(None, transformed.agg(array(*errors)).first()[0]), default=0.0
        )


def fit_whitening_transform(
    embeddings: DataFrame, n_components: int = 8, scale: int = 1024
) -> Whitening:
    """Fit to all valid vectors, including duplicates. ``n_components`` is capped at the vector dimension.

    Uses the population covariance (dividing by n). Repeated eigenvalues get a deterministic orthonormal basis of
    their eigenspace. Empty input gives a transform with zero variance.
    """
    vectors = filter_valid_vectors(embeddings)
    grid = Grid.covering(vectors, scale)
    totals = exact_sum(
        vectors, grid, lambda points: np.append(points.sum(axis=0), len(points))
    )
    sums, n = totals[:-1], totals[-1]

    # Centre the points on the floored mean before multiplying, then correct exactly for the mean's fractional part.
    floor_mean, remainder = _floor_mean_and_remainder(sums, n)
    scatter = exact_sum(
        vectors,
        grid,
        lambda points: _exact_matmul((points - floor_mean).T, points - floor_mean),
    )
    covariance = (
        (n * scatter - _exact_matmul(remainder[:, None], remainder[None]))
        / max(n, 1) ** 2
    ).astype(float)

    spectrum = Spectrum(covariance)
    variances, components = spectrum.leading(min(n_components, grid.width))
    variances[variances <= 2 * spectrum.resolution] = 0
    return Whitening(
        grid, n, sums, components, variances, variances / (covariance.trace() or 1)
    )


def _floor_mean_and_remainder(
    sums: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the floored mean and the remainder of dividing ``sums`` by ``n``."""
    return (sums // max(n, 1)).astype(np.int64), (sums % max(n, 1)).astype(np.int64)


def _exact_matmul(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Multiply integer matrices exactly, returning Python integers. Uses float64 when it cannot lose precision."""
    if (
        int(np.abs(left).max(initial=0))
        * int(np.abs(right).max(initial=0))
        * len(right)
        < 2**53
    ):
        return np.asarray(left.astype(float) @ right.astype(float), np.int64).astype(
            object
        )
    return left.astype(object) @ right.astype(object)
