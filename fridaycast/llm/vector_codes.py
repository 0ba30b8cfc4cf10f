"""Vector compression by product quantisation (Jégou et al., 2011), in exact integer arithmetic.

Each vector is split into equal-length subvectors, and each subvector is encoded as the one-byte index of the nearest
centroid in its codebook. Centroids are looked up in a :class:`~fridaycast.llm.gnat.Gnat`. Codebooks are trained on
all rows: each iteration is one scan that shuffles only per-centroid sums, so duplicate vectors cause no skew.
See :mod:`fridaycast.llm.vectors` for how invalid and short vectors are handled.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, asc_nulls_last

from fridaycast.llm.gnat import Gnat
from fridaycast.llm.vectors import (
    Grid,
    exact_sum,
    load_model,
    save_model,
    filter_valid_vectors,
)

MAX_CODEBOOK_ENTRIES = 256


@dataclass(frozen=True)
class Codebooks:
    """Product quantiser. ``entries`` holds integer centroids on the ``grid``, indexed by subvector, centroid and dimension."""

    grid: Grid
    entries: np.ndarray

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Codebooks":
        return cls(*load_model(spark, path, entries=np.int64))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the codebooks to a new file. Never overwrites, as stored codes cannot be decoded without theirs."""
        save_model(spark, path, **vars(self))

    def encode(self, embeddings: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Return each valid row's ``vec_id``, ``passthrough_cols``, binary ``code`` and squared quantisation ``error``.

        Ties go to the lower centroid index. Duplicate rows and null ids pass through. Other columns are ignored, so
        their names cannot collide. The job fails if a vector's length or magnitude exceeds the grid's limits.
        """
        vectors = filter_valid_vectors(embeddings, *passthrough_cols)
        find_nearest = self._search()

        def encode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                indices, squared_distances = find_nearest(self.grid.points(batch))
                packed = pa.py_buffer(indices.T.astype(np.uint8).tobytes())
                codes = pa.Array.from_buffers(
                    pa.binary(len(indices)), len(batch), [None, packed]
                ).cast(pa.binary())
                encoded = batch.drop_columns("embedding").append_column("code", codes)
                yield encoded.append_column(
                    "error", pa.array(squared_distances.sum(axis=0))
                )

        return vectors.mapInArrow(
            encode_batches,
            f"{vectors.drop('embedding').schema.toDDL()}, code binary, error long",
        )

    def decode(self, code: Column | str) -> Column:
        """Reconstruct a vector from its code, using the midpoint of each centroid's grid cell."""
        centroids = (self.entries + 0.5) / self.grid.scale

        @arrow_udf("array<double>")
        def decode(codes: pa.Array) -> pa.Array:
            packed = b"".join(codes.fill_null(bytes(len(centroids))).to_pylist())
            indices = np.frombuffer(packed, np.uint8).reshape(
                len(codes), len(centroids)
            )
            values = centroids[np.arange(len(centroids)), indices].ravel()
            offsets = np.arange(len(codes) + 1)
            return pa.ListArray.from_arrays(
                offsets * self.grid.width, values, mask=codes.is_null()
            )

        return decode(code)

    def improved(self, vectors: DataFrame) -> "Codebooks":
        """Run one Lloyd iteration: move each centroid to its cluster's floored mean, unless the cluster is empty."""
        (n_subvectors, n_centroids, subvector_dim), find_nearest = (
            self.entries.shape,
            self._search(),
        )

        def sum_by_centroid(points: np.ndarray) -> np.ndarray:
            sums = np.zeros((n_subvectors, subvector_dim + 1, n_centroids), np.int64)
            for totals, subvectors, indices in zip(
                sums, np.hsplit(points, n_subvectors), find_nearest(points)[0]
            ):
                for total, values in zip(totals, [*subvectors.T, 1]):
                    np.add.at(total, indices, values)
            return sums.swapaxes(1, 2)

        sums, counts = np.split(
            exact_sum(vectors, self.grid, sum_by_centroid), [subvector_dim], axis=2
        )
        return Codebooks(
            self.grid,
            np.where(counts > 0, sums // np.maximum(counts, 1), self.entries).astype(
                np.int64
            ),
        )

    def _search(self):
        """Build a function that returns nearest centroid indices and squared distances, indexed by subvector and row."""
        trees = [Gnat.over(centroids) for centroids in self.entries if len(centroids)]

        def find_nearest(points: np.ndarray) -> np.ndarray:
            subspaces = map(np.ascontiguousarray, np.hsplit(points, len(trees)))
            return np.stack(
                [
                    tree.nearest(subvectors)
                    for tree, subvectors in zip(trees, subspaces)
                ],
                axis=1,
            )

        return find_nearest


def fit_codebooks(
    embeddings: DataFrame,
    n_subvectors: int = 8,
    n_centroids: int = 16,
    n_iterations: int = 6,
    scale: int = 4096,
) -> Codebooks:
    """Train one codebook per subvector with ``n_iterations`` of Lloyd's algorithm (k-means) on all valid vectors.

    Centroids are initialised from the vectors with the ``n_centroids`` smallest ids, with null ids last and ties
    broken by vector. A table with fewer rows gives fewer centroids, and an empty table gives none. Vectors are
    zero-padded to a multiple of ``n_subvectors``.
    """
    if not 1 <= n_centroids <= MAX_CODEBOOK_ENTRIES:
        raise ValueError(
            f"A code has one byte a part, so a codebook holds 1 to {MAX_CODEBOOK_ENTRIES} entries"
        )
    vectors = filter_valid_vectors(embeddings)
    grid = Grid.covering(vectors, scale, multiple=n_subvectors)
    initial_centroids = grid.points(
        vectors.orderBy(asc_nulls_last("vec_id"), "embedding")
        .limit(n_centroids)
        .toArrow()
    )
    codebooks = Codebooks(grid, np.array(np.hsplit(initial_centroids, n_subvectors)))
    for _ in range(n_iterations if len(initial_centroids) else 0):
        codebooks = codebooks.improved(vectors)
    return codebooks
