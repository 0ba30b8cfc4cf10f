"""Shared input handling and exact aggregation for operators on tables of ``vec_id`` and ``embedding``.

- Rows whose vector is null, or contains a null, NaN or infinity, are dropped.
- Vectors shorter than the longest one, including empty vectors, are zero-padded.
- Components are quantised to an integer grid, so sums do not depend on row order or partitioning, and a task
  retried after executor loss produces the same result.
"""

import json
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    greatest,
    lit,
    size,
)

from fridaycast.sources.storage import Storage

EXACT_DECIMAL_TYPE = pa.decimal128(38, 0)


def filter_valid_vectors(embeddings: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Drop rows with invalid vectors and select ``vec_id``, ``embedding`` and ``passthrough_cols``."""
    # array_contains returns null if there is no match and the array contains a null, so those rows are dropped too.
    has_non_finite = [
        array_contains("embedding", lit(literal).cast("float"))
        for literal in ("nan", "inf", "-inf")
    ]
    is_valid = ~(has_non_finite[0] | has_non_finite[1] | has_non_finite[2])
    return embeddings.filter(is_valid).select("vec_id", "embedding", *passthrough_cols)


@dataclass(frozen=True)
class Grid:
    """Fixed-point quantiser for ``width``-dimensional vectors: maps each component c to floor(``scale`` * c)."""

    scale: int
    width: int

    @classmethod
    def covering(cls, vectors: DataFrame, scale: int, multiple: int = 1) -> "Grid":
        """Fit a grid to ``vectors``, rounding its width up to a positive multiple of ``multiple``.

        Raises ``ValueError`` if components are so large that a squared distance could exceed 63 bits.
        """
        row_max_abs = greatest(array_max("embedding"), -array_min("embedding"))
        max_length, max_abs = vectors.agg(
            F.max(size("embedding")), F.max(row_max_abs)
        ).first()
        grid = cls(scale, -(-(max_length or 1) // multiple) * multiple)
        grid._admit(max_length or 0, max_abs or 0)
        return grid

    def points(self, batch: pa.RecordBatch | pa.Table) -> np.ndarray:
        """Quantise a batch to an integer matrix, one row per vector. Raises ``ValueError`` if one exceeds the grid."""
        lengths, values = (
            kernel(batch["embedding"]).to_numpy()
            for kernel in (pc.list_value_length, pc.list_flatten)
        )
        self._admit(lengths.max(initial=0), float(np.abs(values).max(initial=0)))
        has_value = np.arange(self.width) < lengths[:, None]
        points = np.zeros(has_value.shape, np.int64)
        points[has_value] = np.floor(values.astype(np.float64) * self.scale)
        return points

    def _admit(self, max_length: int, max_abs: float) -> None:
        if max_length > self.width:
            raise ValueError(
                f"A vector of {max_length} components is too long for a model fitted to {self.width}"
            )
        if self.width * (2 * int(self.scale * max_abs) + 2) ** 2 >= 2**62:
            raise ValueError(
                f"Components up to {max_abs} are too large for a scale of {self.scale}; fit a smaller one"
            )


def save_model(
    spark: SparkSession, path: str, grid: Grid, **arrays: np.ndarray | int
) -> None:
    """Write a fitted model to a new JSON file at ``path``. Doubles and integers of any size are stored losslessly."""
    serialised = {
        name: {"shape": np.shape(array), "values": np.ravel(array).tolist()}
        for name, array in arrays.items()
    }
    Storage(spark).write_bytes(
        path, json.dumps({"grid": asdict(grid), "arrays": serialised}).encode()
    )


def load_model(spark: SparkSession, path: str, **dtypes: type) -> tuple:
    """Load a model file and return its grid, followed by the arrays named in ``dtypes``."""
    payload = json.loads(Storage(spark).read_bytes(path))
    if set(payload.get("arrays", ())) != set(dtypes):
        raise ValueError(f"{path} holds another kind of model")
    arrays = ((payload["arrays"][name], dtype) for name, dtype in dtypes.items())
    return Grid(**payload["grid"]), *(
        np.array(entry["values"], dtype).reshape(entry["shape"])
        for entry, dtype in arrays
    )


def exact_sum(
    vectors: DataFrame, grid: Grid, aggregate_batch: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Apply ``aggregate_batch`` to each quantised batch and return the element-wise sum as Python integers.

    Each task emits one array of partial sums, which Spark aggregates as decimals. Only the final sum is collected.
    """
    total = aggregate_batch(np.zeros((0, grid.width), np.int64)).astype(object)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.ravel(
            sum(aggregate_batch(grid.points(batch)).astype(object) for batch in batches)
        )
        indices = np.flatnonzero(sums)
        yield pa.record_batch(
            {
                "cell": indices,
                "value": pa.array(sums[indices].tolist(), EXACT_DECIMAL_TYPE),
            }
        )

    partial_sums = vectors.select("embedding").mapInArrow(
        sum_partition, "cell long, value decimal(38, 0)"
    )
    for index, value in partial_sums.groupBy("cell").sum("value").collect():
        total.flat[index] = int(value)
    return total
