"""Reducers that aggregate a group's values to a scalar, and distributed execution of user-defined Python reducers.

A *reducer* is the name of a built-in statistic, a :class:`Quantile`, an :class:`Aggregate`, a
:class:`MergeableReducer` or a plain function of all the values in a group. All reducers ignore nulls.
"""

import pickle
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    collect_list,
    count,
    count_distinct,
    product,
    sort_array,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    var_samp,
)

from fridaycast.session import get_target_parallelism


@dataclass(frozen=True)
class Quantile:
    """An exact, linearly interpolated quantile at probability ``share``. Supports groups of any size."""

    share: float

    def __post_init__(self):
        if not 0 <= self.share <= 1:
            raise ValueError(f"A quantile lies between 0 and 1, not at {self.share}")


@dataclass(frozen=True)
class Aggregate:
    """An expression over built-in Spark aggregate functions, such as ``lambda col: F.max(col) - F.min(col)``.

    ``empty`` is the result for an empty group; None means the result is undefined.
    """

    expression: Callable[[Column], Column]
    empty: float | None = None


class MergeableReducer(ABC):
    """A Python reducer that partially aggregates slices of a group, so no task has to hold an entire large group.

    Values and partial states are processed in order, so ``merge`` must be associative but need not be
    commutative. States consist of plain numbers, tuples or arrays.
    """

    empty: float | None = None

    @abstractmethod
    def partial(self, values: np.ndarray) -> Any:
        """Compute the partial state for a non-empty slice of consecutive values."""

    @abstractmethod
    def merge(self, left: Any, right: Any) -> Any:
        """Merge the partial states of two adjacent slices, where ``left`` precedes ``right``."""

    @abstractmethod
    def finish(self, state: Any) -> float | None:
        """Compute a group's final result from its merged state. None, NaN and infinity mean it is undefined."""


@dataclass(frozen=True)
class WholeGroupReducer(MergeableReducer):
    """Apply ``function`` to all of a group's values. One task must hold the entire group, at eight bytes per value."""

    function: Callable[[np.ndarray], float | None]

    def partial(self, values):
        return [values]

    def merge(self, left, right):
        return left + right

    def finish(self, state):
        return self.function(np.concatenate(state))


class Drawdown(MergeableReducer):
    """Compute the maximum drawdown (largest peak-to-trough decline). Also serves as a template for custom reducers."""

    def partial(self, values):
        return (
            float(values.max()),
            float(values.min()),
            float((np.maximum.accumulate(values) - values).max()),
        )

    def merge(self, left, right):
        (left_max, left_min, left_drawdown), (right_max, right_min, right_drawdown) = (
            left,
            right,
        )
        return (
            max(left_max, right_max),
            min(left_min, right_min),
            max(left_drawdown, right_drawdown, left_max - right_min),
        )

    def finish(self, state):
        return state[2]


def _dispersion_aggregate(agg_func: Callable[[Column], Column]) -> Aggregate:
    """Wrap ``agg_func`` to return exactly 0 for equal values, as merging partial aggregates can add rounding error."""
    return Aggregate(lambda col: agg_func(col) * (F.max(col) > F.min(col)).cast("int"))


STATISTICS = {
    "min": Aggregate(F.min),
    "max": Aggregate(F.max),
    "mean": Aggregate(avg),
    "median": Quantile(0.5),
    "std": _dispersion_aggregate(stddev_samp),
    "var": _dispersion_aggregate(var_samp),
    "sem": _dispersion_aggregate(
        lambda col: sqrt(try_divide(var_samp(col), count(col)))
    ),
    "sum": Aggregate(F.sum, empty=0),
    "prod": Aggregate(product, empty=1),
    "count": Aggregate(count, empty=0),
    "nunique": Aggregate(count_distinct, empty=0),
}

Reducer = (
    str | Quantile | Aggregate | MergeableReducer | Callable[[np.ndarray], float | None]
)


def reduce_in_python(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    reducers: Mapping[str, tuple[str, MergeableReducer]],
) -> DataFrame:
    """Aggregate ``df`` to one row per group. ``reducers`` maps each output column to an (input column, reducer) pair.

    Rows are range-partitioned evenly and sorted by ``keys`` and ``order_col``, so a large group is split into
    consecutive slices across tasks. Only the partial states are shuffled again, one per group per Arrow batch.
    """
    input_cols, reducer_instances = zip(*reducers.values())
    values_df = df.select(
        *keys,
        order_col,
        *(F.col(name).alias(f"_{index}") for index, name in enumerate(input_cols)),
    )
    # With a plain sort, Spark would coalesce partitions by size in bytes, which is a poor proxy for reducer cost.
    sorted_df = values_df.repartitionByRange(
        get_target_parallelism(df.sparkSession), *keys, order_col
    ).sortWithinPartitions(*keys, order_col)
    n_keys = len(keys)

    def compute_partial_states(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key_codes = [
                pc.dictionary_encode(key, null_encoding="encode").indices
                for key in batch.columns[:n_keys]
            ]
            start_offsets = np.flatnonzero(np.diff(key_codes, prepend=-1).any(axis=0))
            states = zip(
                *(
                    _iter_partial_states(*pair, start_offsets)
                    for pair in zip(reducer_instances, batch.columns[n_keys + 1 :])
                )
            )
            first_rows = batch.select(range(n_keys + 1)).take(start_offsets)
            yield first_rows.append_column(
                "states", pa.array(map(pickle.dumps, states), pa.binary())
            )

    @arrow_udf("array<double>")
    def finalize_groups(groups: pa.Array) -> pa.Array:
        states_by_reducer = (
            zip(*map(pickle.loads, slices)) for slices in groups.to_pylist()
        )
        return pa.array(
            [
                list(map(_merge_and_finalize, reducer_instances, states))
                for states in states_by_reducer
            ],
            pa.list_(pa.float64()),
        )

    partial_states_df = sorted_df.mapInArrow(
        compute_partial_states,
        sorted_df.select(*keys, order_col).schema.toNullable().add("states", "binary"),
    )
    sorted_states = sort_array(collect_list(struct(order_col, "states")))["states"]
    merged_df = (
        partial_states_df.groupBy(*keys)
        .agg(sorted_states.alias("states"))
        .select(*keys, finalize_groups("states").alias("results"))
    )
    return merged_df.select(
        *keys,
        *(F.col("results")[index].alias(name) for index, name in enumerate(reducers)),
    )


def _iter_partial_states(
    reducer: MergeableReducer, column: pa.Array, start_offsets: np.ndarray
) -> Iterator[list]:
    """Yield a single-element list with each slice's partial state, or an empty list if the slice is all null."""
    values = column.drop_null().to_numpy(zero_copy_only=False)
    bounds = np.flatnonzero(column.is_valid()).searchsorted(
        [*start_offsets, len(column)]
    )
    return (
        [reducer.partial(values[start:end])] if end > start else []
        for start, end in pairwise(bounds)
    )


def _merge_and_finalize(
    reducer: MergeableReducer, slices: Sequence[list]
) -> float | None:
    states = [state for slice_states in slices for state in slice_states]
    result = reducer.finish(reduce(reducer.merge, states)) if states else None
    return float(result) if result is not None and np.isfinite(result) else None
