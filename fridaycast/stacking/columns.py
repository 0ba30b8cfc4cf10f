"""Columnar, dictionary-encoded storage for a block's numeric inputs and categorical levels.

Inputs joined from a smaller table, such as weekly market data, have few distinct combinations, or *patterns*.
Patterns are detected from the values, and these inputs are processed once per pattern rather than once per row.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd

# Dictionary encoding is only worthwhile if each pattern covers several rows. Pattern ids must fit in 16 bits.
ROWS_PER_PATTERN = 8
MAX_PATTERNS = 16_384

# Rows processed per chunk, so that the working set fits in the CPU cache regardless of block size.
CHUNK_ROWS = 16_384


class Columns(NamedTuple):
    """Input columns concatenated in ``values`` at offsets ``starts``: per pattern if ``patterned``, otherwise per row.

    ``patterns`` holds each row's pattern id. For each categorical feature, ``places`` holds each row's index into the
    sorted level ``codes``. ``scattered`` flags the codes that may also occur in other blocks.
    """

    values: np.ndarray
    starts: np.ndarray
    patterned: np.ndarray
    patterns: np.ndarray
    codes: np.ndarray
    scattered: np.ndarray
    places: np.ndarray

    @classmethod
    def of(
        cls, inputs: np.ndarray, levels: np.ndarray, cross_block_mask: np.ndarray
    ) -> "Columns":
        max_patterns = min(MAX_PATTERNS, len(inputs) // ROWS_PER_PATTERN)
        pattern_ids = np.zeros(len(inputs), np.intp)
        encoded_mask = np.zeros(inputs.shape[1], bool)
        for cardinality, index in sorted(
            (len(pd.unique(column)), index) for index, column in enumerate(inputs.T)
        ):
            if cardinality > max_patterns:
                break
            candidate_ids, uniques = pd.factorize(
                pattern_ids * cardinality
                + pd.factorize(inputs[:, index], use_na_sentinel=False)[0]
            )
            if len(uniques) <= max_patterns:
                pattern_ids, encoded_mask[index] = candidate_ids, True
        first_rows = np.unique(pattern_ids, return_index=True)[1]
        values = [
            column[first_rows] if is_encoded else column
            for column, is_encoded in zip(inputs.T, encoded_mask)
        ]

        codes, first_indices, code_indices = np.unique(
            levels.T.ravel(), return_index=True, return_inverse=True
        )
        code_indices = code_indices.reshape(levels.T.shape).astype(
            np.min_scalar_type(len(codes))
        )
        numeric_fields = (
            np.concatenate(values),
            np.cumsum([0, *map(len, values)]),
            encoded_mask,
            pattern_ids.astype(np.uint16),
        )
        return cls(
            *numeric_fields,
            codes,
            cross_block_mask.T.ravel()[first_indices],
            code_indices,
        )

    def column(self, index: int) -> np.ndarray:
        return self.values[self.starts[index] : self.starts[index + 1]]

    def inputs(self, rows: slice | np.ndarray = slice(None)) -> np.ndarray:
        """Return the numeric inputs of ``rows`` as a matrix."""
        pattern_ids = self.patterns[rows].astype(np.intp)
        matrix = np.empty((len(self.patterned), len(pattern_ids)))
        for index, is_encoded in enumerate(self.patterned):
            matrix[index] = self.column(index)[pattern_ids if is_encoded else rows]
        return matrix.T

    def levels(self, rows: slice | np.ndarray = slice(None)) -> np.ndarray:
        """Return the level codes of ``rows`` as a matrix."""
        return self.codes.take(self.places[:, rows]).T

    def only(self, rows: np.ndarray) -> "Columns":
        """Return a copy restricted to ``rows``, with the same patterns and codes."""
        selected = [
            take_chunk(self.column(index), None if is_encoded else rows)
            for index, is_encoded in enumerate(self.patterned)
        ]
        values = np.concatenate(selected)
        offsets = np.cumsum([0, *map(len, selected)])
        pattern_ids = self.patterns[rows]
        code_indices = self.places.take(rows, axis=1)
        return self._replace(
            values=values, starts=offsets, patterns=pattern_ids, places=code_indices
        )

    def places_of(self, codes: np.ndarray) -> np.ndarray:
        """Return the dictionary indices of ``codes``. Codes absent from the block map to an unused index."""
        indices = self.codes.searchsorted(codes)
        return np.where(
            self.codes.take(indices, mode="clip") == codes, indices, len(self.codes)
        ).astype(self.places.dtype)


def take_chunk(
    column: np.ndarray, rows: np.ndarray | None, chunk: slice = slice(None)
) -> np.ndarray:
    """Return the values at ``rows[chunk]``. If ``rows`` is None, slice the column directly without copying."""
    return column[chunk] if rows is None else take_clipped(column, rows[chunk])


def take_clipped(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return ``values[indices]`` with clipped indices, which takes a third of the time of bounds checking."""
    return values.take(indices, mode="clip")


def iter_chunk_slices(n_rows: int, chunk_size: int = CHUNK_ROWS) -> Iterator[slice]:
    return (slice(start, start + chunk_size) for start in range(0, n_rows, chunk_size))
