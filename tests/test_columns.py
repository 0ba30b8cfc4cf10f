"""Check that columnar blocks produce the same results as row-oriented data at lower cost."""

import tracemalloc

import numpy as np
import pandas as pd
import pytest
from fridaycast.stacking.columns import Columns
from fridaycast.stacking.levels import NO_LEVEL


def make_weekly_rows(
    n_rows: int, n_tickers: int = 30
) -> tuple[np.ndarray, np.ndarray, Columns]:
    """Generate rows with five features: the first and last vary per row, and the middle three depend only on the week."""
    rng = np.random.default_rng(0)
    market_features = rng.random((40, 3))[rng.integers(40, size=n_rows)]
    features = np.column_stack(
        [rng.random(n_rows), market_features, rng.random(n_rows)]
    )
    levels = np.column_stack(
        [
            2 * rng.integers(n_tickers, size=n_rows) + 1,
            rng.choice([NO_LEVEL, -1, -3], n_rows),
        ]
    )
    return features, levels, Columns.of(features, levels, np.zeros(levels.shape, bool))


def test_repeated_feature_groups_are_stored_once():
    features, levels, columns = make_weekly_rows(2_000)
    assert len(columns.values) == 2 * 2_000 + 3 * 40
    np.testing.assert_array_equal(columns.inputs(), features)
    np.testing.assert_array_equal(columns.levels(), levels)
