"""Tests comparing distributed regressors with reference implementations on data with strong ticker effects."""

import weakref
from dataclasses import replace
from functools import partial

import numpy as np
import pandas as pd
import pytest

from fridaycast.session import checkpoint
from fridaycast.stacking import blocks
from fridaycast.stacking.encoding import Scaling
from fridaycast.stacking.training import Stack, TrainingSet


def get_regressor_name(regressor) -> str:
    return type(regressor).__name__


def make_examples(
    n: int, seed: int, tickers: str = "AAABBCDE", steps: int | None = None
) -> pd.DataFrame:
    """Generate examples with a constant feature, a feature collinear with the ticker, and large ticker effects."""
    rng = np.random.default_rng(seed)
    ticker = rng.choice(list(tickers), n)
    a, b = (
        rng.integers(steps, size=(2, n)).astype(float)
        if steps
        else rng.normal(size=(2, n))
    )
    ticker_code = np.array([ord(name) - 65.0 for name in ticker])
    actual = (
        50
        + 9 * a
        + 3 * b * b
        + 25 * (ticker == "B")
        - 20 * (ticker == "D")
        + rng.normal(size=n)
    )
    features = np.column_stack([a, b, np.full(n, 0.1), ticker_code])
    return pd.DataFrame(
        {
            "entry_id": rng.permutation(n),
            "ticker": ticker,
            "x": list(features),
            "actual": actual,
        }
    )


def to_spark_df(spark, pdf: pd.DataFrame):
    features = pd.DataFrame(np.vstack(pdf.x), pdf.index).add_prefix("f")
    return checkpoint(
        spark.createDataFrame(pdf.drop(columns="x").join(features)).coalesce(2)
    )


def fit_predict(
    spark,
    regressor,
    train_pdf: pd.DataFrame,
    test_pdf: pd.DataFrame,
    column: str = "prediction",
) -> np.ndarray:
    result = (
        Stack.fit(regressor, to_spark_df(spark, train_pdf))
        .predict(to_spark_df(spark, test_pdf))
        .toPandas()
    )
    return np.array(
        result.set_index("entry_id").loc[test_pdf.entry_id, column].tolist()
    )


def test_each_replica_has_all_rows_and_aggregates_only_assigned_keys(spark):
    df = to_spark_df(spark, make_examples(200, seed=0))
    with blocks.Blocks(
        TrainingSet.of(df, Scaling.fit(df)), min_rows=100, parts=3
    ) as train_blocks:
        row_counts = train_blocks.aggregate(
            lambda block: [
                len(block.ids) if key == block.lane else None for key in range(3)
            ]
        )
    assert train_blocks.lanes == 3 and row_counts == [200, 200, 200]


@pytest.mark.parametrize("large", [False, True])
def test_partial_results_are_merged_in_order_without_buffering(spark, large):
    def merge(partial_results):
        refs, values, max_live_refs = [], [], 0
        for partial_result in partial_results:
            refs.append(weakref.ref(partial_result))
            values.append(int(partial_result[0]))
            max_live_refs = max(max_live_refs, sum(ref() is not None for ref in refs))
        return values, max_live_refs

    df = to_spark_df(spark, make_examples(200, seed=0))
    with blocks.Blocks(
        TrainingSet.of(df, Scaling.fit(df)), min_rows=200, parts=6
    ) as train_blocks:
        merged = train_blocks.aggregate(
            lambda block: np.array([[block.lane], [10 * block.lane]]),
            merge,
            large=large,
        )
    assert merged == [([0, 1, 2, 3, 4, 5], 1), ([0, 10, 20, 30, 40, 50], 1)]


def add_sector(pdf: pd.DataFrame, sectors: list[str]) -> pd.DataFrame:
    sector = np.resize(sectors, len(pdf))
    return pdf.assign(sector=sector, actual=pdf.actual + 60 * (sector == "it's energy"))


def test_aggregate_recomputes_only_updates_since_last_checkpoint(spark):
    df = to_spark_df(spark, make_examples(50, seed=0))
    call_count = spark.sparkContext.accumulator(0)

    def increment_state(block):
        call_count.add(1)
        return block.state.sum(axis=0, keepdims=True) + 1

    with blocks.Blocks(TrainingSet.of(df, Scaling.fit(df))) as train_blocks:
        for step in range(1, 13):
            train_blocks.update(increment_state)
            calls_before = call_count.value
            assert train_blocks.aggregate(lambda block: [block.state.mean()]) == [step]
            assert (
                call_count.value - calls_before == step % blocks.UPDATES_PER_CHECKPOINT
            )
