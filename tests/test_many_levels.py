"""Tests for linear models with nested or crossed high-cardinality categorical features."""

import re
from functools import partial

import numpy as np
import pandas as pd
import pytest
from fridaycast.session import checkpoint
from fridaycast.stacking import blocks


def add_categorical_columns(
    pdf: pd.DataFrame, seed: int, **cardinalities: int
) -> pd.DataFrame:
    """Add string columns with the given cardinalities, a per-level effect on the target, and 10% nulls."""
    rng = np.random.default_rng(seed)
    for name, cardinality in cardinalities.items():
        levels = rng.integers(cardinality, size=len(pdf))
        values = [
            None if i % 10 == len(name) else f"l'{level}"
            for i, level in enumerate(levels)
        ]
        pdf = pdf.assign(
            **{name: values}, actual=pdf.actual + 8 * np.sin(levels * cardinality)
        )
    return pdf


def add_ticker_seasons(
    pdf: pd.DataFrame, seed: int, **cardinalities: int
) -> pd.DataFrame:
    pdf = add_categorical_columns(pdf, seed, season=12, **cardinalities)
    return pdf.assign(
        season=[
            season and f"{ticker}/{season}"
            for ticker, season in zip(pdf.ticker, pdf.season)
        ]
    )


def get_shuffle_columns(df, capsys) -> list[str]:
    """Return the input columns of each shuffle in the physical plan."""
    df.explain("formatted")
    return re.findall(
        r"^\(\d+\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out, re.MULTILINE
    )


@pytest.mark.parametrize("shard_rows, shards", [(30, None), (10, 3)])
def test_assigns_shard_counts_to_large_tickers_without_shuffle(
    spark, monkeypatch, capsys, shard_rows, shards
):
    monkeypatch.setattr(blocks, "SHARD_ROWS", shard_rows)
    result = blocks.with_shard_counts(
        spark.range(35).selectExpr("id AS entry_id", "IF(id < 30, 'A', 'B') AS ticker")
    )
    assert get_shuffle_columns(result, capsys) == []
    assert {(row.ticker, row.shards) for row in result.collect()} == {
        ("A", shards),
        ("B", None),
    }
