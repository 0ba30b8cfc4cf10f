import json
from math import ceil, floor

import numpy as np
import pytest
from pyspark.sql.functions import col
from fridaycast.forecasting.backtest import RefitForecaster, walk_forward
from fridaycast.forecasting.baselines import LastValue
from fridaycast.forecasting.evolution import evolve_models
from fridaycast.forecasting.models import HistoricalMean
from fridaycast.queries import forecasting
from fridaycast.queries.forecasting_sql import SORTED_PERCENTAGE_ERRORS
from fridaycast.sources.landed import read_landed
from fridaycast.sources.stored import get_price_series
from tests.helpers import nth_friday, random_walk, rows_of, make_weekly_store
from tests.plain_sql import run_sql


def test_model_failure_does_not_affect_other_predictions(spark):
    class FaultyModel:
        def fit(self, history):
            self.weeks = len(history)
            history[:] = 0

        def predict(self):
            return {2: float("nan"), 3: "text"}.get(self.weeks, 1 / (self.weeks - 1))

    forecasters = {
        "bad": RefitForecaster(FaultyModel),
        "mean": RefitForecaster(HistoricalMean),
    }
    result = (
        walk_forward(
            make_weekly_store(spark, A=[2.0] * 5), forecasters, col("position") > 1
        )
        .orderBy("position")
        .collect()
    )
    assert [row.bad_pred for row in result] == [None, None, None, 1 / 3, 1 / 4]
    assert [bool(row.bad_error) for row in result] == [True, True, True, False, False]
    assert {row.mean_pred for row in result} == {2.0}


def make_identity_onnx() -> bytes:
    """Return a hand-encoded protobuf for an ONNX identity model."""

    def encode_field(number: int, *parts: bytes) -> bytes:
        return bytes([number << 3 | 2, sum(map(len, parts))]) + b"".join(parts)

    float_tensor = encode_field(2, encode_field(1, b"\x08\x01"))
    node = encode_field(
        1, encode_field(1, b"x"), encode_field(2, b"y"), encode_field(4, b"Identity")
    )
    graph_io = encode_field(11, encode_field(1, b"x"), float_tensor), encode_field(
        12, encode_field(1, b"y"), float_tensor
    )
    return (
        b"\x08\x08"
        + encode_field(7, node, encode_field(2, b"g"), *graph_io)
        + encode_field(8, b"\x10\x0d")
    )


def test_sarima_backtest_with_cached_orders_is_comparable_to_naive_baseline(
    spark, larger_landing
):
    result = (
        forecasting.sarima_backtest(spark, larger_landing)
        .toPandas()
        .sort_values(["ticker", "week_end"])
    )
    prev_close = result.groupby("ticker").actual.shift()
    assert result.forecast.isna().mean() <= 0.05
    assert (result.forecast / result.actual - 1).abs().median() <= 2 * (
        prev_close / result.actual - 1
    ).abs().median()


def test_fitted_seasonal_random_walk_matches_closed_form(spark, odd_landing):
    closed_form_df = forecasting.seasonal_difference_backtest(spark, odd_landing).where(
        "ticker = 'AAA'"
    )
    forecast_df = forecasting.sarima_forecast(spark, odd_landing)
    fitted_df = forecasting.sarima_backtest(spark, odd_landing).unionByName(
        forecast_df.where("horizon = 1"), True
    )
    expected = dict(closed_form_df.select("week_end", "forecast").collect())
    assert dict(fitted_df.select("week_end", "forecast").collect()) == pytest.approx(
        expected, rel=1e-9
    )
    assert rows_of(forecast_df.select("ticker", "horizon")) == [
        ("AAA", horizon) for horizon in (1, 2, 3, 4)
    ]


def test_evolution_finds_exact_models_and_never_underperforms_naive_baseline(spark):
    random_walks = {f"WALK{seed}": random_walk(80, seed) for seed in range(5)}
    linear_trends = {
        f"LINE{seed}": [-30.0 + 2 * week for week in range(80)] for seed in range(5)
    }
    series_df = make_weekly_store(
        spark, SHORT=[1.0, 3.0], **random_walks, **linear_trends
    )
    result = {row.ticker: row for row in evolve_models(series_df).collect()}

    for ticker, closes in random_walks.items():
        assert (
            result[ticker].validation_mae <= np.abs(np.diff(closes[-4:])).mean() + 1e-6
        )
    for ticker in linear_trends:
        assert (result[ticker].validation_mae, result[ticker].forecast) == (
            0,
            pytest.approx(130),
        )
    assert result["SHORT"][2:] == ("level", "mean", 5, None, 2.0)
    assert rows_of(evolve_models(series_df.repartition(3))) == sorted(
        map(tuple, result.values()), key=repr
    )


def test_evolved_models_are_comparable_to_naive_baseline_on_holdout_week(
    spark, larger_landing
):
    series_df = get_price_series(read_landed(spark, larger_landing, "weekly_store"))
    holdout_df = walk_forward(
        series_df, {"last": LastValue()}, col("week_end") == nth_friday(250)
    )
    evolved_df = evolve_models(series_df.where(col("week_end") < nth_friday(250)))
    result = evolved_df.join(holdout_df, ["ticker", "week_end"]).toPandas()
    evolved_error, naive_error = (
        (result[name] / result.actual - 1).abs().median()
        for name in ("forecast", "last_pred")
    )
    assert len(result) > 50 and evolved_error <= 2 * naive_error


def test_evolution_forecasts_all_edge_case_series(spark, odd_landing):
    result = forecasting.evolutionary_model_search(spark, odd_landing).toPandas()
    series_df = get_price_series(read_landed(spark, odd_landing, "weekly_store"))
    assert (
        len(result) == series_df.select("ticker").distinct().count()
        and np.isfinite(result.forecast).all()
    )


def test_error_quantiles_are_within_rank_tolerance(spark, larger_landing):
    exact = (
        run_sql(SORTED_PERCENTAGE_ERRORS, larger_landing)
        .to_pandas()
        .set_index(["forecaster", "ledger_year"])
    )
    result = forecasting.forecast_error_quantiles(spark, larger_landing).collect()
    assert len(result) == len(exact)
    for row in result:
        errors = exact.errors[row.forecaster, row.ledger_year]
        assert row.n_rows == len(errors)
        for q, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            min_rank = max(floor((q - 0.002) * len(errors)), 1)
            max_rank = ceil((q + 0.002) * len(errors))
            assert errors[min_rank - 1] <= value <= errors[max_rank - 1]
