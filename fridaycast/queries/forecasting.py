"""Queries that forecast each series, maintain the forecast ledger and evaluate accuracy."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, when

from fridaycast.defaults import FORECAST_COLUMNS, HISTORY_START, TRAINING_WEEKS
from fridaycast.forecasting import scores
from fridaycast.forecasting.auto import AutoSelect
from fridaycast.forecasting.backtest import (
    Forecaster,
    ExpressionForecaster,
    RefitForecaster,
    lag_actual,
    forecast_next_week,
    build_forecast_origins,
    walk_forward,
)
from fridaycast.forecasting.baselines import (
    LastValue,
    MovingAverage,
    SeasonalDifference,
)
from fridaycast.forecasting.ensemble import ensemble_forecast
from fridaycast.forecasting.evolution import evolve_models
from fridaycast.forecasting.horizons import backtest_horizons, scores_by_horizon
from fridaycast.forecasting.models import GeometricMean, HistoricalMean, LinearTrend
from fridaycast.forecasting.sarima import Sarima, forecast_ahead, usable_orders
from fridaycast.forecasting.sequence import SequenceModel, with_context
from fridaycast.operators.columns import drop_error_columns
from fridaycast.operators.splits import ratio_split
from fridaycast.plans.audit import find_ledger_mismatches
from fridaycast.plans.ledger import adopt_ledger, backlog, build_ledger, refresh_ledger
from fridaycast.plans.onboarding import onboard_tickers
from fridaycast.plans.orders import adopt_orders, refresh_orders, search_and_cache
from fridaycast.plans.prices import adopt_prices, weekly_closes
from fridaycast.plans.workspace import Workspace
from fridaycast.queries.common import LAST_FRIDAY, RUN_TIME, create_temp_workspace
from fridaycast.session import checkpoint
from fridaycast.sources.bars import scan_bars
from fridaycast.sources.landed import read_landed
from fridaycast.sources.stored import filter_dated_entries, get_price_series

HORIZON_WEEKS = 4


def ledger_build(spark: SparkSession, landing: str) -> DataFrame:
    """Build the initial ledger by backtesting all stored series with the three forecasters."""
    ledger = build_ledger(
        _create_workspace_with_orders(spark, landing),
        read_landed(spark, landing, "weekly_store"),
        RUN_TIME,
    )
    return ledger.drop("entry_id", "run_ts")


def ledger_refresh(spark: SparkSession, landing: str) -> DataFrame:
    """Return the ledger after its weekly refresh; ``is_new`` flags the inserted rows."""
    workspace = _create_workspace_with_orders(spark, landing)
    existing = read_landed(spark, landing, "forecast_ledger")
    adopt_ledger(workspace, existing)
    updated = refresh_ledger(
        workspace, read_landed(spark, landing, "weekly_store"), RUN_TIME
    )
    is_new = (
        col("entry_id")
        > filter_dated_entries(existing).select(F.max("entry_id")).scalar()
    )
    return updated.select(
        "ticker", "week_end", *FORECAST_COLUMNS, "actual", is_new.alias("is_new")
    )


def ticker_onboarding(spark: SparkSession, landing: str) -> DataFrame:
    """Return the ledger after onboarding all missing tickers. ``outcome`` is "kept", "loaded" or "backtested"."""
    workspace = _create_workspace_with_orders(spark, landing)
    existing = read_landed(spark, landing, "forecast_ledger")
    adopt_prices(workspace, read_landed(spark, landing, "weekly_store"))
    adopt_ledger(workspace, existing)
    updated = onboard_tickers(
        workspace, read_landed(spark, landing, "price_bars"), RUN_TIME
    )
    load_dates = (
        workspace.prices.read()
        .groupBy("ticker")
        .agg(F.max("run_date").alias("loaded_on"))
    )
    is_existing = (
        col("entry_id")
        <= filter_dated_entries(existing).select(F.max("entry_id")).scalar()
    )
    outcome = (
        when(is_existing, "kept")
        .when(isnotnull("loaded_on"), "loaded")
        .otherwise("backtested")
        .alias("outcome")
    )
    return updated.join(load_dates, "ticker", "left").select(
        "ticker", "week_end", *FORECAST_COLUMNS, "actual", outcome
    )


def ledger_backlog(spark: SparkSession, landing: str) -> DataFrame:
    """Count the weeks left to backtest for each ticker in the ledger."""
    return backlog(
        read_landed(spark, landing, "forecast_ledger"),
        read_landed(spark, landing, "weekly_store"),
    )


def training_and_test_weeks(spark: SparkSession, landing: str) -> DataFrame:
    """Apply a chronological 80/20 train/test split to each series."""
    return ratio_split(_read_price_series(spark, landing))


def context_windows(spark: SparkSession, landing: str) -> DataFrame:
    """Return the standardised context window passed to a sequence model for each week."""
    contexts = with_context(
        build_forecast_origins(_read_price_series(spark, landing))
    ).filter("position > 1")
    return contexts.drop("position", "actual")


def moving_average_backtest(spark: SparkSession, landing: str) -> DataFrame:
    """Backtest the moving average of the last five closes."""
    return _backtest(_read_price_series(spark, landing), MovingAverage())


def seasonal_difference_backtest(spark: SparkSession, landing: str) -> DataFrame:
    """Backtest the seasonal random walk with drift."""
    return _backtest(_read_price_series(spark, landing), SeasonalDifference())


def sequence_model_backtest(spark: SparkSession, landing: str) -> DataFrame:
    """Backtest the bundled sequence model."""
    return _backtest(_read_price_series(spark, landing), SequenceModel())


def auto_forecast_backtest(spark: SparkSession, landing: str) -> DataFrame:
    """Backtest automatic model selection, reporting the ``model`` selected each week."""
    backtest = walk_forward(
        _read_price_series(spark, landing),
        {"auto": AutoSelect()},
        col("position") > TRAINING_WEEKS,
    )
    return backtest.selectExpr(
        "ticker",
        "week_end",
        "auto_pred_model AS model",
        "auto_pred AS forecast",
        "actual",
    )


def sarima_backtest(spark: SparkSession, landing: str) -> DataFrame:
    """Backtest each ticker's cached SARIMA order on weeks that have an actual."""
    series = _read_price_series(spark, landing).join(
        usable_orders(read_landed(spark, landing, "order_cache")), "ticker"
    )
    return _backtest(
        series, Sarima(), (col("position") > TRAINING_WEEKS) & isnotnull("actual")
    )


def sarima_forecast(spark: SparkSession, landing: str) -> DataFrame:
    """Forecast the next four weeks using each ticker's cached SARIMA order."""
    return forecast_ahead(
        _read_price_series(spark, landing),
        read_landed(spark, landing, "order_cache"),
        HORIZON_WEEKS,
    )


def sarima_order_search(spark: SparkSession, landing: str) -> DataFrame:
    """Find the best SARIMA order for each series with enough history and write it to a new cache."""
    return search_and_cache(
        create_temp_workspace(spark), _read_price_series(spark, landing), TRAINING_WEEKS
    )


def order_cache_refresh(spark: SparkSession, landing: str) -> DataFrame:
    """Refresh the SARIMA order cache, searching only on cache misses."""
    return refresh_orders(
        _create_workspace_with_orders(spark, landing),
        read_landed(spark, landing, "weekly_store"),
    )


def custom_forecaster_backtest(spark: SparkSession, landing: str) -> DataFrame:
    """Backtest two plain Python models, refitting them every week."""
    forecasters = {
        "mean": RefitForecaster(HistoricalMean),
        "trend": RefitForecaster(LinearTrend),
    }
    backtest = walk_forward(_read_price_series(spark, landing), forecasters)
    return backtest.select("ticker", "week_end", "mean_pred", "trend_pred", "actual")


def forecaster_failure_isolation(spark: SparkSession, landing: str) -> DataFrame:
    """Run a backtest with a model that can fail. Errors are returned but not persisted to the ledger."""
    forecasters = {
        "average": MovingAverage(),
        "geometric": RefitForecaster(GeometricMean),
    }
    backtest = checkpoint(
        walk_forward(_read_price_series(spark, landing), forecasters).drop("position")
    )
    create_temp_workspace(spark).ledger.replace(drop_error_columns(backtest))
    failed = isnotnull("geometric_error").alias("geometric_failed")
    return backtest.select(
        "ticker",
        "week_end",
        "average_pred",
        "geometric_pred",
        failed,
        "geometric_error",
        "actual",
    )


def formula_failure_isolation(spark: SparkSession, landing: str) -> DataFrame:
    """Build a ledger with an unguarded expression that divides by zero after every unchanged close."""
    momentum = ExpressionForecaster(
        lambda _: lag_actual(1)
        + (lag_actual(1) - lag_actual(2)) ** 2 / (lag_actual(2) - lag_actual(3))
    )
    prices = read_landed(spark, landing, "weekly_store")
    forecasters = {"average": MovingAverage(), "momentum": momentum}
    return build_ledger(
        create_temp_workspace(spark), prices, RUN_TIME, forecasters=forecasters
    ).drop("entry_id", "run_ts")


def multi_step_backtest(spark: SparkSession, landing: str) -> DataFrame:
    """Backtest a fitted model and an unguarded expression one to four weeks ahead from every forecast origin."""
    growth = ExpressionForecaster(
        lambda horizon: lag_actual(1) * (lag_actual(1) / lag_actual(2)) ** horizon
    )
    forecasters = {"trend.v2": LinearTrend, "growth-rate": growth}
    return backtest_horizons(
        _read_price_series(spark, landing), forecasters, HORIZON_WEEKS
    ).drop("error")


def horizon_scores(spark: SparkSession, landing: str) -> DataFrame:
    """Compute error metrics by horizon for the forecasters in :func:`multi_step_backtest`."""
    return scores_by_horizon(multi_step_backtest(spark, landing))


def next_week_forecast(spark: SparkSession, landing: str) -> DataFrame:
    """Forecast the next week of each series with three baselines, without backtesting."""
    forecasters = {
        "last": LastValue(),
        "average": MovingAverage(),
        "seasonal": SeasonalDifference(),
    }
    return forecast_next_week(read_landed(spark, landing, "weekly_store"), forecasters)


def forecast_with_track_record(spark: SparkSession, landing: str) -> DataFrame:
    """Compute each ticker's moving-average forecast for next Friday and its backtest error from raw bars."""
    bars = scan_bars(
        read_landed(spark, landing, "price_bars"), HISTORY_START, LAST_FRIDAY
    )
    return scores.summarize_backtest(
        weekly_closes(bars.filter("close_price IS NOT NULL")), MovingAverage()
    )


def evolutionary_model_search(spark: SparkSession, landing: str) -> DataFrame:
    """Select a transform and model for each series by evolutionary search and forecast the next week."""
    return evolve_models(_read_price_series(spark, landing))


def multi_horizon_ensemble(spark: SparkSession, landing: str) -> DataFrame:
    """Forecast the next three periods of each economic series with an ensemble."""
    return ensemble_forecast(read_landed(spark, landing, "economic_panel"))


def forecaster_scores(spark: SparkSession, landing: str) -> DataFrame:
    """Score the ledger's forecasters against the naive last-value baseline."""
    return scores.overall_scores(read_landed(spark, landing, "forecast_ledger"))


def forecaster_stability(spark: SparkSession, landing: str) -> DataFrame:
    """Measure the variation in each forecaster's accuracy across years."""
    return scores.yearly_stability(read_landed(spark, landing, "forecast_ledger"))


def best_forecaster_per_ticker(spark: SparkSession, landing: str) -> DataFrame:
    """Return each ticker's most accurate forecaster and its pending forecast."""
    return scores.select_best_per_ticker(read_landed(spark, landing, "forecast_ledger"))


def forecast_error_quantiles(spark: SparkSession, landing: str) -> DataFrame:
    """Compute percentage error quantiles by forecaster and year."""
    return scores.error_quantiles(read_landed(spark, landing, "forecast_ledger"))


def forecast_direction_scores(spark: SparkSession, landing: str) -> DataFrame:
    """Compute each forecaster's directional accuracy."""
    return scores.direction_scores(read_landed(spark, landing, "forecast_ledger"))


def forecast_intervals(spark: SparkSession, landing: str) -> DataFrame:
    """Compute an 80% prediction interval for each pending forecast."""
    return scores.pending_intervals(read_landed(spark, landing, "forecast_ledger"))


def interval_calibration(spark: SparkSession, landing: str) -> DataFrame:
    """Measure the coverage and width of 80% prediction intervals estimated from earlier errors."""
    return scores.interval_coverage(read_landed(spark, landing, "forecast_ledger"))


def ledger_reconciliation(spark: SparkSession, landing: str) -> DataFrame:
    """Return the ledger rows whose actual does not match the stored close."""
    ledger, prices = (
        read_landed(spark, landing, name)
        for name in ("forecast_ledger", "weekly_store")
    )
    return find_ledger_mismatches(ledger, prices)


def _read_price_series(spark: SparkSession, landing: str) -> DataFrame:
    return get_price_series(read_landed(spark, landing, "weekly_store"))


def _backtest(
    series: DataFrame, forecaster: Forecaster, origin_filter: Column | None = None
) -> DataFrame:
    backtest = walk_forward(series, {"model": forecaster}, origin_filter)
    return backtest.selectExpr("ticker", "week_end", "model_pred AS forecast", "actual")


def _create_workspace_with_orders(spark: SparkSession, landing: str) -> Workspace:
    workspace = create_temp_workspace(spark)
    adopt_orders(workspace, read_landed(spark, landing, "order_cache"))
    return workspace
