"""Check that every query expressible in SQL returns the same rows as its reference SQL."""

import pytest

from fridaycast.queries import (
    company,
    company_sql,
    forecasting,
    forecasting_sql,
    market,
    market_sql,
    prices,
    prices_sql,
    stacking,
    stacking_sql,
)
from tests.plain_sql import assert_same_rows, run_sql

REFERENCE_SQL = {
    prices.weekly_prices_load: prices_sql.WEEKLY_CLOSES,
    prices.weekly_prices_refresh: prices_sql.REFRESHED_PRICES,
    prices.price_save_modes: prices_sql.STORE_BY_SAVE_MODE,
    prices.series_upsert: prices_sql.RESTATED_PRICES,
    prices.scheduled_refresh_replay: prices_sql.WEEKS_GAINED_BY_SATURDAY_RUNS,
    prices.filed_refresh_replay: prices_sql.WEEKS_GAINED_BY_SATURDAY_RUNS,
    prices.price_history_scan: prices_sql.BARS_OF_STORED_TICKERS,
    prices.daily_closes: prices_sql.LAST_BAR_PER_DAY,
    prices.weekly_aggregates: prices_sql.WEEKLY_STATISTICS,
    prices.custom_reducer_resample: prices_sql.WEEKLY_SPREADS_AND_DRAWDOWNS,
    prices.weekly_mean_sunday: prices_sql.SUNDAY_MEANS,
    prices.weekly_last_wide: prices_sql.LAST_VALUES_PER_WEEK,
    prices.series_gap_fill: prices_sql.REPAIRED_SERIES,
    prices.series_freshness: prices_sql.FRESHNESS,
    prices.bars_after_mark: prices_sql.BARS_AFTER_MARK,
    prices.price_adjustment_drift: prices_sql.ADJUSTMENT_DRIFT,
    prices.price_basis_restatement: prices_sql.RESCALED_TO_FEED_BASIS,
    prices.run_calendar: prices_sql.RUN_CALENDAR,
    market.market_table_load: market_sql.MARKET_TABLE,
    market.market_table_refresh: market_sql.REFRESHED_MARKET_TABLE,
    market.index_alignment: market_sql.ALIGNED_INDEXES,
    market.index_quotes_flatten: market_sql.FLAT_INDEX_QUOTES,
    market.panel_weekly_alignment: market_sql.ALIGNED_PANEL,
    market.prices_with_market: market_sql.PRICES_WITH_MARKET,
    market.custom_feed_refresh: market_sql.REFRESHED_FEED,
    market.panel_series_profile: market_sql.SERIES_PROFILES,
    company.dividends_table: company_sql.DIVIDENDS,
    company.news_table: company_sql.NEWS_STORIES,
    company.recommendations_table: company_sql.GRADE_CHANGES,
    company.fundamentals_table: company_sql.LATEST_FUNDAMENTALS,
    company.weekly_company_signals: company_sql.WEEKLY_SIGNALS,
    forecasting.ledger_backlog: forecasting_sql.LEDGER_BACKLOG,
    forecasting.training_and_test_weeks: forecasting_sql.TRAINING_AND_TEST_WEEKS,
    forecasting.context_windows: forecasting_sql.CONTEXT_WINDOWS,
    forecasting.moving_average_backtest: forecasting_sql.MOVING_AVERAGE_BACKTEST,
    forecasting.seasonal_difference_backtest: forecasting_sql.SEASONAL_DIFFERENCE_BACKTEST,
    forecasting.sequence_model_backtest: forecasting_sql.SEQUENCE_MODEL_BACKTEST,
    forecasting.auto_forecast_backtest: forecasting_sql.AUTO_SELECT_BACKTEST,
    forecasting.custom_forecaster_backtest: forecasting_sql.MEAN_AND_TREND_BACKTEST,
    forecasting.forecaster_failure_isolation: forecasting_sql.GEOMETRIC_MEAN_BACKTEST,
    forecasting.formula_failure_isolation: forecasting_sql.MOMENTUM_LEDGER,
    forecasting.multi_step_backtest: forecasting_sql.FORECASTS_FOUR_WEEKS_AHEAD,
    forecasting.next_week_forecast: forecasting_sql.NEXT_WEEK_BASELINES,
    forecasting.forecast_with_track_record: forecasting_sql.TRACK_RECORDS,
    forecasting.multi_horizon_ensemble: forecasting_sql.ENSEMBLE_FORECASTS,
    forecasting.forecaster_scores: forecasting_sql.FORECASTER_SCORES,
    forecasting.forecaster_stability: forecasting_sql.FORECASTER_STABILITY,
    forecasting.best_forecaster_per_ticker: forecasting_sql.BEST_FORECASTERS,
    forecasting.forecast_direction_scores: forecasting_sql.DIRECTION_SCORES,
    forecasting.forecast_intervals: forecasting_sql.PENDING_INTERVALS,
    forecasting.interval_calibration: forecasting_sql.INTERVAL_COVERAGE,
    forecasting.ledger_reconciliation: forecasting_sql.LEDGER_MISMATCHES,
    stacking.feature_table_build: stacking_sql.FEATURE_TABLE,
    stacking.labelled_split: stacking_sql.LABELLED_ROWS,
    stacking.feature_scaling: stacking_sql.FEATURE_SCALING,
    stacking.design_matrix: stacking_sql.DESIGN_ROWS,
}


@pytest.mark.parametrize("tables", ["landing", "odd_landing"])
@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(query, result, folder):
    assert_same_rows(result, run_sql(REFERENCE_SQL[query], folder))
