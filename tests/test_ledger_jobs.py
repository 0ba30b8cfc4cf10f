from datetime import UTC, datetime

import numpy as np
import pytest

from fridaycast.defaults import FORECAST_COLUMNS
from fridaycast.plans.onboarding import onboard_tickers
from fridaycast.queries import forecasting
from fridaycast.queries.forecasting_sql import MOVING_AVERAGE_BACKTEST
from fridaycast.queries.prices_sql import WEEKLY_CLOSES
from fridaycast.queries.streaming_sql import CONTINUED_LEDGER
from fridaycast.sources.landed import read_landed
from fridaycast.sources.stored import get_current_entries
from tests.helpers import rows_of, table
from tests.plain_sql import assert_same_rows, run_sql

FIRST_RUN = datetime(2024, 1, 6, 9, tzinfo=UTC)
SECOND_RUN = datetime(2024, 2, 3, 9, tzinfo=UTC)


def test_onboarding_adds_only_missing_tickers(spark, landing):
    result = forecasting.ticker_onboarding(spark, landing)
    existing_df = get_current_entries(
        read_landed(spark, landing, "forecast_ledger")
    ).select(result.drop("outcome").columns)
    assert rows_of(result.where("outcome = 'kept'").drop("outcome")) == rows_of(
        existing_df
    )

    new_rows_sql = f"""
        WITH stored_before AS (FROM weekly_store WHERE week_end IS NOT NULL),
        weekly_store AS (FROM stored_before UNION ALL FROM ({WEEKLY_CLOSES}) ANTI JOIN stored_before USING (ticker))
        SELECT ticker, week_end, actual,
            IF(ticker IN (SELECT ticker FROM stored_before), 'backtested', 'loaded') AS outcome
        FROM ({MOVING_AVERAGE_BACKTEST}) ANTI JOIN (FROM forecast_ledger WHERE week_end IS NOT NULL) USING (ticker)
    """
    assert_same_rows(
        result.where("outcome != 'kept'").drop(*FORECAST_COLUMNS).toArrow(),
        run_sql(new_rows_sql, landing),
    )


def test_refresh_adds_weeks_after_each_cutoff_and_preserves_other_entries(
    spark, odd_landing, caplog
):
    after_df = forecasting.ledger_refresh(spark, odd_landing)
    added_df = after_df.where("is_new").select("ticker", "week_end", "actual")
    assert_same_rows(
        added_df.toArrow(),
        run_sql(CONTINUED_LEDGER, odd_landing).drop_columns("forecast"),
    )

    before_df = get_current_entries(
        read_landed(spark, odd_landing, "forecast_ledger")
    ).drop("entry_id", "run_ts")
    dropped_df = before_df.exceptAll(after_df.where("NOT is_new").drop("is_new"))
    assert rows_of(dropped_df.select("ticker", "actual")) == [
        ("AAA", None),
        ("VOD.L", None),
    ]
    assert 'NOPRICE no_prices, QU"O,TE no_actual, UNDATED no_actual' in caplog.text


def test_initial_ledger_is_complete_and_comparable_to_naive_baseline(spark, landing):
    ledger_df = forecasting.ledger_build(spark, landing)
    expected = run_sql(MOVING_AVERAGE_BACKTEST, landing).drop_columns("forecast")
    assert_same_rows(ledger_df.drop(*FORECAST_COLUMNS).toArrow(), expected)

    observed_pdf = ledger_df.where("actual IS NOT NULL").orderBy("week_end").toPandas()
    naive_error = (
        (observed_pdf.groupby("ticker").actual.shift() / observed_pdf.actual - 1)
        .abs()
        .median()
    )
    for column in FORECAST_COLUMNS:
        assert observed_pdf[column].isna().mean() <= 0.05
        assert (
            observed_pdf[column] / observed_pdf.actual - 1
        ).abs().median() <= 2 * naive_error
