"""Job that adds new tickers to an existing workspace, since refreshes only update stored tickers."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from fridaycast.defaults import HISTORY_START
from fridaycast.functions.dates import friday_before
from fridaycast.plans.ledger import Forecasters, build_ledger, current_ledger
from fridaycast.plans.prices import weekly_closes
from fridaycast.plans.workspace import Workspace
from fridaycast.reporting import report
from fridaycast.session import checkpoint
from fridaycast.sources.bars import (
    Tickers,
    filter_by_tickers,
    normalize_tickers,
    scan_bars,
)
from fridaycast.sources.stored import filter_dated_prices


def onboard_tickers(
    workspace: Workspace,
    bars: DataFrame,
    run_time: datetime,
    start: date = HISTORY_START,
    tickers: Tickers | None = None,
    forecasters: Forecasters | None = None,
) -> DataFrame:
    """Backfill the ``tickers`` (default: all) that have no stored prices, and backtest those with no ledger entries.

    Existing series and ledger entries are left unchanged, and the full ledger is returned. Each step processes only
    missing data, so an interrupted run can be resumed by rerunning it.
    """
    run_date = run_time.date()
    closes = weekly_closes(scan_bars(bars, start, friday_before(run_date), tickers))
    new_closes = closes.join(
        _distinct_tickers(filter_dated_prices(workspace.prices.read())),
        "ticker",
        "left_anti",
    )
    workspace.prices.append(
        new_closes.withColumn("run_date", lit(run_date)), unless_empty=True
    )

    prices = workspace.prices.read()
    ledger = current_ledger(workspace)
    priced_tickers = _distinct_tickers(
        filter_dated_prices(prices).filter("weekly_close IS NOT NULL")
    )
    if tickers is not None:
        tickers = normalize_tickers(workspace.spark, tickers)
        report(
            tickers.join(priced_tickers, "ticker", "left_anti"),
            "Requested tickers without prices",
        )
    tickers_to_backtest = checkpoint(
        filter_by_tickers(priced_tickers, tickers).join(
            _distinct_tickers(ledger), "ticker", "left_anti"
        )
    )
    if tickers_to_backtest.isEmpty():
        return ledger
    return build_ledger(
        workspace, prices, run_time, tickers_to_backtest, forecasters=forecasters
    )


def _distinct_tickers(df: DataFrame) -> DataFrame:
    return df.select("ticker").distinct()
