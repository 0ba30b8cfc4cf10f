"""Job that rescales stored history after the feed back-adjusts its prices for a split or a dividend."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from fridaycast.defaults import HISTORY_START
from fridaycast.functions.names import quoted
from fridaycast.plans.audit import detect_adjustment_drift
from fridaycast.plans.workspace import Workspace
from fridaycast.reporting import report
from fridaycast.sources.stored import filter_dated_prices, forecast_columns
from fridaycast.sources.tables import StoredTable

TOLERANCE = 0.005
MIN_OVERLAP_WEEKS = 3

# Round deviations to this precision so floating-point error cannot affect the tolerance check.
RATIO_DECIMALS = 9

PLANNED, APPLIED = "planned", "applied"


def restate_basis(
    workspace: Workspace,
    bars: DataFrame,
    run_date: date,
    tolerance: float = TOLERANCE,
    min_overlap: int = MIN_OVERLAP_WEEKS,
) -> DataFrame:
    """Multiply each drifted ticker's closes, forecasts and actuals by the median ratio of feed to stored closes.

    Returns every stored ticker's ``factor`` and ``status``: "unchecked" if fewer than ``min_overlap`` weeks
    overlap, "restated" if the ratio differs from 1 by more than ``tolerance``, and "agrees" otherwise.

    The factors are persisted before either table changes, which makes retries idempotent: after an interrupted
    run, they are applied only to the tables that have not been rescaled yet.
    """
    factors_table = workspace.table("basis_factors")
    if factors_table.note() != PLANNED:
        factors_table.replace(
            _compute_adjustment_factors(
                workspace.prices.read(), bars, run_date, tolerance, min_overlap
            ),
            "basis",
            note=PLANNED,
        )
    factors = factors_table.read()
    factors_version = factors_table.folder()
    restated = factors.filter("status = 'restated'").select("ticker", "factor")
    report(restated, "Tickers restated to the feed's basis")
    report(
        factors.filter("status = 'unchecked'").select("ticker"),
        "Tickers with too few fed weeks to check",
    )

    if not restated.isEmpty():
        for table in (workspace.ledger, workspace.prices):
            if table.exists() and table.note() != factors_version:
                _rescale_table(table, restated, factors_version)
    factors_table.replace(factors, "basis", note=APPLIED)
    return factors


def _compute_adjustment_factors(
    prices: DataFrame,
    bars: DataFrame,
    run_date: date,
    tolerance: float,
    min_overlap: int,
) -> DataFrame:
    ratios = detect_adjustment_drift(
        prices, bars, run_date, start=HISTORY_START
    ).filter(col("n_weeks") >= min_overlap)
    has_drift = F.round(F.abs(col("median_ratio") - 1), RATIO_DECIMALS) > tolerance
    return (
        filter_dated_prices(prices)
        .select("ticker")
        .distinct()
        .join(ratios, "ticker", "left")
        .select(
            "ticker",
            when(has_drift, col("median_ratio")).otherwise(1.0).alias("factor"),
            when(has_drift, "restated")
            .when(~has_drift, "agrees")
            .otherwise("unchecked")
            .alias("status"),
        )
    )


def _rescale_table(
    table: StoredTable, factors: DataFrame, factors_version: str
) -> None:
    df = table.read()
    price_cols = [
        name
        for name in ("weekly_close", "actual", *forecast_columns(df))
        if name in df.columns
    ]
    scaled_cols = {
        name: col(quoted(name)) * coalesce("factor", lit(1.0)) for name in price_cols
    }
    rescaled_df = df.join(factors, "ticker", "left").withColumns(scaled_cols)
    table.replace(
        rescaled_df.select(*map(quoted, df.columns)), "rescaled", note=factors_version
    )
