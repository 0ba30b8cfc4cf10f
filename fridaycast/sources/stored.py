"""Cleaned views of the tables persisted by previous runs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, when

from fridaycast.defaults import MARKET_COLUMNS
from fridaycast.operators.columns import null_non_finite, require_columns
from fridaycast.operators.latest import latest_per_key

PRICE_COLUMNS = ("ticker", "week_end", "weekly_close")


def filter_dated_prices(df: DataFrame) -> DataFrame:
    """Return the stored weekly prices with a non-null date, including duplicates."""
    require_columns(df, PRICE_COLUMNS, "weekly prices")
    prices = df.selectExpr(
        "ticker", "date(week_end) AS week_end", "double(weekly_close) AS weekly_close"
    )
    return null_non_finite(prices.filter("week_end IS NOT NULL"))


def get_stored_weeks(df: DataFrame) -> DataFrame:
    """Return one row per ticker and stored week, including weeks with a null close."""
    return filter_dated_prices(df).distinct()


def get_price_series(df: DataFrame) -> DataFrame:
    """Return the forecaster input: one row per ticker and week with a non-null close. Gaps are not filled."""
    return filter_dated_prices(df).filter("weekly_close IS NOT NULL").distinct()


def get_market_weeks(df: DataFrame) -> DataFrame:
    """Return the stored market table, which has one row per week."""
    columns = ["week_end", *MARKET_COLUMNS]
    return null_non_finite(
        require_columns(df, columns, "market table").select(*columns)
    )


def forecast_columns(ledger: DataFrame) -> list[str]:
    """Return the ledger's ``NAME_pred`` column names, one per forecaster."""
    return [name for name in ledger.columns if name.endswith("_pred")]


def forecaster_names(ledger: DataFrame) -> list[str]:
    return [name.removesuffix("_pred") for name in forecast_columns(ledger)]


def filter_dated_entries(ledger: DataFrame) -> DataFrame:
    """Return the ledger rows with a non-null ``week_end``, including those superseded by a later run."""
    require_columns(ledger, ["ticker", "week_end", "actual"], "ledger")
    return null_non_finite(ledger.filter("week_end IS NOT NULL"))


def get_current_entries(ledger: DataFrame) -> DataFrame:
    """Return the latest ledger row for each ticker and week."""
    return latest_per_key(
        filter_dated_entries(ledger), ["ticker", "week_end"], ["entry_id"]
    )


def get_ledger_cutoffs(ledger: DataFrame) -> DataFrame:
    """Return each ledger ticker with ``cut_week``: its latest week with an actual, or null if there is none."""
    entries = null_non_finite(ledger.select("ticker", "week_end", "entry_id", "actual"))
    return get_last_settled_weeks(
        latest_per_key(entries, ["ticker", "week_end"], ["entry_id"])
    )


def get_last_settled_weeks(
    current_entries: DataFrame, **extra_aggs: Column
) -> DataFrame:
    """Like :func:`get_ledger_cutoffs`, but for an already deduplicated ledger. Also computes any ``extra_aggs``."""
    aggregates = {
        "cut_week": F.max(when(isnotnull("actual"), col("week_end")))
    } | extra_aggs
    return current_entries.groupBy("ticker").agg(
        *[aggregate.alias(name) for name, aggregate in aggregates.items()]
    )


def get_latest_pending(entries: DataFrame) -> DataFrame:
    """Return each ticker's latest row whose ``actual`` is still null."""
    return latest_per_key(
        entries.filter("actual IS NULL"), ["ticker"], ["week_end", "entry_id"]
    )
