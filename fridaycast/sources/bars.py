"""Normalize, filter and deduplicate price bars using exchange-local dates."""

from collections.abc import Sequence
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, upper

from fridaycast.functions.dates import local_date
from fridaycast.operators.columns import null_non_finite, require_columns
from fridaycast.operators.joins import lookup_join
from fridaycast.operators.latest import latest_per_key

BAR_COLUMNS = ("bar_id", "ticker", "bar_ts", "tz_name", "close_price")

# Order by timestamp, breaking ties by ID so that a correction sorts after the original bar.
BAR_ORDER = ("bar_ts", "bar_id")

ONE_DAY = timedelta(days=1)

Tickers = str | Sequence[str] | DataFrame


def to_ticker_df(spark: SparkSession, tickers: Tickers) -> DataFrame:
    """Convert a ticker, a sequence of tickers or a DataFrame to a DataFrame with only a ``ticker`` column."""
    if isinstance(tickers, DataFrame):
        return tickers.select("ticker")
    ticker_list = [tickers] if isinstance(tickers, str) else tickers
    return spark.createDataFrame([(ticker,) for ticker in ticker_list], "ticker string")


def filter_by_tickers(df: DataFrame, tickers: Tickers | None) -> DataFrame:
    """Filter ``df`` to exact matches of ``tickers``, or return all rows if ``tickers`` is None."""
    return (
        df
        if tickers is None
        else df.join(to_ticker_df(df.sparkSession, tickers), "ticker", "left_semi")
    )


def normalize_tickers(spark: SparkSession, tickers: Tickers) -> DataFrame:
    """Uppercase and deduplicate ``tickers`` to match the ticker format used for bars."""
    return (
        to_ticker_df(spark, tickers).select(upper("ticker").alias("ticker")).distinct()
    )


def localise_bars(bars: DataFrame) -> DataFrame:
    """Uppercase tickers, replace non-finite prices with null and add the exchange-local ``bar_date``."""
    require_columns(bars, BAR_COLUMNS, "price bars")
    return null_non_finite(bars).withColumns(
        {"ticker": upper("ticker"), "bar_date": local_date("bar_ts", "tz_name")}
    )


def scan_bars(
    bars: DataFrame,
    start: date | None = None,
    through: date | None = None,
    tickers: Tickers | None = None,
) -> DataFrame:
    """Return the localised bars for ``tickers`` with a local date between ``start`` and ``through``, inclusive.

    Bars with a null ticker or timestamp are dropped. Local time is within a day of UTC, so the raw timestamp
    filter, which supports predicate pushdown, is sufficient except for bars within a day of either bound.
    """
    filtered = localise_bars(bars).filter("ticker IS NOT NULL AND bar_ts IS NOT NULL")
    bar_ts = col("bar_ts")
    bar_date = col("bar_date")
    if start:
        start_ts = datetime.combine(start, time(), UTC)
        filtered = filtered.filter(
            (bar_ts >= start_ts - ONE_DAY)
            & ((bar_ts >= start_ts + ONE_DAY) | (bar_date >= start))
        )
    if through:
        end_ts = datetime.combine(through + ONE_DAY, time(), UTC)
        filtered = filtered.filter(
            (bar_ts < end_ts + ONE_DAY)
            & ((bar_ts < end_ts - ONE_DAY) | (bar_date <= through))
        )
    if tickers is not None:
        filtered = lookup_join(
            filtered,
            normalize_tickers(bars.sparkSession, tickers),
            ["ticker"],
            "bar_id",
            "inner",
        )
    return filtered


def apply_corrections(bars: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` from the latest record per ticker and timestamp, so aggregates do not double-count bars."""
    return latest_per_key(
        bars.select("ticker", "bar_date", *BAR_ORDER, *columns),
        ["ticker", "bar_ts"],
        ["bar_id"],
    )


def last_bar_per_day(bars: DataFrame) -> DataFrame:
    """Return the last bar per ticker and day, with that day's distinct bar count as ``n_bars``."""
    deduplicated = bars.select(
        "ticker", "bar_date", *BAR_ORDER, "close_price", "volume"
    ).distinct()
    return latest_per_key(
        deduplicated, ["ticker", "bar_date"], BAR_ORDER, n_bars=count("*")
    ).drop("bar_ts")
