"""Reconciliation of the stored tables against each other and against the feed.

Refreshes never reprocess a stored week. If the feed later adjusts its history for a split or a dividend, or
corrects a bar, the price store and the ledger retain the stale values.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, median, when

from fridaycast.functions.dates import friday_before
from fridaycast.plans.prices import last_closes
from fridaycast.sources.bars import scan_bars
from fridaycast.sources.stored import get_current_entries, get_price_series

TOLERANCE = 0.001


def detect_adjustment_drift(
    prices: DataFrame,
    bars: DataFrame,
    run_date: date,
    tolerance: float = TOLERANCE,
    start: date | None = None,
) -> DataFrame:
    """Compute each ticker's median ratio of feed closes to stored closes, over weeks where both are positive.

    ``needs_reload`` flags tickers whose adjustment bases differ, where a refresh would introduce a false price jump.
    """
    feed_closes = last_closes(
        scan_bars(bars, start, friday_before(run_date))
    ).withColumnRenamed("weekly_close", "fed")
    joined_df = (
        get_price_series(prices)
        .join(feed_closes, ["ticker", "week_end"])
        .filter("weekly_close > 0 AND fed > 0")
    )
    ratios = joined_df.groupBy("ticker").agg(
        count("*").alias("n_weeks"),
        median(col("fed") / col("weekly_close")).alias("median_ratio"),
    )
    return ratios.withColumn("needs_reload", F.abs(col("median_ratio") - 1) > tolerance)


def find_ledger_mismatches(
    ledger: DataFrame, prices: DataFrame, tolerance: float = TOLERANCE
) -> DataFrame:
    """Return the current ledger rows whose actual does not match the stored close for that week.

    ``issue`` is "differs", "no_close" for an actual without a stored close, or "unsettled" for the reverse.
    """
    entries = get_current_entries(ledger).select("ticker", "week_end", "actual")
    actual = col("actual")
    close = col("weekly_close")
    issue = (
        when(F.abs(actual - close) > tolerance * F.abs(close), "differs")
        .when(actual.isNotNull() & close.isNull(), "no_close")
        .when(actual.isNull() & close.isNotNull(), "unsettled")
    )
    joined_df = entries.join(get_price_series(prices), ["ticker", "week_end"], "left")
    return joined_df.withColumn("issue", issue).filter("issue IS NOT NULL")
