"""Queries on indexes, macro series and the economic panel."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from fridaycast.defaults import HISTORY_START, INDEX_COLUMNS
from fridaycast.operators.align import align_to_shared_weeks, merge_and_fill, to_wide
from fridaycast.operators.profile import profile_series
from fridaycast.operators.resample import resample_weekly
from fridaycast.plans.feeds import Feed, refresh_feed, save_feed
from fridaycast.plans.market import adopt_market, load_market, refresh_market
from fridaycast.queries.common import RUN_DATE, YEAR_START, create_temp_workspace
from fridaycast.sources.landed import read_landed
from fridaycast.sources.observations import (
    OBSERVATION_ORDER,
    current_observations,
    flat_index_quotes,
    scan_indexes,
    usable_observations,
)
from fridaycast.sources.stored import get_market_weeks, get_stored_weeks


def market_table_load(spark: SparkSession, landing: str) -> DataFrame:
    """Run the initial load of the market table."""
    return load_market(
        create_temp_workspace(spark), *_read_market_feeds(spark, landing), RUN_DATE
    ).drop("run_date")


def market_table_refresh(spark: SparkSession, landing: str) -> DataFrame:
    """Return the market table after a refresh; ``is_new`` flags the inserted weeks."""
    workspace = create_temp_workspace(spark)
    adopt_market(workspace, read_landed(spark, landing, "market_store"))
    refreshed = refresh_market(workspace, *_read_market_feeds(spark, landing), RUN_DATE)
    return refreshed.withColumn("is_new", isnotnull("run_date")).drop("run_date")


def index_alignment(spark: SparkSession, landing: str) -> DataFrame:
    """Pivot weekly index closes to wide format, filling gaps only within each index's date range."""
    closes = scan_indexes(read_landed(spark, landing, "index_bars"), HISTORY_START)
    weekly = resample_weekly(
        closes,
        ["series_id"],
        "obs_date",
        OBSERVATION_ORDER,
        {"close": ("obs_value", "last")},
    )
    return to_wide(weekly, "series_id", "close", INDEX_COLUMNS)


def index_quotes_flatten(spark: SparkSession, landing: str) -> DataFrame:
    """Flatten index quotes to one row per index and day."""
    return flat_index_quotes(read_landed(spark, landing, "index_bars"))


def panel_weekly_alignment(spark: SparkSession, landing: str) -> DataFrame:
    """Align all economic series to a shared calendar of weeks ending on Friday."""
    panel = usable_observations(read_landed(spark, landing, "economic_panel"))
    return align_to_shared_weeks(panel, "series_id", "obs_date", "obs_id", "obs_value")


def prices_with_market(spark: SparkSession, landing: str) -> DataFrame:
    """Join each ticker's closes with the market table and forward-fill gaps."""
    prices = get_stored_weeks(read_landed(spark, landing, "weekly_store"))
    return merge_and_fill(
        [prices, get_market_weeks(read_landed(spark, landing, "market_store"))],
        "ticker",
    )


def custom_feed_refresh(spark: SparkSession, landing: str) -> DataFrame:
    """Save the economic panel as a user-defined feed as of ``YEAR_START``, then refresh it as of ``RUN_DATE``."""
    workspace = create_temp_workspace(spark)
    feed = Feed(
        "economy", read_landed(spark, landing, "economic_panel"), current_observations
    )
    save_feed(workspace, feed, YEAR_START)
    is_new = (col("run_date") == RUN_DATE).alias("is_new")
    return refresh_feed(workspace, feed, RUN_DATE).select(
        "series_id", "obs_date", "obs_value", is_new
    )


def panel_series_profile(spark: SparkSession, landing: str) -> DataFrame:
    """Profile the size, rank and observation frequency of each economic series."""
    panel = read_landed(spark, landing, "economic_panel").filter(
        "series_id IS NOT NULL"
    )
    return profile_series(panel, "series_id", "obs_date")


def _read_market_feeds(
    spark: SparkSession, landing: str
) -> tuple[DataFrame, DataFrame]:
    return read_landed(spark, landing, "index_bars"), read_landed(
        spark, landing, "macro_observations"
    )
