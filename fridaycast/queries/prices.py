"""Queries on price bars and the weekly store."""

from datetime import UTC, datetime, time, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, date_add, isnotnull, lit

from fridaycast.defaults import HISTORY_START
from fridaycast.functions.dates import (
    format_compact_date,
    friday_after,
    last_trading_friday,
    next_friday,
    utc_date,
    to_local_timestamp,
    week_ending,
)
from fridaycast.operators.fill import fill_series_gaps
from fridaycast.operators.incremental import (
    SAVE_MODES,
    summarize_freshness,
    high_water_marks,
    rows_after_mark,
)
from fridaycast.operators.reducers import Drawdown, Quantile
from fridaycast.operators.resample import resample_weekly
from fridaycast.plans.audit import detect_adjustment_drift
from fridaycast.plans.basis import restate_basis
from fridaycast.plans.ledger import adopt_ledger
from fridaycast.plans.prices import (
    adopt_prices,
    file_bars,
    load_prices,
    refresh_prices,
    restate_prices,
    save_prices,
    weekly_closes,
)
from fridaycast.plans.workspace import Workspace
from fridaycast.queries.common import LAST_FRIDAY, RUN_DATE, create_temp_workspace
from fridaycast.session import checkpoint, map_concurrently
from fridaycast.sources.bars import (
    BAR_ORDER,
    apply_corrections,
    last_bar_per_day,
    scan_bars,
)
from fridaycast.sources.landed import read_landed
from fridaycast.sources.stored import (
    PRICE_COLUMNS,
    get_current_entries,
    get_stored_weeks,
)

REPLAYED_RUNS = 5


def weekly_prices_load(spark: SparkSession, landing: str) -> DataFrame:
    """Run the initial load, storing each ticker's bars as Friday closes."""
    bars = read_landed(spark, landing, "price_bars")
    return load_prices(create_temp_workspace(spark), bars, RUN_DATE).select(
        *PRICE_COLUMNS
    )


def weekly_prices_refresh(spark: SparkSession, landing: str) -> DataFrame:
    """Incrementally refresh stale series and return the store, with ``is_new`` flagging appended weeks."""
    refreshed = refresh_prices(
        _create_seeded_workspace(spark, landing),
        read_landed(spark, landing, "price_bars"),
        RUN_DATE,
    )
    return refreshed.select(*PRICE_COLUMNS, isnotnull("run_date").alias("is_new"))


def price_save_modes(spark: SparkSession, landing: str) -> DataFrame:
    """Return the result of a full load into the existing store under each ``save_mode``."""
    closes = checkpoint(
        weekly_closes(
            scan_bars(
                read_landed(spark, landing, "price_bars"), HISTORY_START, LAST_FRIDAY
            )
        )
    )

    def save_with_mode(mode: str) -> DataFrame:
        stored = save_prices(
            _create_seeded_workspace(spark, landing), closes, RUN_DATE, mode
        )
        return stored.select(lit(mode).alias("save_mode"), *PRICE_COLUMNS)

    return reduce(DataFrame.union, map_concurrently(spark, save_with_mode, SAVE_MODES))


def series_upsert(spark: SparkSession, landing: str) -> DataFrame:
    """Upsert closes recomputed from the bars and return the store with each week's ``outcome``."""
    restated = restate_prices(
        _create_seeded_workspace(spark, landing),
        read_landed(spark, landing, "price_bars"),
        RUN_DATE,
    )
    return restated.select(*PRICE_COLUMNS, "outcome")


def scheduled_refresh_replay(spark: SparkSession, landing: str) -> DataFrame:
    """Return the weeks appended by the last five Saturday refreshes, each using only bars landed before noon UTC."""
    workspace = _create_seeded_workspace(spark, landing)
    bars = read_landed(spark, landing, "price_bars")
    for weeks_ago in reversed(range(REPLAYED_RUNS)):
        saturday = LAST_FRIDAY + timedelta(days=1, weeks=-weeks_ago)
        landed_bars = bars.filter(
            col("landed_at") < datetime.combine(saturday, time(12), UTC)
        )
        refresh_prices(workspace, landed_bars, saturday)
    return workspace.prices.read().filter("run_date IS NOT NULL")


def filed_refresh_replay(spark: SparkSession, landing: str) -> DataFrame:
    """Replay the last five Saturday refreshes, each ingesting its new bars and reading only months with new data."""
    workspace = _create_seeded_workspace(spark, landing)
    pending_bars = read_landed(spark, landing, "price_bars")
    for weeks_ago in reversed(range(REPLAYED_RUNS)):
        saturday = LAST_FRIDAY + timedelta(days=1, weeks=-weeks_ago)
        has_landed = col("landed_at") < datetime.combine(saturday, time(12), UTC)
        file_bars(workspace, pending_bars.filter(has_landed))
        refresh_prices(workspace, None, saturday)
        pending_bars = pending_bars.filter(~has_landed)
    return workspace.prices.read().filter("run_date IS NOT NULL")


def price_history_scan(spark: SparkSession, landing: str) -> DataFrame:
    """Return the stored tickers' bars for complete weeks, with timestamps in exchange local time."""
    tickers = read_landed(spark, landing, "weekly_store")
    bars = scan_bars(
        read_landed(spark, landing, "price_bars"), HISTORY_START, LAST_FRIDAY, tickers
    )
    local_ts = to_local_timestamp("bar_ts", "tz_name").alias("local_ts")
    return bars.select("bar_id", "ticker", local_ts, "close_price", "volume").distinct()


def daily_closes(spark: SparkSession, landing: str) -> DataFrame:
    """Return the last bar for each ticker and local date."""
    return last_bar_per_day(scan_bars(read_landed(spark, landing, "price_bars")))


def weekly_aggregates(spark: SparkSession, landing: str) -> DataFrame:
    """Aggregate closes by ticker and week using count, sum, first, min, max, mean, median and std."""
    bars = apply_corrections(
        scan_bars(read_landed(spark, landing, "price_bars")), "close_price"
    )
    methods = ("sum", "first", "min", "max", "mean", "median", "std")
    reducers = {"n_closes": ("close_price", "count")} | {
        f"{method}_close": ("close_price", method) for method in methods
    }
    return resample_weekly(bars, ["ticker"], "bar_date", ["bar_ts"], reducers)


def custom_reducer_resample(spark: SparkSession, landing: str) -> DataFrame:
    """Resample closes weekly with user-specified reducers: two built-ins, a quantile and a Python reducer."""
    bars = checkpoint(
        apply_corrections(
            scan_bars(read_landed(spark, landing, "price_bars")), "close_price"
        )
    )
    close_reducers = {
        "n_distinct": "nunique",
        "var_close": "var",
        "q90_close": Quantile(0.9),
        "drawdown": Drawdown(),
    }
    reducers = {
        name: ("close_price", reducer) for name, reducer in close_reducers.items()
    }
    return resample_weekly(bars, ["ticker"], "bar_date", ["bar_ts"], reducers)


def weekly_mean_sunday(spark: SparkSession, landing: str) -> DataFrame:
    """Average closes before the run date over Monday-to-Sunday weeks, without forward-filling."""
    bars = apply_corrections(
        scan_bars(read_landed(spark, landing, "price_bars")), "close_price"
    )
    bars_in_range = bars.filter(
        (col("bar_date") >= HISTORY_START) & (col("bar_date") < RUN_DATE)
    )
    reducers = {"mean_close": ("close_price", "mean")}
    return resample_weekly(
        bars_in_range,
        ["ticker"],
        "bar_date",
        ["bar_ts"],
        reducers,
        anchor="Sun",
        fill=False,
    )


def weekly_last_wide(spark: SparkSession, landing: str) -> DataFrame:
    """Return the last non-null value of each OHLCV column per ticker and week."""
    columns = ("open_price", "high_price", "low_price", "close_price", "volume")
    bars = scan_bars(read_landed(spark, landing, "price_bars"))
    return resample_weekly(
        bars,
        ["ticker"],
        "bar_date",
        BAR_ORDER,
        {name: (name, "last") for name in columns},
    )


def series_gap_fill(spark: SparkSession, landing: str) -> DataFrame:
    """Return the stored series with missing Fridays added and forward-filled."""
    return fill_series_gaps(
        get_stored_weeks(read_landed(spark, landing, "weekly_store")),
        ["ticker"],
        "weekly_close",
    )


def series_freshness(spark: SparkSession, landing: str) -> DataFrame:
    """Summarize which stored series will be due for a refresh on the Friday after the run date."""
    return summarize_freshness(
        read_landed(spark, landing, "weekly_store"), "ticker", friday_after(RUN_DATE)
    )


def bars_after_mark(spark: SparkSession, landing: str) -> DataFrame:
    """Return bars after each ticker's high-water mark, or all bars for tickers without one."""
    marks = high_water_marks(read_landed(spark, landing, "weekly_store"), "ticker")
    bars = scan_bars(read_landed(spark, landing, "price_bars"))
    new_bars = rows_after_mark(
        bars, marks, "ticker", "bar_date", spread_by="bar_id", keep_unmarked=True
    )
    return new_bars.select(
        "bar_id", "ticker", "bar_date", "close_price", "mark"
    ).distinct()


def price_adjustment_drift(spark: SparkSession, landing: str) -> DataFrame:
    """Flag stored series whose adjustment basis no longer matches the feed's."""
    store, bars = (
        read_landed(spark, landing, name) for name in ("weekly_store", "price_bars")
    )
    return detect_adjustment_drift(store, bars, RUN_DATE)


def price_basis_restatement(spark: SparkSession, landing: str) -> DataFrame:
    """Return the stored closes and ledger actuals rescaled to the feed's adjustment basis."""
    workspace = _create_seeded_workspace(spark, landing)
    adopt_ledger(workspace, read_landed(spark, landing, "forecast_ledger"))
    factors = restate_basis(
        workspace, read_landed(spark, landing, "price_bars"), RUN_DATE
    )
    actuals = get_current_entries(workspace.ledger.read()).selectExpr(
        "ticker", "week_end", "actual AS ledger_actual"
    )
    closes = workspace.prices.read().select(*PRICE_COLUMNS)
    return closes.join(actuals, ["ticker", "week_end"], "left").join(factors, "ticker")


def run_calendar(spark: SparkSession, landing: str) -> DataFrame:
    """Return the load cutoff and prediction date for a run on each day that bars landed."""
    bars_by_day = read_landed(spark, landing, "price_bars").groupBy(
        utc_date("landed_at").alias("run_date")
    )
    return bars_by_day.agg(count_distinct("bar_id").alias("n_bars")).withColumns(
        {
            "week_end": week_ending("run_date"),
            "last_trading_friday": last_trading_friday("run_date"),
            "resume_from": date_add(last_trading_friday("run_date"), 1),
            "prediction_date": format_compact_date(next_friday("run_date")),
        }
    )


def _create_seeded_workspace(spark: SparkSession, landing: str) -> Workspace:
    workspace = create_temp_workspace(spark)
    adopt_prices(workspace, read_landed(spark, landing, "weekly_store"))
    return workspace
