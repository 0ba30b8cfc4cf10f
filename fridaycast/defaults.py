"""Default settings for the weekly forecasting pipeline. Most can be overridden with job arguments."""

from datetime import date

HISTORY_START = date(2020, 1, 1)

# A stored series whose last week is at most this many days old is not refreshed.
FRESHNESS_DAYS = 7

# A series whose last week is more than this many days old is queried separately from the active series.
DORMANT_DAYS = 91

# Series lengths, in weeks.
SEASON_WEEKS = 52
TRAINING_WEEKS = 105
TRIAL_WEEKS = 108
MOVING_AVERAGE_WEEKS = 5
CONTEXT_WEEKS = 10

# Cross-validation settings for the stacked ensemble.
SEED = 42
N_FOLDS = 5

# Map index symbols and macro series ids to their columns in the market table.
INDEX_SOURCES = {"^GSPC": "sp500_close", "^IXIC": "nasdaq_close", "^VIX": "vix_close"}
MACRO_SOURCES = {
    "CPIAUCSL": "cpi",
    "UNRATE": "unemployment_rate",
    "FEDFUNDS": "fedfunds",
    "DFF": "dff",
    "GDP": "gdp",
}

INDEX_COLUMNS = tuple(INDEX_SOURCES.values())
MACRO_COLUMNS = tuple(MACRO_SOURCES.values())
MARKET_COLUMNS = INDEX_COLUMNS + MACRO_COLUMNS

FORECASTERS = ("sarima", "auto", "sequence")
FORECAST_COLUMNS = tuple(f"{name}_pred" for name in FORECASTERS)
