"""Batch SQL equivalents of the queries in :mod:`fridaycast.queries.streaming`."""

from fridaycast.queries.archive_sql import (
    EXPORTED_LEDGER_LINES,
    EXPORTED_PRICE_LINES,
    LEDGER_LINES,
    LATEST_MARKET_SNAPSHOT,
    LATEST_PRICE_SNAPSHOTS,
    SNAPSHOT_CATALOG,
)
from fridaycast.queries.common_sql import BARS, LEDGER, generate_weeks
from fridaycast.queries.forecasting_sql import SERIES_ORIGINS
from fridaycast.queries.stacking_sql import FEATURE_ROWS

CLOSED_WEEKS = f"""
WITH {BARS}
SELECT ticker, week_end, last(close_price ORDER BY bar_ts, bar_id) AS weekly_close, count(*) AS n_bars
FROM bars
WHERE close_price IS NOT NULL AND timezone('UTC', landed_at) < week_end + 3
    AND week_end + 3 <= (SELECT timezone('UTC', max(landed_at)) FROM price_bars)
GROUP BY ticker, week_end
"""


def _build_pending_forecasts_query(last_week_expr: str) -> str:
    return f"""
WITH closed AS ({CLOSED_WEEKS}),
spans AS (SELECT ticker, min(week_end) AS first_week, {last_week_expr} + 7 AS pending_week FROM closed GROUP BY ticker),
filled AS (
    SELECT w.ticker, w.week_end, IF(w.week_end < pending_week, weekly_close, NULL) AS weekly_close,
        w.week_end NOT IN (c.week_end, pending_week) AS is_filled
    FROM (SELECT *, {generate_weeks("first_week", "pending_week")} AS week_end FROM spans) w
    ASOF JOIN closed c ON w.ticker = c.ticker AND w.week_end >= c.week_end
)
SELECT *,
    avg(weekly_close) OVER (PARTITION BY ticker ORDER BY week_end ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS forecast
FROM filled
"""


FORECASTS_WITH_GAPS_FILLED = _build_pending_forecasts_query("max(week_end)")

FORECASTS_WITH_HALTS_FILLED = _build_pending_forecasts_query(
    "least(max(week_end) + 91, (SELECT max(week_end) FROM closed))"
)

CONTINUED_LEDGER = f"""
WITH {SERIES_ORIGINS}, {LEDGER}
SELECT ticker, week_end, list_avg(last_five) AS forecast, actual
FROM origins JOIN cuts USING (ticker) WHERE week_end > cut_week AND weeks[-1] > cut_week
"""

CURRENT_FEATURE_ROWS = f"""
WITH {FEATURE_ROWS}
SELECT ticker, week_end, * EXCLUDE (ticker, week_end) FROM features SEMI JOIN counted USING (entry_id)
"""

EXPORTED_AND_LANDED_LINES = f"""
WITH exported AS (
    SELECT file_path, 'Date,Weekly_Close' || string_agg(concat(chr(10), week_end, ',', weekly_close), '') AS body
    FROM ({EXPORTED_PRICE_LINES}) GROUP BY file_path
    UNION ALL
    SELECT 'predictions/' || file_name, 'Date,ticker,sarima_pred,auto_pred,sequence_pred,actual' || string_agg(
        concat(chr(10), week_end, ',', ticker, ',', sarima_pred, ',', auto_pred, ',', sequence_pred, ',', actual), '')
    FROM ({EXPORTED_LEDGER_LINES}) GROUP BY file_name
),
landed AS (SELECT file_path, body FROM archive_files ANTI JOIN exported USING (file_path)),
archive_files AS MATERIALIZED (FROM exported UNION ALL FROM landed)
SELECT 'prices' AS kind,
    'snapshots/' || ticker || strftime(start_date, '_%Y%m%d') || strftime(end_date, '_%Y%m%d/') || ticker
        || '_data.csv' AS file_path,
    ticker, week_end, weekly_close
FROM ({LATEST_PRICE_SNAPSHOTS})
UNION ALL BY NAME SELECT 'ledger' AS kind, * FROM ({LEDGER_LINES})
UNION ALL BY NAME
SELECT 'market' AS kind, *, (
    SELECT 'snapshots/' || folder || '/market_data.csv' FROM ({SNAPSHOT_CATALOG}) c
    WHERE c.kind = 'market' AND is_latest
) AS file_path
FROM ({LATEST_MARKET_SNAPSHOT})
"""
