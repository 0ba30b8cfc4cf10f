"""SQL equivalents of the queries in :mod:`fridaycast.queries.stacking`."""

from fridaycast.defaults import FORECAST_COLUMNS, MACRO_COLUMNS, MARKET_COLUMNS
from fridaycast.queries.common_sql import LEDGER, MARKET, second_latest_week

_FEATURES = [*FORECAST_COLUMNS, *MARKET_COLUMNS]

FEATURE_ROWS = f"""{LEDGER}, {MARKET},
features AS (SELECT e.*, m.* EXCLUDE (week_end) FROM entries e LEFT JOIN market m ON m.week_end = e.week_end - 7)"""

_LABELLED = f"""{FEATURE_ROWS},
filled AS (
    SELECT * REPLACE ({", ".join(f"last_value({name} IGNORE NULLS) OVER w AS {name}" for name in MACRO_COLUMNS)})
    FROM features WINDOW w AS (PARTITION BY ticker ORDER BY week_end, entry_id)
),
labelled AS (
    SELECT *, [{", ".join(_FEATURES)}] AS x, CAST(len(x) - list_count(x) AS INTEGER) AS n_missing,
        CASE WHEN actual IS NULL THEN 'pending' WHEN n_missing = 0 THEN 'train' ELSE 'dropped' END AS split_name
    FROM filled
),
training AS (SELECT * FROM labelled WHERE split_name = 'train'),
scaling AS (
    SELECT [{", ".join(f"avg({name})" for name in _FEATURES)}] AS centres,
        [{", ".join(f"if(min({name}) = max({name}), 1, stddev_pop({name}))" for name in _FEATURES)}] AS spreads,
        count(*) AS n_train, count(DISTINCT ticker) AS n_tickers
    FROM training
)"""

FEATURE_TABLE = f"WITH {FEATURE_ROWS} SELECT *, {second_latest_week('entries')} AS until_label FROM features"

LABELLED_ROWS = f"""
WITH {_LABELLED} SELECT entry_id, ticker, week_end, {", ".join(MACRO_COLUMNS)}, n_missing, split_name FROM labelled
"""

COMPLETE_FEATURE_ROWS = f"""
WITH {_LABELLED} SELECT entry_id, ticker, week_end, x, actual FROM labelled WHERE n_missing = 0
"""

FEATURE_SCALING = f"""
WITH {_LABELLED}
SELECT unnest({_FEATURES}) AS column_name, 'numeric' AS feature_role, n_train, unnest(centres) AS centre,
    unnest(spreads) AS spread, CAST(NULL AS BIGINT) AS n_levels FROM scaling
UNION ALL SELECT 'ticker', 'categorical', n_train, NULL, NULL, n_tickers FROM scaling
UNION ALL SELECT 'actual', 'target', n_train, NULL, NULL, NULL FROM scaling
"""

DESIGN_ROWS = f"""
WITH {_LABELLED},
slots AS (
    SELECT ticker, CAST(rank() OVER (ORDER BY ticker) - 1 AS INTEGER) AS ticker_slot FROM training GROUP BY ticker
)
SELECT entry_id, ticker, actual IS NOT NULL AS is_train,
    [(x[i] - centres[i]) / spreads[i] FOR i IN generate_series(1, len(x))] AS scaled,
    ticker_slot, CAST(len(x) + n_tickers AS INTEGER) AS n_inputs
FROM (SELECT *, fitted.* FROM (SELECT *, (SELECT scaling FROM scaling) AS fitted FROM labelled))
LEFT JOIN slots USING (ticker)
WHERE n_missing = 0 AND n_train > 0
"""
