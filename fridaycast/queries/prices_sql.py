"""SQL equivalents of the queries in :mod:`fridaycast.queries.prices`."""

from fridaycast.queries.common_sql import (
    BARS,
    LEDGER,
    STORE,
    generate_weeks,
    friday_on_or_after,
)

_LOADED = f"""
loaded AS (
    SELECT ticker, week_end, weekly_close
    FROM (SELECT ticker, {generate_weeks("min(week_end)", "max(week_end)")} AS week_end FROM kept_bars GROUP BY ticker)
    ASOF LEFT JOIN last_closes USING (ticker, week_end)
)"""


def _forward_fill_exprs(*columns: str) -> str:
    return ", ".join(
        f"last_value({name} IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY week_end) AS {name}"
        for name in columns
    )


def _build_refresh_query(store: str, run_date: str, bar_filter: str) -> str:
    """Build a query that returns ``store`` after one incremental refresh from the bars matching ``bar_filter``."""
    return f"""
    WITH marks AS (
        SELECT ticker, max(week_end) AS mark FROM {store} GROUP BY ticker HAVING DATE '{run_date}' - mark > 7
    ),
    taken AS (SELECT * FROM bars JOIN marks USING (ticker) WHERE bar_date > mark AND {bar_filter}),
    closes AS (
        SELECT ticker, week_end, last(close_price ORDER BY bar_ts, bar_id) AS weekly_close
        FROM taken WHERE close_price IS NOT NULL GROUP BY ALL
        UNION ALL SELECT ticker, week_end, weekly_close FROM {store} WHERE weekly_close IS NOT NULL
    ),
    gained AS (
        SELECT ticker, {generate_weeks(friday_on_or_after("(min(mark) + 1)"), "max(week_end)")} AS week_end FROM taken GROUP BY ticker
    )
    SELECT * FROM {store}
    UNION ALL
    SELECT ticker, week_end, weekly_close, DATE '{run_date}' FROM gained ASOF LEFT JOIN closes USING (ticker, week_end)
    """


_INITIAL_STORE = "store_0 AS (SELECT *, CAST(NULL AS DATE) AS run_date FROM stored)"

WEEKLY_CLOSES = f"WITH {BARS}, {_LOADED} SELECT * FROM loaded"

REFRESHED_PRICES = f"""
WITH {BARS}, {STORE}, {_INITIAL_STORE}
SELECT ticker, week_end, weekly_close, run_date IS NOT NULL AS is_new
FROM ({_build_refresh_query("store_0", "2025-09-17", "bar_date <= DATE '2025-09-12'")})
"""

_SATURDAY_RUNS = ", ".join(
    f"store_{run + 1} AS MATERIALIZED ("
    + _build_refresh_query(
        f"store_{run}",
        day,
        f"bar_date < DATE '{day}' AND landed_at < TIMESTAMPTZ '{day} 12:00:00+00'",
    )
    + ")"
    for run, day in enumerate(
        ["2025-08-16", "2025-08-23", "2025-08-30", "2025-09-06", "2025-09-13"]
    )
)

WEEKS_GAINED_BY_SATURDAY_RUNS = f"""
WITH {BARS}, {STORE}, {_INITIAL_STORE}, {_SATURDAY_RUNS}
SELECT * FROM store_5 WHERE run_date IS NOT NULL
"""

STORE_BY_SAVE_MODE = f"""
WITH {BARS}, {STORE}, {_LOADED}
SELECT 'overwrite' AS save_mode, * FROM loaded
UNION ALL SELECT 'overwrite', * FROM stored ANTI JOIN loaded USING (ticker)
UNION ALL SELECT 'skip', * FROM stored
UNION ALL SELECT 'skip', * FROM loaded ANTI JOIN stored USING (ticker)
UNION ALL SELECT 'update', * FROM stored
UNION ALL SELECT 'update', * FROM loaded n
WHERE NOT EXISTS (SELECT 1 FROM stored o WHERE o.ticker = n.ticker AND o.week_end >= n.week_end)
"""

RESTATED_PRICES = f"""
WITH {BARS}, {STORE}
SELECT ticker, week_end, coalesce(n.weekly_close, o.weekly_close) AS weekly_close,
    CASE WHEN n.week_end IS NULL THEN 'kept' WHEN o.week_end IS NULL THEN 'inserted' ELSE 'replaced' END AS outcome
FROM stored o FULL JOIN last_closes n USING (ticker, week_end)
"""

BARS_OF_STORED_TICKERS = f"""
WITH {BARS}
SELECT bar_id, ticker, local_ts, close_price, volume
FROM kept_bars WHERE ticker IN (SELECT upper(ticker) FROM weekly_store)
"""

LAST_BAR_PER_DAY = f"""
WITH {BARS}
SELECT ticker, bar_date, bar_id, close_price, volume, count(*) OVER (PARTITION BY ticker, bar_date) AS n_bars
FROM bars QUALIFY row_number() OVER (PARTITION BY ticker, bar_date ORDER BY bar_ts DESC, bar_id DESC) = 1
"""

_CORRECTED = "corrected AS (SELECT * FROM bars QUALIFY bar_id = max(bar_id) OVER (PARTITION BY ticker, bar_ts))"

WEEKLY_STATISTICS = f"""
WITH {BARS}, {_CORRECTED},
weeks AS (
    SELECT ticker, week_end, count(*) AS n, sum(close_price) AS total, arg_min(close_price, bar_ts) AS first_close,
        min(close_price) AS min_close, max(close_price) AS max_close, avg(close_price) AS mean_close,
        median(close_price) AS median_close, stddev_samp(close_price) AS std_close
    FROM corrected WHERE close_price IS NOT NULL GROUP BY ALL
)
SELECT ticker, week_end, coalesce(n, 0) AS n_closes, coalesce(total, 0) AS sum_close,
    {_forward_fill_exprs("first_close", "min_close", "max_close", "mean_close", "median_close", "std_close")}
FROM (SELECT ticker, {generate_weeks("min(week_end)", "max(week_end)")} AS week_end FROM corrected GROUP BY ticker)
LEFT JOIN weeks USING (ticker, week_end)
"""

WEEKLY_SPREADS_AND_DRAWDOWNS = f"""
WITH {BARS}, {_CORRECTED},
falls AS (
    SELECT *, max(close_price) OVER (PARTITION BY ticker, week_end ORDER BY bar_ts) - close_price AS fall
    FROM corrected WHERE close_price IS NOT NULL
),
weeks AS (
    SELECT ticker, week_end, count(DISTINCT close_price) AS n, var_samp(close_price) AS var_close,
        quantile_cont(close_price, 0.9) AS q90_close, max(fall) AS drawdown
    FROM falls GROUP BY ALL
)
SELECT ticker, week_end, coalesce(n, 0) AS n_distinct, {_forward_fill_exprs("var_close", "q90_close", "drawdown")}
FROM (SELECT ticker, {generate_weeks("min(week_end)", "max(week_end)")} AS week_end FROM corrected GROUP BY ticker)
LEFT JOIN weeks USING (ticker, week_end)
"""

SUNDAY_MEANS = f"""
WITH {BARS}, {_CORRECTED},
weeks AS (
    SELECT ticker, bar_date + CAST(7 - isodow(bar_date) AS INTEGER) AS sunday, avg(close_price) AS mean_close
    FROM corrected WHERE bar_date >= DATE '2020-01-01' AND bar_date < DATE '2025-09-17' GROUP BY ALL
)
SELECT ticker, sunday AS week_end, mean_close
FROM (SELECT ticker, {generate_weeks("min(sunday)", "max(sunday)")} AS sunday FROM weeks GROUP BY ticker)
LEFT JOIN weeks USING (ticker, sunday)
"""

_BAR_VALUES = ("open_price", "high_price", "low_price", "close_price", "volume")
_LAST_BAR_VALUES = ", ".join(
    f"last({c} ORDER BY bar_ts, bar_id) FILTER ({c} IS NOT NULL) AS {c}"
    for c in _BAR_VALUES
)

LAST_VALUES_PER_WEEK = f"""
WITH {BARS}, weeks AS (SELECT ticker, week_end, {_LAST_BAR_VALUES} FROM bars GROUP BY ALL)
SELECT ticker, week_end, {_forward_fill_exprs(*_BAR_VALUES)}
FROM (SELECT ticker, {generate_weeks("min(week_end)", "max(week_end)")} AS week_end FROM weeks GROUP BY ticker)
LEFT JOIN weeks USING (ticker, week_end)
"""

REPAIRED_SERIES = f"""
WITH {STORE},
dates AS (
    SELECT ticker, week_end FROM stored
    UNION SELECT ticker, {generate_weeks(friday_on_or_after("min(week_end)"), "max(week_end)")} FROM stored GROUP BY ticker
)
SELECT d.*, weekly_close, coalesce(s.week_end < d.week_end, false) AS is_filled
FROM dates d ASOF LEFT JOIN series s ON d.ticker = s.ticker AND d.week_end >= s.week_end
"""

FRESHNESS = """
SELECT ticker, min(week_end) AS first_week, max(week_end) AS last_week, count(DISTINCT week_end) AS n_weeks,
    CAST(DATE '2025-09-19' - last_week AS INTEGER) AS age_days, coalesce(age_days <= 7, false) AS is_fresh,
    CASE WHEN NOT is_fresh THEN last_week + 1 END AS resume_from
FROM weekly_store GROUP BY ticker
"""

BARS_AFTER_MARK = f"""
WITH {BARS}
SELECT bar_id, ticker, bar_date, close_price, mark
FROM bars LEFT JOIN (SELECT ticker, max(week_end) AS mark FROM weekly_store GROUP BY ticker) USING (ticker)
WHERE mark IS NULL OR bar_date > mark
"""

ADJUSTMENT_DRIFT = f"""
WITH {BARS}, {STORE},
fed AS (
    SELECT ticker, week_end, last(close_price ORDER BY bar_ts, bar_id) AS fed_close
    FROM bars WHERE close_price IS NOT NULL AND bar_date <= DATE '2025-09-12' GROUP BY ALL
)
SELECT ticker, count(*) AS n_weeks, median(fed_close / weekly_close) AS median_ratio,
    abs(median_ratio - 1) > 0.001 AS needs_reload
FROM series JOIN fed USING (ticker, week_end) WHERE weekly_close > 0 AND fed_close > 0 GROUP BY ticker
"""

RESCALED_TO_FEED_BASIS = f"""
WITH {BARS}, {STORE}, {LEDGER},
ratios AS (
    SELECT ticker, median(n.weekly_close / o.weekly_close) AS ratio, round(abs(ratio - 1), 9) > 0.005 AS drifted
    FROM stored o JOIN last_closes n USING (ticker, week_end)
    WHERE o.weekly_close > 0 AND n.weekly_close > 0 GROUP BY ticker HAVING count(*) >= 3
),
joined AS (
    SELECT *, CASE WHEN drifted THEN ratio ELSE 1 END AS factor
    FROM stored LEFT JOIN counted USING (ticker, week_end) LEFT JOIN ratios USING (ticker)
)
SELECT ticker, week_end, weekly_close * factor AS weekly_close, actual * factor AS ledger_actual, factor,
    CASE WHEN drifted THEN 'restated' WHEN NOT drifted THEN 'agrees' ELSE 'unchecked' END AS status
FROM joined
"""

RUN_CALENDAR = f"""
SELECT *, {friday_on_or_after("run_date")} AS week_end, week_end - 7 AS last_trading_friday, week_end - 6 AS resume_from,
    strftime({friday_on_or_after("(run_date + 1)")}, '%Y%m%d') AS prediction_date
FROM (
    SELECT CAST(timezone('UTC', landed_at) AS DATE) AS run_date, count(DISTINCT bar_id) AS n_bars
    FROM price_bars GROUP BY ALL
)
"""
