"""Reference SQL for :mod:`fridaycast.queries.forecasting`. Each series is a 1-indexed list ``y``."""

from fridaycast.queries.common_sql import BARS, LEDGER, STORE, generate_weeks

_ORIGINS = """
lists AS (
    SELECT ticker, list(weekly_close ORDER BY week_end) AS y, list(week_end ORDER BY week_end) AS weeks
    FROM series GROUP BY ticker
),
origins AS (
    SELECT *, coalesce(weeks[t], weeks[-1] + 7) AS week_end, y[t] AS actual, y[:t - 1] AS past,
        y[greatest(t - 5, 1):t - 1] AS last_five, y[greatest(t - 10, 1):t - 1] AS context
    FROM (SELECT *, unnest(generate_series(1, len(y) + 1)) AS t FROM lists)
),
tested AS (SELECT * FROM origins WHERE t > 105 OR actual IS NULL)"""

SERIES_ORIGINS = f"{STORE}, {_ORIGINS}"

_SEASONAL = """CASE WHEN t >= 55 THEN
    y[t - 1] + y[t - 52] - y[t - 53] + list_avg([y[i] - y[i - 1] - y[i - 52] + y[i - 53] FOR i IN range(54, t)]) END"""

_CONTEXTS = """
contexts AS (
    SELECT *, list_avg(context) AS context_mean,
        CASE WHEN list_min(context) = list_max(context) THEN 0 ELSE list_stddev_samp(context) END AS context_std
    FROM origins WHERE t > 1
),
scaled AS (
    SELECT *, [coalesce((v - context_mean) / nullif(context_std, 0), 0) FOR v IN context] AS context_z FROM contexts
)"""

LEDGER_BACKLOG = f"""
WITH {STORE}, {LEDGER}
SELECT ticker, cut_week,
    CASE WHEN cut_week IS NOT NULL THEN count(*) FILTER (week_end <= cut_week) END AS n_train,
    CASE WHEN cut_week IS NOT NULL THEN count(*) FILTER (week_end > cut_week) END AS n_test,
    CASE WHEN cut_week IS NULL THEN 'no_actual' WHEN count(week_end) = 0 THEN 'no_prices'
        WHEN n_test = 0 THEN 'up_to_date' ELSE 'due' END AS status
FROM (SELECT DISTINCT ticker FROM forecast_ledger) LEFT JOIN cuts USING (ticker) LEFT JOIN series USING (ticker)
GROUP BY ticker, cut_week
"""

TRAINING_AND_TEST_WEEKS = f"""
WITH {SERIES_ORIGINS}
SELECT ticker, week_end, actual AS weekly_close, t AS week_no,
    CASE WHEN len(y) < 53 THEN 'too_short' WHEN t <= greatest(4 * len(y) // 5, 52) THEN 'train'
        ELSE 'test' END AS split_name
FROM origins WHERE actual IS NOT NULL
"""

CONTEXT_WINDOWS = f"""
WITH {SERIES_ORIGINS}, {_CONTEXTS}
SELECT ticker, week_end, context, context_mean, context_std, context_z FROM scaled
"""

MOVING_AVERAGE_BACKTEST = f"""
WITH {SERIES_ORIGINS} SELECT ticker, week_end, list_avg(last_five) AS forecast, actual FROM tested
"""

SEASONAL_DIFFERENCE_BACKTEST = f"""
WITH {SERIES_ORIGINS} SELECT ticker, week_end, {_SEASONAL} AS forecast, actual FROM tested
"""

SEQUENCE_MODEL_BACKTEST = f"""
WITH {SERIES_ORIGINS}, {_CONTEXTS}
SELECT ticker, week_end,
    context_mean + context_std * list_sum([12 * pow(0.2, k) * tanh(context_z[-k] / 3) FOR k IN range(1, 11)])
        AS forecast,
    actual
FROM scaled WHERE t > 105 OR actual IS NULL
"""

AUTO_SELECT_BACKTEST = f"""
WITH {SERIES_ORIGINS},
candidates AS (
    SELECT ticker, t, week_end, actual, unnest(range(6)) AS listed,
        unnest(['last', 'average', 'mean', 'median', 'seasonal', 'drift']) AS model,
        unnest([y[t - 1], list_avg(last_five), list_avg(past), list_median(past), y[t - 52],
            y[t - 1] + (y[t - 1] - y[1]) / (t - 2)]) AS forecast
    FROM origins WHERE t > 102
),
scored AS (
    SELECT *, round(sum(abs(forecast - actual)) OVER recent, 6) AS score FROM candidates
    WINDOW recent AS (PARTITION BY ticker, model ORDER BY t ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
)
SELECT ticker, week_end, model, forecast, actual FROM scored WHERE t > 105
QUALIFY row_number() OVER (PARTITION BY ticker, t ORDER BY score, listed) = 1
"""

MEAN_AND_TREND_BACKTEST = f"""
WITH {SERIES_ORIGINS}
SELECT ticker, week_end, list_avg(past) AS mean_pred,
    CASE WHEN t > 2 THEN regr_intercept(actual, t) OVER earlier + t * regr_slope(actual, t) OVER earlier END
        AS trend_pred,
    actual
FROM origins
WINDOW earlier AS (PARTITION BY ticker ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY t > 105 OR actual IS NULL
"""

GEOMETRIC_MEAN_BACKTEST = f"""
WITH {SERIES_ORIGINS}
SELECT ticker, week_end, list_avg(last_five) AS average_pred,
    CASE WHEN t > 5 AND list_min(last_five) > 0 THEN pow(list_product(last_five), 0.2) END AS geometric_pred,
    geometric_pred IS NULL AS geometric_failed,
    CASE WHEN geometric_failed THEN 'ValueError: a geometric mean needs 5 positive values' END AS geometric_error,
    actual
FROM tested
"""

NEXT_WEEK_BASELINES = f"""
WITH {SERIES_ORIGINS}
SELECT ticker, next_week AS week_end, coalesce(len(y), 0) AS n_history, y[-1] AS last_pred,
    list_avg(last_five) AS average_pred, {_SEASONAL} AS seasonal_pred
FROM (SELECT ticker, max(week_end) + 7 AS next_week FROM stored GROUP BY ticker)
LEFT JOIN (SELECT * FROM origins WHERE actual IS NULL) USING (ticker)
"""

TRACK_RECORDS = f"""
WITH {BARS},
series AS (
    SELECT ticker, week_end, weekly_close
    FROM (SELECT ticker, {generate_weeks("min(week_end)", "max(week_end)")} AS week_end FROM last_closes GROUP BY ticker)
    ASOF JOIN last_closes USING (ticker, week_end)
), {_ORIGINS}
SELECT ticker, max(week_end) AS forecast_week, arg_max(list_avg(last_five), t) AS forecast, count(actual) AS n_tested,
    avg(abs(actual - list_avg(last_five))) AS mae, avg(abs(actual - y[t - 1])) AS last_value_mae
FROM tested GROUP BY ticker
"""

ENSEMBLE_FORECASTS = """
WITH dated AS (
    SELECT series_id, obs_date, arg_max(obs_value, obs_id) AS figure,
        obs_date - lag(obs_date) OVER (PARTITION BY series_id ORDER BY obs_date) AS gap
    FROM economic_panel WHERE series_id IS NOT NULL AND obs_date IS NOT NULL AND isfinite(obs_value)
    GROUP BY series_id, obs_date
),
spacing AS (
    SELECT series_id, CAST(gap AS INTEGER) AS g FROM dated WHERE gap IS NOT NULL GROUP BY series_id, gap
    QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY count(*) DESC, gap) = 1
),
lists AS (
    SELECT series_id, list(figure ORDER BY obs_date) AS y, max(obs_date) AS last_date, unnest([1, 2, 3]) AS h
    FROM dated GROUP BY series_id HAVING count(*) >= 14
),
candidates AS (
    SELECT series_id, last_date, h, y[m + h] AS actual, unnest(range(5)) AS listed,
        unnest(['last', 'average', 'mean', 'median', 'drift']) AS model,
        unnest([y[m], list_avg(y[m - 4:m]), list_avg(y[:m]), list_median(y[:m]),
            y[m] + h * (y[m] - y[1]) / (m - 1)]) AS forecast
    FROM (SELECT *, len(y) - unnest([9, 6, 3, 0]) AS m FROM lists)
),
scored AS (
    SELECT *, round(sum(abs(forecast - actual)) OVER (PARTITION BY series_id, model), 6) AS score FROM candidates
),
best AS (
    SELECT * FROM scored WHERE actual IS NULL
    QUALIFY row_number() OVER (PARTITION BY series_id, h ORDER BY score, listed) <= 3
)
SELECT series_id, h AS horizon,
    CASE WHEN g < 28 THEN last_date + h * g
        ELSE CAST(last_date + to_months(h * CAST(round(g / 30.4375) AS INTEGER)) AS DATE) END AS forecast_date,
    string_agg(model, ',' ORDER BY score, listed) AS members, avg(forecast) AS forecast
FROM best JOIN spacing USING (series_id) GROUP BY ALL
"""

_FORECASTS = f"""{LEDGER},
forecasts AS (
    SELECT ticker, week_end, actual, previous, sarima_pred + auto_pred + sequence_pred + actual IS NOT NULL AS scored,
        unnest(['sarima', 'auto', 'sequence', 'last_value']) AS forecaster,
        unnest([sarima_pred, auto_pred, sequence_pred, previous]) AS forecast
    FROM (SELECT *, lag(actual) OVER (PARTITION BY ticker ORDER BY week_end) AS previous FROM counted)
)"""

_R2 = "CASE WHEN max(actual) > min(actual) THEN 1 - avg(pow(forecast - actual, 2)) / var_pop(actual) END"

FORECASTER_SCORES = f"""
WITH {_FORECASTS}
SELECT forecaster, count(actual) AS n_rows, avg(abs(forecast - actual)) AS mae,
    sqrt(avg(pow(forecast - actual, 2))) AS rmse, 100 * avg(abs((forecast - actual) / nullif(actual, 0))) AS mape,
    {_R2} AS r2
FROM (SELECT unnest(['sarima', 'auto', 'sequence', 'last_value']) AS forecaster)
LEFT JOIN (SELECT * FROM forecasts WHERE scored AND previous IS NOT NULL) USING (forecaster)
GROUP BY forecaster
"""

FORECASTER_STABILITY = f"""
WITH {_FORECASTS},
folds AS (
    SELECT forecaster, avg(abs(forecast - actual)) AS mae, {_R2} AS r2
    FROM forecasts WHERE scored GROUP BY forecaster, year(week_end)
)
SELECT forecaster, count(mae) AS n_folds, avg(mae) AS mean_mae, stddev_pop(mae) AS std_mae,
    avg(r2) AS mean_r2, stddev_pop(r2) AS std_r2
FROM (SELECT unnest(['sarima', 'auto', 'sequence']) AS forecaster) LEFT JOIN folds USING (forecaster)
GROUP BY forecaster
"""

BEST_FORECASTERS = f"""
WITH {_FORECASTS},
best AS (
    SELECT ticker, forecaster, count(*) AS n_rows, avg(abs(forecast - actual)) AS mae
    FROM forecasts WHERE scored AND forecaster != 'last_value' GROUP BY ticker, forecaster
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY round(sum(abs(forecast - actual)), 6), forecaster) = 1
),
pending AS (SELECT * FROM forecasts QUALIFY week_end = max(week_end) OVER (PARTITION BY ticker) AND actual IS NULL)
SELECT best.*, week_end AS pending_week, forecast FROM best LEFT JOIN pending USING (ticker, forecaster)
"""

SORTED_PERCENTAGE_ERRORS = f"""
WITH {_FORECASTS}
SELECT forecaster, year(week_end) AS ledger_year, list_sort(list(100 * abs(forecast - actual) / abs(actual))) AS errors
FROM forecasts WHERE forecaster != 'last_value' AND forecast IS NOT NULL AND actual != 0 GROUP BY ALL
"""

DIRECTION_SCORES = f"""
WITH {_FORECASTS}
SELECT forecaster, count(actual) AS n_moves,
    count(*) FILTER ((forecast - previous) * (actual - previous) > 0) / nullif(n_moves, 0) AS hit_rate,
    count(*) FILTER (actual > previous) / nullif(n_moves, 0) AS up_rate
FROM (SELECT unnest(['sarima', 'auto', 'sequence']) AS forecaster)
LEFT JOIN (SELECT * FROM forecasts WHERE scored AND actual != previous) USING (forecaster)
GROUP BY forecaster
"""

PENDING_INTERVALS = f"""
WITH {_FORECASTS},
errors AS (
    SELECT ticker, forecaster, list_sort(list(abs(actual - forecast) / abs(forecast))) AS sorted, count(*) AS n
    FROM forecasts WHERE actual IS NOT NULL AND forecast != 0 GROUP BY ALL
),
pending AS (SELECT * FROM forecasts QUALIFY week_end = max(week_end) OVER (PARTITION BY ticker) AND actual IS NULL)
SELECT ticker, forecaster, week_end, forecast, coalesce(n, 0) AS n_errors,
    forecast - abs(forecast) * sorted[(4 * n + 8) // 5] AS lower_bound, 2 * forecast - lower_bound AS upper_bound
FROM pending LEFT JOIN errors USING (ticker, forecaster) WHERE forecaster != 'last_value' AND forecast IS NOT NULL
"""

INTERVAL_COVERAGE = f"""
WITH {_FORECASTS},
ratios AS (
    SELECT forecaster, week_end, actual / forecast AS ratio,
        list_sort(list(actual / forecast) OVER (
            PARTITION BY ticker, forecaster ORDER BY week_end ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        )) AS past
    FROM forecasts WHERE forecaster != 'last_value' AND forecast > 0 AND actual IS NOT NULL
),
tested AS (SELECT *, (len(past) + 1) // 10 AS k, past[k] AS low, past[-k] AS high FROM ratios WHERE len(past) >= 19)
SELECT forecaster, CAST(year(week_end) AS INTEGER) AS ledger_year, count(*) AS n_tested,
    count(*) FILTER (ratio < low) AS n_below, count(*) FILTER (ratio > high) AS n_above,
    1 - (n_below + n_above) / n_tested AS coverage, avg(high - low) AS mean_width
FROM tested GROUP BY forecaster, ledger_year
"""

LEDGER_MISMATCHES = f"""
WITH {STORE}, {LEDGER}
SELECT ticker, week_end, actual, weekly_close,
    CASE WHEN actual IS NULL THEN 'unsettled' WHEN weekly_close IS NULL THEN 'no_close' ELSE 'differs' END AS issue
FROM counted LEFT JOIN series USING (ticker, week_end)
WHERE (actual IS NULL) != (weekly_close IS NULL) OR abs(actual - weekly_close) > 0.001 * abs(weekly_close)
"""

MOMENTUM_LEDGER = f"""
WITH {SERIES_ORIGINS}
SELECT ticker, week_end, list_avg(last_five) AS average_pred,
    past[-1] + pow(past[-1] - past[-2], 2) / nullif(past[-2] - past[-3], 0) AS momentum_pred, actual
FROM tested
"""

FORECASTS_FOUR_WEEKS_AHEAD = f"""
WITH {SERIES_ORIGINS},
fitted AS (
    SELECT *, t - 1 AS m,
        list_sum([(i - t / 2) * y[i] FOR i IN range(1, t)]) / nullif((t - 2) * (t - 1) * t / 12, 0) AS slope
    FROM tested
),
steps AS (SELECT *, CAST(unnest([1, 2, 3, 4]) AS INTEGER) AS horizon FROM fitted),
forecasts AS (
    SELECT *, unnest(['trend.v2', 'growth-rate']) AS forecaster,
        unnest([list_avg(past) + slope * (m + horizon - t / 2), y[m] * pow(y[m] / nullif(past[-2], 0), horizon)]) AS f
    FROM steps
)
SELECT ticker, weeks[m] AS origin_week, forecaster, horizon, IF(isfinite(f), f, NULL) AS forecast,
    y[m + horizon] AS actual
FROM forecasts
"""
