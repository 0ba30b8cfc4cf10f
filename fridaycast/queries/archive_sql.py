"""Reference SQL for :mod:`fridaycast.queries.archive`."""

from collections.abc import Mapping

from fridaycast.defaults import MARKET_COLUMNS
from fridaycast.queries.common_sql import (
    LEDGER,
    STORE,
    parse_finite_number,
    second_latest_week,
)
from fridaycast.queries.forecasting_sql import LEDGER_BACKLOG
from fridaycast.sources.archive import (
    FEATURE_FIELDS,
    LEDGER_FIELDS,
    MARKET_FIELDS,
    PRICE_FIELDS,
)

_TICKER = "[A-Z0-9.-]+"
_LEDGER_PATH = (
    rf"^predictions/model_predictions_\d{{8}}_\d{{6}}_({_TICKER})_\d{{8}}_\d{{8}}\.csv$"
)


def _split_csv_line(line: str) -> str:
    return f"""[trim(cell, '"') FOR cell IN regexp_extract_all({line} || ',', '("[^"]*"|[^,]*),', 1)]"""


def _csv_field(name: str) -> str:
    return f"cells[list_position(header, '{name}')]"


def _select_numeric_fields(fields: Mapping[str, str]) -> str:
    numeric = {
        name: column
        for name, column in fields.items()
        if name not in ("Date", "ticker")
    }
    return ", ".join(
        f"{parse_finite_number(_csv_field(name))} AS {column}"
        for name, column in numeric.items()
    )


_WEEK_END = (
    rf"TRY_CAST(regexp_extract({_csv_field('Date')}, '^\d{{4}}-\d\d-\d\d') AS DATE)"
)

FILE_LINES = rf"""
files AS (
    SELECT file_path, regexp_split_to_array(ltrim(coalesce(body, ''), chr(65279)), '\r\n|\n|\r') AS all_lines,
        {_split_csv_line("all_lines[1]")} AS header, [line FOR line IN all_lines[2:] IF line != ''] AS data_lines
    FROM archive_files
),
lines AS (
    SELECT file_path, header, line_no, {_split_csv_line("line")} AS cells
    FROM (SELECT *, unnest(data_lines) AS line, generate_subscripts(data_lines, 1) AS line_no FROM files)
)"""

_FOLDERS = r"""
folders AS (
    SELECT regexp_extract(file_path, '^snapshots/([^/]+)/', 1) AS folder, count(*) AS n_files
    FROM archive_files WHERE folder != '' GROUP BY folder
),
snapshots AS (
    SELECT *, row_number() OVER (PARTITION BY dataset ORDER BY end_date DESC, folder DESC) = 1 AS is_latest
    FROM (
        SELECT folder, folder[:-19] AS dataset, CAST(try_strptime(folder[-17:-10], '%Y%m%d') AS DATE) AS start_date,
            CAST(try_strptime(folder[-8:], '%Y%m%d') AS DATE) AS end_date
        FROM folders WHERE regexp_full_match(folder, '.+_\d{8}_\d{8}')
    )
    WHERE start_date IS NOT NULL AND end_date IS NOT NULL
)"""

SNAPSHOT_CATALOG = f"""
WITH {_FOLDERS}
SELECT folder,
    CASE WHEN dataset = 'market_data' THEN 'market' WHEN regexp_full_match(dataset, '{_TICKER}') THEN 'ticker'
        ELSE 'other' END AS kind,
    dataset, start_date, end_date, n_files, coalesce(is_latest, false) AS is_latest
FROM folders LEFT JOIN snapshots USING (folder)
"""

ARCHIVED_TICKERS = rf"""
WITH {_FOLDERS},
stored AS (
    SELECT regexp_extract(folder, '^({_TICKER})_\d{{8}}_\d{{8}}$', 1) AS ticker, count(*) AS n FROM folders GROUP BY ALL
),
ledgers AS (
    SELECT regexp_extract(file_path, '{_LEDGER_PATH}', 1) AS ticker, count(*) AS n, max(file_path) AS latest_ledger
    FROM archive_files GROUP BY ALL
)
SELECT ticker, coalesce(stored.n, 0) AS n_snapshots, coalesce(ledgers.n, 0) AS n_ledgers, latest_ledger,
    latest_ledger IS NULL AS needs_first_build
FROM stored FULL JOIN ledgers USING (ticker) WHERE ticker != ''
"""

FILE_CHECKS = f"""
WITH {FILE_LINES}, dated AS (SELECT file_path, count({_WEEK_END}) AS n_dated FROM lines GROUP BY file_path)
SELECT file_path,
    CASE WHEN file_path LIKE 'predictions/%' THEN 'ledger' WHEN ends_with(file_path, '/market_data.csv') THEN 'market'
        ELSE 'prices' END AS kind,
    concat_ws(',',
        CASE WHEN NOT list_contains(header, 'Date') THEN 'Date' END,
        CASE WHEN kind = 'prices' AND NOT list_contains(header, 'Weekly_Close') THEN 'Weekly_Close' END,
        CASE WHEN kind = 'ledger' AND NOT list_contains(header, 'actual') THEN 'actual' END) AS missing_columns,
    len(data_lines) AS n_rows, n_rows - coalesce(n_dated, 0) AS n_bad_dates, missing_columns = '' AS is_valid
FROM files LEFT JOIN dated USING (file_path)
WHERE file_path LIKE 'snapshots/%.csv' OR file_path LIKE 'predictions/%.csv'
"""

LATEST_PRICE_SNAPSHOTS = f"""
WITH {_FOLDERS}, {FILE_LINES}
SELECT dataset AS ticker, {_WEEK_END} AS week_end, {_select_numeric_fields(PRICE_FIELDS)}, start_date, end_date
FROM snapshots JOIN lines ON file_path = 'snapshots/' || folder || '/' || dataset || '_data.csv'
WHERE is_latest AND regexp_full_match(dataset, '{_TICKER}') AND list_contains(header, 'Weekly_Close')
    AND week_end IS NOT NULL
QUALIFY line_no = max(line_no) OVER (PARTITION BY dataset, week_end)
"""

LATEST_MARKET_SNAPSHOT = rf"""
WITH {_FOLDERS}, {FILE_LINES},
repaired AS (
    SELECT line_no, cells,
        [CASE WHEN name LIKE '(%,%' THEN trim(translate(split_part(name, ',', 1), '(''', ''))
            WHEN contains(name, '.') THEN split_part(name, '.', 1)
            ELSE regexp_replace(name, '_\^(GSPC|IXIC|VIX)$', '') END FOR name IN header] AS header
    FROM snapshots JOIN lines ON file_path = 'snapshots/' || folder || '/market_data.csv'
    WHERE is_latest AND dataset = 'market_data'
)
SELECT {_WEEK_END} AS week_end, {_select_numeric_fields(MARKET_FIELDS)}
FROM repaired WHERE week_end IS NOT NULL QUALIFY line_no = max(line_no) OVER (PARTITION BY week_end)
"""

NUMBERED_LEDGER_LINES = rf"""
WITH {FILE_LINES}
SELECT file_path, line_no,
    coalesce(nullif({_csv_field("ticker")}, ''), nullif(regexp_extract(file_path, '{_LEDGER_PATH}', 1), '')) AS ticker,
    {_WEEK_END} AS week_end, {_select_numeric_fields(LEDGER_FIELDS)}
FROM lines WHERE regexp_full_match(file_path, 'predictions/[^/]*\.csv') AND week_end IS NOT NULL
"""

LEDGER_LINES = f"SELECT * EXCLUDE (line_no) FROM ({NUMBERED_LEDGER_LINES})"

LEDGER_FILE_TIMESTAMP = (
    r"regexp_extract(file_path, '^predictions/model_predictions_(\d{8}_\d{6})', 1)"
)

ARCHIVE_BACKLOG = f"""
WITH weekly_store AS ({LATEST_PRICE_SNAPSHOTS}),
forecast_ledger AS (
    SELECT *, row_number() OVER (ORDER BY {LEDGER_FILE_TIMESTAMP}, file_path, line_no) AS entry_id
    FROM ({NUMBERED_LEDGER_LINES}) WHERE ticker IS NOT NULL
)
SELECT * FROM ({LEDGER_BACKLOG})
"""

LATEST_FEATURE_FILE = rf"""
WITH {FILE_LINES},
newest AS (
    SELECT file_path, regexp_extract(file_path, '^features/combined_data_until_(\d+)\.csv$', 1) AS until_label
    FROM archive_files WHERE until_label != '' ORDER BY TRY_CAST(until_label AS HUGEINT) DESC, file_path DESC LIMIT 1
)
SELECT until_label, nullif({_csv_field("ticker")}, '') AS ticker, {_WEEK_END} AS week_end, {_select_numeric_fields(FEATURE_FIELDS)}
FROM newest JOIN lines USING (file_path) WHERE week_end IS NOT NULL
"""

FEATURES_FROM_FILES = f"""
WITH ledger AS ({LEDGER_LINES}), market AS ({LATEST_MARKET_SNAPSHOT})
SELECT l.* EXCLUDE (file_path), {", ".join(MARKET_COLUMNS)}, {second_latest_week("ledger")} AS until_label
FROM ledger l LEFT JOIN market m ON m.week_end = l.week_end - 7
"""

EXPORTED_PRICE_LINES = f"""
WITH {STORE}
SELECT *,
    'snapshots/' || ticker || strftime(min(week_end) OVER whole, '_%Y%m%d')
        || strftime(max(week_end) OVER whole, '_%Y%m%d/') || ticker || '_data.csv' AS file_path,
    row_number() OVER (whole ORDER BY week_end) AS line_no
FROM stored WHERE regexp_full_match(ticker, '{_TICKER}') WINDOW whole AS (PARTITION BY ticker)
"""

EXPORTED_LEDGER_LINES = f"""
WITH {LEDGER}
SELECT counted.* EXCLUDE (entry_id),
    concat('model_predictions_20250917_090000_', ticker,
        strftime(min(week_end) OVER whole, '_%Y%m%d') || strftime(cut_week, '_%Y%m%d'), '.csv') AS file_name,
    row_number() OVER (whole ORDER BY week_end) AS line_no
FROM counted LEFT JOIN cuts USING (ticker)
WHERE regexp_full_match(ticker, '{_TICKER}') WINDOW whole AS (PARTITION BY ticker)
"""

SYNCED_ARCHIVE_LINES = f"""
SELECT 'prices' AS kind, ticker, week_end, weekly_close, NULL AS sarima_pred, NULL AS auto_pred,
    NULL AS sequence_pred, NULL AS actual, file_path
FROM ({EXPORTED_PRICE_LINES})
UNION ALL
SELECT 'ledger', ticker, week_end, NULL, sarima_pred, auto_pred, sequence_pred, actual,
    'predictions/' || CASE WHEN bool_and(week_end BETWEEN '2023-01-01' AND '2025-08-29') OVER (PARTITION BY ticker)
        THEN replace(file_name, '20250917_090000', '20250830_090000') ELSE file_name END
FROM ({EXPORTED_LEDGER_LINES})
"""

PUBLISHED_FORECASTS = f"""
WITH {LEDGER}
SELECT ticker, last(sequence_pred ORDER BY week_end, entry_id) AS prediction, '20250919' AS prediction_date
FROM entries WHERE actual IS NULL GROUP BY ticker
"""
