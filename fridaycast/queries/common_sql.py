"""Common table expressions and helpers shared by the reference SQL."""

from fridaycast.defaults import FORECAST_COLUMNS, MARKET_COLUMNS


def finite_or_null(*columns: str) -> str:
    """Build a select list that replaces NaN and infinity with null in ``columns``."""
    return ", ".join(
        f"CASE WHEN isfinite({column}) THEN {column} END AS {column}"
        for column in columns
    )


def parse_finite_number(expr: str) -> str:
    """Build SQL that casts ``expr`` to a double, or null if it is invalid or non-finite."""
    return f"CASE WHEN isfinite(TRY_CAST({expr} AS DOUBLE)) THEN TRY_CAST({expr} AS DOUBLE) END"


def friday_on_or_after(date_expr: str) -> str:
    """Build SQL for the first Friday on or after ``date_expr``."""
    return f"({date_expr} + CAST((12 - isodow({date_expr})) % 7 AS INTEGER))"


def generate_weeks(start_date: str, end_date: str) -> str:
    """Build SQL that generates a row every seven days from ``start_date`` through ``end_date``."""
    return f"CAST(unnest(generate_series({start_date}, {end_date}, INTERVAL 7 DAY)) AS DATE)"


def second_latest_week(table: str) -> str:
    """Build a subquery for the second latest (or only) distinct ``week_end`` in ``table``, as yyyyMMdd."""
    latest_two = f"SELECT DISTINCT week_end FROM {table} ORDER BY week_end DESC LIMIT 2"
    return f"(SELECT strftime(min(week_end), '%Y%m%d') FROM ({latest_two}))"


def with_local_timestamp(table: str, timestamp_col: str) -> str:
    """Build a subquery on ``table`` that adds ``local_ts``: ``timestamp_col`` in the row's time zone."""
    return f"""(
        SELECT t.*, timezone(coalesce(z.name, 'UTC'), {timestamp_col}) AS local_ts
        FROM {table} t LEFT JOIN pg_timezone_names() z ON z.name = tz_name WHERE {timestamp_col} IS NOT NULL
    )"""


BARS = f"""
bars AS (
    SELECT DISTINCT bar_id, upper(ticker) AS ticker, bar_ts, landed_at, volume,
        {finite_or_null("open_price", "high_price", "low_price", "close_price")},
        local_ts, CAST(local_ts AS DATE) AS bar_date, {friday_on_or_after("bar_date")} AS week_end
    FROM {with_local_timestamp("price_bars", "bar_ts")} WHERE ticker IS NOT NULL
),
kept_bars AS (SELECT * FROM bars WHERE bar_date BETWEEN DATE '2020-01-01' AND DATE '2025-09-12'),
last_closes AS (
    SELECT ticker, week_end, last(close_price ORDER BY bar_ts, bar_id) AS weekly_close
    FROM kept_bars WHERE close_price IS NOT NULL GROUP BY ALL
)"""

STORE = f"""
stored AS (
    SELECT DISTINCT ticker, week_end, {finite_or_null("weekly_close")} FROM weekly_store WHERE week_end IS NOT NULL
),
series AS (SELECT * FROM stored WHERE weekly_close IS NOT NULL)"""

MARKET = f"""
market AS (SELECT week_end, {finite_or_null(*MARKET_COLUMNS)} FROM market_store)"""

LEDGER = f"""
entries AS (
    SELECT entry_id, ticker, week_end, {finite_or_null(*FORECAST_COLUMNS, "actual")}
    FROM forecast_ledger WHERE week_end IS NOT NULL
),
counted AS (SELECT * FROM entries QUALIFY entry_id = max(entry_id) OVER (PARTITION BY ticker, week_end)),
cuts AS (SELECT ticker, max(week_end) AS cut_week FROM counted WHERE actual IS NOT NULL GROUP BY ticker)"""
