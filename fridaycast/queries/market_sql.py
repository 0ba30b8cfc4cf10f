"""SQL equivalents of the queries in :mod:`fridaycast.queries.market`."""

from fridaycast.defaults import INDEX_SOURCES, MACRO_SOURCES, MARKET_COLUMNS
from fridaycast.queries.common_sql import (
    MARKET,
    STORE,
    generate_weeks,
    finite_or_null,
    friday_on_or_after,
)

_SOURCES = INDEX_SOURCES | MACRO_SOURCES

_FEEDS = f"""
feeds AS (
    SELECT symbol AS source, bar_date AS dated, index_bar_id AS id, prices.close_price AS figure
    FROM index_bars WHERE symbol IN {tuple(INDEX_SOURCES)}
    UNION ALL
    SELECT series_id, obs_date, obs_id, obs_value FROM macro_observations WHERE series_id IN {tuple(MACRO_SOURCES)}
)"""

_OBSERVATIONS = f"""
observations AS (
    SELECT series_id, obs_date, obs_id, {finite_or_null("obs_value")}
    FROM economic_panel WHERE series_id IS NOT NULL AND obs_date IS NOT NULL
)"""


def _latest_value_expr(source: str) -> str:
    return f"last(figure ORDER BY dated, id) FILTER (source = '{source}' AND isfinite(figure) AND dated <= week_end)"


MARKET_TABLE = f"""
WITH {_FEEDS}, kept AS (SELECT * FROM feeds WHERE dated BETWEEN DATE '2020-01-01' AND DATE '2025-09-12')
SELECT week_end, {", ".join(f"{_latest_value_expr(source)} AS {name}" for source, name in _SOURCES.items())}
FROM (SELECT {generate_weeks(friday_on_or_after("min(dated)"), friday_on_or_after("max(dated)"))} AS week_end FROM kept)
JOIN kept ON dated <= week_end
GROUP BY week_end
"""

_LATEST_OR_STORED_EXPRS = ", ".join(
    f"coalesce({_latest_value_expr(source)}, (SELECT arg_max({name}, m.week_end) FROM market m))"
    for source, name in _SOURCES.items()
)

REFRESHED_MARKET_TABLE = f"""
WITH {_FEEDS}, {MARKET},
taken AS (
    SELECT *, (SELECT max(week_end) FROM market) AS mark FROM feeds
    WHERE dated > mark AND dated <= DATE '2025-09-12' AND DATE '2025-09-17' - mark > 7
)
SELECT *, false AS is_new FROM market
UNION ALL
SELECT week_end, {_LATEST_OR_STORED_EXPRS}, true
FROM (SELECT {generate_weeks(friday_on_or_after("(min(mark) + 1)"), friday_on_or_after("max(dated)"))} AS week_end FROM taken)
LEFT JOIN taken ON dated <= week_end
GROUP BY week_end
"""

ALIGNED_INDEXES = f"""
WITH {_FEEDS},
kept AS (SELECT * FROM feeds WHERE source IN {tuple(INDEX_SOURCES)} AND dated >= DATE '2020-01-01')
SELECT week_end, {", ".join(f"{_latest_value_expr(source)} AS {name}" for source, name in INDEX_SOURCES.items())}
FROM (SELECT source, {generate_weeks(friday_on_or_after("min(dated)"), friday_on_or_after("max(dated)"))} AS week_end FROM kept GROUP BY source)
JOIN kept USING (source)
GROUP BY week_end
"""

_FLAT_PRICES = ", ".join(
    f"CASE WHEN isfinite(prices.{name}) THEN prices.{name} END AS prices_{name}"
    for name in ("open_price", "high_price", "low_price", "close_price")
)

FLAT_INDEX_QUOTES = f"""
SELECT symbol, bar_date, index_bar_id, {_FLAT_PRICES}, prices.volume AS prices_volume
FROM index_bars WHERE symbol IS NOT NULL AND bar_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol, bar_date ORDER BY index_bar_id DESC) = 1
"""

ALIGNED_PANEL = f"""
WITH {_OBSERVATIONS},
weeks AS (
    SELECT series_id, {generate_weeks(friday_on_or_after("first_date"), friday_on_or_after("last_date"))} AS week_end
    FROM (SELECT series_id, min(obs_date) AS first_date, max(max(obs_date)) OVER () AS last_date
          FROM observations GROUP BY series_id)
),
valued AS (
    SELECT series_id, obs_date, arg_max(obs_value, obs_id) AS obs_value
    FROM observations WHERE obs_value IS NOT NULL GROUP BY ALL
)
SELECT w.*, obs_value, obs_date AS source_date
FROM weeks w ASOF LEFT JOIN valued v ON w.series_id = v.series_id AND week_end >= obs_date
"""

_FORWARD_FILL_EXPRS = ", ".join(
    f"last_value({name} IGNORE NULLS) OVER w AS {name}"
    for name in ("weekly_close", *MARKET_COLUMNS)
)

PRICES_WITH_MARKET = f"""
WITH {STORE}, {MARKET},
dates AS (
    SELECT ticker, week_end FROM stored
    UNION SELECT ticker, unnest((SELECT list(week_end) FROM market)) FROM (SELECT DISTINCT ticker FROM stored)
)
SELECT ticker, week_end, {_FORWARD_FILL_EXPRS}
FROM dates LEFT JOIN stored USING (ticker, week_end) LEFT JOIN market USING (week_end)
WINDOW w AS (PARTITION BY ticker ORDER BY week_end)
"""

CURRENT_OBSERVATIONS = f"""
WITH {_OBSERVATIONS}
SELECT * FROM observations QUALIFY row_number() OVER (PARTITION BY series_id, obs_date ORDER BY obs_id DESC) = 1
"""

REFRESHED_FEED = f"""
SELECT series_id, obs_date, obs_value, year(obs_date) = 2025 AS is_new
FROM ({CURRENT_OBSERVATIONS})
WHERE obs_date >= DATE '2020-01-01' AND obs_date < DATE '2025-09-17'
QUALIFY min(year(obs_date)) OVER (PARTITION BY series_id) < 2025
"""

SERIES_PROFILES = """
WITH gaps AS (
    SELECT series_id, obs_date - lag(obs_date) OVER (PARTITION BY series_id ORDER BY obs_date) AS gap
    FROM (SELECT DISTINCT series_id, obs_date FROM economic_panel)
),
usual AS (
    SELECT series_id, gap FROM gaps WHERE gap IS NOT NULL GROUP BY series_id, gap
    QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY count(*) DESC, gap) = 1
)
SELECT series_id, count(*) AS n_rows, rank() OVER (ORDER BY count(*) DESC) AS size_rank,
    count(DISTINCT obs_date) AS n_dates, min(obs_date) AS first_date, max(obs_date) AS last_date,
    CAST(min(gap) AS INTEGER) AS usual_gap_days
FROM economic_panel LEFT JOIN usual USING (series_id) WHERE series_id IS NOT NULL GROUP BY series_id
"""
