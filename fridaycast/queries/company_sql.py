"""Reference SQL for :mod:`fridaycast.queries.company`."""

from fridaycast.queries.common_sql import (
    LEDGER,
    STORE,
    parse_finite_number,
    finite_or_null,
    friday_on_or_after,
    with_local_timestamp,
)
from fridaycast.sources.company import FUNDAMENTALS

DIVIDENDS = f"""
SELECT upper(ticker) AS ticker, CAST(local_ts AS DATE) AS ex_date, {finite_or_null("dividend")}
FROM {with_local_timestamp("dividend_events", "ex_ts")}
QUALIFY row_number() OVER (PARTITION BY upper(ticker), ex_date ORDER BY dividend_id DESC) = 1
"""

NEWS_STORIES = """
WITH responses AS (
    SELECT DISTINCT fetch_id, upper(ticker) AS ticker, json_extract(TRY_CAST(news_json AS JSON), '$[*]') AS stories
    FROM company_fetches
),
stories AS (
    SELECT fetch_id, ticker, unnest(stories) AS story, generate_subscripts(stories, 1) AS story_no FROM responses
)
SELECT fetch_id, CAST(story_no AS INTEGER) AS story_no, ticker,
    CASE WHEN regexp_full_match(CAST(story -> 'pubDate' AS VARCHAR), '[0-9]{1,10}')
        THEN to_timestamp(CAST(story ->> 'pubDate' AS BIGINT)) END AS published_at,
    story ->> 'title' AS news_title, story ->> 'link' AS news_link
FROM stories
WINDOW response AS (PARTITION BY fetch_id)
QUALIFY bool_and(json_type(story) = 'OBJECT') OVER response AND count(story ->> 'pubDate') OVER response > 0
"""

GRADE_CHANGES = r"""
SELECT DISTINCT grade_id, upper(ticker) AS ticker, TRY_CAST(left(grade_date, 19) AS TIMESTAMP) AS graded_at,
    to_grade, from_grade, grade_action
FROM analyst_grades
WHERE regexp_full_match(grade_date, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):\d\d:\d\d(Z|[+-]\d\d:\d\d)?)?')
    AND graded_at IS NOT NULL
"""

_FUNDAMENTAL_EXPRS = ", ".join(
    "nullif(" + parse_finite_number(f"(info ->> '{key}')") + f", 0) AS {column}"
    for key, column in FUNDAMENTALS.items()
)

LATEST_FUNDAMENTALS = f"""
SELECT ticker, fetch_id, {_FUNDAMENTAL_EXPRS}
FROM (
    SELECT upper(ticker) AS ticker, fetch_id, TRY_CAST(info_json AS JSON) AS info FROM company_fetches
    QUALIFY row_number() OVER (PARTITION BY upper(ticker) ORDER BY fetched_at DESC, fetch_id DESC) = 1
)
"""

WEEKLY_SIGNALS = f"""
WITH {STORE},
paid AS (SELECT ticker, {friday_on_or_after("ex_date")} AS week_end, sum(dividend) AS amount FROM ({DIVIDENDS}) GROUP BY ALL),
reported AS (
    SELECT ticker, {friday_on_or_after("CAST(timezone('UTC', published_at) AS DATE)")} AS week_end, count(*) AS stories
    FROM (SELECT DISTINCT * EXCLUDE (fetch_id, story_no) FROM ({NEWS_STORIES})) GROUP BY ALL
),
graded AS (
    SELECT ticker, {friday_on_or_after("CAST(graded_at AS DATE)")} AS week_end,
        count(*) FILTER (grade_action = 'up') AS ups, count(*) FILTER (grade_action = 'down') AS downs
    FROM ({GRADE_CHANGES}) GROUP BY ALL
)
SELECT stored.*, coalesce(amount, 0) AS dividend, coalesce(stories, 0) AS n_stories,
    coalesce(ups, 0) AS n_upgrades, coalesce(downs, 0) AS n_downgrades
FROM stored
LEFT JOIN paid USING (ticker, week_end)
LEFT JOIN reported USING (ticker, week_end)
LEFT JOIN graded USING (ticker, week_end)
"""

PRIOR_WEEK_COVARIATES = f"""
WITH {LEDGER}, paid AS ({DIVIDENDS}), published AS ({NEWS_STORIES}), graded AS ({GRADE_CHANGES}),
known AS (
    SELECT entry_id,
        (SELECT sum(dividend) FROM paid WHERE ticker = e.ticker AND e.week_end - ex_date BETWEEN 7 AND 13) AS amount,
        (SELECT count(DISTINCT news_link) FROM published WHERE ticker = e.ticker
            AND e.week_end - CAST(timezone('UTC', published_at) AS DATE) BETWEEN 7 AND 13) AS n_stories,
        (SELECT last([to_grade, grade_action] ORDER BY graded_at, grade_id) FROM graded
            WHERE ticker = e.ticker AND e.week_end - CAST(graded_at AS DATE) >= 7) AS latest
    FROM entries e
)
SELECT entry_id, coalesce(amount, 0) AS dividend_sum, n_stories,
    coalesce(nullif(lower(trim(latest[1], ' ')), ''), 'none') AS grade,
    coalesce(nullif(lower(trim(latest[2], ' ')), ''), 'none') AS grade_action
FROM known
"""

SEASONS_AND_FIRMS = f"""
WITH {LEDGER}, graded AS (SELECT g.*, firm FROM ({GRADE_CHANGES}) g JOIN analyst_grades USING (grade_id))
SELECT entry_id, ticker || strftime(week_end, '/%V') AS season,
    coalesce((SELECT last(firm ORDER BY graded_at, grade_id) FROM graded
        WHERE ticker = e.ticker AND e.week_end - CAST(graded_at AS DATE) >= 7), 'none') AS firm
FROM entries e
"""
