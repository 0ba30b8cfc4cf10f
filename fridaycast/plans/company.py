"""Dividend, news and analyst grade features aligned to the weekly price calendar."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    date_add,
    explode,
    format_string,
    lit,
    lower,
    nullif,
    sequence,
    to_date,
    trim,
    weekofyear,
)

from fridaycast.functions.dates import utc_date, week_ending
from fridaycast.operators.fill import forward_fill
from fridaycast.operators.latest import latest_per_key
from fridaycast.sources.stored import get_stored_weeks

SIGNALS = ("dividend", "n_stories", "n_upgrades", "n_downgrades")
WEEK_KEYS = ["ticker", "week_end"]


def weekly_signals(
    prices: DataFrame, dividends: DataFrame, news: DataFrame, grades: DataFrame
) -> DataFrame:
    """Aggregate dividends, news stories and grade changes for each stored ticker and week.

    The feeds are the tables from :mod:`fridaycast.sources.company`. Stories are deduplicated before counting.
    """
    stories = news.select(
        "ticker", "published_at", "news_title", "news_link"
    ).distinct()
    events = [
        dividends.selectExpr("ticker", "ex_date AS day", "dividend"),
        stories.select(
            "ticker", utc_date("published_at").alias("day"), lit(1).alias("n_stories")
        ),
        grades.selectExpr(
            "ticker",
            "date(graded_at) AS day",
            "int(grade_action = 'up') AS n_upgrades",
            "int(grade_action = 'down') AS n_downgrades",
        ),
    ]
    weekly_totals = (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), events)
        .groupBy("ticker", week_ending("day").alias("week_end"))
        .agg(*[F.sum(name).alias(name) for name in SIGNALS])
    )
    return (
        get_stored_weeks(prices)
        .join(weekly_totals, ["ticker", "week_end"], "left")
        .fillna(0, subset=SIGNALS)
    )


def company_covariates(
    weeks: DataFrame, dividends: DataFrame, news: DataFrame, grades: DataFrame
) -> DataFrame:
    """Build company covariates for each ``ticker`` and ``week_end`` in ``weeks``, as of one week earlier.

    ``dividend_sum`` and ``n_stories`` (distinct links) cover the seven days ending on the as-of date. ``grade`` and
    ``grade_action`` are the lowercased values of the latest analyst grade as of that date, or "none".
    """
    weeks = weeks.select(WEEK_KEYS).dropna().distinct()

    def explode_lagged_week_ends(event_date: Column) -> Column:
        return explode(
            sequence(date_add(event_date, 7), date_add(event_date, 13))
        ).alias("week_end")

    def normalize_label(name: str) -> Column:
        return coalesce(nullif(lower(trim(name)), lit("")), lit("none"))

    lagged_dividends = dividends.select(
        "ticker", "dividend", explode_lagged_week_ends(col("ex_date"))
    )
    links = news.select(
        "ticker", "news_link", utc_date("published_at").alias("day")
    ).distinct()
    lagged_news = links.select(
        "ticker", "news_link", explode_lagged_week_ends(col("day"))
    )

    normalized_grades = grades.withColumns(
        {
            "grade": normalize_label("to_grade"),
            "grade_action": normalize_label("grade_action"),
        }
    )
    return (
        weeks.join(
            lagged_dividends.groupBy(WEEK_KEYS).agg(
                F.sum("dividend").alias("dividend_sum")
            ),
            WEEK_KEYS,
            "left",
        )
        .join(
            lagged_news.groupBy(WEEK_KEYS).agg(
                count_distinct("news_link").alias("n_stories")
            ),
            WEEK_KEYS,
            "left",
        )
        .join(
            _join_latest_grade(weeks, normalized_grades, ["grade", "grade_action"]),
            WEEK_KEYS,
        )
        .fillna({"dividend_sum": 0, "n_stories": 0})
    )


def season_and_firm_features(weeks: DataFrame, grades: DataFrame) -> DataFrame:
    """Build two categorical features for each ``ticker`` and ``week_end`` in ``weeks``.

    ``season`` combines the ticker and the ISO week number, so it has up to 53 levels per ticker. ``firm`` is the
    issuer of the ticker's latest analyst grade as of one week earlier, or "none".
    """
    filled_grades = grades.fillna({"firm": "none"})
    season = format_string("%s/%02d", "ticker", weekofyear("week_end")).alias("season")
    return _join_latest_grade(
        weeks.select(WEEK_KEYS).dropna().distinct(), filled_grades, ["firm"]
    ).select(*WEEK_KEYS, season, "firm")


def _join_latest_grade(
    weeks: DataFrame, grades: DataFrame, columns: list[str]
) -> DataFrame:
    """As-of join ``weeks`` to the ``columns`` of the ticker's latest grade at least seven days old, or "none"."""
    lagged_grades = grades.withColumn("week_end", date_add(to_date("graded_at"), 7))
    changes = latest_per_key(
        lagged_grades, WEEK_KEYS, ["graded_at", "grade_id"]
    ).select(*WEEK_KEYS, *columns)
    timeline = weeks.withColumn("is_wanted", lit(True)).join(changes, WEEK_KEYS, "full")
    return (
        forward_fill(timeline, ["ticker"], columns)
        .filter("is_wanted")
        .drop("is_wanted")
        .fillna("none", columns)
    )
