"""Queries on the supplementary company data feeds."""

from pyspark.sql import DataFrame, SparkSession

from fridaycast.plans.company import weekly_signals
from fridaycast.sources.company import (
    parse_dividends,
    parse_fundamentals,
    parse_news,
    parse_recommendations,
)
from fridaycast.sources.landed import read_landed


def dividends_table(spark: SparkSession, landing: str) -> DataFrame:
    """Return dividends by ticker and local ex-date."""
    return parse_dividends(read_landed(spark, landing, "dividend_events"))


def news_table(spark: SparkSession, landing: str) -> DataFrame:
    """Return the stories parsed from each news fetch."""
    return parse_news(read_landed(spark, landing, "company_fetches"))


def recommendations_table(spark: SparkSession, landing: str) -> DataFrame:
    """Return analyst grade changes that have a valid date."""
    return parse_recommendations(read_landed(spark, landing, "analyst_grades"))


def fundamentals_table(spark: SparkSession, landing: str) -> DataFrame:
    """Return the latest fundamentals for each ticker."""
    return parse_fundamentals(read_landed(spark, landing, "company_fetches"))


def weekly_company_signals(spark: SparkSession, landing: str) -> DataFrame:
    """Join stored prices with weekly aggregates of dividends, news stories and grade changes."""
    feeds = (
        query(spark, landing)
        for query in (dividends_table, news_table, recommendations_table)
    )
    return weekly_signals(read_landed(spark, landing, "weekly_store"), *feeds)
