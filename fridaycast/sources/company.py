"""Parsers for supplementary company feeds: dividends, news, analyst grades and fundamentals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count_if,
    exists,
    forall,
    isnull,
    nullifzero,
    posexplode,
    schema_of_variant,
    timestamp_seconds,
    upper,
    when,
)

from fridaycast.functions.dates import local_date, parse_timestamp_ntz
from fridaycast.functions.numbers import finite_or_null, parse_number
from fridaycast.functions.text import parse_strict_json
from fridaycast.operators.latest import latest_per_key
from fridaycast.reporting import log, report
from fridaycast.session import checkpoint

# JSON fields to extract from a company response, mapped to output column names.
FUNDAMENTALS = {
    "marketCap": "market_cap",
    "trailingPE": "trailing_pe",
    "forwardPE": "forward_pe",
    "priceToBook": "price_to_book",
    "debtToEquity": "debt_to_equity",
    "returnOnEquity": "return_on_equity",
    "grossMargins": "gross_margins",
}

STORIES_SCHEMA = "array<struct<title: variant, link: variant, pubDate: variant>>"
MAX_EPOCH_SECONDS = 9_999_999_999


def parse_dividends(events: DataFrame) -> DataFrame:
    """Return the latest dividend per ticker and local ex-date. Corrections replace the amount rather than add to it."""
    dividends = events.filter("ex_ts IS NOT NULL").select(
        upper("ticker").alias("ticker"),
        local_date("ex_ts", "tz_name").alias("ex_date"),
        finite_or_null(col("dividend")).alias("dividend"),
        "dividend_id",
    )
    return latest_per_key(dividends, ["ticker", "ex_date"], ["dividend_id"]).drop(
        "dividend_id"
    )


def parse_news(fetches: DataFrame) -> DataFrame:
    """Return one row per fetch and story. Report and drop responses that are malformed or have no publication times."""
    responses = fetches.select("fetch_id", "ticker", "news_json").distinct()
    parsed = responses.withColumn(
        "news", parse_strict_json(col("news_json"), STORIES_SCHEMA)
    )
    is_valid = (
        col("news.well_formed")
        & forall("news.value", lambda story: story.isNotNull())
        & exists(
            "news.value", lambda story: schema_of_variant(story["pubDate"]) != "VOID"
        )
    ).eqNullSafe(True)
    report(
        parsed.filter(~is_valid).select("fetch_id", "ticker"),
        "Fetches without news or publication times",
    )

    stories = parsed.select(
        "*", posexplode(when(is_valid, col("news.value"))).alias("index", "story")
    )
    seconds = _json_value("story.pubDate", "BIGINT")
    return stories.select(
        "fetch_id",
        (col("index") + 1).alias("story_no"),
        upper("ticker").alias("ticker"),
        timestamp_seconds(when(seconds.between(0, MAX_EPOCH_SECONDS), seconds)).alias(
            "published_at"
        ),
        _json_value("story.title", "STRING").alias("news_title"),
        _json_value("story.link", "STRING").alias("news_link"),
    )


def parse_recommendations(grades: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Parse grade changes with timezone-naive timestamps. Report and drop rows without a parseable date."""
    parsed = grades.select(
        "grade_id",
        upper("ticker").alias("ticker"),
        parse_timestamp_ntz(col("grade_date")).alias("graded_at"),
        "to_grade",
        "from_grade",
        "grade_action",
        *passthrough_columns,
    )
    report(
        parsed.filter("graded_at IS NULL").select("grade_id").distinct(),
        "Grades without a readable date",
    )
    return parsed.filter("graded_at IS NOT NULL").distinct()


def parse_fundamentals(fetches: DataFrame) -> DataFrame:
    """Parse the metrics in each ticker's latest response. Zeros and placeholders mean "unknown" and become null."""
    responses = fetches.select(
        upper("ticker").alias("ticker"), "fetch_id", "fetched_at", "info_json"
    )
    fields_ddl = ", ".join(f"{field}: string" for field in FUNDAMENTALS)
    latest = latest_per_key(
        responses, ["ticker"], ["fetched_at", "fetch_id"]
    ).withColumn("info", parse_strict_json(col("info_json"), f"struct<{fields_ddl}>"))
    metrics = [
        when(
            col("info.well_formed"),
            nullifzero(parse_number(col(f"info.value.{field}"))),
        ).alias(name)
        for field, name in FUNDAMENTALS.items()
    ]
    result = checkpoint(latest.select("ticker", "fetch_id", *metrics))
    null_counts = result.select(
        [count_if(isnull(name)).alias(name) for name in FUNDAMENTALS.values()]
    ).first()
    if any(null_counts):
        log.warning(
            "Tickers that lack each fundamental figure: %s", null_counts.asDict()
        )
    return result


def _json_value(field: str, data_type: str) -> Column:
    """Return a JSON field if it has the given type, otherwise null. Never coerces between strings and numbers."""
    return when(schema_of_variant(field) == data_type, col(field).try_cast(data_type))
