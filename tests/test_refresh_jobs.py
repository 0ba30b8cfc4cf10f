from datetime import UTC, date, datetime, time, timedelta

import pytest
from fridaycast.sources import company
from fridaycast.sources.landed import read_landed
from tests.helpers import nth_friday, table

RUN_DATE = date(2025, 9, 17)


@pytest.fixture
def bars(spark):
    """Friday bars for weeks 0 to 11, with a trading halt in weeks 4 to 6."""
    timestamps = {
        week: datetime.combine(nth_friday(week), time(15), UTC)
        for week in range(12)
        if not 4 <= week <= 6
    }
    rows = [
        (week, "a", ts, None, None, None, None, float(week), None, ts)
        for week, ts in timestamps.items()
    ]
    return table(spark, "price_bars", rows)


def nth_saturday(week: int) -> date:
    return nth_friday(week) + timedelta(days=1)


def test_company_feed_parsers_log_discarded_data(spark, odd_landing, caplog):
    company.parse_news(read_landed(spark, odd_landing, "company_fetches"))
    company.parse_recommendations(read_landed(spark, odd_landing, "analyst_grades"))
    company.parse_fundamentals(read_landed(spark, odd_landing, "company_fetches"))
    news_log, recommendations_log, fundamentals_log = caplog.messages
    assert (
        "(10)" in news_log
        and "(10)" in recommendations_log
        and "'market_cap': 9" in fundamentals_log
    )
