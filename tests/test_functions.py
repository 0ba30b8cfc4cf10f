from datetime import UTC, date, datetime, timedelta

from pyspark.sql.functions import col, lit

from fridaycast.functions import dates, names
from fridaycast.functions.numbers import parse_number


def evaluate(spark, func, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(func(col("value"))).collect()]


def test_friday_helpers_for_each_day_of_week(spark):
    days = [date(2025, 9, 15) + timedelta(days=offset) for offset in range(7)]
    assert [(day - dates.friday_before(day)).days for day in days] == [
        3,
        4,
        5,
        6,
        7,
        1,
        2,
    ]
    assert [(dates.friday_after(day) - day).days for day in days] == [
        4,
        3,
        2,
        1,
        7,
        6,
        5,
    ]
    assert evaluate(spark, dates.last_trading_friday, days, "date") == list(
        map(dates.friday_before, days)
    )
    assert evaluate(spark, dates.next_friday, days, "date") == list(
        map(dates.friday_after, days)
    )
    assert (
        evaluate(spark, dates.week_ending, days, "date")
        == [date(2025, 9, 19)] * 5 + [date(2025, 9, 26)] * 2
    )


def test_week_boundary_is_midnight_in_exchange_timezone(spark):
    saturday = datetime(2024, 1, 6, 5, tzinfo=UTC)
    rows = [
        (saturday - timedelta(microseconds=1), "America/New_York"),
        (saturday, "America/New_York"),
    ]
    rows += [
        (saturday, "US/Pacific"),
        (saturday, "PST"),
        (datetime(1969, 12, 31, 23, 59, 59, 5, tzinfo=UTC), None),
    ]
    bars_df = spark.createDataFrame(rows, "at timestamp, zone string")
    result = bars_df.select(
        dates.to_local_timestamp("at", "zone"),
        dates.week_ending(dates.local_date("at", "zone")),
    )
    assert list(map(tuple, result.collect())) == [
        (datetime(2024, 1, 5, 23, 59, 59, 999_999), date(2024, 1, 5)),
        (datetime(2024, 1, 6), date(2024, 1, 12)),
        (datetime(2024, 1, 5, 21), date(2024, 1, 5)),
        (datetime(2024, 1, 6, 5), date(2024, 1, 12)),
        (datetime(1969, 12, 31, 23, 59, 59, 5), date(1970, 1, 2)),
    ]


def test_parse_number_accepts_only_finite_decimals(spark):
    assert evaluate(spark, parse_number, ["1", "-.5", "+2.", "1.5E-3", " 7 "]) == [
        1,
        -0.5,
        2,
        0.0015,
        7,
    ]
    assert set(
        evaluate(
            spark,
            parse_number,
            ["", "NaN", "inf", "1e999", "1d", "0x1p3", "1,5", "1\n", None],
        )
    ) == {None}


def test_label_omits_date_range_when_end_is_null(spark):
    def format_label(end):
        return names.format_date_range_label(
            lit("AAA"), start=lit(date(2023, 1, 1)), end=end
        )

    assert evaluate(spark, format_label, [date(2023, 12, 31), None], "date") == [
        "AAA_20230101_20231231",
        "AAA",
    ]
