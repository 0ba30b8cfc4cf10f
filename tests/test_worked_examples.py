"""Tests with hand-computed expected values for reports that are otherwise only checked against SQL."""

from datetime import date, timedelta

import pytest

from fridaycast.forecasting import scores
from fridaycast.forecasting.ensemble import ensemble_forecast
from fridaycast.operators.profile import profile_series
from fridaycast.sources.archive import catalog_snapshots, validate_files
from fridaycast.stacking.encoding import build_design_rows
from fridaycast.stacking.features import assign_splits
from tests.helpers import nth_friday, rows_of, table
from tests.test_ledger_jobs import FIRST_RUN


@pytest.fixture
def ledger(spark):
    """Ledger with two weeks in each of two years plus a pending week. Model errors are +1, -2, and 0 (except once)."""
    weeks = [
        (0, 99, 99, 99, 99),
        (0, 11, 8, 10, 10),
        (1, 21, 18, 20, 20),
        (60, 11, 8, 10, 10),
        (61, 41, 38, 46, 40),
    ]
    rows = [
        (entry_id, "A", nth_friday(week), *map(float, values), FIRST_RUN)
        for entry_id, (week, *values) in enumerate(weeks)
    ]
    return table(
        spark,
        "forecast_ledger",
        [*rows, (9, "A", nth_friday(62), 7.0, 8.0, 9.0, None, FIRST_RUN)],
    )


def test_overall_scores(ledger):
    """Excluding the first week, the actuals are 20, 10 and 40, with a total sum of squares of 1400 / 3."""
    result = {
        name: metrics for name, *metrics in scores.overall_scores(ledger).collect()
    }
    assert result["sarima"] == pytest.approx(
        [3, 1, 1, (5 + 10 + 2.5) / 3, 1 - 9 / 1400]
    )
    assert result["sequence"] == pytest.approx([3, 2, 12**0.5, 15 / 3, 1 - 108 / 1400])
    assert result["last_value"] == pytest.approx(
        [3, 50 / 3, (1100 / 3) ** 0.5, (50 + 100 + 75) / 3, 1 - 3300 / 1400]
    )


def test_yearly_stability(ledger):
    """The sequence model is exact in 2020. In 2021 its MAE is 3 and its R-squared is 1 - 18 / 225."""
    result = {
        name: metrics for name, *metrics in scores.yearly_stability(ledger).collect()
    }
    assert result["sequence"] == pytest.approx([2, 1.5, 1.5, 0.96, 0.04])


def test_selects_pending_forecast_from_best_forecaster(ledger):
    assert rows_of(scores.select_best_per_ticker(ledger)) == [
        ("A", "sarima", 4, 1, nth_friday(62), 7)
    ]
    assert rows_of(scores.select_best_per_ticker(ledger.filter("entry_id < 4"))) == [
        ("A", "sequence", 3, 0, None, None)
    ]


def test_ensemble_forecast_on_linear_trend(spark):
    """For the series 1 to 14, drift predicts 14 + h, last value predicts 14, and the five-week mean predicts 12."""
    trend = [(n, "line", nth_friday(n), float(n)) for n in range(1, 15)]
    panel_df = table(
        spark,
        "economic_panel",
        trend + [(n + 20, "short", day, value) for n, _, day, value in trend[1:]],
    )
    expected = [
        (
            "line",
            h,
            nth_friday(14 + h),
            "drift,last,average",
            pytest.approx((40 + h) / 3),
        )
        for h in (1, 2, 3)
    ]
    assert rows_of(ensemble_forecast(panel_df)) == expected


def test_series_profiles(spark):
    offsets_by_series = {"a": [0, 7, 14, 15], "b": [0, 0, 9, 12], "c": [None]}
    rows = [
        (name, None if n is None else nth_friday(0) + timedelta(n))
        for name, offsets in offsets_by_series.items()
        for n in offsets
    ]
    assert rows_of(
        profile_series(spark.createDataFrame(rows, "id string, day date"), "id", "day")
    ) == [
        ("a", 4, 1, 4, nth_friday(0), date(2020, 1, 18), 7),
        ("b", 4, 1, 3, nth_friday(0), date(2020, 1, 15), 3),
        ("c", 1, 3, 0, None, None, None),
    ]


def test_design_rows(spark):
    """The training forecasts, 1 and 5, have mean 3 and standard deviation 2."""
    rows = [
        (1, "B", 1.0, 0.0),
        (2, "A", 5.0, 0.0),
        (3, "NEW", 9.0, None),
        (4, "C", None, 0.0),
    ]
    features_df = spark.createDataFrame(
        rows, "entry_id long, ticker string, own_pred double, actual double"
    )
    assert rows_of(build_design_rows(assign_splits(features_df))) == [
        (1, "B", True, [-1], [1], 3),
        (2, "A", True, [1], [0], 3),
        (3, "NEW", False, [3], [None], 3),
    ]


def test_catalogs_and_validates_small_archive(spark):
    contents_by_path = {
        "predictions/a.csv": None,
        "snapshots/A_20200103_20200110/A_data.csv": "Date,Weekly_Close\n2020-01-03,1\n\n2020-02-30,2\n",
        "snapshots/A_20200103_20200110/notes.txt": "",
        "snapshots/A_20200104_20200109/A_data.csv": "Date,Close\n2020-01-03,1\n",
        "snapshots/A_20200103_20201301/market_data.csv": "Date\n",
    }
    files_df = spark.createDataFrame(
        list(contents_by_path.items()), "file_path string, body string"
    )
    assert rows_of(catalog_snapshots(files_df)) == [
        ("A_20200103_20200110", "ticker", "A", nth_friday(0), nth_friday(1), 2, True),
        ("A_20200103_20201301", "other", None, None, None, 1, False),
        (
            "A_20200104_20200109",
            "ticker",
            "A",
            date(2020, 1, 4),
            date(2020, 1, 9),
            1,
            False,
        ),
    ]
    assert [row[1:] for row in rows_of(validate_files(files_df))] == [
        ("ledger", "Date,actual", 0, 0, False),
        ("prices", "", 2, 1, True),
        ("market", "", 0, 0, True),
        ("prices", "Weekly_Close", 1, 0, False),
    ]
