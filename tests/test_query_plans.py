"""Tests for the physical plan properties that queries need to scale on a large cluster."""

import re
from datetime import date
from functools import partial

import pytest

from fridaycast.operators.incremental import scan_after_marks
from fridaycast.queries import forecasting, market, prices, stacking
from fridaycast.sources.bars import scan_bars
from fridaycast.sources.landed import read_landed

JVM_ONLY_QUERIES = [
    prices.weekly_aggregates,
    prices.bars_after_mark,
    market.panel_weekly_alignment,
    market.prices_with_market,
    market.panel_series_profile,
    forecasting.auto_forecast_backtest,
    forecasting.evolutionary_model_search,
    forecasting.multi_horizon_ensemble,
    stacking.labelled_split,
]


@pytest.fixture
def plan_of(spark, landing, capsys):
    def explain(query) -> str:
        query(spark, landing).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("query", JVM_ONLY_QUERIES, ids=lambda query: query.__name__)
def test_plan_has_no_python_udf_cross_join_or_global_window(plan_of, query):
    plan = plan_of(query)
    assert not re.search("Python|Arrow|Pandas|CartesianProduct|NestedLoop", plan)
    assert not re.search(
        r"windowspecdefinition\(\w+#\d+L? (ASC|DESC)|windowspecdefinition\(specified",
        plan,
    )


@pytest.mark.parametrize(
    "query",
    [
        prices.weekly_last_wide,
        forecasting.auto_forecast_backtest,
        forecasting.custom_forecaster_backtest,
        forecasting.evolutionary_model_search,
    ],
    ids=lambda query: query.__name__,
)
def test_weekly_aggregation_and_series_grouping_use_one_shuffle_each(plan_of, query):
    assert len(re.findall(r"^\(\d+\) Exchange", plan_of(query), re.MULTILINE)) == 2


def test_plan_pushes_down_bar_filters_and_avoids_sort_aggregate(plan_of):
    plan = plan_of(forecasting.forecast_with_track_record)
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(bar_ts.*LessThan\(bar_ts", plan
    )
    assert "open_price" not in plan and "SortAggregate" not in plan


def test_weekly_aggregates_do_not_rescan_materialized_bars(plan_of):
    assert not re.search("price_bars|Join", plan_of(prices.weekly_aggregates))


def test_refresh_reads_recent_bars_and_scans_history_only_for_stale_tickers(
    spark, landing, capsys
):
    watermarks_df = spark.createDataFrame(
        [("LIVE", date(2025, 8, 29)), ("DORMANT", date(2021, 1, 1))], ["ticker", "mark"]
    )
    scan = partial(scan_bars, read_landed(spark, landing, "price_bars"))
    for selected_df, lower_bounds in (
        (watermarks_df, ["2021-01-01", "2025-08-29"]),
        (watermarks_df.where("ticker = 'LIVE'"), ["2025-08-29"]),
    ):
        scan_after_marks(
            scan, selected_df, date(2025, 9, 12), "ticker", "bar_date", "bar_id"
        ).explain("formatted")
        pushed_bounds = re.findall(
            r"PushedFilters: .*?GreaterThanOrEqual\(bar_ts,([\d-]+)",
            capsys.readouterr().out,
        )
        assert sorted(pushed_bounds) == lower_bounds
