"""Closed-form baseline forecasters."""

from dataclasses import dataclass

from pyspark.sql.functions import avg, col, first, nth_value, try_divide

from fridaycast.defaults import MOVING_AVERAGE_WEEKS, SEASON_WEEKS
from fridaycast.forecasting.backtest import WindowForecaster, lag_actual, history_window


@dataclass(frozen=True)
class LastValue(WindowForecaster):
    """Naive forecast that repeats the previous close. Use it as the baseline for evaluating other forecasters."""

    can_fail = False

    def add_forecast(self, origins, output_col):
        return origins.withColumn(output_col, lag_actual(1))


@dataclass(frozen=True)
class MovingAverage(WindowForecaster):
    """Forecasts the mean of the last ``weeks`` closes, or of all available closes if there are fewer."""

    weeks: int = MOVING_AVERAGE_WEEKS
    can_fail = False

    def add_forecast(self, origins, output_col):
        return origins.withColumn(
            output_col, avg("actual").over(history_window(self.weeks))
        )


@dataclass(frozen=True)
class SeasonalDifference(WindowForecaster):
    """Seasonal ARIMA (0,1,0)(0,1,0) with an intercept: last week's close plus the weekly change one season ago.

    The intercept is the mean of all doubly differenced values. Their sum telescopes to the latest seasonal
    difference minus the first one, so refitting takes constant time per origin.
    """

    season: int = SEASON_WEEKS
    can_fail = False

    def add_forecast(self, origins, output_col):
        first_difference = nth_value("actual", self.season + 1).over(
            history_window()
        ) - first("actual").over(history_window())
        latest_difference = lag_actual(1) - lag_actual(self.season + 1)
        intercept = try_divide(
            latest_difference - first_difference, col("position") - (self.season + 2)
        )
        return origins.withColumn(
            output_col, lag_actual(self.season) + latest_difference + intercept
        )
