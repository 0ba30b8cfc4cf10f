"""Multi-step ensemble forecasts for a panel of series with mixed, inferred frequencies."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    collect_list,
    concat_ws,
    date_add,
    element_at,
    expr,
    lit,
    min_by,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from fridaycast.defaults import MOVING_AVERAGE_WEEKS
from fridaycast.forecasting.auto import SCORE_DECIMALS
from fridaycast.functions.numbers import array_mean, sorted_median
from fridaycast.operators.latest import latest_per_key
from fridaycast.operators.profile import days_since_previous, most_frequent_gap
from fridaycast.sources.observations import usable_observations

SHORTEST_MONTH_DAYS = 28
MEAN_MONTH_DAYS = 30.4375


def ensemble_forecast(
    panel: DataFrame, periods: int = 3, n_validations: int = 3, n_members: int = 3
) -> DataFrame:
    """Forecast each ``horizon`` up to ``periods`` by averaging the best baseline models for each series.

    Each candidate is backtested on the last ``n_validations`` folds of ``periods`` values, using only earlier data,
    and the ``n_members`` with the lowest absolute error are averaged. A series' period is its most frequent date
    gap, measured in calendar months for gaps of 28 days or more. Series too short to validate are dropped.
    """
    series = _collect_series_with_frequency(panel).filter(
        size("y") >= periods * n_validations + MOVING_AVERAGE_WEEKS
    )

    # `stretch` is the fold index; fold 0 forecasts the future. Each candidate is linear: a level and a per-period slope.
    origins = series.selectExpr(
        "*", f"explode(sequence(0, {n_validations})) AS stretch"
    ).selectExpr("*", f"slice(y, 1, size(y) - {periods} * stretch) AS known")
    history = col("known")
    last_value = element_at(history, -1)
    zero_slope = lit(0.0)
    model_params = {
        "last": (last_value, zero_slope),
        "average": (
            array_mean(F.slice(history, -MOVING_AVERAGE_WEEKS, MOVING_AVERAGE_WEEKS)),
            zero_slope,
        ),
        "mean": (array_mean(history), zero_slope),
        "median": (sorted_median(sort_array(history)), zero_slope),
        "drift": (last_value, (last_value - history[0]) / (size(history) - 1)),
    }
    candidates = [
        struct(lit(name).alias("name"), level.alias("level"), slope.alias("slope"))
        for name, (level, slope) in model_params.items()
    ]
    fitted_df = origins.select(
        "series_id",
        "calendar",
        "stretch",
        F.slice("y", size(history) + 1, periods).alias("held_out"),
        posexplode(array(*candidates)).alias("rank", "line"),
    )
    abs_errors_sql = "transform(held_out, (value, i) -> abs(line.level + (i + 1) * line.slope - value))"
    scored_df = fitted_df.groupBy("series_id", "calendar", "rank").agg(
        expr(
            f"round(sum(aggregate({abs_errors_sql}, 0D, (a, b) -> a + b)), {SCORE_DECIMALS})"
        ).alias("score"),
        min_by("line", "stretch").alias("line"),
    )
    best_models = F.slice(
        sort_array(collect_list(struct("score", "rank", "line"))), 1, n_members
    )["line"]
    ensemble_df = scored_df.groupBy("series_id", "calendar").agg(
        best_models.alias("best")
    )

    horizon = col("horizon")
    return ensemble_df.selectExpr(
        "*", f"explode(sequence(1, {periods})) AS horizon"
    ).select(
        "series_id",
        "horizon",
        _add_periods(col("calendar.last_date"), col("calendar.gap"), horizon).alias(
            "forecast_date"
        ),
        concat_ws(",", "best.name").alias("members"),
        array_mean(
            transform("best", lambda model: model["level"] + horizon * model["slope"])
        ).alias("forecast"),
    )


def _collect_series_with_frequency(panel: DataFrame) -> DataFrame:
    """Return one row per series with its ``calendar`` (last date and gap) and values ``y``, deduplicated by date."""
    non_null_df = usable_observations(panel).filter("obs_value IS NOT NULL")
    deduplicated_df = latest_per_key(non_null_df, ["series_id", "obs_date"], ["obs_id"])
    gaps_df = deduplicated_df.withColumn(
        "gap", days_since_previous("series_id", "obs_date")
    )
    return gaps_df.groupBy("series_id").agg(
        sort_array(collect_list(struct("obs_date", "obs_value")))["obs_value"].alias(
            "y"
        ),
        struct(
            F.max("obs_date").alias("last_date"), most_frequent_gap("gap").alias("gap")
        ).alias("calendar"),
    )


def _add_periods(start_date: Column, gap_days: Column, periods: Column) -> Column:
    gap_months = F.round(gap_days / MEAN_MONTH_DAYS).cast("int")
    shifted_by_days = when(
        gap_days < SHORTEST_MONTH_DAYS, date_add(start_date, periods * gap_days)
    )
    return shifted_by_days.otherwise(add_months(start_date, periods * gap_months))
