"""Evaluation metrics for the ledger's forecasters. Each week is counted once, using the latest run's entry."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    collect_list,
    count,
    expr,
    inline,
    lag,
    lit,
    max_by,
    percentile_approx,
    row_number,
    size,
    sort_array,
    stack,
    struct,
    year,
)

from fridaycast.forecasting.auto import SCORE_DECIMALS
from fridaycast.forecasting.backtest import Forecaster, walk_forward
from fridaycast.forecasting.baselines import LastValue
from fridaycast.functions.names import quoted
from fridaycast.operators.metrics import error_measures, fold_summary
from fridaycast.operators.order_statistics import with_earlier_values
from fridaycast.sources.stored import (
    get_current_entries,
    forecast_columns,
    forecaster_names,
)

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
QUANTILE_ACCURACY = 10_000


def summarize_backtest(series: DataFrame, forecaster: Forecaster) -> DataFrame:
    """Return each ticker's pending forecast, with the backtest MAE of ``forecaster`` and the last-value baseline."""
    backtest_df = walk_forward(series, {"model": forecaster, "last": LastValue()})
    return backtest_df.groupBy("ticker").agg(
        F.max("week_end").alias("forecast_week"),
        max_by("model_pred", "position").alias("forecast"),
        count("actual").alias("n_tested"),
        expr("avg(abs(model_pred - actual)) AS mae"),
        expr("avg(abs(last_pred - actual)) AS last_value_mae"),
    )


def overall_scores(ledger: DataFrame) -> DataFrame:
    """Compute error metrics for each forecaster and the last-value baseline, over the weeks they all cover."""
    aliases = _forecaster_aliases(ledger) | {"last_value": "last_value_pred"}
    metrics = {name: error_measures(column) for name, column in aliases.items()}
    return _aggregate_per_forecaster(_scored_with_baseline(ledger), metrics)


def direction_scores(ledger: DataFrame) -> DataFrame:
    """Compute each forecaster's directional accuracy and the fraction of up weeks, excluding unchanged weeks."""
    changed_df = _scored_with_baseline(ledger).filter("actual != last_value_pred")
    metrics = {
        name: [
            count("*").alias("n_moves"),
            expr(
                f"avg(int(sign({column} - last_value_pred) = sign(actual - last_value_pred))) AS hit_rate"
            ),
            expr("avg(int(actual > last_value_pred)) AS up_rate"),
        ]
        for name, column in _forecaster_aliases(ledger).items()
    }
    return _aggregate_per_forecaster(changed_df, metrics)


def yearly_stability(ledger: DataFrame) -> DataFrame:
    """Compute the mean and standard deviation of each forecaster's yearly scores, treating each year as a fold."""
    aliases = _forecaster_aliases(ledger)
    yearly_df = (
        _select_aliased_entries(ledger)
        .dropna()
        .groupBy(year("week_end"))
        .agg(
            *[
                struct(*error_measures(column)).alias(column)
                for column in aliases.values()
            ]
        )
    )
    n_folds = count("*").alias("n_folds")
    metrics = {
        name: [n_folds, *fold_summary(f"{column}.mae", f"{column}.r2")]
        for name, column in aliases.items()
    }
    return _aggregate_per_forecaster(yearly_df, metrics)


def select_best_per_ticker(ledger: DataFrame) -> DataFrame:
    """Return each ticker's forecaster with the lowest past error and its pending forecast, breaking ties by name."""
    aliases = _forecaster_aliases(ledger)
    is_complete = " AND ".join(
        f"{column} IS NOT NULL" for column in (*aliases.values(), "actual")
    )

    def build_score_struct(name: str, column: str) -> Column:
        errors_sql = f"(abs({column} - actual)) FILTER (WHERE {is_complete})"
        total = expr(f"round(sum{errors_sql}, {SCORE_DECIMALS}) AS total")
        mae = expr(f"avg{errors_sql} AS mae")
        return struct(
            total,
            lit(name).alias("forecaster"),
            mae,
            max_by(column, "week_end").alias("forecast"),
        )

    best_df = (
        _select_aliased_entries(ledger)
        .groupBy("ticker")
        .agg(
            expr(f"count_if({is_complete}) AS n_rows"),
            array_min(array(*map(build_score_struct, aliases, aliases.values()))).alias(
                "best"
            ),
            expr(
                "IF(max_by(actual, week_end) IS NULL, max(week_end), NULL) AS pending_week"
            ),
        )
    )
    return best_df.filter("n_rows > 0").selectExpr(
        "ticker",
        "best.forecaster",
        "n_rows",
        "best.mae",
        "pending_week",
        "IF(pending_week IS NULL, NULL, best.forecast) AS forecast",
    )


def error_quantiles(ledger: DataFrame) -> DataFrame:
    """Estimate median and tail percentage errors by forecaster and year, using mergeable sketches."""
    errors_df = _unpivot_forecasts(get_current_entries(ledger)).selectExpr(
        "forecaster",
        "year(week_end) AS ledger_year",
        "try_divide(100 * abs(forecast - actual), abs(actual)) AS error",
    )
    quantiles = percentile_approx("error", list(QUANTILES.values()), QUANTILE_ACCURACY)
    quantile_cols = [
        quantiles[index].alias(name) for index, name in enumerate(QUANTILES)
    ]
    return (
        errors_df.dropna()
        .groupBy("forecaster", "ledger_year")
        .agg(count("*").alias("n_rows"), *quantile_cols)
    )


def pending_intervals(ledger: DataFrame, coverage_pct: int = 80) -> DataFrame:
    """Compute prediction intervals for pending forecasts from past relative errors per ticker and forecaster.

    The half-width is the error at the conformal rank, so an interval covers the close ``coverage_pct`` percent of the
    time if next week's error is exchangeable with past errors. Bounds are null if there are too few errors for
    that rank.
    """
    relative_error = expr("try_divide(abs(actual - forecast), abs(forecast))")
    history_df = (
        _unpivot_forecasts(get_current_entries(ledger).repartition("ticker"))
        .groupBy("ticker", "forecaster")
        .agg(
            F.max(struct("week_end", "forecast", "actual")).alias("latest"),
            sort_array(collect_list(relative_error)).alias("errors"),
        )
    )
    margin = f"abs(latest.forecast) * get(errors, int(ceil((size(errors) + 1) * {coverage_pct} / 100)) - 1)"
    return history_df.filter(
        "latest.actual IS NULL AND latest.forecast IS NOT NULL"
    ).selectExpr(
        "ticker",
        "forecaster",
        "latest.week_end",
        "latest.forecast",
        "bigint(size(errors)) AS n_errors",
        f"latest.forecast - {margin} AS lower_bound",
        f"latest.forecast + {margin} AS upper_bound",
    )


def interval_coverage(
    ledger: DataFrame, coverage_pct: int = 80, min_history: int = 19
) -> DataFrame:
    """Compute empirical coverage by forecaster and year, for prediction intervals built from earlier weeks only.

    Each interval bounds the ratio of actual to forecast. The bounds are order statistics of earlier ratios for the
    same ticker and forecaster, chosen for equal tails and a nominal coverage of ``coverage_pct`` percent. Weeks with
    fewer than ``min_history`` earlier ratios are excluded.
    """
    ratios_df = _unpivot_forecasts(get_current_entries(ledger)).filter(
        "forecast > 0 AND actual IS NOT NULL"
    )
    ratios_df = ratios_df.select(
        "ticker", "forecaster", "week_end", expr("actual / forecast AS ratio")
    )

    def lower_rank_sql(n: str) -> str:
        return f"({n} + 1) * {100 - coverage_pct} DIV 200"

    keys = ["ticker", "forecaster"]
    numbered_df = ratios_df.withColumn(
        "number", row_number().over(Window.partitionBy(keys).orderBy("week_end"))
    )
    bound_ranks = {
        "low": lower_rank_sql,
        "high": lambda n: f"{n} + 1 - {lower_rank_sql(n)}",
    }
    order_stats_df = with_earlier_values(
        numbered_df, keys, "week_end", "ratio", bound_ranks
    )
    eligible_df = order_stats_df.filter(
        (col("number") > min_history) & (size("low") > 0)
    )
    intervals_df = eligible_df.withColumns({name: col(name)[0] for name in bound_ranks})
    return intervals_df.groupBy(
        "forecaster", year("week_end").alias("ledger_year")
    ).agg(
        count("*").alias("n_tested"),
        expr("count_if(ratio < low) AS n_below"),
        expr("count_if(ratio > high) AS n_above"),
        expr("avg(int(ratio BETWEEN low AND high)) AS coverage"),
        expr("avg(high - low) AS mean_width"),
    )


def _forecaster_aliases(ledger: DataFrame) -> dict[str, str]:
    """Map each forecaster to a SQL-safe column alias, since its name may contain any character."""
    return {
        name: f"forecast_{index}" for index, name in enumerate(forecaster_names(ledger))
    }


def _select_aliased_entries(ledger: DataFrame) -> DataFrame:
    entries = get_current_entries(ledger).select(
        "ticker", "week_end", "actual", *map(quoted, forecast_columns(ledger))
    )
    return entries.toDF(
        "ticker", "week_end", "actual", *_forecaster_aliases(ledger).values()
    )


def _scored_with_baseline(ledger: DataFrame) -> DataFrame:
    prev_actual = lag("actual").over(Window.partitionBy("ticker").orderBy("week_end"))
    return (
        _select_aliased_entries(ledger)
        .withColumn("last_value_pred", prev_actual)
        .dropna()
    )


def _unpivot_forecasts(entries: DataFrame) -> DataFrame:
    stack_args = (
        arg
        for name in forecaster_names(entries)
        for arg in (lit(name), quoted(f"{name}_pred"))
    )
    forecasts = stack(lit(len(forecaster_names(entries))), *stack_args).alias(
        "forecaster", "forecast"
    )
    return entries.select("ticker", "week_end", "actual", forecasts)


def _aggregate_per_forecaster(
    df: DataFrame, metrics: Mapping[str, list[Column]]
) -> DataFrame:
    """Aggregate each forecaster's metrics in one pass. Unlike ``groupBy``, this returns rows even for empty input."""
    structs = [
        struct(lit(name).alias("forecaster"), *columns)
        for name, columns in metrics.items()
    ]
    return df.select(array(*structs).alias("forecasters")).select(inline("forecasters"))
