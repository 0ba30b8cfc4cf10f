"""Multi-horizon backtesting from Python or SQL.

    spark.udtf.register("backtest", make_backtest_udtf({"trend": LinearTrend}, steps=4))
    spark.sql("SELECT * FROM backtest(TABLE(series) PARTITION BY ticker)")

In this module, an *origin* is the last week of history available to a forecaster. Origins run from the final week of
the training period onwards. A series shorter than the training period uses only its last week.
"""

from collections.abc import Callable, Iterator, Mapping
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udtf,
    coalesce,
    col,
    isnull,
    lag,
    lead,
    lit,
    posexplode,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.udtf import UserDefinedTableFunction

from fridaycast.defaults import TRAINING_WEEKS
from fridaycast.forecasting.backtest import (
    NON_FINITE_ERROR,
    ExpressionForecaster,
    Model,
    RefitForecaster,
    position_window,
    build_forecast_origins,
)
from fridaycast.forecasting.isolation import FailureIsolator
from fridaycast.functions.numbers import finite_or_null
from fridaycast.operators.metrics import error_measures
from fridaycast.reporting import report
from fridaycast.session import checkpoint
from fridaycast.sources.stored import PRICE_COLUMNS

HORIZON_SCHEMA = pa.schema(
    {
        "ticker": "string",
        "origin_week": "date32",
        "forecaster": "string",
        "horizon": "int32",
        "forecast": "double",
        "actual": "double",
        "error": "string",
    }
)

ModelFactory = Callable[[], Model]


def make_backtest_udtf(
    models: Mapping[str, ModelFactory], steps: int, training_weeks: int = TRAINING_WEEKS
) -> UserDefinedTableFunction:
    """Create a UDTF that backtests ``models`` on price series. The input table must be partitioned by ticker.

    At each origin, a new model is fitted on a copy of the closes up to that week and predicts all ``steps`` in one
    call. Each series is transferred to Python once, in Arrow batches, and its size is bounded by its date range.
    """

    class Backtest:
        def __init__(self):
            self._batches = []

        def eval(self, batch: pa.RecordBatch) -> Iterator[pa.Table]:
            self._batches.append(batch.select(PRICE_COLUMNS))
            return iter(())

        def terminate(self) -> Iterator[pa.Table]:
            if self._batches:
                series = pa.Table.from_batches(self._batches).sort_by("week_end")
                for name, make_model in models.items():
                    yield _backtest_series(
                        series, name, RefitForecaster(make_model), steps, training_weeks
                    )

    return arrow_udtf(Backtest, returnType=from_arrow_schema(HORIZON_SCHEMA))


def backtest_horizons(
    series: DataFrame,
    forecasters: Mapping[str, ModelFactory | ExpressionForecaster],
    steps: int,
    training_weeks: int = TRAINING_WEEKS,
) -> DataFrame:
    """Return one backtest row per ticker, origin, forecaster and ``horizon`` from 1 to ``steps``.

    ``actual`` is the close ``horizon`` rows after the origin, or null past the end of the series. A failed or
    non-finite ``forecast`` is null, has an ``error`` and is reported without affecting other forecasts.
    """
    if steps < 1 or not forecasters:
        raise ValueError("A backtest needs at least one forecaster and one step")
    expr_models = {
        name: model
        for name, model in forecasters.items()
        if isinstance(model, ExpressionForecaster)
    }
    result_dfs = (
        list(_backtest_expressions(series, expr_models, steps, training_weeks))
        if expr_models
        else []
    )
    if python_models := {
        name: model for name, model in forecasters.items() if name not in expr_models
    }:
        table_arg = series.select(*PRICE_COLUMNS).asTable().partitionBy("ticker")
        result_dfs.append(
            make_backtest_udtf(python_models, steps, training_weeks)(table_arg)
        )
    backtest_df = checkpoint(reduce(DataFrame.union, result_dfs))
    failures = backtest_df.where("error IS NOT NULL").select(
        "forecaster", "ticker", "origin_week", "error"
    )
    report(failures.distinct(), "Origins at which a forecaster failed")
    return backtest_df


def scores_by_horizon(backtest_df: DataFrame) -> DataFrame:
    """Compute error metrics per forecaster and horizon, using rows that have both a forecast and an actual."""
    non_null_df = backtest_df.dropna(subset=["forecast", "actual"])
    return non_null_df.groupBy("forecaster", "horizon").agg(*error_measures("forecast"))


def _backtest_series(
    series: pa.Table, name: str, model: RefitForecaster, steps: int, training_weeks: int
) -> pa.Table:
    lengths = np.arange(min(training_weeks, len(series)), len(series) + 1)
    forecasts, errors = model.forecast_steps(
        series["weekly_close"].to_numpy(), lengths, steps
    )
    origin_idx, step_idx = np.indices(forecasts.shape).reshape(2, -1)
    failed = ~np.isfinite(forecasts.ravel())
    target_idx = lengths[origin_idx] + step_idx
    columns = [
        *series.select(["ticker", "week_end"]).take(lengths[origin_idx] - 1).columns,
        pa.repeat(name, len(origin_idx)),
        step_idx + 1,
        pa.array(forecasts.ravel(), mask=failed),
        series["weekly_close"].take(
            pa.array(target_idx, mask=target_idx >= len(series))
        ),
        pa.array([error or NON_FINITE_ERROR for error in errors]).take(
            pa.array(origin_idx, mask=~failed)
        ),
    ]
    return pa.table(columns, HORIZON_SCHEMA)


def _backtest_expressions(
    series: DataFrame,
    forecasters: Mapping[str, ExpressionForecaster],
    steps: int,
    training_weeks: int,
) -> Iterator[DataFrame]:
    """Yield a DataFrame per forecaster, evaluated at the position after the origin as in a one-step backtest."""
    origin_cols = {
        "wanted": (col("position") > training_weeks) | isnull("actual"),
        "origin_week": lag("week_end").over(position_window()),
        "actuals": array(
            *(lead("actual", offset).over(position_window()) for offset in range(steps))
        ),
    }
    isolator = FailureIsolator(build_forecast_origins(series).withColumns(origin_cols))
    forecast = finite_or_null(col("forecast")[col("pos")])
    for name, forecaster in forecasters.items():
        forecast_df = isolator.run(
            name,
            lambda origins: forecaster.add_steps(origins, "forecast", steps),
            "array<double>",
        )
        yield isolator.origins.join(forecast_df, ["ticker", "position"]).select(
            "*", posexplode("actuals")
        ).select(
            "ticker",
            "origin_week",
            lit(name).alias("forecaster"),
            (col("pos") + 1).alias("horizon"),
            forecast.alias("forecast"),
            col("col").alias("actual"),
            when(isnull(forecast), coalesce("error", lit(NON_FINITE_ERROR))).alias(
                "error"
            ),
        )
