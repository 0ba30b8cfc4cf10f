"""Walk-forward backtesting: each forecaster predicts each week using only earlier weeks.

Forecasters operate on *origins*: one row per ticker and ``position`` from 1 to n + 1, with the ``week_end`` and
the ``actual`` close at that position. Position n + 1 is the pending week, which has no actual yet. ``wanted``
flags the origins to forecast; the remaining rows only provide history.

A series has one row per week, so its size is bounded by its date range and it fits in a single task's memory.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from inspect import signature
from itertools import pairwise
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    date_add,
    expr,
    isnull,
    lag,
    lead,
    lit,
    row_number,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import StructType

from fridaycast.defaults import TRAINING_WEEKS
from fridaycast.forecasting.isolation import FailureIsolator
from fridaycast.functions.names import quoted
from fridaycast.functions.numbers import finite_or_null
from fridaycast.operators.columns import require_columns
from fridaycast.reporting import summarize_error, log
from fridaycast.session import get_target_parallelism
from fridaycast.sources.stored import (
    PRICE_COLUMNS,
    filter_dated_prices,
    get_price_series,
)

NON_FINITE_ERROR = "No finite forecast"

# A task buffers complete series until it reaches this many origins to forecast, or this many rows.
ORIGINS_PER_BATCH = 50_000
GATHERED_ROWS = 200_000


class WindowForecaster(ABC):
    """A forecaster evaluated for all origins at once using Spark window functions.

    If ``can_fail`` is true, it runs in a separate Spark job; see :mod:`fridaycast.forecasting.isolation`.
    """

    can_fail = True

    @abstractmethod
    def add_forecast(self, origins: DataFrame, output_col: str) -> DataFrame:
        """Add ``output_col`` with each origin's forecast, computed from ``actual`` values at earlier positions."""


@dataclass(frozen=True)
class ExpressionForecaster(WindowForecaster):
    """``expression`` maps a horizon in weeks to a column built with :func:`lag_actual` and :func:`history_window`."""

    expression: Callable[[int], Column]

    def add_forecast(self, origins, output_col):
        return origins.withColumn(output_col, self.expression(1))

    def add_steps(self, origins: DataFrame, output_col: str, steps: int) -> DataFrame:
        return origins.withColumn(
            output_col, array(*map(self.expression, range(1, steps + 1)))
        )


class SeriesForecaster(ABC):
    """A forecaster that is fitted in Python. It receives each series once, with all of its origins."""

    @abstractmethod
    def forecast(
        self, values: np.ndarray, lengths: np.ndarray, row: dict
    ) -> tuple[np.ndarray, list[str | None]]:
        """Return the forecast from ``values[:length]`` (NaN on failure) and any error message for each length.

        ``row`` is a row of the series, used to read any settings joined onto it.
        """

    def forecast_each(
        self, series: Sequence[tuple[np.ndarray, np.ndarray, dict]]
    ) -> list[tuple[np.ndarray, list]]:
        """Run :meth:`forecast` on multiple series, isolating errors per series. Override to fit them as a batch."""
        results = []
        for values, lengths, row in series:
            try:
                results.append(self.forecast(values, lengths, row))
            except Exception as error:
                results.append(
                    (
                        np.full(len(lengths), np.nan),
                        [summarize_error(error)] * len(lengths),
                    )
                )
        return results


Forecaster = WindowForecaster | SeriesForecaster


class Model(Protocol):
    """Interface for user-supplied models. Models that only forecast one week ahead may omit ``steps``."""

    def fit(self, history: np.ndarray) -> None: ...

    def predict(self, steps: int = 1) -> np.ndarray | float: ...


@dataclass(frozen=True)
class RefitForecaster(SeriesForecaster):
    """Fits a new model from ``make_model`` at every origin. An error affects only that origin's forecast."""

    make_model: Callable[[], Model]

    def forecast(self, values, lengths, row):
        forecasts, errors = self.forecast_steps(values, lengths, 1)
        return forecasts[:, 0], errors

    def forecast_steps(
        self, values: np.ndarray, lengths: np.ndarray, steps: int
    ) -> tuple[np.ndarray, list]:
        """Like :meth:`forecast`, but return a row of ``steps`` forecasts from a single fit at each length."""
        forecasts = np.full((len(lengths), steps), np.nan)
        errors = [None] * len(lengths)
        predict_args = None
        for index, length in enumerate(lengths):
            try:
                model = self.make_model()
                if predict_args is None:
                    predict_args = (
                        [steps]
                        if steps > 1 or signature(model.predict).parameters
                        else []
                    )
                model.fit(values[:length].copy())
                forecasts[index] = np.asarray(
                    model.predict(*predict_args), float
                ).reshape(steps)
            except Exception as error:
                errors[index] = summarize_error(error)
        return forecasts, errors


def fit_batch_with_fallback(
    fit: Callable[[np.ndarray], np.ndarray], batch: np.ndarray
) -> tuple[np.ndarray, list]:
    """Return results and errors of ``fit(batch)``. If it raises, retry each item and return NaN for those that fail."""
    try:
        return fit(batch), [None] * len(batch)
    except Exception as error:
        if len(batch) == 1:
            return np.array([np.nan]), [summarize_error(error)]
    results, errors = zip(
        *(fit_batch_with_fallback(fit, item) for item in np.split(batch, len(batch)))
    )
    return np.concatenate(results), [error for (error,) in errors]


def position_window() -> WindowSpec:
    """Return a window partitioned by ticker and ordered by position."""
    return Window.partitionBy("ticker").orderBy("position")


def history_window(weeks: int | None = None) -> WindowSpec:
    """Return a window over the preceding ``weeks`` rows (all by default), excluding the current origin."""
    return position_window().rowsBetween(
        Window.unboundedPreceding if weeks is None else -weeks, -1
    )


def lag_actual(weeks: int) -> Column:
    """Return ``actual`` lagged by ``weeks`` positions."""
    return lag("actual", weeks).over(position_window())


def series_as_arrays(series: DataFrame) -> DataFrame:
    """Aggregate to one row per ticker, with a chronological ``closes`` array and its ``last_week``."""
    closes = sort_array(collect_list(struct("week_end", "weekly_close")))[
        "weekly_close"
    ]
    return (
        _repartition_by_ticker(series)
        .groupBy("ticker")
        .agg(closes.alias("closes"), F.max("week_end").alias("last_week"))
    )


def build_forecast_origins(series: DataFrame) -> DataFrame:
    """Build origins from ``series``, which must have one close per ticker and week. Extra columns are preserved."""
    require_columns(series, PRICE_COLUMNS, "price series")
    ticker_window = Window.partitionBy("ticker").orderBy("week_end")
    numbered_df = _repartition_by_ticker(series).withColumns(
        {
            "position": row_number().over(ticker_window),
            "is_last": isnull(lead("week_end").over(ticker_window)),
        }
    )
    return numbered_df.selectExpr(
        "*", "explode(sequence(0, int(is_last))) AS ahead"
    ).selectExpr(
        *[
            quoted(name)
            for name in series.columns
            if name not in ("week_end", "weekly_close")
        ],
        "date_add(week_end, 7 * ahead) AS week_end",
        "position + ahead AS position",
        "IF(ahead = 0, weekly_close, NULL) AS actual",
    )


def walk_forward(
    series: DataFrame,
    forecasters: Mapping[str, Forecaster],
    wanted: Column | None = None,
) -> DataFrame:
    """Return the origins of ``series`` that match ``wanted``, with a ``NAME_pred`` column for each forecaster.

    The default selects the weeks after the training period and the pending week of every series. Failed forecasts
    are null. Forecasters that can fail record the reason in a ``NAME_error`` column instead of failing the job.
    """
    if len(set(map(str.lower, forecasters))) < len(forecasters):
        raise ValueError(
            f"Forecasters' names must differ in more than case: {', '.join(forecasters)}"
        )
    if wanted is None:
        wanted = (col("position") > TRAINING_WEEKS) | isnull("actual")
    origins = build_forecast_origins(series).withColumn("wanted", wanted)
    python_models = {
        name: model
        for name, model in forecasters.items()
        if isinstance(model, SeriesForecaster)
    }
    isolated_models = {
        name: model
        for name, model in forecasters.items()
        if name not in python_models and model.can_fail
    }
    if isolated_models:
        origins = (isolator := FailureIsolator(origins)).origins
    for name, forecaster in forecasters.items():
        if name not in python_models | isolated_models:
            try:
                origins = forecaster.add_forecast(origins, f"{name}_pred")
            except Exception as error:
                log.warning(
                    "The forecaster %s could not be set up: %s",
                    name,
                    summarize_error(error),
                )
                failure_cols = {
                    f"{name}_pred": lit(None).cast("double"),
                    f"{name}_error": lit(summarize_error(error)),
                }
                origins = origins.withColumns(failure_cols)
    result_df = (
        _fit_per_series(origins, python_models)
        if python_models
        else origins.filter("wanted")
    ).drop("wanted")

    forecast = finite_or_null(col("forecast"))
    reason = when(isnull(forecast), coalesce("error", lit(NON_FINITE_ERROR)))
    for name, forecaster in isolated_models.items():
        forecast_df = isolator.run(
            name, lambda df: forecaster.add_forecast(df, "forecast")
        )
        renamed_df = forecast_df.select(
            "ticker",
            "position",
            forecast.alias(f"{name}_pred"),
            reason.alias(f"{name}_error"),
        )
        result_df = result_df.join(renamed_df, ["ticker", "position"], "left")
    return result_df


def forecast_next_week(
    prices: DataFrame, forecasters: Mapping[str, Forecaster]
) -> DataFrame:
    """Return one forecast row per ticker for the week after its last stored week, even if that week has no close."""
    next_weeks = (
        filter_dated_prices(prices)
        .groupBy("ticker")
        .agg(date_add(F.max("week_end"), 7).alias("week_end"))
    )
    pending_df = walk_forward(
        get_price_series(prices), forecasters, isnull("actual")
    ).drop("week_end")
    n_history = expr("bigint(coalesce(position - 1, 0)) AS n_history")
    forecast_cols = [quoted(f"{name}_pred") for name in forecasters]
    return next_weeks.join(pending_df, "ticker", "left").select(
        "ticker", "week_end", n_history, *forecast_cols
    )


def _fit_per_series(
    origins: DataFrame, forecasters: Mapping[str, SeriesForecaster]
) -> DataFrame:
    schema = StructType(list(origins.schema.fields))
    columns = origins.columns
    for name in forecasters:
        schema.add(f"{name}_pred", "double").add(f"{name}_error", "string")

    def forecast_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in _batch_complete_series(batches):
            table = table.rename_columns(columns)
            positions, wanted, actual = (
                table[name].combine_chunks()
                for name in ("position", "wanted", "actual")
            )
            positions, wanted = positions.to_numpy(), wanted.fill_null(False).to_numpy(
                zero_copy_only=False
            )
            series_starts = np.flatnonzero(positions == 1)
            spans = [
                slice(*bounds) for bounds in pairwise([*series_starts, len(table)])
            ]
            series = [
                (
                    actual[span].drop_null().to_numpy(),
                    positions[span][wanted[span]] - 1,
                    row,
                )
                for span, row in zip(spans, table.take(series_starts).to_pylist())
            ]
            result = table.filter(wanted)
            for name, forecaster in forecasters.items():
                forecasts, errors = zip(*forecaster.forecast_each(series))
                forecasts, errors = np.concatenate(forecasts), (
                    error for series_errors in errors for error in series_errors
                )
                failed = ~np.isfinite(forecasts)
                messages = [
                    (error or NON_FINITE_ERROR) if is_failed else None
                    for error, is_failed in zip(errors, failed.tolist())
                ]
                result = result.append_column(
                    f"{name}_pred", [pa.array(forecasts, pa.float64(), mask=failed)]
                )
                result = result.append_column(
                    f"{name}_error", [pa.array(messages, pa.string())]
                )
            yield from result.to_batches()

    # mapInArrow cannot accept columns whose names need quoting.
    sanitized_df = origins.toDF(
        *(
            name if name.isidentifier() else f"_{index}"
            for index, name in enumerate(columns)
        )
    )
    return (
        _repartition_by_ticker(sanitized_df)
        .sortWithinPartitions("ticker", "position")
        .mapInArrow(forecast_partition, schema)
    )


def _batch_complete_series(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches of origins, sorted by ticker and position, into tables that contain only complete series."""
    buffer, n_rows, n_wanted = [], 0, 0
    for batch in batches:
        if n_rows >= GATHERED_ROWS or n_wanted >= ORIGINS_PER_BATCH:
            if len(series_starts := np.flatnonzero(batch["position"].to_numpy() == 1)):
                yield pa.Table.from_batches([*buffer, batch[: series_starts[0]]])
                buffer = []
                n_rows = 0
                n_wanted = 0
                batch = batch[series_starts[0] :]
        buffer.append(batch)
        n_rows = n_rows + len(batch)
        n_wanted = n_wanted + batch["wanted"].true_count
    if n_rows:
        yield pa.Table.from_batches(buffer)


def _repartition_by_ticker(df: DataFrame) -> DataFrame:
    """Repartition by ticker to use all cores. Spark skips the shuffle if the partitioning already matches."""
    return df.repartition(get_target_parallelism(df.sparkSession), "ticker")
