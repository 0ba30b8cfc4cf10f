"""Helpers for building small test inputs."""

from contextlib import contextmanager
from datetime import UTC, date, datetime, time, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fridaycast.sources.landed import SCHEMAS, landed_path

FIRST_FRIDAY = date(2020, 1, 3)


def nth_friday(week: int) -> date:
    return FIRST_FRIDAY + timedelta(weeks=int(week))


def random_walk(n_weeks: int, seed: int, start: float = 50.0) -> list[float]:
    return (
        (start * np.exp(np.random.default_rng(seed).normal(0, 0.03, n_weeks).cumsum()))
        .round(4)
        .tolist()
    )


def simulate_sarma(
    n: int, ar=0.0, ma=0.0, seasonal_ar=0.0, seasonal_ma=0.0, mean=0.0, seed=0
) -> np.ndarray:
    """Simulate a seasonal ARMA(1, 1)(1, 1) series with a 52-week period."""
    shocks = np.random.default_rng(seed).normal(size=n + 53)
    w = np.zeros(n + 53)
    for t in range(53, n + 53):
        w[t] = ar * w[t - 1] + seasonal_ar * (w[t - 52] - ar * w[t - 53])
        w[t] += (
            shocks[t]
            + ma * shocks[t - 1]
            + seasonal_ma * (shocks[t - 52] + ma * shocks[t - 53])
        )
    return w[53:] + mean


def undo_seasonal_difference(w: np.ndarray) -> np.ndarray:
    return w[: len(w) // 52 * 52].reshape(-1, 52).cumsum(axis=0).ravel()


def make_arrow_table(name: str, rows: list[tuple]) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def table(spark: SparkSession, name: str, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame from ``rows`` with the schema of the landing table ``name``."""
    return spark.createDataFrame(make_arrow_table(name, rows), SCHEMAS[name])


def write_landing_table(landing_dir: str, name: str, rows: list[tuple]) -> None:
    pq.write_table(make_arrow_table(name, rows), landed_path(landing_dir, name))


def make_weekly_store(spark: SparkSession, **closes: list[float]) -> DataFrame:
    """Build a weekly store with one ticker per keyword argument, starting on ``FIRST_FRIDAY``."""
    rows = [
        (ticker, nth_friday(week), close)
        for ticker, series in closes.items()
        for week, close in enumerate(series)
    ]
    return table(spark, "weekly_store", rows)


def make_bars(spark: SparkSession, **closes: list[float]) -> DataFrame:
    """Build one Friday price bar for each week of :func:`make_weekly_store`."""
    weekly_closes = [
        (ticker, week, close)
        for ticker, series in closes.items()
        for week, close in enumerate(series)
    ]
    bars = [
        (ticker, datetime.combine(nth_friday(week), time(15), UTC), close)
        for ticker, week, close in weekly_closes
    ]
    rows = [
        (bar_id, ticker, ts, *[None] * 4, close, None, ts)
        for bar_id, (ticker, ts, close) in enumerate(bars)
    ]
    return table(spark, "price_bars", rows)


def make_ledger(spark: SparkSession, **series: list[tuple]) -> DataFrame:
    """Build a ledger from (forecast, actual) pairs, using the same forecast for all three forecasters."""
    entries = [
        (ticker, nth_friday(week), *pair)
        for ticker, pairs in series.items()
        for week, pair in enumerate(pairs)
    ]
    run_at = datetime(2024, 1, 6, tzinfo=UTC)
    rows = [
        (entry_id, *entry[:2], *[entry[2]] * 3, entry[3], run_at)
        for entry_id, entry in enumerate(entries)
    ]
    return table(spark, "forecast_ledger", rows)


def rows_of(df: DataFrame) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=repr)


@contextmanager
def setting(spark: SparkSession, name: str, value: str):
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name)


@contextmanager
def unreadable(root: str, *patterns: str):
    """Temporarily corrupt the files matching each glob pattern so that any job that reads them fails."""
    matches = [list(Path(root).glob(pattern)) for pattern in patterns]
    assert all(matches)
    contents = {path: path.read_bytes() for paths in matches for path in paths}
    for path, content in contents.items():
        path.write_bytes(bytes(len(content)))
    yield
    for path, content in contents.items():
        path.write_bytes(content)
