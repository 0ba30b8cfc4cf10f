"""Moving-average ledgers built from a stream of weekly closes, with each ticker's recent closes in Spark's state store.

Each ticker has one row per closed week regardless of its number of bars, so the state store has no hot keys.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_date
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from fridaycast.defaults import MOVING_AVERAGE_WEEKS
from fridaycast.functions.dates import utc_midnight
from fridaycast.reporting import report
from fridaycast.session import checkpoint
from fridaycast.sources.landed import SCHEMAS
from fridaycast.sources.stored import filter_dated_prices, get_ledger_cutoffs
from fridaycast.sources.tables import LedgerTable
from fridaycast.streaming.prices import build_weekly_closes_writer

DAY_MS = 86_400_000

# Dates are epoch days on the Python side. A row's ``status`` is "closed", "carried", "pending" or "late".
STATE_SCHEMA = "last_day int, last_closed int, closes array<double>"
CHANGES_SCHEMA = (
    "ticker string, day int, status string, weekly_close double, forecast double"
)


@dataclass
class _TickerState:
    """Per-ticker state: the last finalized week, the last week with an observed close, and the recent closes."""

    last_day: int | None = None
    last_closed: int | None = None
    closes: list[float] = field(default_factory=list)

    def forecast(self) -> float | None:
        return sum(self.closes) / len(self.closes) if self.closes else None

    def settle(self, day: int, status: str, close: float) -> tuple:
        row = day, status, close, self.forecast()
        self.last_day, self.closes = day, [*self.closes, close][-MOVING_AVERAGE_WEEKS:]
        return row

    def carry_through(self, day: int) -> Iterator[tuple]:
        while self.closes and self.last_day + 7 <= day:
            yield self.settle(self.last_day + 7, "carried", self.closes[-1])


def compute_ledger_changes(
    weekly_df: DataFrame, fill: bool = False, max_idle_weeks: int = 0
) -> DataFrame:
    """Emit each finalized week from a stream of weekly closes, followed by the ticker's new pending week.

    Each row's ``forecast`` is computed from the preceding closes. A week on or before the ticker's last finalized week
    is marked "late" and does not change the state.

    With ``fill``, missing weeks are forward-filled once the ticker's next close reveals the gap. For up to
    ``max_idle_weeks`` after a close, an event-time timeout instead fills a missing week as soon as that week has closed
    for any other ticker. This requires all tickers' closes for a week to arrive in the same micro-batch.
    """

    def update_state(
        key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        ticker_state = _TickerState(*state.getOption or ())
        rows = []
        if not state.hasTimedOut:
            new_closes = {
                pair
                for batch in batches
                for pair in zip(batch.day.tolist(), batch.weekly_close.tolist())
            }
            for day, close in sorted(new_closes):
                if ticker_state.closes and day <= ticker_state.last_day:
                    rows.append((day, "late", close, None))
                    continue
                if fill:
                    rows += ticker_state.carry_through(day - 1)
                rows.append(ticker_state.settle(day, "closed", close))
                ticker_state.last_closed = day
        else:
            watermark_day = state.getCurrentWatermarkMs() // DAY_MS
            rows += ticker_state.carry_through(
                min(watermark_day, ticker_state.last_closed + 7 * max_idle_weeks)
            )

        state.update(
            (ticker_state.last_day, ticker_state.last_closed, ticker_state.closes)
        )
        if ticker_state.last_day < ticker_state.last_closed + 7 * max_idle_weeks:
            state.setTimeoutTimestamp(
                max(
                    (ticker_state.last_day + 7) * DAY_MS - 1,
                    state.getCurrentWatermarkMs(),
                    1,
                )
            )
        rows.append(
            (ticker_state.last_day + 7, "pending", None, ticker_state.forecast())
        )
        yield pd.DataFrame(
            rows, columns=["day", "status", "weekly_close", "forecast"]
        ).assign(ticker=key[0])

    if max_idle_weeks and not fill:
        raise ValueError("Only a ledger that fills gaps can have patience")
    closes_df = (
        filter_dated_prices(weekly_df)
        .where("weekly_close IS NOT NULL")
        .withColumn("day", unix_date("week_end"))
    )
    if max_idle_weeks:
        closes_df = closes_df.withColumn(
            "closed_at", utc_midnight(col("week_end"))
        ).withWatermark("closed_at", "0 seconds")
    timeout = (
        GroupStateTimeout.EventTimeTimeout
        if max_idle_weeks
        else GroupStateTimeout.NoTimeout
    )
    by_ticker = closes_df.drop("week_end").groupBy("ticker")
    changes_df = by_ticker.applyInPandasWithState(
        update_state, CHANGES_SCHEMA, STATE_SCHEMA, "append", timeout
    )
    return changes_df.selectExpr(
        "ticker",
        "date_from_unix_date(day) AS week_end",
        "weekly_close",
        "status",
        "forecast",
    )


def build_ledger_writer(
    changes_df: DataFrame, table: LedgerTable, folder: str
) -> DataStreamWriter:
    """Build a writer, checkpointed in ``folder``, that appends finalized rows to ``table`` and upserts pending rows.

    Each commit records its batch id, so replaying a micro-batch after a failure is idempotent.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = checkpoint(batch_df)
        if table.note() == str(batch_id) or (table.exists() and batch_df.isEmpty()):
            return
        report(
            batch_df.where("status = 'late'").select("ticker", "week_end"),
            "Weeks that came late or again",
        )
        pending_df = batch_df.where("status = 'pending'")
        if table.exists():
            pending_df = pending_df.unionByName(
                table.read_with_state()[1].join(pending_df, "ticker", "left_anti")
            )
        table.append(
            batch_df.where("status IN ('closed', 'carried')"),
            lambda _: pending_df,
            note=str(batch_id),
        )

    return changes_df.writeStream.foreachBatch(write_batch).option(
        "checkpointLocation", folder
    )


class StreamingLedger:
    """Extends each ledger in ``history_df`` from its last actual, in a table under ``folder``. Gaps are not filled."""

    def __init__(self, spark: SparkSession, folder: str, history_df: DataFrame):
        self._cuts = checkpoint(get_ledger_cutoffs(history_df).dropna())
        self._table = LedgerTable(spark, f"{folder}/ledger")
        self._checkpoint = f"{folder}/checkpoint"

    def job(self, weekly_df: DataFrame) -> DataStreamWriter:
        """Build the writer that consumes ``weekly_df``. Weeks older than a ticker's latest are reported and ignored."""
        changes_df = compute_ledger_changes(weekly_df).join(self._cuts, "ticker")
        new_rows_df = changes_df.where(
            "status = 'late' OR week_end - IF(status = 'pending', 7, 0) > cut_week"
        )
        return build_ledger_writer(
            new_rows_df.drop("cut_week"), self._table, self._checkpoint
        )

    def read(self) -> DataFrame:
        """Return the rows written by the stream, including one pending row per ticker."""
        return self._table.read().selectExpr(
            "ticker", "week_end", "forecast", "weekly_close AS actual"
        )


class StreamingForecastPipeline:
    """Turns raw bars into a gap-filled weekly series and next-week forecast per ticker, in tables under ``folder``.

    Spark disallows a stateful function after an aggregation, so there are two queries. The first builds weekly closes
    using ``watermark_delay``. The second feeds them to :func:`compute_ledger_changes` with ``max_idle_weeks``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        watermark_delay: str = "0 seconds",
        max_idle_weeks: int = 0,
    ):
        self._spark = spark
        self._folder = folder
        self._disorder = watermark_delay
        self._patience = max_idle_weeks
        self._table = LedgerTable(spark, f"{folder}/ledger")

    def closing_job(self, bars_df: DataFrame) -> DataStreamWriter:
        return build_weekly_closes_writer(
            bars_df, f"{self._folder}/closes", f"{self._folder}/closing", self._disorder
        )

    def forecasting_job(self) -> DataStreamWriter:
        """Build the writer for the forecasting query. The weekly closes query must be started first."""
        weekly_df = self._spark.readStream.schema(SCHEMAS["weekly_store"]).parquet(
            f"{self._folder}/closes"
        )
        return build_ledger_writer(
            compute_ledger_changes(weekly_df, True, self._patience),
            self._table,
            f"{self._folder}/forecasting",
        )

    def read(self) -> DataFrame:
        """Return each ticker's finalized weeks and its pending week. ``is_filled`` flags forward-filled weeks."""
        is_filled = (col("status") == "carried").alias("is_filled")
        return self._table.read().select(
            "ticker", "week_end", "weekly_close", is_filled, "forecast"
        )
