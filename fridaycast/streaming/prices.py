"""Streaming aggregation of price bars into weekly closes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, date_add, isnotnull, when
from pyspark.sql.streaming import DataStreamWriter

from fridaycast.functions.dates import utc_midnight, week_ending
from fridaycast.operators.latest import last_known, sort_key
from fridaycast.sources.bars import BAR_ORDER, localise_bars
from fridaycast.streaming.replay import LATE_ROWS

# A week closes at midnight UTC this many days after its Friday, i.e. at the start of Monday.
GRACE_DAYS = 3


def aggregate_weekly_closes(
    bars: DataFrame, watermark_delay: str = "0 seconds"
) -> DataFrame:
    """Compute ``weekly_close`` and ``n_bars`` per ticker and week, emitting each week once after it closes.

    The event time is ``landed_at``, and bars that land after their week has closed are dropped. ``watermark_delay``
    is how far out of ``landed_at`` order the stream may be. State is retained only for open weeks.
    """
    watermarked = localise_bars(bars).withWatermark("landed_at", watermark_delay)
    week_end = week_ending("bar_date")
    closes_at = utc_midnight(date_add(week_end, GRACE_DAYS))

    # A single predicate on landed_at is not pushed below the watermark, so invalid bars still advance event time.
    is_on_time = col("landed_at") < when(
        isnotnull("ticker") & isnotnull("close_price"), closes_at
    )
    observed = watermarked.withColumn("is_on_time", is_on_time).observe(
        LATE_ROWS, count_if(~col("is_on_time"))
    )
    on_time = observed.filter("is_on_time")

    # closes_at inherits the watermark metadata, so a week is emitted and evicted once the watermark passes it.
    keyed_bars = on_time.select(
        "ticker",
        week_end.alias("week_end"),
        closes_at.alias("closes_at", metadata=watermarked.schema["landed_at"].metadata),
        "close_price",
        sort_key(on_time, BAR_ORDER).alias("bar_order"),
    )

    # Unlike streaming dropDuplicates, an aggregation deduplicates bars before the shuffle.
    group_keys = ["ticker", "week_end", "closes_at"]
    deduplicated = keyed_bars.groupBy(*group_keys, "bar_order").agg(
        F.max("close_price").alias("close_price")
    )
    last_close = last_known("close_price", "bar_order").alias("weekly_close")
    return (
        deduplicated.groupBy(group_keys)
        .agg(last_close, count("*").alias("n_bars"))
        .drop("closes_at")
    )


def build_weekly_closes_writer(
    bars: DataFrame,
    table_path: str,
    checkpoint_dir: str,
    watermark_delay: str = "0 seconds",
) -> DataStreamWriter:
    """Build a writer that appends each closed week exactly once to the Parquet table at ``table_path``.

    If files can arrive out of order, set ``watermark_delay`` to the maximum delay, e.g. "2 hours". Output is
    delayed by the same amount. :func:`~fridaycast.streaming.replay.report_dropped` counts the dropped late rows.
    """
    writer = aggregate_weekly_closes(bars, watermark_delay).writeStream.format(
        "parquet"
    )
    return writer.options(path=table_path, checkpointLocation=checkpoint_dir)
