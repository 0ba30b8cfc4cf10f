"""Gap filling.

These operators use a window over an entire series, so they expect at most one row per series and date. Window
partition size is then bounded by the date range, regardless of the raw row count before aggregation.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    date_sub,
    explode,
    expr,
    isnotnull,
    last,
    lead,
    lit,
    next_day,
    sequence,
    when,
)


def forward_fill(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    date_col: str = "week_end",
) -> DataFrame:
    """Forward-fill ``columns`` with the last non-null value in each series. Leading nulls are preserved."""
    window = (
        Window.partitionBy(*keys)
        .orderBy(date_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return df.withColumns(
        {name: last(name, ignorenulls=True).over(window) for name in columns}
    )


def add_missing_weeks(
    df: DataFrame,
    keys: Sequence[str],
    fill_cols: Sequence[str] = (),
    date_col: str = "week_end",
    anchor: str = "Fri",
    end_date: Column | None = None,
) -> DataFrame:
    """Add a row for every ``anchor`` weekday missing from a series, up to its last date or to ``end_date``.

    ``fill_cols`` are forward-filled; all other value columns are null in the added rows.
    """
    next_date = lead(date_col).over(Window.partitionBy(*keys).orderBy(date_col))
    gap_end = (
        date_sub(next_date, 1)
        if end_date is None
        else coalesce(date_sub(next_date, 1), end_date)
    )
    spans_df = forward_fill(df, keys, fill_cols, date_col).withColumn(
        "_gap_end", gap_end
    )

    gap_start = next_day(date_col, anchor)
    gap_dates = sequence(gap_start, "_gap_end", expr("INTERVAL 7 DAYS"))
    dates = when(
        gap_start <= col("_gap_end"), concat(array(date_col), gap_dates)
    ).otherwise(array(date_col))
    is_original = col("_date") == col(date_col)
    masked_cols = {
        name: when(is_original, col(name))
        for name in df.columns
        if name not in (*keys, *fill_cols, date_col)
    }
    exploded_df = spans_df.withColumn("_date", explode(dates))
    return (
        exploded_df.withColumns(masked_cols)
        .withColumn(date_col, col("_date"))
        .select(df.columns)
    )


def fill_series_gaps(
    df: DataFrame, keys: Sequence[str], value_col: str, date_col: str = "week_end"
) -> DataFrame:
    """Add missing Fridays and forward-fill ``value_col``; ``is_filled`` flags values from an earlier date."""
    with_source_date = df.withColumn(
        "_source", when(isnotnull(value_col), col(date_col))
    )
    filled_df = add_missing_weeks(
        with_source_date, keys, [value_col, "_source"], date_col
    )
    return filled_df.withColumn(
        "is_filled", coalesce(col("_source") < col(date_col), lit(False))
    ).drop("_source")
