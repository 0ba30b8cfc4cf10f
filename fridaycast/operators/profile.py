"""Profiling of row counts and date intervals for the series in a panel."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, datediff, desc, lag, mode

from fridaycast.operators.joins import lookup_join
from fridaycast.operators.ranking import with_row_index


def days_since_previous(key: str, date_col: str) -> Column:
    """Return the number of days since the series' previous date. Expects one row per series and date."""
    return datediff(
        date_col, lag(date_col).over(Window.partitionBy(key).orderBy(date_col))
    )


def most_frequent_gap(gap_col: str) -> Column:
    """Return an aggregate expression for the most frequent gap, choosing the smallest on a tie."""
    return mode(gap_col, deterministic=True)


def profile_series(panel: DataFrame, key: str, date_col: str) -> DataFrame:
    """Return each series' row count, size rank (ties share a rank), date count, date range and most frequent gap."""
    daily_counts = (
        panel.groupBy(key, date_col)
        .count()
        .withColumn("gap", days_since_previous(key, date_col))
    )
    profiles = daily_counts.groupBy(key).agg(
        F.sum("count").alias("n_rows"),
        count(date_col).alias("n_dates"),
        F.min(date_col).alias("first_date"),
        F.max(date_col).alias("last_date"),
        most_frequent_gap("gap").alias("usual_gap_days"),
    )
    indexed_df = with_row_index(profiles, desc("n_rows"), key)
    ranks = indexed_df.groupBy("n_rows").agg((F.min("position") + 1).alias("size_rank"))
    return lookup_join(indexed_df, ranks, ["n_rows"], spread_by=key).select(
        key,
        "n_rows",
        "size_rank",
        "n_dates",
        "first_date",
        "last_date",
        "usual_gap_days",
    )
