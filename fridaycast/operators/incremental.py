"""High-water marks and merge operations for incremental loads."""

from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_distinct,
    count_if,
    date_add,
    datediff,
    isnull,
    lit,
    struct,
    when,
)

from fridaycast.defaults import DORMANT_DAYS, FRESHNESS_DAYS
from fridaycast.operators.joins import lookup_join

SAVE_MODES = ("overwrite", "update", "skip")
MAX_BROADCAST_MARKS = 100_000


def high_water_marks(
    df: DataFrame, key: str, date_col: str = "week_end", **extra_aggs: Column
) -> DataFrame:
    """Return the latest date of each series as ``mark``, along with any ``extra_aggs``."""
    return df.groupBy(key).agg(
        F.max(date_col).alias("mark"),
        *[c.alias(name) for name, c in extra_aggs.items()],
    )


def is_stale(high_water_mark: Column | str, run_date: date) -> Column:
    """Return whether a series ending at ``high_water_mark`` is due for a refresh."""
    return datediff(lit(run_date), high_water_mark) > FRESHNESS_DAYS


def summarize_freshness(
    df: DataFrame, key: str, run_date: date, date_col: str = "week_end"
) -> DataFrame:
    """Return the date range and age of each series, and the date from which a refresh would resume."""
    date_ranges = df.groupBy(key).agg(
        F.min(date_col).alias("first_week"),
        F.max(date_col).alias("last_week"),
        count_distinct(date_col).alias("n_weeks"),
    )
    stale = is_stale("last_week", run_date)
    return date_ranges.withColumns(
        {
            "age_days": datediff(lit(run_date), "last_week"),
            "is_fresh": coalesce(~stale, lit(False)),
            "resume_from": when(stale, date_add("last_week", 1)),
        }
    )


def rows_after_mark(
    df: DataFrame,
    marks: DataFrame,
    key: str,
    date_col: str,
    spread_by: str,
    keep_unmarked: bool = False,
) -> DataFrame:
    """Return the rows dated after their series' high-water mark, joined with the columns of ``marks``."""
    joined_df = lookup_join(
        df, marks, [key], spread_by, "left" if keep_unmarked else "inner"
    )
    is_new = col(date_col) > col("mark")
    return joined_df.filter(is_new | isnull("mark") if keep_unmarked else is_new)


def scan_after_marks(
    scan: Callable[[date, date], DataFrame],
    marks: DataFrame,
    end_date: date,
    key: str,
    date_col: str,
    spread_by: str,
) -> DataFrame | None:
    """Scan the rows after each series' high-water mark, up to ``end_date``. Return None if ``marks`` is empty.

    ``scan(first, last)`` returns the rows in a date range. The scan starts at the oldest mark of any active series
    to skip historical files. Dormant series would hold back that lower bound, so their earlier dates are read in a
    separate scan that filters out all other series before any shuffle. Note that ``marks`` is read twice.
    """
    is_dormant = col("mark") < end_date - timedelta(days=DORMANT_DAYS)
    min_mark, min_active_mark, n_dormant = marks.agg(
        F.min("mark"), F.min(when(~is_dormant, col("mark"))), count_if(is_dormant)
    ).first()
    if min_mark is None:
        return None
    cutoff = min(min_active_mark or end_date, end_date)
    recent = rows_after_mark(
        scan(cutoff + timedelta(days=1), end_date), marks, key, date_col, spread_by
    )
    if not n_dormant:
        return recent
    dormant = (
        broadcast(marks.filter(is_dormant))
        if n_dormant <= MAX_BROADCAST_MARKS
        else marks.filter(is_dormant)
    )
    return recent.union(
        rows_after_mark(
            scan(min_mark + timedelta(days=1), cutoff),
            dormant,
            key,
            date_col,
            spread_by,
        )
    )


def upsert(
    existing_df: DataFrame, new_df: DataFrame, key: str, date_col: str = "week_end"
) -> DataFrame:
    """Upsert ``new_df`` into ``existing_df`` by key and date. ``outcome`` is "kept", "inserted" or "replaced"."""
    value_cols = [name for name in new_df.columns if name not in (key, date_col)]
    joined_df = existing_df.select(
        key, date_col, struct(*value_cols).alias("old")
    ).join(
        new_df.select(key, date_col, struct(*value_cols).alias("new")),
        [key, date_col],
        "full",
    )
    outcome = (
        when(isnull("new"), "kept")
        .when(isnull("old"), "inserted")
        .otherwise("replaced")
    )
    merged = coalesce("new", "old")
    return joined_df.select(
        key,
        date_col,
        *[merged[name].alias(name) for name in value_cols],
        outcome.alias("outcome"),
    )


def validate_save_mode(mode: str) -> None:
    """Raise ``ValueError`` unless ``mode`` is one of :data:`SAVE_MODES`."""
    if mode not in SAVE_MODES:
        raise ValueError(
            f"Unknown save mode {mode!r}; use one of {', '.join(SAVE_MODES)}"
        )


def apply_save_mode(
    existing_df: DataFrame,
    new_df: DataFrame,
    mode: str,
    key: str,
    date_col: str = "week_end",
) -> DataFrame:
    """Combine ``existing_df`` and ``new_df`` according to the save ``mode`` and return the rows to write.

    For a series in both inputs, ``overwrite`` keeps the new rows, ``skip`` keeps the existing rows, and ``update``
    appends the new rows dated after the high-water mark. A series in only one input is kept in full.
    """
    validate_save_mode(mode)
    if mode == "overwrite":
        existing_df = existing_df.join(new_df.select(key).distinct(), key, "left_anti")
    elif mode == "skip":
        new_df = new_df.join(existing_df.select(key).distinct(), key, "left_anti")
    else:
        new_df = rows_after_mark(
            new_df,
            high_water_marks(existing_df, key, date_col),
            key,
            date_col,
            date_col,
            keep_unmarked=True,
        )
    return existing_df.unionByName(new_df.drop("mark"), allowMissingColumns=True)
