"""Joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, date_add, expr

from fridaycast.functions.names import quoted

NUM_SALT_BUCKETS = 8

# Lookup tables known to have at most this many rows are broadcast.
MAX_BROADCAST_ROWS = 500_000


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "left",
    size: int | None = None,
) -> DataFrame:
    """Join ``df`` to a ``lookup`` table that has one row per join key.

    Spark broadcasts the lookup if its runtime size is small enough. Otherwise the join keys are salted with a hash
    of the ``spread_by`` column. Salting also forces a new shuffle on both sides, which adaptive query execution
    requires in order to split any partition that is still skewed.

    Spark only knows the lookup's size after shuffling ``df``. Pass its row count as ``size`` to avoid that shuffle.
    """
    lookup_cols = [name for name in lookup.columns if name not in keys]
    if size is not None and size <= MAX_BROADCAST_ROWS:
        return df.join(broadcast(lookup), list(keys), how).select(
            *map(quoted, df.columns + lookup_cols)
        )
    salted_df = df.withColumn(
        "_salt", expr(f"int(pmod(xxhash64(`{spread_by}`), {NUM_SALT_BUCKETS}))")
    )
    replicated_lookup = lookup.withColumn(
        "_salt", expr(f"explode(sequence(0, {NUM_SALT_BUCKETS - 1}))")
    )
    return salted_df.join(replicated_lookup, [*keys, "_salt"], how).select(
        *map(quoted, df.columns + lookup_cols)
    )


def lagged_join(
    df: DataFrame,
    covariates: DataFrame,
    spread_by: str,
    date_col: str = "week_end",
    lag_days: int = 7,
) -> DataFrame:
    """Left-join ``covariates`` from exactly ``lag_days`` earlier, suffixing conflicting names with ``_market``."""
    renames = {
        name: f"{name}_market"
        for name in covariates.columns
        if name in df.columns and name != date_col
    }
    lagged_df = covariates.withColumnsRenamed(renames).withColumn(
        date_col, date_add(date_col, lag_days)
    )
    return lookup_join(df, lagged_df, [date_col], spread_by)
