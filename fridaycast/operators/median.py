"""Exact medians and other quantiles for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    get,
    greatest,
    isnotnull,
    isnull,
    least,
    percentile,
    percentile_approx,
    sort_array,
    when,
)

from fridaycast.functions.numbers import sorted_quantile
from fridaycast.operators.joins import lookup_join
from fridaycast.session import checkpoint

SKETCH_ACCURACY = 100_000
LARGE_GROUP_THRESHOLD = 100_000


def exact_quantile(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    spread_by: str,
    large_group: int = LARGE_GROUP_THRESHOLD,
    share: float = 0.5,
) -> tuple[DataFrame, Column]:
    """Return the checkpointed ``df`` and an aggregate that computes quantile ``share`` when grouped by ``keys``.

    Groups of up to ``large_group`` values are collected and sorted. Larger groups are never collected: a mergeable
    sketch finds bounds guaranteed to contain the target ranks. Clamping to those bounds preserves the values at
    those ranks and leaves few distinct values, for each of which Spark's exact percentile stores only a count.
    """
    df, keys, quantile_col = checkpoint(df), list(keys), f"_quantile_{len(df.columns)}"
    large_keys = (
        df.groupBy(keys)
        .agg(count(value_col).alias("_size"))
        .filter(col("_size") > large_group)
        .select(keys)
    )
    if (large_keys := checkpoint(large_keys)).isEmpty():
        return df, sorted_quantile(sort_array(collect_list(value_col)), share)

    margin = 2 / SKETCH_ACCURACY + 2 / large_group
    sketch = percentile_approx(
        value_col, [max(share - margin, 0.0), min(share + margin, 1.0)], SKETCH_ACCURACY
    )
    bounds = (
        lookup_join(df, large_keys, keys, spread_by, "inner")
        .groupBy(keys)
        .agg(sketch.alias("_bounds"))
    )

    clamped = when(
        isnotnull(value_col),
        least(greatest(value_col, get("_bounds", 0)), get("_bounds", 1)),
    )
    with_bounds = lookup_join(df, bounds, keys, spread_by, "inner")
    quantiles = with_bounds.groupBy(keys).agg(
        percentile(clamped, float(share)).alias(quantile_col)
    )

    small_group_values = sort_array(
        collect_list(when(isnull(quantile_col), col(value_col)))
    )
    return lookup_join(df, quantiles, keys, spread_by), coalesce(
        F.max(quantile_col), sorted_quantile(small_group_values, share)
    )
