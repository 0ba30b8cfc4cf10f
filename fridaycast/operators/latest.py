"""Keep-last deduplication. Uses aggregates rather than windows, so hot keys are reduced before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, struct

from fridaycast.functions.names import quoted

EPOCH_FUNCTIONS = {"date": "unix_date", "timestamp": "unix_micros"}


def sort_key(df: DataFrame, order: Sequence[str]) -> Column:
    """Build a single sort key from the ``order`` columns of ``df``, which must not be null.

    A struct works in all cases but forces a sort-based aggregation. A date or timestamp and a bigint ID are
    packed into one decimal instead, which allows hash aggregation.
    """
    if len(order) == 1:
        return col(order[0])
    first_dtype, *other_dtypes = (dict(df.dtypes)[name] for name in order)
    if first_dtype in EPOCH_FUNCTIONS and other_dtypes == ["bigint"]:
        return expr(
            f"{EPOCH_FUNCTIONS[first_dtype]}(`{order[0]}`) * {2**64}BD + `{order[1]}`"
        )
    return struct(*order)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **extra_aggs: Column
) -> DataFrame:
    """Return the latest row by ``order`` for each key, along with any ``extra_aggs``."""
    latest_cols = [
        expr(f"max_by({quoted(name)}, _order) AS {quoted(name)}")
        for name in df.columns
        if name not in keys
    ]
    grouped = df.withColumn("_order", sort_key(df, order)).groupBy(*keys)
    return grouped.agg(
        *latest_cols, *[agg.alias(name) for name, agg in extra_aggs.items()]
    )


def last_known(value: str, order: str) -> Column:
    """Return an aggregate expression for the last non-null ``value`` by ``order``."""
    return expr(f"max_by(`{value}`, `{order}`) FILTER (WHERE `{value}` IS NOT NULL)")


def first_known(value: str, order: str) -> Column:
    """Return an aggregate expression for the first non-null ``value`` by ``order``."""
    return expr(f"min_by(`{value}`, `{order}`) FILTER (WHERE `{value}` IS NOT NULL)")
