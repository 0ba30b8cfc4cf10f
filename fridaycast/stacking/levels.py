"""Categorical feature levels, stored in a DataFrame to support unbounded cardinality.

Each row holds its categorical values in the ``levels`` array, ticker first. A level is keyed by ``feature``, its index
in that array, and ``level``, its string value. Null is not a level.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, expr, get, posexplode

from fridaycast.functions.names import quoted
from fridaycast.operators.joins import lookup_join
from fridaycast.operators.ranking import with_row_index

LEVEL_KEYS = ["feature", "level"]

# Sentinel code for null values. It cannot collide with level codes, which are always odd.
NO_LEVEL = 2
LEVEL_CODE = "xxhash64(level, feature) | 1"


def explode_active_levels(df: DataFrame, *passthrough_cols: Column | str) -> DataFrame:
    """Explode ``levels`` into one row per non-null level, i.e. per active one-hot indicator."""
    return df.select(posexplode("levels").alias(*LEVEL_KEYS), *passthrough_cols).filter(
        "level IS NOT NULL"
    )


def count_levels(df: DataFrame) -> DataFrame:
    """Count the rows for each level as ``n_rows``."""
    return explode_active_levels(df).groupBy(LEVEL_KEYS).agg(count("*").alias("n_rows"))


def build_level_dictionary(df: DataFrame) -> DataFrame:
    """Return each level with its ``n_rows`` and ``slot``, its one-hot index ordered by feature and level."""
    return with_row_index(count_levels(df), *LEVEL_KEYS, name="slot")


def lookup_level_values(
    df: DataFrame,
    lookup_df: DataFrame,
    value_col: str,
    features: Sequence[int],
    join_keys: Sequence[str] = (),
) -> DataFrame:
    """Add the array ``value_col`` with each feature's value from ``lookup_df``, joined on level and ``join_keys``."""
    joined_df = df
    row_counts = dict(lookup_df.groupBy("feature").count().collect())
    for feature in features:
        feature_df = lookup_df.filter(col("feature") == feature).selectExpr(
            "level AS _level", *join_keys, f"{value_col} AS _{feature}"
        )
        joined_df = joined_df.withColumn("_level", get("levels", feature))
        joined_df = lookup_join(
            joined_df,
            feature_df,
            ["_level", *join_keys],
            "entry_id",
            size=row_counts.get(feature, 0),
        )
    return joined_df.select(
        *map(quoted, df.columns),
        array(*(f"_{feature}" for feature in features)).alias(value_col),
    )


def hash_levels() -> Column:
    """Hash a row's levels to nonzero 64-bit codes, for models that only need to compare them."""
    return expr(
        f"transform(levels, (level, feature) -> IF(level IS NULL, {NO_LEVEL}, {LEVEL_CODE}))"
    )
