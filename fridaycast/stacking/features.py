"""The feature table: ledger rows joined to the previous week's market data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, expr, isnull, struct, when
from pyspark.sql.types import NumericType, StringType

from fridaycast.defaults import MACRO_COLUMNS
from fridaycast.functions.names import quoted
from fridaycast.operators.fill import forward_fill
from fridaycast.operators.joins import lagged_join
from fridaycast.sources.stored import (
    filter_dated_entries,
    forecast_columns,
    get_market_weeks,
)

TARGET = "actual"

# Columns that identify or describe a row and are never model inputs.
METADATA_COLUMNS = (
    "entry_id",
    "week_end",
    "until_label",
    "n_missing",
    "split_name",
    "fold",
)


def build_feature_rows(ledger_df: DataFrame, market_df: DataFrame) -> DataFrame:
    """Join each dated ledger row to the market data from exactly one week earlier. Nulls are not filled."""
    forecast_cols = map(quoted, forecast_columns(ledger_df))
    entries_df = filter_dated_entries(ledger_df).select(
        "entry_id", "ticker", "week_end", *forecast_cols, TARGET
    )
    return lagged_join(entries_df, get_market_weeks(market_df), spread_by="entry_id")


def until_label(df: DataFrame) -> str | None:
    """Return the last finalized week as yyyyMMdd: the second latest (the latest is pending), or the only week."""
    latest_weeks = (
        df.select("week_end").dropna().distinct().orderBy(desc("week_end")).take(2)
    )
    return f"{latest_weeks[-1].week_end:%Y%m%d}" if latest_weeks else None


def infer_feature_roles(features_df: DataFrame) -> dict[str, str]:
    """Map each column to its role: "target", or "numeric" or "categorical" according to its data type."""
    roles = {}
    for field in features_df.drop(*METADATA_COLUMNS).schema.fields:
        if field.name == TARGET:
            roles[field.name] = "target"
        elif isinstance(field.dataType, NumericType):
            roles[field.name] = "numeric"
        elif isinstance(field.dataType, StringType):
            roles[field.name] = "categorical"
    return roles


def numeric_features(features_df: DataFrame) -> list[str]:
    return [
        name
        for name, role in infer_feature_roles(features_df).items()
        if role == "numeric"
    ]


def categorical_features(features_df: DataFrame) -> list[str]:
    """Return the categorical column names, with the ticker first."""
    return [
        "ticker",
        *(
            name
            for name, role in infer_feature_roles(features_df.drop("ticker")).items()
            if role == "categorical"
        ),
    ]


def forward_fill_macro(features_df: DataFrame) -> DataFrame:
    """Forward-fill the infrequently published macro columns within each ticker.

    Rows with the same ticker and week share their market values. The fill therefore runs over distinct
    weeks, whose count is bounded by the calendar, and only rows with nulls are joined to the result.
    """
    macro_cols = [name for name in MACRO_COLUMNS if name in features_df.columns]
    if not macro_cols:
        return features_df
    weekly_df = features_df.groupBy("ticker", "week_end").agg(
        *[F.max(name).alias(name) for name in macro_cols]
    )
    has_gap = expr(" OR ".join(f"{name} IS NULL" for name in macro_cols))
    filled_df = forward_fill(
        weekly_df.withColumn("had_gap", has_gap), ["ticker"], macro_cols
    ).filter("had_gap")
    fill_values_df = filled_df.select(
        "ticker", "week_end", struct(*macro_cols).alias("patch")
    )

    gaps_df = features_df.filter(has_gap).join(
        fill_values_df, ["ticker", "week_end"], "left"
    )
    imputed_df = gaps_df.withColumns(
        {name: coalesce(name, f"patch.{name}") for name in macro_cols}
    ).drop("patch")
    return features_df.filter(~has_gap).unionByName(imputed_df)


def assign_splits(features_df: DataFrame) -> DataFrame:
    """Forward-fill the macro columns, then add ``n_missing`` (the count of null numeric features) and ``split_name``.

    Rows without an actual are "pending". The rest are "train" if complete and "dropped" otherwise.
    """
    null_count_sql = " + ".join(
        f"int({quoted(name)} IS NULL)" for name in numeric_features(features_df)
    )
    split = (
        when(isnull(TARGET), "pending")
        .when(col("n_missing") == 0, "train")
        .otherwise("dropped")
    )
    return (
        forward_fill_macro(features_df)
        .withColumn("n_missing", expr(null_count_sql))
        .withColumn("split_name", split)
    )


def filter_training_rows(labeled_df: DataFrame) -> DataFrame:
    return labeled_df.filter("split_name = 'train'")
