"""Feature encoding: standardized numeric features, then one-hot indicators for the levels seen in training.

A categorical column can have as many levels as there are rows, so one-hot columns are never materialized. Each row
keeps its raw categorical values, and each regressor handles them in a way that is equivalent to one-hot encoding.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    expr,
    inline_outer,
    isnotnull,
    lit,
    struct,
    when,
)

from fridaycast.functions.names import quoted
from fridaycast.functions.numbers import sql_double
from fridaycast.operators.columns import require_columns
from fridaycast.stacking.features import (
    TARGET,
    infer_feature_roles,
    numeric_features,
    categorical_features,
    filter_training_rows,
)
from fridaycast.stacking.levels import build_level_dictionary, lookup_level_values


@dataclass(frozen=True)
class ColumnSummary:
    """Training statistics for a column. ``spread`` is the population standard deviation, or 1 for a constant column."""

    name: str
    centre: float
    spread: float
    low: float
    high: float

    def scaled(self, value: float) -> float:
        return (value - self.centre) / self.spread

    def input(self) -> Column:
        return expr(
            f"({quoted(self.name)} - {sql_double(self.centre)}) / {sql_double(self.spread)}"
        )


@dataclass(frozen=True)
class Scaling:
    """Preprocessing statistics computed from the training data before model fitting and reused for scoring."""

    n_rows: int
    features: Sequence[ColumnSummary]
    target: ColumnSummary
    texts: Sequence[str]

    @classmethod
    def fit(cls, train_df: DataFrame) -> "Scaling":
        names = [*numeric_features(train_df), TARGET]
        n_rows, *stats = train_df.selectExpr(
            "count(*)", *map(_column_summary_sql, names)
        ).first()
        *features, target = (
            ColumnSummary(name, *row) for name, row in zip(names, stats)
        )
        return cls(n_rows, features, target, categorical_features(train_df))

    def encode(self, df: DataFrame) -> DataFrame:
        """Add categorical ``levels`` and scaled ``inputs`` (null if a value is missing or there was no training data).

        Features are resolved by name. Raises ``ValueError`` listing any that are missing from ``df``.
        """
        require_columns(
            df,
            [*(feature.name for feature in self.features), *self.texts],
            "The table to score",
        )
        inputs = lit(None).cast("array<double>")
        if self.n_rows:
            all_finite_sql = " AND ".join(
                f"abs({quoted(feature.name)}) < double('inf')"
                for feature in self.features
            )
            inputs = when(
                expr(all_finite_sql),
                array(*(feature.input() for feature in self.features)),
            )
        return df.withColumns(
            {"inputs": inputs, "levels": array(*map(quoted, self.texts))}
        )


def describe_features(train_df: DataFrame) -> DataFrame:
    """Return one row per column with its role and fitted statistics."""
    descriptions = []
    for name, role in infer_feature_roles(train_df).items():
        summary = expr(
            _column_summary_sql(name)
            if role == "numeric"
            else "CAST(NULL AS struct<centre double, spread double>)"
        )
        n_levels = (
            train_df.select(count_distinct(quoted(name))).scalar()
            if role == "categorical"
            else lit(None)
        )
        descriptions.append(
            struct(
                lit(name).alias("column_name"),
                lit(role).alias("feature_role"),
                count("*").alias("n_train"),
                summary["centre"].alias("centre"),
                summary["spread"].alias("spread"),
                n_levels.cast("long").alias("n_levels"),
            )
        )
    return train_df.select(array(*descriptions).alias("columns")).select(
        inline_outer("columns")
    )


def build_design_rows(labeled_df: DataFrame) -> DataFrame:
    """Build a sparse design matrix from all complete rows, for use by external models.

    ``scaled`` holds the numeric features. ``slots`` holds each categorical column's one-hot index, ticker first, or
    null for a level unseen in training. Indices are ordered by column and level, and ``n_inputs`` is the total width.
    """
    train_df = filter_training_rows(labeled_df)
    scaling = Scaling.fit(train_df)
    dictionary_df = build_level_dictionary(scaling.encode(train_df))
    complete_df = scaling.encode(labeled_df).filter("inputs IS NOT NULL")
    return lookup_level_values(
        complete_df, dictionary_df, "slot", range(len(scaling.texts))
    ).select(
        "entry_id",
        "ticker",
        isnotnull(TARGET).alias("is_train"),
        col("inputs").alias("scaled"),
        col("slot").alias("slots"),
        lit(len(scaling.features) + dictionary_df.count()).alias("n_inputs"),
    )


def _column_summary_sql(name: str) -> str:
    """Build the SQL aggregate for a :class:`ColumnSummary`. Constant columns are detected by min = max, not by sums."""
    column = quoted(name)
    min_sql = f"min({column})"
    max_sql = f"max({column})"
    return f"""struct(
        IF({min_sql} = {max_sql}, {min_sql}, avg({column})) AS centre,
        IF({min_sql} = {max_sql}, 1, stddev_pop({column})) AS spread,
        double({min_sql}) AS low,
        double({max_sql}) AS high
    )"""
