"""Resampling of observations to a weekly frequency."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, first, lit

from fridaycast.functions.dates import week_ending
from fridaycast.functions.names import quoted
from fridaycast.operators.fill import add_missing_weeks
from fridaycast.operators.latest import first_known, last_known, sort_key
from fridaycast.operators.median import exact_quantile
from fridaycast.operators.reducers import (
    STATISTICS,
    Aggregate,
    MergeableReducer,
    Quantile,
    Reducer,
    WholeGroupReducer,
    reduce_in_python,
)

ORDERED_REDUCERS = {"first": first_known, "last": last_known}

Reducers = Mapping[str, tuple[str, Reducer]]


def reduce_to_weeks(
    df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    order: Sequence[str],
    reducers: Reducers,
    anchor: str = "Fri",
) -> DataFrame:
    """Aggregate to one row per series and ``week_end``, omitting weeks without observations.

    ``reducers`` maps each output column to an input column and a reducer from :mod:`fridaycast.operators.reducers`.
    ``order`` lists the columns that sort the observations within a week.
    """
    input_df = df.withColumns(
        {"week_end": week_ending(date_col, anchor), "_order": sort_key(df, order)}
    )
    group_keys = [*keys, "week_end"]
    input_df = input_df.select(
        *dict.fromkeys(
            [
                *group_keys,
                *order,
                "_order",
                *(input_col for input_col, _ in reducers.values()),
            ]
        )
    )
    aggregates, python_reducers = [], {}
    for output_col, (input_col, reducer) in reducers.items():
        match _resolve_reducer(reducer):
            case Quantile(probability):
                input_df, aggregate = exact_quantile(
                    input_df,
                    group_keys,
                    input_col,
                    spread_by=order[-1],
                    share=probability,
                )
                aggregates.append(aggregate.alias(output_col))
            case Aggregate(expression):
                aggregates.append(expression(col(input_col)).alias(output_col))
            case MergeableReducer() as mergeable:
                python_reducers[output_col] = input_col, mergeable
            case name:
                aggregates.append(
                    ORDERED_REDUCERS[name](input_col, "_order").alias(output_col)
                )
    if not python_reducers:
        return input_df.groupBy(*group_keys).agg(*aggregates)
    reduced_df = reduce_in_python(input_df, group_keys, "_order", python_reducers)
    if aggregates:
        combined_df = reduced_df.unionByName(
            input_df.groupBy(*group_keys).agg(*aggregates), allowMissingColumns=True
        )
        reduced_df = combined_df.groupBy(*group_keys).agg(
            *[
                first(quoted(output_col), True).alias(output_col)
                for output_col in reducers
            ]
        )
    return reduced_df


def resample_weekly(
    df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    order: Sequence[str],
    reducers: Reducers,
    anchor: str = "Fri",
    fill: bool = True,
) -> DataFrame:
    """Aggregate like :func:`reduce_to_weeks`, but include every week between a series' first and last.

    For weeks without values, sums and counts are 0 and products are 1. Null results from other reducers are
    forward-filled if ``fill`` is true.
    """
    indexed_reducers = {
        f"_reduced_{index}": spec for index, spec in enumerate(reducers.values())
    }
    defaults = {
        name: getattr(_resolve_reducer(reducer), "empty", None)
        for name, (_, reducer) in indexed_reducers.items()
    }
    fill_cols = [name for name in indexed_reducers if fill and defaults[name] is None]
    weekly_df = add_missing_weeks(
        reduce_to_weeks(df, keys, date_col, order, indexed_reducers, anchor),
        keys,
        fill_cols,
        anchor=anchor,
    )
    output_exprs = (
        coalesce(name, lit(defaults[name])).alias(output_col)
        for name, output_col in zip(indexed_reducers, reducers)
    )
    return weekly_df.select(*keys, "week_end", *output_exprs)


def _resolve_reducer(reducer: Reducer) -> str | Quantile | Aggregate | MergeableReducer:
    if not isinstance(reducer, str):
        return WholeGroupReducer(reducer) if callable(reducer) else reducer
    if reducer not in ORDERED_REDUCERS | STATISTICS:
        raise ValueError(
            f"Unknown method {reducer!r}; use one of {[*ORDERED_REDUCERS, *STATISTICS]}"
        )
    return STATISTICS.get(reducer, reducer)
