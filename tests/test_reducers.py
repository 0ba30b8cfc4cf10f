"""Tests comparing weekly reducers and expanding order statistics with pandas."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from fridaycast.operators.median import exact_quantile
from fridaycast.operators.reducers import (
    STATISTICS,
    Aggregate,
    Drawdown,
    MergeableReducer,
    Quantile,
)
from fridaycast.operators.resample import reduce_to_weeks, resample_weekly
from tests.helpers import nth_friday


def test_builtin_and_custom_reducers_match_pandas(spark):
    rng = np.random.default_rng(0)
    days = [
        nth_friday(0) + timedelta(days=int(day))
        for day in sorted([*rng.integers(21, size=40), 36, 50, 51, 60])
    ]
    values = [*rng.integers(-3, 6, 40).astype(float).tolist(), 2.5, 0.1, 0.1, None]
    df = spark.createDataFrame(
        [("A", *row) for row in zip(days, range(44), values)],
        ["key", "day", "n", "value"],
    )

    def max_drawdown(closes):
        return max(
            earlier - later for i, earlier in enumerate(closes) for later in closes[i:]
        )

    weeks = pd.Series(values, pd.to_datetime(days)).resample("W-FRI")
    custom_cases = {
        "q.9": (Quantile(0.9), weeks.quantile(0.9)),
        "range": (
            Aggregate(lambda value: F.max(value) - F.min(value)),
            weeks.max() - weeks.min(),
        ),
        "mergeable": (
            Drawdown(),
            weeks.apply(
                lambda week: max_drawdown(list(week)) if week.count() else np.nan
            ),
        ),
        "plain": (lambda closes: closes[-1] - closes[0], weeks.last() - weeks.first()),
    }
    cases = {
        name: (name, weeks.agg(name)) for name in (*STATISTICS, "first", "last")
    } | custom_cases
    reducers = {name: ("value", reducer) for name, (reducer, _) in cases.items()}
    result = (
        resample_weekly(df.repartition(5), ["key"], "day", ["n"], reducers)
        .orderBy("week_end")
        .toPandas()
    )
    for name, (_, expected) in cases.items():
        np.testing.assert_allclose(result[name], expected.ffill(), err_msg=name)


def test_skewed_week_is_split_across_tasks_and_merged_in_order(spark):
    class TaskCounter(MergeableReducer):
        def partial(self, values):
            return {TaskContext.get().partitionId()}

        def merge(self, earlier, later):
            return earlier | later

        def finish(self, state):
            return len(state)

    columns = (
        "id",
        "IF(id < 300000, 'HOT', string(id % 7)) AS key",
        "sin(id / 9000) * id + id % 13 AS value",
    )
    df = (
        spark.range(300_100, numPartitions=4)
        .selectExpr(*columns)
        .withColumn("day", lit(nth_friday(0)))
    )
    reducers = {"tasks": ("value", TaskCounter()), "fall": ("value", Drawdown())}
    hot_key_row = (
        reduce_to_weeks(df, ["key"], "day", ["id"], reducers)
        .where("key = 'HOT'")
        .first()
    )
    values = np.sin((ids := np.arange(300_000)) / 9000) * ids + ids % 13
    assert hot_key_row.tasks > 2 and hot_key_row.fall == pytest.approx(
        (np.maximum.accumulate(values) - values).max()
    )


@pytest.mark.parametrize("share", [0, 0.9, 1])
def test_quantile_is_exact_for_large_groups(spark, share):
    df = spark.range(5_000, numPartitions=3).selectExpr(
        "id", "id < 10 AS key", "sin(id) AS value"
    )
    prepared_df, quantile_expr = exact_quantile(
        df, ["key"], "value", "id", large_group=1_000, share=share
    )
    expected = [
        np.quantile(np.sin(ids), share) for ids in (range(10, 5_000), range(10))
    ]
    _, result = zip(*sorted(prepared_df.groupBy("key").agg(quantile_expr).collect()))
    np.testing.assert_allclose(result, expected)


def test_rejects_invalid_reducers(spark):
    df = spark.range(1).withColumn("day", lit(nth_friday(0)))
    with pytest.raises(ValueError, match="nunique"):
        resample_weekly(df, [], "day", ["id"], {"out": ("id", "mode")})
    with pytest.raises(ValueError, match="between 0 and 1"):
        Quantile(90)


@pytest.fixture
def series():
    """Series of 1 to 1,500 rows, with ties and nulls."""
    rng = np.random.default_rng(1)
    sizes = {"one": 1, "two": 2, "some": 70, "many": 1_500}
    pdf = pd.DataFrame(
        [(key, time) for key, size in sizes.items() for time in range(size)],
        columns=["key", "time"],
    )
    values = pd.Series(rng.integers(400, size=len(pdf)), dtype="Float64").mask(
        rng.random(len(pdf)) < 0.1
    )
    return pdf.assign(value=values)


def to_spark_df(spark, pdf: pd.DataFrame):
    return spark.createDataFrame(
        pa.Table.from_pandas(pdf.sample(frac=1, random_state=0), preserve_index=False)
    )
