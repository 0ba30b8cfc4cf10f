from collections import Counter
from datetime import date
from math import nan

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, desc, spark_partition_id

from fridaycast.operators import columns
from fridaycast.operators.fill import fill_series_gaps
from fridaycast.operators.incremental import summarize_freshness
from fridaycast.operators.joins import lagged_join, lookup_join
from fridaycast.operators.latest import latest_per_key
from fridaycast.operators.median import exact_quantile
from fridaycast.operators.ranking import with_row_index
from fridaycast.operators.resample import resample_weekly
from fridaycast.sources.stored import get_stored_weeks
from tests.helpers import nth_friday, rows_of, setting, make_weekly_store


def test_resampling_matches_pandas(spark):
    rng = np.random.default_rng(0)
    days = pd.Timestamp("2023-01-01") + pd.to_timedelta(
        np.sort(rng.choice(400, 120, replace=False)), "D"
    )
    series = pd.Series(np.where(rng.random(120) < 0.2, nan, rng.normal(size=120)), days)
    df = spark.createDataFrame(
        pd.DataFrame({"key": "a", "day": days.date, "value": series.values})
    )
    methods = ["first", "last", "min", "max", "mean", "median", "std", "sum", "count"]

    reducers = {method: ("value", method) for method in methods}
    result = resample_weekly(
        columns.null_non_finite(df), ["key"], "day", ["day"], reducers
    )
    result = result.orderBy("week_end").toPandas()

    expected = series.resample("W-FRI").agg(methods).ffill()
    assert list(result.week_end) == list(expected.index.date)
    np.testing.assert_allclose(result[methods].astype(float), expected)


def test_resampling_rejects_unknown_method(spark):
    with pytest.raises(ValueError, match="mode"):
        resample_weekly(
            make_weekly_store(spark),
            ["ticker"],
            "week_end",
            ["week_end"],
            {"x": ("weekly_close", "mode")},
        )


def test_median_is_exact_for_large_groups(spark):
    rng = np.random.default_rng(1)
    groups = {
        "even": rng.lognormal(size=30_000),
        "odd": rng.normal(size=10_001),
        "two values": np.repeat([1.0, 9.0], 2_000),
        "small": rng.normal(size=6),
        "partly null": np.where(np.arange(5_000) % 3, rng.normal(size=5_000), nan),
    }
    pdf = pd.concat(
        pd.DataFrame({"key": key, "value": values}) for key, values in groups.items()
    ).reset_index()
    df = columns.null_non_finite(spark.createDataFrame(pdf))
    prepared_df, median_expr = exact_quantile(
        df, ["key"], "value", spread_by="index", large_group=1_000
    )
    result = dict(prepared_df.groupBy("key").agg(median_expr).collect())
    assert result == pytest.approx(
        {key: np.nanmedian(values) for key, values in groups.items()}, rel=1e-15
    )


def test_latest_per_key_returns_entire_row_with_extreme_ids(spark):
    rows = [
        ("a", nth_friday(0), 2**63 - 1, 1.0, "x"),
        ("a", nth_friday(1), -(2**63), None, "y"),
        ("b", nth_friday(0), 1, 2.0, None),
    ]
    df = spark.createDataFrame(
        rows * 2, "key string, day date, id long, number double, text string"
    )
    assert rows_of(latest_per_key(df, ["key"], ["day", "id"])) == rows[1:]


def test_row_index_follows_sort_order_across_partitions(spark):
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        indexed_df = with_row_index(spark.range(1_000).repartition(5), desc("id"))
    assert indexed_df.select(spark_partition_id()).distinct().count() > 1
    assert sorted(map(tuple, indexed_df.collect())) == [
        (i, 999 - i) for i in range(1_000)
    ]
    assert with_row_index(spark.range(0), "id").isEmpty()


def test_lagged_join_matches_exactly_and_renames_conflicting_columns(spark):
    df = spark.createDataFrame(
        [(nth_friday(1), "a"), (nth_friday(3), "a")], "week_end date, ticker string"
    )
    market_df = spark.createDataFrame(
        [(nth_friday(0), "m", 100), (nth_friday(1), "m", 200)],
        ["week_end", "ticker", "price"],
    )
    joined_df = lagged_join(df, market_df, spread_by="ticker")
    assert joined_df.columns == ["week_end", "ticker", "ticker_market", "price"]
    assert rows_of(joined_df) == [
        (nth_friday(1), "a", "m", 100),
        (nth_friday(3), "a", None, None),
    ]


def test_get_stored_weeks_casts_string_dates_and_integer_closes(spark):
    raw_df = spark.createDataFrame(
        [("A", "2020-01-03", 7)], ["ticker", "week_end", "weekly_close"]
    )
    assert get_stored_weeks(raw_df).dtypes == make_weekly_store(spark).dtypes
    assert rows_of(get_stored_weeks(raw_df)) == [("A", nth_friday(0), 7.0)]


def test_gap_filling_is_idempotent(spark):
    weekly_df = get_stored_weeks(
        make_weekly_store(spark, A=[nan, 1.0, None, 3.0, 0.0, 5.0])
    ).where(col("week_end") != nth_friday(3))
    filled_df = fill_series_gaps(weekly_df, ["ticker"], "weekly_close").drop(
        "is_filled"
    )
    assert [row.weekly_close for row in filled_df.orderBy("week_end").collect()] == [
        None,
        1,
        1,
        1,
        0,
        5,
    ]
    assert rows_of(
        fill_series_gaps(filled_df, ["ticker"], "weekly_close").drop("is_filled")
    ) == rows_of(filled_df)


@pytest.mark.parametrize(
    "run_date, fresh", [(date(2020, 1, 10), True), (date(2020, 1, 11), False)]
)
def test_seven_day_freshness_threshold_is_inclusive(spark, run_date, fresh):
    assert (
        summarize_freshness(make_weekly_store(spark, A=[1.0]), "ticker", run_date)
        .first()
        .is_fresh
        is fresh
    )


def test_legacy_column_names_are_normalized(spark):
    header = ["Date", "Date.1", "CPI", "CPI.1", "VIX_Weekly_Close_^VIX", "('GDP', '')"]
    normalized_df = columns.normalize_legacy_column_names(
        spark.createDataFrame([tuple("abcdef")]).toDF(*header)
    )
    result = columns.select_first_matching_columns(
        normalized_df, ["Date", "CPI", "VIX_Weekly_Close", "GDP", "DFF"]
    )
    assert rows_of(result) == [("a", "c", "e", "f", None)]


def test_nested_columns_are_flattened_to_any_depth(spark):
    nested_df = spark.sql(
        "SELECT 1 AS a, named_struct('c', 2, 'd', named_struct('e', 3)) AS b"
    )
    assert columns.flatten_structs(nested_df).first().asDict() == {
        "a": 1,
        "b_c": 2,
        "b_d_e": 3,
    }


def test_require_columns_reports_all_missing_columns(spark):
    with pytest.raises(ValueError, match="prices lacks required columns: a, b"):
        columns.require_columns(spark.range(1), ["a", "id", "b"], "prices")


def test_non_broadcast_lookup_join_distributes_skewed_key(spark):
    df = spark.range(8_000).selectExpr("id", "bigint(id < 0) AS key")
    lookup_df = spark.range(5).toDF("key")
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
            partition_ids = (
                lookup_join(df, lookup_df, ["key"], spread_by="id")
                .select(spark_partition_id())
                .collect()
            )
    assert len(partition_ids) == 8_000 and max(Counter(partition_ids).values()) < 4_000
