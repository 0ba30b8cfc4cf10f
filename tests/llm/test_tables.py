from itertools import accumulate

from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id, when

from fridaycast.llm.tables import salted_join, merge_spans, saved, with_running_total
from fridaycast.session import get_checkpoint_root
from tests.helpers import setting
from tests.llm.corpora import to_sorted_tuples


def test_saved_tables_are_written_under_checkpoint_root(spark):
    saved_df = saved(spark.range(5), "numbers")
    assert saved_df.count() == 5
    assert all(
        get_checkpoint_root(spark).removeprefix("file:") in path
        for path in saved_df.inputFiles()
    )


def test_salted_join_spreads_skewed_key_across_partitions(spark):
    skewed_df = spark.range(60_000).withColumn(
        "key", when(col("id") % 3 == 0, -1).otherwise(col("id"))
    )
    key_counts_df = skewed_df.groupBy("key").agg(count("*").alias("n_rows"))
    with (
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        setting(spark, "spark.sql.adaptive.enabled", "false"),
    ):
        joined_df = salted_join(skewed_df, key_counts_df, ["key"], ["id"])
        partition_stats = joined_df.groupBy(spark_partition_id()).agg(
            count("*").alias("n"), F.sum("n_rows").alias("total")
        )
        partition_stats = partition_stats.collect()
    assert sum(row.total for row in partition_stats) == 20_000**2 + 40_000
    assert max(row.n for row in partition_stats) < 1.5 * 60_000 / len(partition_stats)


def test_running_total_carries_across_chunks_and_gaps(spark):
    positions = range(0, 900, 7)
    df = spark.range(0, 900, 7).withColumn("value", col("id") % 5)
    totals = with_running_total(df, "value", "id", 900, "total").orderBy("id").collect()
    assert [row.total for row in totals] == list(
        accumulate(position % 5 for position in positions)
    )


def test_merges_adjacent_and_nested_spans(spark):
    spans_df = spark.sql(
        "SELECT * FROM VALUES (1, 0, 9), (1, 2, 3), (1, 9, 10), (1, 11, 12), (2, 5, 6) t(k, start, end)"
    )
    assert to_sorted_tuples(merge_spans(spans_df, ["k"])) == [
        (1, ((0, 10), (11, 12))),
        (2, ((5, 6),)),
    ]
