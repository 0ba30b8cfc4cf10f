"""Helpers for materialising intermediate tables and for skew-resistant joins and aggregations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from fridaycast.session import new_temp_path, get_target_parallelism

MAX_BROADCAST_BYTES = 32 << 20
MAX_SALTED_KEYS = 10_000
ROWS_PER_SALT = 256


def saved(df: DataFrame, label: str) -> DataFrame:
    """Checkpoint ``df`` as Parquet on shared storage, so that executor loss does not trigger recomputation."""
    path = new_temp_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, n_bytes: int) -> DataFrame:
    """Add a broadcast hint if ``n_bytes``, the size of ``df``, is within the limit. Larger tables use a shuffle join."""
    return broadcast(df) if n_bytes <= MAX_BROADCAST_BYTES else df


def salted_join(
    df: DataFrame,
    groups: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to ``groups``, which has one row per join key with that key's row count in ``n_rows``.

    Hot keys are salted by a hash of the ``spread_by`` columns, with a salt count proportional to their row count.
    Only the hot keys are broadcast. Keys beyond the cap each hold less than 1 / ``MAX_SALTED_KEYS`` of the rows.
    """
    hot_keys = (
        groups.filter(col("n_rows") > ROWS_PER_SALT)
        .orderBy(desc("n_rows"), *keys)
        .limit(MAX_SALTED_KEYS)
    )
    salt_counts = broadcast(
        hot_keys.select(*keys, ceil(col("n_rows") / ROWS_PER_SALT).alias("n_salts"))
    )
    n_salts = coalesce("n_salts", lit(1))
    salted = df.join(salt_counts, list(keys), "left").withColumn(
        "salt", pmod(xxhash64(*spread_by), n_salts)
    )
    replicated = groups.join(salt_counts, list(keys), "left").withColumn(
        "salt", explode(sequence(lit(0), n_salts - 1))
    )
    return (
        salted.drop("n_salts")
        .join(replicated.drop("n_salts"), [*keys, "salt"], how)
        .drop("salt")
    )


def with_running_total(
    df: DataFrame, value: str, position: str, n_positions: int, name: str
) -> DataFrame:
    """Add the inclusive running total of ``value``. Positions must be unique and less than ``n_positions``.

    Positions are split into a few chunks per task. Only the chunk totals are shuffled to a single partition.
    """
    chunk_size = n_positions // (4 * get_target_parallelism(df.sparkSession)) + 1
    chunked = df.withColumn("chunk", expr(f"{position} div {chunk_size}"))
    totals = chunked.groupBy("chunk").agg(F.sum(value).alias("total"))
    chunk_offsets = totals.select(
        "chunk",
        (F.sum("total").over(Window.orderBy("chunk")) - col("total")).alias("carried"),
    )
    chunk_running_total = F.sum(value).over(
        Window.partitionBy("chunk").orderBy(position)
    )
    joined = chunked.join(broadcast(chunk_offsets), "chunk")
    return joined.select(
        *df.columns, (col("carried") + chunk_running_total).alias(name)
    )


def merge_spans(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge overlapping or adjacent ``start``/``end`` ranges into one sorted ``spans`` array per document key."""
    window = Window.partitionBy(*keys).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    flagged = spans.withColumn(
        "opens", coalesce(col("start") > prev_max_end, lit(True)).cast("int")
    )
    numbered = flagged.withColumn("span", F.sum("opens").over(window))
    merged = numbered.groupBy(*keys, "span").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return merged.groupBy(*keys).agg(
        sort_array(collect_list(struct("start", "end"))).alias("spans")
    )


def total_span_length() -> Column:
    """Return the total length of the non-overlapping ``spans``."""
    return aggregate(
        "spans",
        lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
