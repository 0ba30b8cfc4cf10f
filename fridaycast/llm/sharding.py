"""Two-pass seeded shuffle of the whole corpus into evenly sized shards.

The first pass partitions rows by a seeded hash into buckets that fit in memory. The second applies a Fisher-Yates
shuffle to each bucket. The concatenated buckets form a uniform permutation of the corpus, which is split into shards.
"""

from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    element_at,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from fridaycast.llm.documents import doc_key, row_tiebreaker, text_or_empty
from fridaycast.llm.tables import saved, with_running_total
from fridaycast.session import get_target_parallelism

MAX_MEAN_BUCKET_ROWS = 50_000
MIN_BUCKETS_PER_SHARD = 4
BUCKETS_PER_TASK = 4


def shuffle_into_shards(
    docs: DataFrame, n_shards: int, seed: int = 42, bucket_bytes: int = 32 << 20
) -> DataFrame:
    """Assign each row a zero-based ``shard`` and ``slot`` within that shard. Shard row counts differ by at most one.

    The result depends only on the rows and the arguments, not on input order or partitioning. Rows with nulls and
    texts of any length are treated like any other. Duplicate rows each get their own independent position. Existing
    ``shard`` and ``slot`` columns are replaced. Empty input produces empty output.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be positive")
    docs = docs.drop("shard", "slot")
    key_hash = xxhash64(lit(seed), doc_key()).alias("identity")
    text_bytes = F.sum(octet_length(text_or_empty())).alias("bytes")
    sizes_df = saved(
        docs.groupBy(key_hash).agg(count("*").alias("copies"), text_bytes), "row-sizes"
    )
    totals = sizes_df.agg(F.sum("copies"), F.sum("bytes"), F.max("copies")).first()
    n_rows, n_bytes, max_copies = (total or 0 for total in totals)
    n_buckets = ceil(
        max(
            n_bytes / bucket_bytes,
            n_rows / MAX_MEAN_BUCKET_ROWS,
            MIN_BUCKETS_PER_SHARD * n_shards,
        )
    )

    row_hash = xxhash64("identity", col("copy").cast("long"))
    bucket = pmod(row_hash, lit(n_buckets)).alias("bucket")
    copies_df = sizes_df.select(
        "identity", explode(sequence(lit(1), "copies")).alias("copy")
    )
    counts_df = saved(
        copies_df.groupBy(bucket).agg(count("*").cast("int").alias("n")),
        "bucket-counts",
    )
    # Repartition first so that each permutation is generated in the task that holds its bucket's rows.
    n_tasks = max(
        get_target_parallelism(docs.sparkSession),
        ceil(n_bytes / bucket_bytes / BUCKETS_PER_TASK),
    )
    end_offsets_df = with_running_total(
        counts_df, "n", "bucket", n_buckets, "end"
    ).repartition(n_tasks, "bucket")
    buckets_df = with_fisher_yates(end_offsets_df, seed)

    # Numbering duplicate rows requires a shuffle, so skip it when there are none.
    copy_num = (
        row_number().over(Window.partitionBy("identity").orderBy("order"))
        if max_copies > 1
        else lit(1)
    )
    sort_key = struct(doc_key(), row_tiebreaker(docs)).alias("order")
    keyed_df = docs.select(struct("*").alias("row"), key_hash, sort_key).withColumn(
        "copy", copy_num
    )
    bucket_row_num = row_number().over(
        Window.partitionBy("bucket").orderBy(row_hash, "identity", "copy")
    )
    bucketed_df = keyed_df.select("row", "identity", "copy", bucket).repartition(
        n_tasks, "bucket"
    )
    bucketed_df = bucketed_df.withColumn("arrival", bucket_row_num)

    position = col("end") - col("n") + element_at("places", col("arrival"))
    permuted_df = bucketed_df.join(buckets_df.hint("merge"), "bucket").select(
        "row", position.alias("position")
    )
    sharded_df = permuted_df.withColumn(
        "shard", expr(f"int(position * {n_shards} div {max(n_rows, 1)})")
    )
    shard_start = expr(f"(shard * {n_rows}L + {n_shards - 1}) div {n_shards}")
    return sharded_df.select(
        "row.*", "shard", (col("position") - shard_start).alias("slot")
    )


def write_shards(
    docs: DataFrame, path: str, n_shards: int, seed: int = 42
) -> DataFrame:
    """Write the result of :func:`shuffle_into_shards` to ``path``, which must not exist, and read it back.

    Each shard is a ``shard=N`` partition directory of Parquet files, and each file is sorted by slot.
    """
    shuffled_df = shuffle_into_shards(docs, n_shards, seed)
    shuffled_df.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path, compression="zstd")
    return docs.sparkSession.read.schema(shuffled_df.schema).parquet(path)


def with_fisher_yates(buckets_df: DataFrame, seed: int) -> DataFrame:
    """Add a ``places`` array to each ``bucket``: the position of each of its ``n`` rows after a Fisher-Yates shuffle.

    Step i swaps the row at position i with the row at a random position up to i. Swapping in an immutable array
    would copy it at every step, so the swaps are traced in O(n log n) instead. Row i moves to the position sampled
    at step i and stays until a later step s samples that position, which moves it to position s. This repeats until
    no later step samples the row's position.
    """
    # All swaps, sorted by position and step. Each position ends with a sentinel at step n, meaning no further swaps.
    swaps_sql = f"""sort_array(flatten(transform(sequence(0, n - 1), i -> array(
        named_struct('place', int(pmod(xxhash64({seed}, bucket, i), i + 1)), 'step', i),
        named_struct('place', i, 'step', n)))))"""
    # For each position, the next position of a row just moved there, or the same position if it is final.
    next_pos_sql = """transform(
        filter(draws, (draw, k) -> draw.step > draw.place AND get(draws, k - 1).step IN (draw.place, n)),
        draw -> if(draw.step = n, draw.place, draw.step))"""
    final_pos_sql = f"aggregate(sequence(0, int(log2(n))), {next_pos_sql}, (jump, turn) -> transform(jump, place -> jump[place]))"
    permutation_sql = """slice(sort_array(transform(draws, (draw, k) -> named_struct(
        'step', draw.step, 'place', coalesce(get(resting, get(draws, k + 1).step), draw.place)))).place, 1, n)"""
    for name, value_sql in (("resting", final_pos_sql), ("draws", swaps_sql)):
        # Bind as a lambda argument to evaluate it once. Spark would inline a column and recompute it per element.
        permutation_sql = (
            f"transform(array({value_sql}), {name} -> {permutation_sql})[0]"
        )
    return buckets_df.withColumn("places", expr(permutation_sql))
