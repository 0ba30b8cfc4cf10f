from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql.functions import col, expr, lit

from fridaycast.llm.sharding import shuffle_into_shards, with_fisher_yates, write_shards
from tests.llm.corpora import documents, edge_case_docs, random_text, to_sorted_tuples

ROWS = [
    *((doc_id, random_text(5, doc_id)) for doc_id in range(500)),
    *[(600, "one row, many times")] * 250,
    *edge_case_docs(),
]


def test_fisher_yates_matches_reference(spark):
    buckets = spark.range(60).select(
        col("id").alias("bucket"), (col("id") ** 2 + 1).cast("int").alias("n")
    )
    draws = expr(
        "transform(sequence(0, n - 1), i -> pmod(xxhash64(7, bucket, i), i + 1))"
    )
    for bucket in with_fisher_yates(buckets, 7).withColumn("draws", draws).collect():
        permutation = list(range(bucket.n))
        for i, j in enumerate(bucket.draws):
            permutation[i], permutation[j] = permutation[j], permutation[i]
        assert bucket.places == np.argsort(permutation).tolist()


def test_all_permutations_are_equally_likely(spark):
    buckets = spark.range(24_000).select(col("id").alias("bucket"), lit(4).alias("n"))
    counts = [
        row["count"]
        for row in with_fisher_yates(buckets, 1).groupBy("places").count().collect()
    ]
    assert len(counts) == 24 and 880 < min(counts) and max(counts) < 1120


def test_written_shards_contain_each_row_once_in_contiguous_slots(spark, tmp_path):
    docs = documents(spark, ROWS)
    written = write_shards(
        docs.withColumn("slot", lit("stale")), str(tmp_path / "shards"), 7
    )
    assert to_sorted_tuples(written.drop("shard", "slot")) == to_sorted_tuples(docs)

    slots_by_shard = defaultdict(list)
    for row in written.select("shard", "slot").collect():
        slots_by_shard[row.shard].append(row.slot)
    assert sorted(slots_by_shard) == list(range(7))
    assert {len(slots) for slots in slots_by_shard.values()} <= {
        len(ROWS) // 7,
        len(ROWS) // 7 + 1,
    }
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    for file in Path(tmp_path).glob("shards/shard=*/*.parquet"):
        assert (np.diff(pq.read_table(file)["slot"]) > 0).all()

    duplicates_per_shard = Counter(
        row.shard for row in written.filter("doc_id = 600").collect()
    )
    assert len(duplicates_per_shard) == 7 and max(duplicates_per_shard.values()) < 60


def test_shuffle_depends_on_seed_not_input_order(spark):
    def get_assignments(rows, seed):
        return to_sorted_tuples(
            shuffle_into_shards(documents(spark, rows), 5, seed).select(
                "doc_id", "shard", "slot"
            )
        )

    baseline = get_assignments(ROWS, 1)
    assert baseline == get_assignments(ROWS[::-1], 1)
    assert len(set(baseline) & set(get_assignments(ROWS[:500], 2))) < 10


def test_handles_fewer_rows_than_shards(spark, tmp_path):
    rows = shuffle_into_shards(documents(spark, ROWS[:3]), 40).collect()
    assert len({row.shard for row in rows}) == 3 and {row.slot for row in rows} == {0}
    assert (
        write_shards(documents(spark, []), str(tmp_path / "none"), 40).collect() == []
    )
