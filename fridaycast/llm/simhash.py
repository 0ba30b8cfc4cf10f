"""Near-duplicate detection with SimHash, using BK-trees to search fingerprints by Hamming distance.

Fingerprints within Hamming distance ``radius`` match on at least one of ``radius + 1`` bit blocks. Each fingerprint
is therefore indexed in the shard of each of its blocks and only probes the trees in those shards. Fingerprints are
deduplicated first, so any number of identical documents becomes a single node.

Single-tree shards are probed locally. The trees of oversized shards are probed from multiple tasks, so they are
broadcast, or shuffle-joined to their probes if they are too large to broadcast.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise, repeat
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    lit,
    log2,
    pmod,
    row_number,
    size,
    sort_array,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from fridaycast.llm import bktree
from fridaycast.llm.batches import map_texts
from fridaycast.llm.components import connected_components, spanning_links
from fridaycast.llm.documents import (
    drop_documents,
    doc_id_from_key,
    keep_one_row_per_key,
    select_keyed_texts,
)
from fridaycast.llm.tables import broadcast_if_small, salted_join, saved
from fridaycast.session import get_target_parallelism

SHINGLE_SEED = 42
TREE_NODE_BYTES = 12
KEY_BYTES = 64


def fingerprint(text: str, shingle_words: int = 3) -> int:
    """Return a text's SimHash as a signed integer, setting each bit found in over half of its XXH64 shingle hashes.

    Words are split on ASCII whitespace and only A-Z is lowercased. A text with fewer than ``shingle_words`` words
    is treated as one shingle.
    """
    words = text.encode().lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), "<u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2), "little", signed=True
    )


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2, tree_size: int = 2048
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``radius``.

    Returns one row per input row: ``doc_id``, ``doc_key``, ``fingerprint``, ``component_id`` (the group's smallest
    id) and ``is_first`` (whether this is the document with that id). ``tree_size`` limits the nodes per tree and
    does not affect the result.

    Null, empty and blank texts have fingerprint zero and are linked like any other. Texts are never truncated.
    Duplicate rows get the same result, null ids sort last, and empty input produces empty output.
    """
    simhash = map_texts(
        lambda texts: [fingerprint(text, shingle_words) for text in texts], "long"
    )
    hashed_df = saved(
        select_keyed_texts(docs).select(
            "doc_id", "doc_key", simhash.alias("fingerprint")
        ),
        "fingerprints",
    )
    nodes_df = hashed_df.groupBy("fingerprint").agg(
        F.min("doc_key").alias("first"), count("*").alias("n_docs")
    )
    nodes_df = saved(nodes_df, "distinct-fingerprints")
    roots_df = connected_components(
        find_near_duplicate_links(nodes_df.select("fingerprint"), radius, tree_size)
    )

    members_df = nodes_df.join(
        roots_df.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    members_df = members_df.withColumn("root", coalesce("root", "fingerprint"))
    min_keys_df = members_df.groupBy("root").agg(
        F.min("first").alias("first"), count("*").alias("n_rows")
    )
    labels_df = salted_join(
        members_df.drop("first"), min_keys_df, ["root"], ["fingerprint"]
    )
    labels_df = saved(
        labels_df.select("fingerprint", "first", col("n_docs").alias("n_rows")),
        "components",
    )
    return salted_join(hashed_df, labels_df, ["fingerprint"], ["doc_key"]).select(
        "doc_id",
        "doc_key",
        "fingerprint",
        doc_id_from_key(col("first")).alias("component_id"),
        (col("first") == col("doc_key")).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Keep the row with the smallest id in each :func:`find_near_duplicates` group, preserving all columns."""
    key_counts_df = (
        find_near_duplicates(docs, shingle_words, radius)
        .groupBy("doc_key", "is_first")
        .count()
    )
    dup_keys_df = saved(
        key_counts_df.filter("NOT is_first OR count > 1"), "touched-keys"
    )
    n_keys, n_repeated = dup_keys_df.agg(count("*"), count_if("is_first")).first()

    # Shuffle texts only if the keys to drop are too large to broadcast, and rank rows only for retained keys that repeat.
    unique_df = drop_documents(
        docs, broadcast_if_small(dup_keys_df, n_keys * KEY_BYTES)
    )
    return (
        unique_df.union(keep_one_row_per_key(docs, dup_keys_df.filter("is_first")))
        if n_repeated
        else unique_df
    )


def find_near_duplicate_links(
    fingerprints_df: DataFrame, radius: int, tree_size: int
) -> DataFrame:
    """Return (``node``, ``root``) edges with the same connected components as all pairs within ``radius`` bits."""
    if not 0 <= radius < 64:
        raise ValueError("radius must be between 0 and 63")
    n_nodes = fingerprints_df.count() * (radius + 1)
    n_shards = max(
        ceil(4 * n_nodes / tree_size),
        get_target_parallelism(fingerprints_df.sparkSession),
    )
    trees_df = saved(
        _build_shard_trees(fingerprints_df, radius, n_shards, tree_size), "trees"
    )
    nearby_parts = expr(
        f"filter(sequence(part, shiftleft(1L, bits) - 1), other -> bit_count(other ^ part) <= {radius})"
    )
    probes = col("fingerprints").alias("probes")
    split_trees_df = trees_df.filter("bits > 0")
    n_split_nodes = split_trees_df.agg(F.sum(size("fingerprints"))).first()[0] or 0
    probes_df = split_trees_df.select(
        "shard", explode(nearby_parts).alias("part"), probes
    )
    joined_df = probes_df.join(
        broadcast_if_small(split_trees_df, n_split_nodes * TREE_NODE_BYTES),
        ["shard", "part"],
    )
    searches_df = (
        trees_df.filter("bits = 0")
        .select("*", probes)
        .unionByName(joined_df)
        .select("fingerprints", "edges", "probes")
    )
    return searches_df.mapInArrow(partial(_search, radius), "node long, root long")


def _build_shard_trees(
    fingerprints_df: DataFrame, radius: int, n_shards: int, tree_size: int
) -> DataFrame:
    """Build the BK-trees, one per row. Shards too large for one tree are split into ``2 ** bits`` parts.

    A fingerprint's part is computed by XOR-folding it to ``bits`` bits. Folding never increases Hamming distance,
    so a probe only needs to search the parts within ``radius`` of its own.
    """
    shards = [
        pmod(xxhash64(block), lit(n_shards))
        for block in _split_bit_blocks(col("fingerprint"), radius + 1)
    ]
    entries_df = fingerprints_df.select(
        "fingerprint", explode(array_distinct(F.array(*shards))).alias("shard")
    )
    bits = when(
        col("n_rows") > tree_size, F.ceil(log2(2 * col("n_rows") / tree_size))
    ).otherwise(0)
    sizes_df = (
        entries_df.groupBy("shard")
        .agg(count("*").alias("n_rows"))
        .withColumn("bits", bits.cast("int"))
    )
    xor_fold_sql = "aggregate(sequence(0, 63, bits), 0L, (fold, shift) -> fold ^ shiftrightunsigned(fingerprint, shift))"
    parts_df = salted_join(entries_df, sizes_df, ["shard"], ["fingerprint"])
    parts_df = parts_df.withColumn(
        "part", expr(f"if(bits = 0, 0L, pmod({xor_fold_sql}, shiftleft(1L, bits)))")
    )

    tree_id = F.ceil(
        row_number().over(Window.partitionBy("shard", "part").orderBy("fingerprint"))
        / tree_size
    )
    grouped = parts_df.withColumn("tree", tree_id).groupBy(
        "shard", "part", "bits", "tree"
    )
    trees_df = grouped.agg(
        sort_array(collect_list("fingerprint")).alias("fingerprints")
    )
    return trees_df.withColumn(
        "edges", arrow_udf(_build_tree_edges, "array<int>")("fingerprints")
    )


def _split_bit_blocks(value: Column, n_blocks: int) -> list[Column]:
    """Return one column per bit block, with all bits of ``value`` outside that block masked out."""
    masks = [
        (1 << high) - (1 << low)
        for low, high in pairwise(64 * i // n_blocks for i in range(n_blocks + 1))
    ]
    return [
        value.bitwiseAND(int.from_bytes(mask.to_bytes(8), signed=True))
        for mask in masks
    ]


def _build_tree_edges(trees: pa.Array) -> pa.Array:
    return pa.array(
        [bktree.build_tree(tree.values.to_numpy()) for tree in trees],
        pa.list_(pa.int32()),
    )


def _search(radius: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in zip(*batch.columns):
            fingerprints, edges, probes = (array.values.to_numpy() for array in row)
            nodes, roots = spanning_links(
                bktree.search(fingerprints, edges, probes, radius)
            )
            if len(nodes):
                yield pa.record_batch({"node": nodes, "root": roots})
