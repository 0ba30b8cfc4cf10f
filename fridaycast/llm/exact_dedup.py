"""Exact deduplication by merging sorted runs of digests in binomial trees.

Each leaf sorts its partition of the digests into a run. In each round, groups of ``fan_in`` nodes exchange slices of
their runs and merge what they receive, keeping one entry per text. A node then covers ``fan_in`` times as many
leaves but only ``1 / fan_in`` of its previous digest range, so each range has its own tree and root, and runs stay
no larger than a leaf's. A node emits one entry per text, regardless of how many duplicates it has.
"""

import heapq
import struct
from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, length, lit, pmod, row_number, xxhash64
from xxhash import xxh3_64_intdigest

from fridaycast.llm.batches import map_texts
from fridaycast.llm.documents import (
    doc_id_from_key,
    keep_one_row_per_key,
    select_keyed_texts,
)
from fridaycast.llm.tables import salted_join, saved
from fridaycast.session import get_target_parallelism

WHITESPACE = b" \t\n\v\f\r"
ENTRY_FORMAT = "<32s16sqqqq"
RUN_SCHEMA = "node long, digest_range long, run binary"
SURVIVOR_SCHEMA = (
    "digest binary, witness binary, keeper struct<id: long, tag: long>, n_rows long"
)


class DigestEntry(NamedTuple):
    """A text's hashes and its best row so far. Among entries for the same text, the row to keep sorts first."""

    digest: bytes
    witness: bytes
    negated_length: int
    id: int
    tag: int
    n_rows: int


def find_exact_duplicates(
    docs: DataFrame, fan_in: int = 4, run_rows: int = 200_000
) -> DataFrame:
    """Group texts that are identical after removing ASCII whitespace.

    Returns one row per input row: ``doc_id``, ``doc_key``, ``keep_id``, ``group_size``, ``kept`` and the SHA-256
    ``digest`` of the normalised text. Each group keeps the row with the most code points, breaking ties by lowest id.

    Null, empty and whitespace-only texts form one group. Duplicate rows all count towards ``group_size``, but only one
    is marked ``kept``. Null ids sort last in ties. Texts are hashed in full, and an empty input returns no rows.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    fingerprint = map_texts(_hash_texts, "digest binary, witness binary")
    hashed = select_keyed_texts(docs).select(
        "doc_id",
        "doc_key",
        length("text").alias("length"),
        fingerprint.alias("identity"),
    )
    digests = saved(
        hashed.select("doc_id", "doc_key", "length", "identity.*"), "digests"
    )
    duplicate_groups = saved(_run_merge_tree(digests, fan_in, run_rows), "keepers")

    survivor_key = coalesce("keeper", "doc_key")
    is_first_row = (
        row_number().over(Window.partitionBy("doc_key").orderBy("doc_id")) == 1
    )
    return salted_join(
        digests, duplicate_groups, ["digest", "witness"], ["doc_key"], "left"
    ).select(
        "doc_id",
        "doc_key",
        doc_id_from_key(survivor_key).alias("keep_id"),
        coalesce("n_rows", lit(1)).alias("group_size"),
        ((survivor_key == col("doc_key")) & is_first_row).alias("kept"),
        "digest",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` to the row :func:`find_exact_duplicates` keeps for each group, preserving all columns."""
    return keep_one_row_per_key(docs, find_exact_duplicates(docs).filter("kept"))


def merge_runs(runs: Iterable[Iterable[DigestEntry]]) -> Iterator[DigestEntry]:
    """Merge sorted runs, yielding the best entry for each text with its total row count.

    To guard against hash collisions, entries with the same digest are merged only if their ``witness`` also matches.
    """
    for _, duplicates in groupby(
        heapq.merge(*runs), key=lambda entry: (entry.digest, entry.witness)
    ):
        survivor = next(duplicates)
        yield survivor._replace(
            n_rows=survivor.n_rows + sum(entry.n_rows for entry in duplicates)
        )


def _hash_texts(texts: list[str]) -> list[tuple[bytes, bytes]]:
    """Return each normalised text's digest and its ``witness`` checksum (byte length plus an independent hash)."""
    normalised = (text.encode().translate(None, WHITESPACE) for text in texts)
    return [
        (sha256(data).digest(), struct.pack("<QQ", len(data), xxh3_64_intdigest(data)))
        for data in normalised
    ]


def _run_merge_tree(digests: DataFrame, fan_in: int, run_rows: int) -> DataFrame:
    """Return the surviving document's key and the row count for each group of two or more rows."""
    min_leaves = max(
        get_target_parallelism(digests.sparkSession), digests.count() / run_rows
    )
    n_rounds = 1
    while fan_in**n_rounds < min_leaves:
        n_rounds += 1
    leaves = digests.select(
        pmod(xxhash64("doc_key"), lit(fan_in**n_rounds)).alias("node"),
        "digest",
        "witness",
        (-col("length")).alias("negated_length"),
        "doc_key.*",
        lit(1).alias("n_rows"),
    )
    runs = leaves.groupBy("node").applyInArrow(
        lambda rows: _sort_leaf(rows, fan_in), RUN_SCHEMA
    )
    for level in range(2, n_rounds + 1):
        runs = _merge_round(runs, fan_in, fan_in**level)
    return runs.groupBy("digest_range").applyInArrow(_merge_root, SURVIVOR_SCHEMA)


def _sort_leaf(rows: pa.Table, fan_in: int) -> pa.Table:
    run = sorted(
        map(DigestEntry, *(rows[name].to_pylist() for name in DigestEntry._fields))
    )
    return _partition_run(merge_runs([run]), rows["node"][0].as_py() // fan_in, fan_in)


def _merge_round(runs: DataFrame, fan_in: int, n_ranges: int) -> DataFrame:
    def merge_and_partition(received: pa.Table) -> pa.Table:
        return _partition_run(
            _merge_serialized_runs(received),
            received["node"][0].as_py() // fan_in,
            n_ranges,
        )

    return runs.groupBy("node", "digest_range").applyInArrow(
        merge_and_partition, RUN_SCHEMA
    )


def _merge_root(received: pa.Table) -> pa.Table:
    duplicate_groups = [
        entry for entry in _merge_serialized_runs(received) if entry.n_rows > 1
    ]
    key_type = pa.struct({"id": pa.int64(), "tag": pa.int64()})
    return pa.table(
        {
            "digest": pa.array(
                [entry.digest for entry in duplicate_groups], pa.binary()
            ),
            "witness": pa.array(
                [entry.witness for entry in duplicate_groups], pa.binary()
            ),
            "keeper": pa.array(
                [(entry.id, entry.tag) for entry in duplicate_groups], key_type
            ),
            "n_rows": pa.array(
                [entry.n_rows for entry in duplicate_groups], pa.int64()
            ),
        }
    )


def _merge_serialized_runs(received: pa.Table) -> Iterator[DigestEntry]:
    return merge_runs(
        map(DigestEntry._make, struct.iter_unpack(ENTRY_FORMAT, run))
        for run in received["run"].to_pylist()
    )


def _partition_run(
    run: Iterable[DigestEntry], parent_node: int, n_ranges: int
) -> pa.Table:
    """Range-partition a run by digest for the next round and assign the serialized slices to ``parent_node``."""
    slices = groupby(
        run, key=lambda entry: int.from_bytes(entry.digest[:8]) * n_ranges >> 64
    )
    serialized = {
        range_id: b"".join(struct.pack(ENTRY_FORMAT, *entry) for entry in entries)
        for range_id, entries in slices
    }
    return pa.table(
        {
            "node": [parent_node] * len(serialized),
            "digest_range": list(serialized),
            "run": list(serialized.values()),
        }
    )
