"""Distributed passes over the training data for iterative regressors.

The data is a checkpointed DataFrame, and each partition is a *block*. A pass applies the current model to each block
with ``mapInArrow`` and aggregates the partial results, so the model stays small and the rows are not reshuffled.
Partitioning depends only on the data and partial results are merged in order, so floating-point sums are reproducible.

Converting rows to Arrow would dominate the cost of a pass, so the DataFrame stores each block as serialized arrays.
"""

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from itertools import groupby
from threading import Semaphore
from typing import Any, NamedTuple
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    explode,
    expr,
    isnotnull,
    lit,
    pmod,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from fridaycast.operators.joins import lookup_join
from fridaycast.session import checkpoint, get_target_parallelism
from fridaycast.stacking.columns import Columns, iter_chunk_slices
from fridaycast.stacking.levels import NO_LEVEL, count_levels, hash_levels
from fridaycast.stacking.training import TrainingSet

# The block count grows by the minimum block size up to SMALL_BLOCKS, and beyond that only when blocks are full.
MAX_BLOCK_ROWS = 500_000
MIN_BLOCK_ROWS = 4_000
SMALL_BLOCKS = 8

# Tickers with more rows than this are sharded across multiple blocks.
SHARD_ROWS = 10_000

# The aggregation is salted when the number of blocks or of shared levels exceeds these thresholds.
FAN_IN = 32
LEVELS_PER_SALT_BUCKET = 100_000

UPDATES_PER_CHECKPOINT = 10

# Serialized blocks are split into chunks because the JVM handles very large values poorly.
CHUNK_BYTES = 250_000
SERIALIZED_BLOCK_SCHEMA = "part long, piece binary"
PARTIAL_RESULT_SCHEMA = pa.schema(
    {"key": "int32", "salt": "int32", "number": "int32", "report": "binary"}
)


class Block(NamedTuple):
    """A partition of training rows. ``inputs``, ``levels`` and ``scattered`` decode ``columns`` on every access.

    ``state`` is regressor-specific, with one row per fold model and one column per training row. ``lane`` is the
    replica index, which distinguishes tasks that hold the same rows.
    """

    ids: np.ndarray
    folds: np.ndarray
    actual: np.ndarray
    columns: Columns
    state: np.ndarray
    lane: int

    @property
    def inputs(self) -> np.ndarray:
        return self.columns.inputs()

    @property
    def levels(self) -> np.ndarray:
        return self.columns.levels()

    @property
    def scattered(self) -> np.ndarray:
        return self.columns.scattered.take(self.columns.places).T


def as_matrix(list_array: pa.ListArray | pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length arrays to a matrix, skipping nulls. Requires at least one non-null row."""
    values = pc.list_flatten(list_array).to_numpy()
    n_rows = len(list_array) - list_array.null_count
    return values.reshape(n_rows, len(values) // n_rows)


def level_distances(left_codes: np.ndarray, right_codes: np.ndarray) -> np.ndarray:
    """Compute pairwise squared distances between one-hot encoded rows directly from their level codes."""
    distances = np.zeros((len(left_codes), len(right_codes)), np.int16)
    for left, right in zip(left_codes.T[:, :, None], right_codes.T):
        differs = left != right
        distances += differs & (left != NO_LEVEL)
        distances += differs & (right != NO_LEVEL)
    return distances


def with_shard_counts(df: DataFrame) -> DataFrame:
    """Add ``shards``, the number of shards for the row's ticker, or null if the ticker is not sharded."""
    shard_counts_df = df.groupBy("ticker").agg(
        ceil(F.count("*") / SHARD_ROWS).alias("shards")
    )
    large_tickers_df = checkpoint(shard_counts_df.where("shards > 1"))
    if not (n_large := large_tickers_df.count()):
        return df.withColumn("shards", lit(None).cast("long"))
    return lookup_join(df, large_tickers_df, ["ticker"], "entry_id", size=n_large)


class Blocks:
    """A training set partitioned and cached for repeated passes. Use it as a context manager.

    Rows are partitioned by ticker. ``shared_levels`` is the number of levels of the other categorical features, which
    can occur in any block. A regressor that aggregates only a subset of them passes the size of that subset.
    Regressors that request the same layout of a training set reuse a single repartitioning.

    Every block emits a partial result for every model part, so shuffle size grows with blocks times parts. A model with
    many independent ``parts`` is therefore faster with a few blocks whose replicas (``lanes``) divide up the parts.

    If there are more blocks than ``cores``, the count is rounded up to a multiple of ``cores`` to avoid idle cores at
    the end of each pass. Summation order then depends on the core count, so set it only for order-insensitive models.

    Such models can also set ``shuffle_rows`` to order each block by a hash of the id. Rows with adjacent ids tend to
    update the same accumulator, which makes each addition wait for the previous one.

    Spark schedules jobs FIFO, so each of boosting's hundreds of short passes would queue behind the ``long_passes`` of
    concurrent regressors. A semaphore lets those regressors run together only if they leave some cores free.
    """

    def __init__(
        self,
        training_set: TrainingSet,
        min_rows: int = MIN_BLOCK_ROWS,
        parts: int = 1,
        shared_levels: int | None = None,
        cores: int = 1,
        shuffle_rows: bool = False,
        long_passes: bool = False,
    ):
        df = training_set.rows
        n_rows = training_set.scaling.n_rows
        n_blocks = math.ceil(
            max(min(SMALL_BLOCKS, n_rows / min_rows), n_rows / MAX_BLOCK_ROWS)
        )
        if n_blocks > max(cores, SMALL_BLOCKS):
            n_blocks += -n_blocks % cores
        self.lanes = min(parts, max(SMALL_BLOCKS // n_blocks, 1))
        if shared_levels is None:
            shared_levels = (
                count_levels(df).where("feature > 0").count()
                if training_set.scaling.texts[1:]
                else 0
            )
        self.shared_levels = shared_levels
        self._salts = math.ceil(
            max(
                math.sqrt(n_blocks) if n_blocks > FAN_IN else 1,
                self.shared_levels / LEVELS_PER_SALT_BUCKET,
            )
        )

        sharded_df = training_set.shared("shards", lambda: with_shard_counts(df))
        layout = (n_blocks, self.lanes, shuffle_rows)
        blocks_df = training_set.shared(
            ("blocks", *layout), lambda: _partition_into_blocks(sharded_df, *layout)
        )
        # Identical plans share a cache entry, so the first regressor to finish would otherwise unpersist it for all.
        self._rows = blocks_df.withColumn("owner", lit(uuid4().hex)).cache()
        self._updates: tuple[Callable[[Block], np.ndarray], ...] = ()

        max_concurrent = max(
            (df.sparkSession.sparkContext.defaultParallelism - 1)
            // (n_blocks * self.lanes),
            1,
        )
        self._turn = (
            training_set.shared("turns", lambda: Semaphore(max_concurrent))
            if long_passes
            else nullcontext()
        )

    def __enter__(self) -> "Blocks":
        self._turn.__enter__()
        return self

    def __exit__(self, *exc_info) -> None:
        self._turn.__exit__(*exc_info)
        self._rows.unpersist()

    def update(self, update_fn: Callable[[Block], np.ndarray]) -> None:
        """Update each block's ``state``. Passes replay recent updates, which is cheaper than checkpointing each one.

        Every pass deserializes its own copy of the state, so ``update_fn`` may modify it in place.
        """
        self._updates = updates = (*self._updates, update_fn)

        def apply_updates(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if block := _deserialize_block(batches, updates):
                yield from _serialize_block(block)

        if len(updates) == UPDATES_PER_CHECKPOINT:
            updated_df = checkpoint(
                self._rows.mapInArrow(apply_updates, SERIALIZED_BLOCK_SCHEMA)
            ).cache()
            self._rows.unpersist()
            self._rows, self._updates = updated_df, ()

    def aggregate(
        self,
        map_block: Callable[[Block], Iterable],
        merge: Callable[[Iterator], Any] = sum,
        finish: Callable[[int, Any], Any] = lambda key, total: total,
        large: bool = False,
        split: Callable[
            [Any, int, int], Iterable[tuple]
        ] = lambda partial, salt, n_salts: [(salt, partial)],
    ) -> list:
        """Run one pass and return one result per key. ``map_block`` yields a partial result for each key 0, 1, ...

        Yielding None leaves that key to another replica. ``large`` results are merged and finalized on the executors,
        and numerous small ones are pre-aggregated there by salt. ``split`` can distribute a result across salt buckets.

        ``merge`` receives the partial results as an ordered iterator, so no task has to hold them all in memory.
        """
        updates = self._updates
        n_salts = self._salts
        schema = from_arrow_schema(PARTIAL_RESULT_SCHEMA)

        def compute_partials(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if block := _deserialize_block(batches, updates):
                partition_id = TaskContext.get().partitionId()
                for key, partial in enumerate(map_block(block)):
                    if partial is not None:
                        parts = split(partial, partition_id % n_salts, n_salts)
                        rows = [
                            (key, salt, partition_id, pickle.dumps(part))
                            for salt, part in parts
                        ]
                        yield pa.record_batch(list(zip(*rows)), PARTIAL_RESULT_SCHEMA)

        def merge_partials(
            partials_df: DataFrame, keys: list[str], finalize: Callable[[int, Any], Any]
        ) -> DataFrame:
            def merge_groups(
                batches: Iterator[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                rows = (
                    row
                    for batch in batches
                    for row in zip(batch.select(keys).to_pylist(), batch["report"])
                )
                for group, group_rows in groupby(rows, lambda row: row[0]):
                    key, salt = group["key"], group.get("salt", 0)
                    total = finalize(
                        key,
                        merge(
                            pickle.loads(partial.as_buffer())
                            for _, partial in group_rows
                        ),
                    )
                    yield pa.record_batch(
                        [[key], [salt], [salt], [pickle.dumps(total)]],
                        PARTIAL_RESULT_SCHEMA,
                    )

            n_tasks = (
                get_target_parallelism(partials_df.sparkSession) if large else n_salts
            )
            sorted_df = partials_df.repartition(n_tasks, *keys).sortWithinPartitions(
                *keys, "number"
            )
            return sorted_df.mapInArrow(merge_groups, schema)

        partials_df = self._rows.mapInArrow(compute_partials, schema)
        if n_salts > 1:
            partials_df = merge_partials(
                partials_df, ["key", "salt"], lambda key, total: total
            )
        if large:
            return [
                pickle.loads(row.report)
                for row in sorted(
                    merge_partials(partials_df, ["key"], finish).collect()
                )
            ]
        by_key = groupby(sorted(partials_df.collect()), lambda row: row.key)
        return [
            finish(key, merge(pickle.loads(row.report) for row in rows))
            for key, rows in by_key
        ]


@dataclass(frozen=True)
class CompactModel:
    """A model whose size is independent of the data. Each fold model maps inputs and level codes to predictions."""

    members: Sequence[Callable[[np.ndarray, np.ndarray], np.ndarray]]

    def predict(self, df: DataFrame) -> DataFrame:
        fold_models = self.members

        @arrow_udf("double")
        def score(inputs: pa.Array, levels: pa.Array, folds: pa.Array) -> pa.Array:
            is_complete = inputs.is_valid().to_numpy(zero_copy_only=False)
            predictions = np.zeros(len(inputs))
            for fold, model in enumerate(fold_models):
                fold_mask = is_complete & (folds.to_numpy() == fold)
                if fold_mask.any():
                    predictions[fold_mask] = model(
                        as_matrix(inputs.filter(fold_mask)),
                        as_matrix(levels)[fold_mask],
                    )
            return pa.array(predictions, mask=~is_complete)

        return df.withColumn("prediction", score("inputs", hash_levels(), "fold"))


def _partition_into_blocks(
    sharded_df: DataFrame, count: int, n_replicas: int, shuffle_rows: bool
) -> DataFrame:
    block_id = pmod(
        F.hash("ticker", expr("pmod(xxhash64(entry_id), shards)")), lit(count)
    )
    replicated_df = sharded_df.withColumn("lane", explode(lit(list(range(n_replicas)))))
    partitioned_df = replicated_df.repartitionById(
        count * n_replicas, block_id * n_replicas + col("lane")
    )
    derived_cols = {"levels": hash_levels(), "is_spread": isnotnull("shards")}
    sort_keys = [xxhash64("entry_id"), "entry_id"] if shuffle_rows else ["entry_id"]
    sorted_df = (
        partitioned_df.sortWithinPartitions(*sort_keys)
        .withColumns(derived_cols)
        .drop("ticker", "shards")
    )
    return checkpoint(
        sorted_df.mapInArrow(_build_block_batches, SERIALIZED_BLOCK_SCHEMA)
    )


def _build_block_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        table = pa.Table.from_batches(batches)
        ids, folds, actual, is_sharded = (
            np.asarray(table[name])
            for name in ("entry_id", "fold", "actual", "is_spread")
        )
        levels = as_matrix(table["levels"])
        columns = Columns.of(
            as_matrix(table["inputs"]),
            levels,
            is_sharded[:, None] | (np.arange(levels.shape[1]) > 0),
        )
        folds = folds.astype(np.min_scalar_type(-2 - folds.max()))
        yield from _serialize_block(
            Block(
                ids,
                folds,
                actual,
                columns,
                np.zeros((0, len(ids))),
                table["lane"][0].as_py(),
            )
        )


def _serialize_block(block: Block) -> Iterator[pa.RecordBatch]:
    """Serialize a block with each array as an out-of-band buffer, so deserialization copies it only once."""
    # This package's classes are shipped to tasks by value, so only plain tuples can be pickled there.
    buffers = []
    fields = tuple(block._replace(columns=tuple(block.columns)))
    header = pickle.dumps(fields, protocol=5, buffer_callback=buffers.append)
    for part, payload in enumerate([header, *(buffer.raw() for buffer in buffers)]):
        chunks = [
            bytes(payload[chunk])
            for chunk in iter_chunk_slices(max(len(payload), 1), CHUNK_BYTES)
        ]
        yield pa.record_batch({"part": [part] * len(chunks), "piece": chunks})


def _deserialize_block(
    batches: Iterator[pa.RecordBatch], updates: Iterable[Callable[[Block], np.ndarray]]
) -> Block | None:
    """Deserialize a partition's block and apply ``updates``. Return None if the partition is empty."""
    rows = (
        row
        for batch in batches
        for row in zip(batch["part"].to_pylist(), batch["piece"])
    )
    parts = [
        bytearray().join(chunk.as_buffer() for _, chunk in part_rows)
        for _, part_rows in groupby(rows, lambda row: row[0])
    ]
    if not parts:
        return None
    block = Block(*pickle.loads(parts[0], buffers=parts[1:]))
    block = block._replace(columns=Columns(*block.columns))
    for update in updates:
        block = block._replace(state=update(block))
    return block
