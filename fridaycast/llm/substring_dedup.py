"""Deduplication of long substrings using a distributed sparse suffix sort.

1. Hash-partition documents by text into small blocks, so exact duplicates are co-located and only the first is
   processed further. Count the window anchors in each block (see ``anchors``).
2. For anchors that occur more than once, extract *pieces*: the bytes covered by all windows with that anchor.
3. Group pieces by anchor, then sort both the suffixes starting at the anchor and the reversed bytes before it.
   Two windows are equal if and only if both common extensions reach the window boundaries.
4. Salt anchors that are too frequent for one task, sorting their pieces in several groups. Regroup each group's
   first occurrences by window hash in a tree reduction, until one group remains.
5. Send duplicate windows back to their blocks as spans and remove them from the text.
"""

from collections.abc import Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    length,
    lit,
    pmod,
    struct,
    xxhash64,
    zeroifnull,
)
from xxhash import xxh3_64_digest

from fridaycast.llm.anchors import REPEAT_MARKER, WORD_BYTES, find_anchored_runs
from fridaycast.llm.batches import find_true_runs
from fridaycast.llm.documents import doc_id_from_key, select_keyed_texts
from fridaycast.llm.suffix_sort import sort_suffixes
from fridaycast.llm.tables import MAX_BROADCAST_BYTES, salted_join, saved
from fridaycast.session import get_target_parallelism

BLOCK_BYTES = 2 << 20
# Duplicates of a text are salted into bundles of about this size, including the fixed per-row overhead.
BUNDLE_BYTES = BLOCK_BYTES // 4
ROW_BYTES = 64
SORT_BATCH_ROWS = 8192

# Each row is either a piece or a span marked for removal, which has an end and no content. A hot anchor's salted groups
# are the leaves of a reduction tree. A group's parent has salt ``salt // fan_in``; the root salt, 1, is stored as null.
PIECE_ARROW_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "id": pa.int64(),
        "tag": pa.int64(),
        "start": pa.int64(),
        "end": pa.int64(),
        "anchor": pa.int64(),
        "salt": pa.int64(),
        "lead": pa.int64(),
        "content": pa.binary(),
    }
)
PIECE_SCHEMA = "block long, id long, tag long, start long, end long, anchor long, salt long, lead long, content binary"
RESULT_SCHEMA = "id long, tag long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"


def remove_repeated_substrings(
    docs: DataFrame, window: int = 100, group_pieces: int = 4096
) -> DataFrame:
    """Remove every UTF-8 byte covered by a ``window``-byte substring that also starts earlier in the corpus.

    Occurrences are ordered by document id, then by offset. Matches may overlap, never cross documents, and are
    evaluated against the original input. For each input row, returns ``doc_id``, ``n_bytes``, the maximal removed
    ``spans`` and the ``kept`` bytes, which may begin or end inside a character. ``group_pieces`` sets how many
    pieces of one anchor are sorted together and does not affect the result.

    Null and empty texts have zero bytes, and texts are never truncated. Duplicate rows count as one document and
    are not deduplicated against each other. Null ids sort last, and empty input produces empty output.
    """
    if window < WORD_BYTES:
        raise ValueError(f"window must be at least {WORD_BYTES} bytes")
    if group_pieces < 2:
        raise ValueError("group_pieces must be at least 2")
    texts_df, n_bytes = _assign_blocks(
        select_keyed_texts(docs).select("doc_key.*", col("text").cast("binary"))
    )
    # All passes over the blocks reuse the same shuffle.
    blocks = texts_df.groupBy("block")

    counts_df = blocks.applyInArrow(
        lambda block: _count_anchors(block, window), "block long, anchor long, n long"
    )
    pieces = blocks.cogroup(
        _find_shared_anchors(counts_df, group_pieces).groupBy("block")
    ).applyInArrow(
        lambda block, anchors: _extract_pieces(block, anchors, window, group_pieces),
        PIECE_SCHEMA,
    )
    # The corpus size in bytes is an upper bound on any anchor's frequency.
    for _ in range(1 + _tree_height(ceil(n_bytes / group_pieces), group_pieces)):
        pieces = _settle(pieces, window, group_pieces)
    spans_df = pieces.select("block", "id", "tag", "start", "end")
    deduped_df = blocks.cogroup(spans_df.groupBy("block")).applyInArrow(
        lambda block, spans: _remove_spans(block, spans, window), RESULT_SCHEMA
    )
    return deduped_df.select(
        doc_id_from_key(struct("id")).alias("doc_id"), "n_bytes", "spans", "kept"
    )


def mark_duplicate_windows(pieces: pa.Table, window: int) -> np.ndarray:
    """Return a (piece, offset) mask of windows found in an earlier piece. Input must be sorted by group and position."""
    contents = pieces["content"].to_pylist()
    lengths = pc.binary_length(pieces["content"]).to_numpy()
    anchor_offsets = pieces["lead"].to_numpy()
    padded = np.frombuffer(
        b"".join([bytes(window), *contents, bytes(window)]), np.uint8
    )
    anchors = window + np.cumsum(lengths) - lengths + anchor_offsets
    windows = sliding_window_view(padded, window)
    # Sort keys may extend into a neighbouring piece, but window comparisons never reach those bytes.
    group_starts = _group_starts(pieces)
    forward = sort_suffixes(windows[anchors], group_starts)
    backward = sort_suffixes(windows[anchors - window, ::-1], group_starts)
    backward[1][group_starts] = -1

    is_duplicate = np.zeros((len(contents), window + 1), bool)
    for prefix_len in range(anchor_offsets.max() + 1):
        offsets = anchor_offsets - prefix_len
        rows = np.flatnonzero((offsets >= 0) & (offsets <= lengths - window))
        window_ids = (
            _label_lcp_intervals(*forward, window - prefix_len)[rows] * len(contents)
            + _label_lcp_intervals(*backward, prefix_len)[rows]
        )
        duplicate_rows = np.delete(rows, np.unique(window_ids, return_index=True)[1])
        is_duplicate[duplicate_rows, offsets[duplicate_rows]] = True
    return is_duplicate


def _label_lcp_intervals(order: np.ndarray, lcp: np.ndarray, depth: int) -> np.ndarray:
    """Assign the same label to rows that share a ``depth``-byte prefix."""
    labels = np.empty(len(order), np.int64)
    labels[order] = np.cumsum(lcp < depth)
    return labels


def _find_shared_anchors(counts_df: DataFrame, group_pieces: int) -> DataFrame:
    """Return each block's anchors that occur more than once in the corpus, with the number of salts each needs."""
    # Apply the join's implied null filter explicitly so all consumers of the totals share one plan and one shuffle.
    counts_df = counts_df.filter("anchor IS NOT NULL")
    totals_df = (
        counts_df.groupBy("anchor").agg(F.sum("n").alias("n_rows")).filter("n_rows > 1")
    )
    shared_anchors_df = salted_join(
        counts_df.drop("n"), totals_df, ["anchor"], ["block"]
    )
    return shared_anchors_df.select(
        "block", "anchor", F.ceil(col("n_rows") / group_pieces).alias("n_salts")
    )


def _tree_height(n_leaves: np.ndarray | int, fan_in: int) -> np.ndarray:
    widths = [1]
    while widths[-1] < np.max(n_leaves, initial=1):
        widths.append(widths[-1] * fan_in)
    return np.searchsorted(widths, n_leaves)


def _assign_blocks(texts_df: DataFrame) -> tuple[DataFrame, int]:
    """Return the rows with a ``block`` column, and their total size in bytes.

    Identical texts share a block, except that heavily duplicated texts are salted by id into bundles.
    """
    size = F.sum(length("text") + ROW_BYTES).alias("n_bytes")
    sizes_df = saved(
        texts_df.groupBy("tag").agg(count("*").alias("n_rows"), size), "text-sizes"
    )
    is_skewed = (col("n_rows") > 1) & (col("n_bytes") > BUNDLE_BYTES)
    n_bytes, n_skewed = sizes_df.agg(
        zeroifnull(F.sum("n_bytes")), count_if(is_skewed)
    ).first()
    n_blocks = max(
        ceil(n_bytes / BLOCK_BYTES), 2 * get_target_parallelism(texts_df.sparkSession)
    )
    if n_skewed * ROW_BYTES <= MAX_BROADCAST_BYTES:
        joined_df = texts_df.join(broadcast(sizes_df.filter(is_skewed)), "tag", "left")
    else:
        joined_df = salted_join(
            texts_df, sizes_df.filter(is_skewed), ["tag"], ["id"], "left"
        )
    salt = pmod(xxhash64("id"), F.ceil(col("n_bytes") / BUNDLE_BYTES))
    return (
        joined_df.select(
            *texts_df.columns, pmod(xxhash64("tag", salt), lit(n_blocks)).alias("block")
        ),
        n_bytes,
    )


class _Block:
    """A block's distinct texts, concatenated in order of their smallest keys, and their window runs."""

    def __init__(self, rows: pa.Table, window: int):
        min_keys = _min_key_per_text(rows)
        self.number = rows["block"][0].as_py()
        self.keys = np.array(list(min_keys.values()), np.int64)
        self.data = b"".join(min_keys)
        self.starts = np.cumsum([0, *map(len, min_keys)])
        runs = find_anchored_runs(self.data, self.starts[1:], window)
        self.runs = runs.select(runs.lead != REPEAT_MARKER)
        self.echoes = runs.select(runs.lead == REPEAT_MARKER)

    def places(self, starts: np.ndarray) -> pa.Table:
        """Map positions in ``data`` to their block, document key and offset within the document."""
        text_indices = np.searchsorted(self.starts, starts, side="right") - 1
        (ids, tags), offsets = (
            self.keys[text_indices].T,
            starts - self.starts[text_indices],
        )
        return pa.table(
            {
                "block": np.full(len(ids), self.number),
                "id": ids,
                "tag": tags,
                "start": offsets,
            }
        )

    def spans(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Table:
        locations = self.places(starts)
        return _rows(locations, end=locations["start"].to_numpy() + lengths)


def _keys(rows: pa.Table) -> Iterator[tuple[int, int]]:
    return zip(rows["id"].to_pylist(), rows["tag"].to_pylist())


def _min_key_per_text(rows: pa.Table) -> dict[bytes, tuple[int, int]]:
    """Map each distinct text to its smallest key, ordered by key."""
    min_keys = {}
    for key, text in sorted(zip(_keys(rows), rows["text"].to_pylist())):
        min_keys.setdefault(text, key)
    return min_keys


def _count_anchors(rows: pa.Table, window: int) -> pa.Table:
    block = _Block(rows, window)
    anchors, counts = np.unique(block.runs.anchor, return_counts=True)
    return pa.table(
        {"block": np.full(len(anchors), block.number), "anchor": anchors, "n": counts}
    )


def _extract_pieces(
    rows: pa.Table, shared_anchors: pa.Table, window: int, fan_in: int
) -> pa.Table:
    """Extract the pieces around ``shared_anchors``.

    Runs flagged with ``REPEAT_MARKER`` and duplicate pieces within the block are emitted directly as removal spans.
    """
    block = _Block(rows, window)
    anchor_idx = (
        pc.index_in(block.runs.anchor, shared_anchors["anchor"])
        .fill_null(-1)
        .to_numpy()
    )
    anchors, starts, n_windows, anchor_offsets = block.runs.select(anchor_idx >= 0)
    ends = starts + n_windows + window - 1
    n_salts = shared_anchors["n_salts"].to_numpy()[anchor_idx[anchor_idx >= 0]]

    first_rows: dict[bytes, int] = {}
    for row, (start, end) in enumerate(zip(starts.tolist(), ends.tolist())):
        first_rows.setdefault(block.data[start:end], row)
    is_first = np.zeros(len(starts), bool)
    is_first[list(first_rows.values())] = True

    locations = block.places(starts[is_first])
    n_salts = n_salts[is_first]
    leaf_indices = (
        locations["tag"].to_numpy() + locations["start"].to_numpy() + block.number
    ) % n_salts
    salts = _salts(fan_in ** _tree_height(n_salts, fan_in) + leaf_indices)
    pieces = _rows(
        locations,
        anchor=anchors[is_first],
        salt=salts,
        lead=anchor_offsets[is_first],
        content=[*first_rows],
    )
    duplicate_spans = block.spans(starts[~is_first], (ends - starts)[~is_first])
    repeat_run_spans = block.spans(
        block.echoes.start, block.echoes.n_windows + window - 1
    )
    return pa.concat_tables(
        [pieces, _merge_spans(pa.concat_tables([duplicate_spans, repeat_run_spans]))]
    )


def _salts(nodes: np.ndarray) -> pa.Array:
    return pa.array(nodes, mask=nodes == 1)


def _settle(pieces: DataFrame, window: int, fan_in: int) -> DataFrame:
    """Run one round of the tree reduction. Spans from earlier rounds are partitioned by block and merged if contiguous."""
    partition_key = xxhash64(coalesce("anchor", "block"), "salt")
    partitioned_df = pieces.repartition(
        get_target_parallelism(pieces.sparkSession), partition_key
    )
    partitioned_df = partitioned_df.sortWithinPartitions(
        "anchor", "salt", "id", "tag", "start"
    )
    return partitioned_df.mapInArrow(
        partial(_resolve_partition, window, fan_in), PIECE_SCHEMA
    )


def _resolve_partition(
    window: int, fan_in: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer = PIECE_ARROW_SCHEMA.empty_table()
    for batch in batches:
        is_span = batch["content"].is_null()
        yield from _merge_spans(
            pa.table(batch.filter(is_span)).cast(PIECE_ARROW_SCHEMA)
        ).to_batches()
        buffer = pa.concat_tables(
            [
                buffer,
                pa.table(batch.filter(pc.invert(is_span))).cast(PIECE_ARROW_SCHEMA),
            ]
        )
        if len(buffer) >= SORT_BATCH_ROWS and (
            last_group_start := _group_starts(buffer)[-1]
        ):
            yield from _resolve_groups(
                buffer[:last_group_start], window, fan_in
            ).to_batches()
            buffer = buffer[last_group_start:]
    if len(buffer):
        yield from _resolve_groups(buffer, window, fan_in).to_batches()


def _resolve_groups(pieces: pa.Table, window: int, fan_in: int) -> pa.Table:
    """Return spans for duplicate windows, plus a new piece for each salted window that may still be a duplicate."""
    is_duplicate = mark_duplicate_windows(pieces, window)
    starts = pieces["start"].to_numpy()
    run_starts, run_ends = find_true_runs(is_duplicate.ravel())
    rows, offsets = np.divmod(run_starts, is_duplicate.shape[1])
    keys = pieces.select(["block", "id", "tag"])
    span_starts = starts[rows] + offsets
    spans = _rows(
        keys.take(rows),
        start=span_starts,
        end=span_starts + run_ends - run_starts + window - 1,
    )

    n_windows = pc.binary_length(pieces["content"]).to_numpy() - window + 1
    n_salted_windows = np.where(pieces["salt"].is_valid().to_numpy(), n_windows, 0)
    rows, offsets = np.nonzero(
        ~is_duplicate & (np.arange(is_duplicate.shape[1]) < n_salted_windows[:, None])
    )
    contents = pieces["content"].to_pylist() if len(rows) else []
    windows = [
        contents[row][offset : offset + window]
        for row, offset in zip(rows.tolist(), offsets.tolist())
    ]
    hashes = np.frombuffer(b"".join(map(xxh3_64_digest, windows)), np.int64)
    parent_salts = _salts(pieces["salt"].fill_null(1).to_numpy()[rows] // fan_in)
    unresolved_pieces = _rows(
        keys.take(rows),
        start=starts[rows] + offsets,
        anchor=hashes,
        salt=parent_salts,
        lead=0 * rows,
        content=windows,
    )
    return pa.concat_tables([spans, unresolved_pieces])


def _group_starts(pieces: pa.Table) -> np.ndarray:
    anchors = pieces["anchor"].to_numpy()
    salts = pieces["salt"].fill_null(-1).to_numpy()
    return np.append(
        0, np.flatnonzero((anchors[1:] != anchors[:-1]) | (salts[1:] != salts[:-1])) + 1
    )


def _rows(places: pa.Table, **extra_columns) -> pa.Table:
    """Build a table of pieces or spans from ``places`` and ``extra_columns``, filling missing columns with nulls."""
    columns = dict(zip(places.column_names, places.columns)) | extra_columns
    return pa.table(
        [
            columns.get(field.name, pa.nulls(len(places), field.type))
            for field in PIECE_ARROW_SCHEMA
        ],
        schema=PIECE_ARROW_SCHEMA,
    )


def _merge_spans(spans: pa.Table) -> pa.Table:
    """Merge adjacent or overlapping spans within each document. The result is sorted by key and start."""
    if not len(spans):
        return spans
    spans = spans.sort_by([(name, "ascending") for name in ("id", "tag", "start")])
    ids, tags, starts, ends = (
        spans[name].to_numpy() for name in ("id", "tag", "start", "end")
    )
    doc_offsets = np.append(
        0, np.cumsum((ids[1:] != ids[:-1]) | (tags[1:] != tags[:-1]))
    ) * (ends.max() + 1)
    running_max_end = np.maximum.accumulate(doc_offsets + ends)
    group_starts = np.append(
        0, np.flatnonzero((doc_offsets + starts)[1:] > running_max_end[:-1]) + 1
    )
    merged_ends = pa.array(np.maximum.reduceat(ends, group_starts))
    return spans.take(group_starts).set_column(
        spans.column_names.index("end"), "end", merged_ends
    )


def _remove_spans(rows: pa.Table, spans: pa.Table, window: int) -> pa.Table:
    """Remove ``spans`` from their texts. Later duplicates of a text of at least ``window`` bytes are removed in full."""
    merged_spans = _merge_spans(spans)
    spans_by_key = {key: [] for key in _keys(rows)}
    for key, start, end in zip(
        _keys(merged_spans),
        merged_spans["start"].to_pylist(),
        merged_spans["end"].to_pylist(),
    ):
        spans_by_key[key].append((start, end))
    min_keys = _min_key_per_text(rows)
    texts = rows["text"].to_pylist()
    for key, text in zip(_keys(rows), texts):
        if key != min_keys[text] and len(text) >= window:
            spans_by_key[key] = [(0, len(text))]
    spans_per_row = [spans_by_key[key] for key in _keys(rows)]
    return pa.table(
        {
            "id": rows["id"],
            "tag": rows["tag"],
            "n_bytes": [len(text) for text in texts],
            "spans": pa.array(
                spans_per_row,
                pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
            ),
            "kept": [
                _strip_spans(text, row_spans)
                for text, row_spans in zip(texts, spans_per_row)
            ],
        }
    )


def _strip_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    boundaries = [0, *(offset for span in spans for offset in span), len(text)]
    return b"".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
