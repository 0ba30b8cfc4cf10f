"""Find anchors (minimizers): the short substring with the smallest hash in each sliding window of a byte string.

Identical windows always have the same anchor at the same offset, and adjacent windows usually share an anchor, so a
small subset of positions is enough to find every duplicate. Text with a short period is the exception, as its anchor
advances with every period. Its windows equal those one period earlier and are merged into a single *repeat run*.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from fridaycast.llm.batches import HASH_BASE, mix64

CHUNK_BITS = 16
WORD_BYTES = 8

REPEAT_MARKER = -1
# Below this many runs with the same period in a chunk, sorting is cheaper than comparing them with their neighbours.
MIN_REPEATS = 16


class Runs(NamedTuple):
    """Runs of consecutive windows that share an anchor. ``lead`` is the anchor's byte offset from ``start``.

    A lead of ``REPEAT_MARKER`` marks windows that all occur earlier in the same text and so need no anchor.
    """

    anchor: np.ndarray
    start: np.ndarray
    n_windows: np.ndarray
    lead: np.ndarray

    def select(self, rows: np.ndarray) -> "Runs":
        return Runs(*(column[rows] for column in self))


def anchor_bytes(window_size: int) -> int:
    """Return the anchor length: about a third of a window, long enough to be rare but shared by many windows."""
    return WORD_BYTES * max(window_size // (3 * WORD_BYTES), 1)


def find_anchored_runs(data: bytes, text_ends: np.ndarray, window_size: int) -> Runs:
    """Group all windows that lie within one of the texts concatenated in ``data`` into runs, sorted by start offset."""
    chunks = [np.empty((len(Runs._fields), 0), np.int64)]
    text_starts = np.append(0, text_ends)
    for anchor, start, end, position in _iter_chunk_runs(data, window_size):
        text_idx = np.searchsorted(text_ends, position, side="right")
        start = np.maximum(start, text_starts[text_idx])
        end = np.minimum(end, text_ends[text_idx] - window_size + 1)
        runs = Runs(anchor, start, end - start, position - start).select(start < end)
        is_repeat = _find_periodic_repeats(
            np.frombuffer(data, np.uint8),
            runs,
            text_starts[text_idx[start < end]],
            window_size,
        )
        chunks.append(
            np.stack(_merge_repeat_runs(runs, is_repeat) if is_repeat.any() else runs)
        )
    return Runs(*np.hstack(chunks))


def _find_periodic_repeats(
    data: np.ndarray, runs: Runs, text_starts: np.ndarray, window_size: int
) -> np.ndarray:
    """Return a mask of runs that have the same anchor as the previous run and match the bytes one period earlier."""
    period = np.diff(runs.start + runs.lead, prepend=-window_size)
    is_candidate = (
        (runs.anchor == np.roll(runs.anchor, 1))
        & (period < window_size)
        & (runs.start - period >= text_starts)
    )
    is_repeat = np.zeros(len(period), bool)
    for shift in np.flatnonzero(np.bincount(period[is_candidate]) >= MIN_REPEATS):
        rows = np.flatnonzero(is_candidate & (period == shift))
        starts = runs.start[rows]
        ends = (runs.start + runs.n_windows)[rows] + window_size - 1
        low, high = starts[0], ends[-1]
        mismatches = np.append(
            0, np.cumsum(data[low:high] != data[low - shift : high - shift])
        )
        is_repeat[rows] = mismatches[ends - low] == mismatches[starts - low]
    return is_repeat


def _merge_repeat_runs(runs: Runs, is_repeat: np.ndarray) -> Runs:
    is_continuation = (
        is_repeat[1:] & is_repeat[:-1] & (np.diff(runs.start) == runs.n_windows[:-1])
    )
    group_starts = np.flatnonzero(np.append(True, ~is_continuation))
    marked_runs = runs._replace(
        lead=np.where(is_repeat, REPEAT_MARKER, runs.lead)
    ).select(group_starts)
    return marked_runs._replace(n_windows=np.add.reduceat(runs.n_windows, group_starts))


def _iter_chunk_runs(data: bytes, window_size: int) -> Iterator[np.ndarray]:
    """Yield each anchor's hash, run start, run end and position, processing windows in cache-sized chunks."""
    anchor_length = anchor_bytes(window_size)
    n_candidates = window_size - anchor_length + 1
    index_mask = np.uint64((1 << ((1 << CHUNK_BITS) + window_size).bit_length()) - 1)
    for offset in range(0, len(data) - window_size + 1, 1 << CHUNK_BITS):
        hashes = _substring_hashes(
            data[offset : offset + (1 << CHUNK_BITS) + window_size - 1], anchor_length
        )
        # Pack the position into the low bits so the sliding minimum retains it and ties go to the leftmost substring.
        minima = (hashes & ~index_mask) | np.arange(len(hashes), dtype=np.uint64)
        span = 1
        while span < n_candidates:
            step = min(span, n_candidates - span)
            minima = np.minimum(minima[:-step], minima[step:])
            span = span + step
        starts = np.append(0, np.flatnonzero(minima[1:] != minima[:-1]) + 1)
        positions = (minima[starts] & index_mask).view(np.int64)
        ends = np.append(starts[1:], len(minima))
        yield np.stack(
            [
                hashes[positions].view(np.int64),
                offset + starts,
                offset + ends,
                offset + positions,
            ]
        )


def _substring_hashes(data: bytes, length: int) -> np.ndarray:
    words = mix64(np.ndarray(len(data) - WORD_BYTES + 1, "<u8", data, strides=1).copy())
    n_substrings = len(data) - length + 1
    hashes = np.zeros(n_substrings, np.uint64)
    for offset in range(0, length, WORD_BYTES):
        hashes += words[offset : offset + n_substrings]
        hashes *= np.uint64(HASH_BASE)
    return hashes
