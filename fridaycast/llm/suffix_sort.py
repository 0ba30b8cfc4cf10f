"""Suffix mergesort in which each comparison takes a logarithmic number of hash lookups.

Suffixes are the rows of a byte matrix, truncated to the depth the caller needs. They come in groups that are
already known to share a prefix, and sorting is vectorised across all groups.
"""

from collections.abc import Callable

import numpy as np

from fridaycast.llm.batches import HASH_BASE

# Longest common extension (LCE) query: returns the common prefix length for each pair of row indices.
LceFn = Callable[[np.ndarray, np.ndarray], np.ndarray]


def sort_suffixes(
    suffixes: np.ndarray, group_starts: np.ndarray, base: int = HASH_BASE
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and LCP array of each group. The first entry of a group has an LCP of 0.

    The hash-based order is verified by comparing the bytes of adjacent suffixes. If a hash collision produced a
    wrong order, the sort is rerun with exact byte comparisons.
    """
    non_first = np.setdiff1d(np.arange(len(suffixes)), group_starts, assume_unique=True)
    exact_lce = _make_exact_lce(suffixes)
    for lce in (_make_hashed_lce(suffixes, base), exact_lce):
        order = _mergesort(suffixes, group_starts, lce)
        lcp = np.zeros(len(order), np.intp)
        lcp[non_first] = exact_lce(order[non_first - 1], order[non_first])
        if not _precedes(
            suffixes, order[non_first], order[non_first - 1], lcp[non_first]
        ).any():
            break
    return order, lcp


def _make_hashed_lce(suffixes: np.ndarray, base: int) -> LceFn:
    """Build an LCE function that binary searches over polynomial prefix hashes."""
    n_rows, depth = suffixes.shape
    hashes = np.zeros((n_rows, depth + 1), np.uint64)
    np.cumsum(
        suffixes * np.full(depth, base, np.uint64).cumprod(), axis=1, out=hashes[:, 1:]
    )
    flat_hashes = hashes.ravel()

    def hashed_lce(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        a, b, length = a * (depth + 1), b * (depth + 1), np.zeros(len(a), np.intp)
        for bit in reversed(range(depth.bit_length())):
            candidate = np.minimum(length + (1 << bit), depth)
            length = np.where(
                flat_hashes[a + candidate] == flat_hashes[b + candidate],
                candidate,
                length,
            )
        return length

    return hashed_lce


def _make_exact_lce(suffixes: np.ndarray) -> LceFn:
    def exact_lce(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        mismatches = suffixes[a] != suffixes[b]
        return np.where(
            mismatches.any(axis=1), mismatches.argmax(axis=1), suffixes.shape[1]
        )

    return exact_lce


def _precedes(
    suffixes: np.ndarray, a: np.ndarray, b: np.ndarray, lcp: np.ndarray
) -> np.ndarray:
    offset = np.minimum(lcp, suffixes.shape[1] - 1)
    return suffixes[a, offset] < suffixes[b, offset]


def _mergesort(
    suffixes: np.ndarray, group_starts: np.ndarray, lce: LceFn
) -> np.ndarray:
    """Run a bottom-up mergesort, merging by binary searching the left run for each element of the right run."""
    order = np.arange(len(suffixes))
    index_in_group = order - np.repeat(
        group_starts, np.diff(group_starts, append=len(order))
    )
    width = 1
    while len(right := np.flatnonzero(index_in_group & width)):
        left_start = right - index_in_group[right] % (2 * width)
        right_rows = order[right]
        low = left_start.copy()
        high = left_start + width
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) // 2
            a, b = right_rows[active], order[middle]
            is_less = _precedes(suffixes, a, b, lce(a, b))
            high[active[is_less]], low[active[~is_less]] = (
                middle[is_less],
                middle[~is_less] + 1,
            )
        # Insertion points are non-decreasing unless hashes collide. Enforce this so the result stays a permutation.
        destinations = right - (left_start + width - np.maximum.accumulate(low))
        left_rows = np.delete(order, right)
        order[np.delete(np.arange(len(order)), destinations)], order[destinations] = (
            left_rows,
            right_rows,
        )
        width *= 2
    return order
