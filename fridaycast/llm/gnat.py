"""Geometric near-neighbour access tree (GNAT; Brin, 1995) for batched nearest-neighbour search over integer points.

All arithmetic uses integers. Squared distances are exact, and distances are rounded in the direction that loosens
the bound. A subtree is pruned only if it is strictly farther than the best entry so far, so tied entries are still
evaluated and then compared by exact squared distance and index.
"""

from typing import NamedTuple

import numpy as np

DEGREE = 4


class Gnat(NamedTuple):
    """A tree node with split points ``splits``, whose entry indices are ``numbers``.

    Every other entry belongs to the subtree of its nearest split. The distance from split i to split j, and to every
    entry in j's subtree, is between ``low[i, j]`` and ``high[i, j]``.
    """

    numbers: np.ndarray
    splits: np.ndarray
    low: np.ndarray
    high: np.ndarray
    children: tuple["Gnat | None", ...]

    @classmethod
    def over(
        cls,
        entries: np.ndarray,
        indices: np.ndarray | None = None,
        degree: int = DEGREE,
    ) -> "Gnat":
        """Build a tree from non-empty ``entries``. Later duplicates are dropped, since ties go to the lowest index."""
        if indices is None:
            indices = np.sort(np.unique(entries, axis=0, return_index=True)[1])
        points = entries[indices]

        # Farthest-first traversal: each new split point is the entry farthest from those already selected.
        split_rows = [0]
        sq_dists = [squared_distances(points, points[0])]
        while len(split_rows) < min(degree, len(points)):
            split_rows.append(np.min(sq_dists, axis=0).argmax())
            sq_dists.append(squared_distances(points, points[split_rows[-1]]))
        subtree_masks = (
            np.argmin(sq_dists, axis=0) == np.arange(len(split_rows))[:, None]
        )
        floors, ceilings = sqrt_bounds(np.array(sq_dists))
        low = np.column_stack([floors[:, mask].min(axis=1) for mask in subtree_masks])
        high = np.column_stack(
            [ceilings[:, mask].max(axis=1) for mask in subtree_masks]
        )

        subtree_masks[:, split_rows] = False
        children = tuple(
            cls.over(entries, indices[mask], degree) if mask.any() else None
            for mask in subtree_masks
        )
        return cls(indices[split_rows], points[split_rows], low, high, children)

    def nearest(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index and squared distance of each query's nearest entry, breaking ties by lowest index."""
        best_indices, best_sq_dists = np.full((2, len(queries)), np.iinfo(np.int64).max)
        self._search(
            np.ascontiguousarray(queries.T),
            np.arange(len(queries)),
            best_indices,
            best_sq_dists,
        )
        return best_indices, best_sq_dists

    def _search(
        self,
        queries: np.ndarray,
        query_ids: np.ndarray,
        best_indices: np.ndarray,
        best_sq_dists: np.ndarray,
    ) -> None:
        """Update the nearest entries for ``query_ids`` in place, pruning subtrees by a lower bound on their distance.

        ``queries`` has one column per query, so that every operation runs over contiguous memory.
        """
        points = queries.take(query_ids, axis=1).T
        nearest_index = best_indices[query_ids]
        nearest_sq_dist = best_sq_dists[query_ids]
        sq_dists = np.array([squared_distances(points, split) for split in self.splits])
        for split_index, split_sq_dist in zip(self.numbers, sq_dists):
            is_better = (split_sq_dist < nearest_sq_dist) | (
                (split_sq_dist == nearest_sq_dist) & (split_index < nearest_index)
            )
            nearest_index = nearest_index + is_better * (split_index - nearest_index)
            nearest_sq_dist = np.minimum(split_sq_dist, nearest_sq_dist)
        best_indices[query_ids], best_sq_dists[query_ids] = (
            nearest_index,
            nearest_sq_dist,
        )

        if any(self.children):
            floors, ceilings = sqrt_bounds(sq_dists)
            for child, low, high in zip(
                self.children, self.low.T[:, :, None], self.high.T[:, :, None]
            ):
                if child:
                    lower_bound = np.maximum(floors - high, low - ceilings).max(
                        axis=0, initial=0
                    )
                    if len(
                        active_ids := query_ids[
                            lower_bound**2 <= best_sq_dists[query_ids]
                        ]
                    ):
                        child._search(queries, active_ids, best_indices, best_sq_dists)


def squared_distances(points: np.ndarray, other: np.ndarray) -> np.ndarray:
    differences = points - other
    return np.einsum("ij,ij->i", differences, differences)


def sqrt_bounds(squares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the exact floor and ceiling square roots of integers below 2**62, where a float sqrt can be off by one."""
    floor = np.sqrt(squares).astype(np.int64)
    floor -= floor**2 > squares
    floor += (floor + 1) ** 2 <= squares
    return floor, floor + (floor**2 < squares)
