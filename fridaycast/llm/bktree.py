"""BK-trees over 64-bit fingerprints, with construction and search vectorized per tree level.

A tree is stored as an array of distinct fingerprints (root first) and an array of edges. Each node's incoming edge
is encoded as ``parent * N_DISTANCES + distance``, since a parent has at most one child at each Hamming distance.
"""

import numpy as np

N_DISTANCES = 65


def hamming_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64))


def build_tree(fingerprints: np.ndarray) -> np.ndarray:
    """Return the edges of the BK-tree produced by inserting ``fingerprints`` in order."""
    parents = np.zeros(len(fingerprints), np.int32)
    edges = np.full(len(fingerprints), -1, np.int32)
    pending = np.arange(1, len(fingerprints))
    while len(pending):
        parent_idx = parents[pending]
        edges[pending] = parent_idx * N_DISTANCES + hamming_distances(
            fingerprints[pending], fingerprints[parent_idx]
        )
        _, first_idx, inverse = np.unique(
            edges[pending], return_index=True, return_inverse=True
        )
        children = pending[first_idx][inverse]
        has_collision = children != pending
        pending = pending[has_collision]
        parents[pending] = children[has_collision]
    return edges


def search(
    fingerprints: np.ndarray, edges: np.ndarray, queries: np.ndarray, radius: int
) -> np.ndarray:
    """Return all (query, fingerprint) pairs within Hamming distance ``radius``, as an array of shape (2, n).

    By the triangle inequality, a query at distance d from a node only needs to follow edges d - radius to d + radius.
    """
    children = np.zeros((len(fingerprints), N_DISTANCES + 2 * radius), np.int32)
    children[edges[1:] // N_DISTANCES, edges[1:] % N_DISTANCES + radius] = np.arange(
        1, len(fingerprints)
    )
    nodes = np.zeros(len(queries), np.int32)
    pairs = [np.empty((2, 0), np.int64)]
    while len(queries):
        distance = hamming_distances(queries, fingerprints[nodes])
        is_match = distance <= radius
        pairs.append(np.stack([queries[is_match], fingerprints[nodes[is_match]]]))
        candidates = children[
            nodes[:, None], distance[:, None] + np.arange(2 * radius + 1)
        ]
        query_idx, edge_idx = np.nonzero(candidates)
        queries = queries[query_idx]
        nodes = candidates[query_idx, edge_idx]
    return np.hstack(pairs)
