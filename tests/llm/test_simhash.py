import re
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from fridaycast.llm import bktree, tables
from fridaycast.llm.components import connected_components
from fridaycast.llm.simhash import (
    find_near_duplicate_links,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.llm.corpora import (
    corpus_order,
    documents,
    edge_case_docs,
    random_text,
    to_sorted_tuples,
)

ROWS = [
    *(
        (doc_id, f"{random_text(400, doc_id % 4)} {random_text(doc_id % 7, doc_id)}")
        for doc_id in range(120)
    ),
    *((doc_id, "a third of all rows") for doc_id in range(200, 500)),
    (501, "A THIRD\tof  all rows\n"),
    (502, "É a b"),
    (503, "é a b"),
    *edge_case_docs(),
]


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase)),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def brute_force_components(fingerprints, radius):
    groups = {value: {value} for value in fingerprints}
    for a, b in combinations(groups, 2):
        if ((a ^ b) % 2**64).bit_count() <= radius and groups[a] is not groups[b]:
            groups[a] |= groups[b]
            groups.update(dict.fromkeys(groups[b], groups[a]))
    return groups


def clustered_fingerprints(n, seed):
    """Generate fingerprints clustered around a few centres using a random walk of bit flips."""
    rng = np.random.default_rng(seed)
    flips = np.int64(1) << rng.choice(
        [0, 5, 9, 22, 23, 30, 41, 42, 50, 57, 62, 63], (3, n)
    )
    centres = rng.integers(-(2**63), 2**63 - 1, 4)[rng.integers(4, size=n)]
    return np.unique(centres ^ np.bitwise_xor.accumulate(np.bitwise_xor.reduce(flips)))


def test_near_duplicate_groups_match_brute_force(spark):
    fingerprints = {doc: reference_simhash(doc[1]) for doc in ROWS}
    groups = brute_force_components(fingerprints.values(), 2)
    assert max(map(len, groups.values())) > 5
    sorted_docs = sorted(ROWS, key=corpus_order)
    component_ids = {
        value: next(doc[0] for doc in sorted_docs if fingerprints[doc] in group)
        for value, group in groups.items()
    }

    actual = find_near_duplicates(documents(spark, ROWS)).collect()
    assert to_sorted_tuples(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual
    ) == to_sorted_tuples(
        (doc[0], fingerprints[doc], component_ids[fingerprints[doc]]) for doc in ROWS
    )


@pytest.mark.parametrize("radius", [0, 2, 5])
def test_bktree_radius_search_matches_brute_force(radius):
    indexed = clustered_fingerprints(900, 1)[::2]
    probes = clustered_fingerprints(900, 1)[::3]
    pairs = bktree.search(indexed, bktree.build_tree(indexed), probes, radius)
    probe_idx, match_idx = np.nonzero(
        bktree.hamming_distances(probes[:, None], indexed) <= radius
    )
    assert sorted(zip(*pairs)) == sorted(zip(probes[probe_idx], indexed[match_idx]))


def test_splitting_oversized_shards_preserves_components(spark, monkeypatch):
    monkeypatch.setattr(tables, "MAX_BROADCAST_BYTES", 0)
    fingerprints = clustered_fingerprints(500, 2)
    links = find_near_duplicate_links(
        spark.createDataFrame(pa.table({"fingerprint": fingerprints})),
        radius=2,
        tree_size=4,
    )
    groups = brute_force_components(fingerprints.tolist(), 2)
    assert 10 < len({min(group) for group in groups.values()}) < 200
    expected = [
        (value, min(group)) for value, group in groups.items() if value != min(group)
    ]
    assert to_sorted_tuples(connected_components(links)) == to_sorted_tuples(expected)


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    docs = documents(spark, edge_case_docs())
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert to_sorted_tuples(deduplicated.select("doc_id")) == to_sorted_tuples(
        zip([1001, 1004, None, 1005, 1005, -7, 2**62, 1006])
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []
