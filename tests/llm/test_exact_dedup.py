import re
from collections import defaultdict
from hashlib import sha256

import pytest

from fridaycast.llm.exact_dedup import (
    DigestEntry,
    drop_exact_duplicates,
    find_exact_duplicates,
    merge_runs,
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
        (doc_id, random_text(6, doc_id % 40) + " " * (doc_id % 3))
        for doc_id in range(200)
    ),
    *((doc_id, "a third of all rows") for doc_id in range(200, 600)),
    (601, "é b"),
    (602, "é b"),
    (603, "É b"),
    *edge_case_docs(),
]


def brute_force_exact_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((doc_id, text or ""))
    for normalised, members in groups.items():
        members.sort(key=lambda doc: (-len(doc[1]), corpus_order(doc)))
        for rank, (doc_id, _) in enumerate(members):
            yield doc_id, members[0][0], len(members), rank == 0, sha256(
                normalised.encode()
            ).digest()


@pytest.mark.parametrize(("fan_in", "run_rows"), [(2, 50), (3, 1000), (16, 1000)])
def test_duplicate_groups_are_independent_of_merge_tree_shape(spark, fan_in, run_rows):
    groups = find_exact_duplicates(documents(spark, ROWS), fan_in, run_rows)
    assert to_sorted_tuples(groups.drop("doc_key")) == to_sorted_tuples(
        brute_force_exact_dedup(ROWS)
    )


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    docs = documents(spark, edge_case_docs())
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert to_sorted_tuples(deduplicated.select("doc_id")) == to_sorted_tuples(
        row[:1] for row in brute_force_exact_dedup(edge_case_docs()) if row[3]
    )


def test_merge_runs_combines_duplicates_but_not_hash_collisions():
    runs = [
        [DigestEntry(b"d", b"a", -5, 9, 0, 2)],
        [DigestEntry(b"d", b"a", -5, 4, 0, 1), DigestEntry(b"d", b"b", -5, 1, 0, 1)],
    ]
    assert list(merge_runs(runs)) == [
        DigestEntry(b"d", b"a", -5, 4, 0, 3),
        DigestEntry(b"d", b"b", -5, 1, 0, 1),
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(documents(spark, [])).collect() == []
