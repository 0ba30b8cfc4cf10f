import tracemalloc
from os.path import commonprefix
from random import Random

import numpy as np
import pytest

from fridaycast.llm import substring_dedup
from fridaycast.llm.anchors import REPEAT_MARKER, find_anchored_runs
from fridaycast.llm.batches import HASH_BASE
from fridaycast.llm.substring_dedup import remove_repeated_substrings
from fridaycast.llm.suffix_sort import sort_suffixes
from fridaycast.llm.tables import saved
from tests.helpers import setting
from tests.llm.corpora import (
    sorted_distinct_docs,
    documents,
    edge_case_docs,
    random_text,
    positions_to_spans,
    to_sorted_tuples,
)

PASSAGE = random_text(60, 1)
LETTERS = "".join(Random(0).choices("abcdefgh", k=101))
ROWS = [
    *(
        (
            doc_id,
            f"{random_text(doc_id % 30, doc_id)} {PASSAGE} {random_text(20, -doc_id)}",
        )
        for doc_id in range(10, 70)
    ),
    *(
        (
            doc_id,
            f"{random_text(9, doc_id)} {PASSAGE[: doc_id - 20]} {random_text(9, -doc_id)}",
        )
        for doc_id in range(70, 130)
    ),
    *(
        (doc_id, "".join(Random(doc_id).choices(["ab", "aab", "é"], [30, 1, 1], k=300)))
        for doc_id in range(130, 150)
    ),
    (1, "a" * 1000),
    (2, LETTERS[:50]),
    (3, LETTERS[50:]),
    (4, LETTERS),
    (5, LETTERS[:99]),
    (6, LETTERS[1:]),
    (7, "\0" * 120),
    *edge_case_docs(),
]


def brute_force_substring_dedup(rows, window):
    seen, results = set(), {}
    for doc_id, text in sorted_distinct_docs(rows):
        data, duplicate_positions = text.encode(), set()
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                duplicate_positions.update(range(start, start + window))
            seen.add(data[start : start + window])
        deduped_bytes = bytes(
            byte
            for position, byte in enumerate(data)
            if position not in duplicate_positions
        )
        results[doc_id, text] = (
            doc_id,
            len(data),
            positions_to_spans(duplicate_positions),
            deduped_bytes,
        )
    return [results[doc_id, text or ""] for doc_id, text in rows]


@pytest.mark.parametrize(
    ("window", "group_pieces"), [(100, 4096), (100, 5), (8, 50), (37, 4096)]
)
def test_substring_dedup_matches_brute_force(spark, monkeypatch, window, group_pieces):
    monkeypatch.setattr(substring_dedup, "SORT_BATCH_ROWS", 300)
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "200"):
        actual = to_sorted_tuples(
            remove_repeated_substrings(documents(spark, ROWS), window, group_pieces)
        )
    assert actual == to_sorted_tuples(brute_force_substring_dedup(ROWS, window))


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20], ids=["joined", "broadcast"])
def test_keeps_first_occurrence_when_duplicates_span_blocks(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(substring_dedup, "BUNDLE_BYTES", 2000)
    monkeypatch.setattr(substring_dedup, "MAX_BROADCAST_BYTES", broadcast_bytes)
    texts = [PASSAGE, LETTERS[:100], LETTERS[:99], None]
    rows = [
        *ROWS[:20],
        *((doc_id, texts[doc_id % 4]) for doc_id in range(600, 200, -1)),
    ]
    assert to_sorted_tuples(
        remove_repeated_substrings(documents(spark, rows))
    ) == to_sorted_tuples(brute_force_substring_dedup(rows, 100))


@pytest.mark.parametrize(
    "base", [HASH_BASE, 1, 0], ids=["sound", "colliding", "constant"]
)
def test_sort_suffixes_handles_hash_collisions(base):
    suffixes = np.random.default_rng(3).integers(2, size=(300, 12), dtype=np.uint8)
    bounds = [0, 1, 3, 70, 71, 300]
    order, lcp = sort_suffixes(suffixes, np.array(bounds[:-1]), base)
    for start, end in zip(bounds, bounds[1:]):
        expected = sorted(suffixes[start:end].tolist())
        assert suffixes[order[start:end]].tolist() == expected
        assert lcp[start:end].tolist() == [
            0,
            *(len(commonprefix(pair)) for pair in zip(expected, expected[1:])),
        ]


def test_anchored_runs_cover_each_window_once_within_document_boundaries():
    data = Random(4).randbytes(150_000)
    doc_ends = np.array([0, 40, 140, 140, 70_000, 150_000])
    runs = find_anchored_runs(data, doc_ends, 100)
    window_starts = [
        start + offset
        for start, n in zip(runs.start, runs.n_windows)
        for offset in range(n)
    ]
    assert window_starts == [40, *range(140, 69_901), *range(70_000, 149_901)]
    assert len(runs.start) < len(data) / 30


@pytest.mark.parametrize("window", [100, 8])
def test_periodic_texts_match_brute_force_across_pattern_breaks_chunks_and_documents(
    spark, window
):
    patterns = ["a", "ab", "é", "-=-", LETTERS[:7], LETTERS[:68], LETTERS[:70]]
    texts = [
        f"{pattern * 150}{separator}{pattern * 40}"
        for pattern in patterns
        for separator in ("!", "", "?")
    ]
    rows = list(
        enumerate(["z" * 99, "z" * 300, "z" * 101, "xy" * 35_000, "yx" * 60, *texts])
    )
    deduped_df = remove_repeated_substrings(documents(spark, rows), window)
    assert to_sorted_tuples(deduped_df) == to_sorted_tuples(
        brute_force_substring_dedup(rows, window)
    )


def test_large_repeated_byte_input_has_bounded_run_count_and_memory():
    data = b"a" * 50_000_000
    tracemalloc.start()
    runs = find_anchored_runs(data, np.array([len(data)]), 100)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert runs.n_windows.sum() == len(data) - 99 and runs.lead[0] != REPEAT_MARKER
    assert len(runs.start) < 2_000 and peak_bytes < len(data)


def test_frequent_passage_does_not_skew_sort_groups_in_any_round(spark, monkeypatch):
    rows = [
        (doc_id, f"{random_text(4, doc_id)} {PASSAGE[:110]} {random_text(4, -doc_id)}")
        for doc_id in range(1, 1_500)
    ]
    original_settle = substring_dedup._settle
    max_group_sizes = []

    def settle_spy(pieces_df, *args):
        pieces_df = saved(pieces_df, "pieces")
        group_sizes_df = (
            pieces_df.filter("content IS NOT NULL").groupBy("anchor", "salt").count()
        )
        max_group_sizes.append(group_sizes_df.agg({"count": "max"}).first()[0] or 0)
        return original_settle(pieces_df, *args)

    monkeypatch.setattr(substring_dedup, "_settle", settle_spy)
    monkeypatch.setattr(substring_dedup, "BLOCK_BYTES", 1_000)
    deduped_df = remove_repeated_substrings(documents(spark, rows), group_pieces=10)
    assert to_sorted_tuples(deduped_df) == to_sorted_tuples(
        brute_force_substring_dedup(rows, 100)
    )
    assert max(max_group_sizes) <= 30 and max_group_sizes[2] > 0


def test_handles_null_text_and_empty_input(spark):
    assert to_sorted_tuples(
        remove_repeated_substrings(documents(spark, [(1, None)]))
    ) == [(1, 0, (), b"")]
    assert remove_repeated_substrings(documents(spark, [])).collect() == []
