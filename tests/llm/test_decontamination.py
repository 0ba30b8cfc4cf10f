import re
from collections import defaultdict
from random import Random
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
import pytest

from fridaycast.llm import decontamination
from fridaycast.llm.decontamination import find_contamination, drop_contaminated
from tests.llm.corpora import (
    documents,
    edge_case_docs,
    random_text,
    positions_to_spans,
    to_sorted_tuples,
)

QUESTION = random_text(30, 1)
BENCHMARK_ITEMS = [
    (9, QUESTION),
    (10, QUESTION),
    (10, QUESTION),
    (10, random_text(13, 2)),
    (11, "Solitary"),
    (12, "Three short words!"),
    (13, "Über sieben Brücken musst du nicht gehen"),
    (14, "x y " * 12),
    (15, " ... "),
    (16, None),
    (None, random_text(15, 3)),
]
ROWS = [
    *(
        (
            n,
            f"{random_text(20, n + 50)} {' '.join(QUESTION.split()[n % 5 : n])} {random_text(9, -n)}",
        )
        for n in range(31)
    ),
    *(
        (n, " ".join(Random(n).choices(["x y", "x", "solitary"], [30, 2, 1], k=30)))
        for n in range(40, 60)
    ),
    *((n, f"{random_text(13, 2)}.") for n in range(100, 400)),
    (400, f"{random_text(13, 2)} {'pad ' * 247}"),
    (401, f"{random_text(13, 2)} {'pad ' * 248}"),
    (402, "THREE, short;\nwords three short"),
    (403, "über sieben Brücken musst du nicht gehen"),
    (404, "Über SIEBEN Brücken musst du nicht gehen"),
    (405, random_text(15, 3)),
    (406, QUESTION),
    (406, QUESTION),
    (406, random_text(30, 4)),
    (None, QUESTION),
    *edge_case_docs(),
]


def make_benchmark_df(spark, items):
    ids = [item_id for item_id, _ in items]
    texts = [text for _, text in items]
    return spark.createDataFrame(
        pa.table(
            {"item_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
        )
    )


def tokenize(text):
    lowercased = (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased))


def brute_force_decontaminate(rows, items):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - 12, bool(words))):
            ngram_index[words[start : start + 13]].add(item_id)
    lengths = set(map(len, ngram_index))
    for doc_id, text in rows:
        words, covered, matched_ids = tokenize(text), set(), set()
        for start in range(len(words)):
            for ngram in {
                words[start : start + length] for length in lengths
            } & ngram_index.keys():
                covered.update(range(start, start + len(ngram)))
                matched_ids |= ngram_index[ngram] - {None}
        is_contaminated = bool(covered) and 20 * len(covered) >= len(words)
        yield doc_id, len(words), positions_to_spans(covered), len(covered), sorted(
            map(str, matched_ids)
        ), is_contaminated


@pytest.mark.parametrize(("shingle_words", "broadcast_bytes"), [(5, 1 << 20), (2, 0)])
def test_contamination_report_matches_brute_force(
    spark, monkeypatch, shingle_words, broadcast_bytes
):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_BYTES", broadcast_bytes)
    report = find_contamination(
        documents(spark, ROWS),
        make_benchmark_df(spark, BENCHMARK_ITEMS),
        shingle_words=shingle_words,
    )
    assert to_sorted_tuples(report.drop("doc_key")) == to_sorted_tuples(
        brute_force_decontaminate(ROWS, BENCHMARK_ITEMS)
    )


def test_drops_only_rows_with_at_least_five_percent_overlap(spark):
    docs = documents(spark, ROWS)
    decontaminated = drop_contaminated(docs, make_benchmark_df(spark, BENCHMARK_ITEMS))
    ids = to_sorted_tuples(decontaminated.select("doc_id"))
    assert decontaminated.columns == docs.columns
    assert ids == to_sorted_tuples(
        row[:1]
        for row in brute_force_decontaminate(ROWS, BENCHMARK_ITEMS)
        if not row[-1]
    )
    assert (401,) in ids and (400,) not in ids


@pytest.mark.parametrize(
    ("rows", "items"),
    [([], BENCHMARK_ITEMS), (ROWS[:20], [])],
    ids=["no documents", "no items"],
)
def test_handles_empty_inputs(spark, rows, items):
    report = find_contamination(documents(spark, rows), make_benchmark_df(spark, items))
    assert to_sorted_tuples(report.drop("doc_key")) == to_sorted_tuples(
        brute_force_decontaminate(rows, items)
    )
