from os.path import commonprefix
from random import Random

import pyarrow as pa
import pytest

from fridaycast.llm.line_dedup import remove_repeated_lines
from fridaycast.llm.suffix_array import build_suffix_array
from tests.llm.corpora import (
    sorted_distinct_docs,
    documents,
    edge_case_docs,
    random_text,
    positions_to_spans,
    to_sorted_tuples,
)

LINES = [
    "Home",
    "About",
    "  Home\r",
    "",
    "Share",
    random_text(12, 1),
    random_text(30, 2),
    random_text(11, 3),
]
ROWS = [
    *(
        (
            doc_id,
            "\n".join(Random(doc_id).choices([*LINES, f"only {doc_id}"], k=doc_id % 9)),
        )
        for doc_id in range(90)
    ),
    *(
        (
            doc_id,
            f"{random_text(5, doc_id)}\nAccept cookies\nDecline\n{random_text(5, -doc_id)}",
        )
        for doc_id in range(100, 400)
    ),
    (400, "again\n" * 7),
    (401, "\n\nlast of one"),
    (402, "first of the next"),
    (403, "\nlast of one\nfirst of the next"),
    *edge_case_docs(),
]


def split_lines(text):
    lines = []
    for line in text.split("\n"):
        if lines and not line.encode().strip():
            lines[-1] += f"\n{line}"
        else:
            lines.append(line)
    return lines


def brute_force_line_dedup(rows, min_lines, min_chars):
    """Track every run of up to eight lines and remove repeats that reach ``min_lines`` or ``min_chars``."""
    seen, results = set(), {}
    for doc_id, text in sorted_distinct_docs(rows):
        lines, covered = split_lines(text), set()
        stripped = [line.strip(" \t\n\v\f\r") for line in lines]
        for start in range(len(lines)):
            for end in range(start + 1, min(start + 8, len(lines)) + 1):
                run = tuple(stripped[start:end])
                if (
                    run in seen
                    and all(run)
                    and (len(run) >= min_lines or sum(map(len, run)) >= min_chars)
                ):
                    covered.update(range(start, end))
                seen.add(run)
        cleaned_text = "\n".join(
            line for i, line in enumerate(lines) if i not in covered
        )
        results[doc_id, text] = (
            doc_id,
            len(lines),
            positions_to_spans(covered),
            cleaned_text,
        )
    return [results[doc_id, text or ""] for doc_id, text in rows]


@pytest.mark.parametrize(("min_lines", "min_chars"), [(1, 100), (2, 100), (4, 70)])
def test_removed_lines_match_brute_force(spark, min_lines, min_chars):
    cleaned = remove_repeated_lines(documents(spark, ROWS), min_lines, min_chars)
    assert to_sorted_tuples(cleaned.drop("runs")) == to_sorted_tuples(
        brute_force_line_dedup(ROWS, min_lines, min_chars)
    )


def split_stripped_lines(text):
    return [line.strip(" \t\n\v\f\r") for line in split_lines(text)]


def find_maximal_runs(texts):
    """Find maximal repeated runs by comparing each suffix with every earlier suffix that starts with the same line."""
    suffixes_by_line = {}
    runs = {doc_id: [] for doc_id in texts}
    for doc_id, text in sorted(texts.items()):
        lines = split_stripped_lines(text)
        for start, line in enumerate(lines):
            candidates = suffixes_by_line.setdefault(line, []) if line else []
            end = start + max(
                (len(commonprefix([lines[start:], suffix])) for suffix in candidates),
                default=0,
            )
            if end > max([start, *(run_end for _, run_end in runs[doc_id])]):
                runs[doc_id].append((start, end))
            candidates.append(lines[start:])
    return runs


def test_runs_are_longest_earlier_matches_with_valid_sources(spark):
    passage = [f"line {number}" for number in range(90)]
    texts = {
        doc_id: "\n".join(Random(doc_id).choices("ab", k=doc_id))
        for doc_id in range(1, 30)
    }
    texts |= {
        40 + n: "\n".join(passage[n * 7 : 90 - n] + passage[: n * 9])
        for n in (3, 0, 1, 8)
    } | {50: "a\n" * 70}
    expected = find_maximal_runs(texts)
    for row in remove_repeated_lines(documents(spark, list(texts.items()))).collect():
        assert [run[:2] for run in row.runs] == expected[row.doc_id]
        for start, end, source_id, source_start in row.runs:
            assert (source_id, source_start) < (row.doc_id, start)
            assert (
                split_stripped_lines(texts[source_id])[source_start:][: end - start]
                == split_stripped_lines(texts[row.doc_id])[start:end]
            )


def test_keeps_short_footer_only_in_first_document(spark):
    rows = [(doc_id, f"Page {doc_id}\nBack to top") for doc_id in range(300)]
    rows += [(300, "Share\nPage 300"), (301, "Share\nBack to top\nPage 301")]
    expected = {doc_id: f"Page {doc_id}" for doc_id, _ in rows} | dict(
        [rows[0], rows[300]]
    )
    assert {
        row.doc_id: row.text
        for row in remove_repeated_lines(documents(spark, rows)).collect()
    } == expected


def test_suffix_array_and_lcp_match_naive_sort(spark):
    sequences = [
        "banana",
        "ananas",
        "banana",
        "a" * 13,
        "a" * 11 + "b",
        "mississippi",
        "b",
    ]
    symbols = [
        {"sequence": sequence_id, "offset": offset, "symbol": symbol}
        for sequence_id, sequence in enumerate(sequences)
        for offset, symbol in enumerate(sequence)
    ]
    suffix_array = (
        build_suffix_array(spark.createDataFrame(pa.Table.from_pylist(symbols)))
        .orderBy("position")
        .collect()
    )
    suffixes = sorted(
        (sequences[row["sequence"]][row["offset"] :], row["sequence"], row["offset"])
        for row in symbols
    )
    texts = [text for text, _, _ in suffixes]
    assert [(row.sequence, row.offset) for row in suffix_array] == [
        suffix[1:] for suffix in suffixes
    ]
    assert [row.lcp for row in suffix_array] == [
        len(commonprefix(pair)) for pair in zip(["", *texts], texts)
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(documents(spark, [])).collect() == []
