"""Tests for PII detection and redaction. All names, numbers, addresses and keys are synthetic."""

import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fridaycast.llm.crf import Crf
from fridaycast.llm.pii import find_pii, fit_tagger, redact
from fridaycast.llm.pii_examples import (
    LABELLED_SCHEMA,
    generate_examples,
    generate_labelled_df,
)
from fridaycast.llm.pii_patterns import find_pattern_spans
from tests.llm.corpora import documents, edge_case_docs, to_sorted_tuples

FRAGMENTS = [
    "a",
    "_",
    "@",
    "b.c",
    ".",
    "-",
    " ",
    "+",
    "(",
    ")",
    "0",
    "25",
    "256",
    "1.2.3",
    "4242",
    "4242 4242",
    "é",
]


def reference_pii_spans(text):
    def extract_digits(match):
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def is_luhn_valid(digits):
        return (
            sum(
                n if i % 2 == 0 else 2 * n - 9 * (n > 4)
                for i, n in enumerate(digits[::-1])
            )
            % 10
            == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda match: 12 <= len(extract_digits(match)) <= 19
            and is_luhn_valid(extract_digits(match)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 9 <= len(extract_digits(match)) <= 15,
        ),
    }
    return [
        (kind, *m.span())
        for kind, (pattern, is_valid) in rules.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]


@pytest.fixture(scope="module")
def tagger(spark):
    return fit_tagger(generate_labelled_df(spark))


@settings(max_examples=1500, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_pattern_spans_match_reference(text):
    assert find_pattern_spans(text) == reference_pii_spans(text)


def test_patterns_handle_adjacent_matches_and_very_long_runs():
    assert find_pattern_spans("a@b.c_d@e.f") == [("email", 0, 5), ("email", 5, 11)]
    assert (
        find_pattern_spans(
            "@ " + "7" * 1_000_000 + ".1.1.1 " + "a" * 1_000_000 + " 1" * 100_000
        )
        == []
    )


def test_viterbi_and_forward_backward_match_brute_force():
    rng = np.random.default_rng(5)
    crf = Crf(rng.normal(size=(9, 3)), rng.normal(size=(3, 3)))
    lengths = np.array([2, 5, 1, 4, 5])
    features = rng.integers(9, size=(2, lengths.sum()))
    best_tags = []
    marginals = []
    transition_counts = np.zeros((3, 3))
    for scores in np.split(crf.scores(features), lengths.cumsum()[:-1]):
        paths = np.array(list(product(range(3), repeat=len(scores))))
        prev_tags = np.column_stack([np.zeros(len(paths), int), paths[:, :-1]])
        path_weights = np.exp(
            (
                scores[np.arange(len(scores)), paths]
                + crf.transitions[prev_tags, paths]
            ).sum(axis=1)
        )
        best_tags += paths[path_weights.argmax()].tolist()
        marginals += [
            np.bincount(tags, path_weights) / path_weights.sum() for tags in paths.T
        ]
        np.add.at(
            transition_counts,
            (prev_tags, paths),
            (path_weights / path_weights.sum())[:, None],
        )
    assert crf.decode(features, lengths).tolist() == best_tags
    actual_marginals, actual_transition_counts = crf.expectations(features, lengths)
    assert np.allclose(actual_marginals, marginals) and np.allclose(
        actual_transition_counts, transition_counts
    )


def test_precision_and_recall_on_held_out_sentences(tagger):
    texts, labels = zip(*generate_examples(1500, seed=7))
    expected = {(i, span) for i, spans in enumerate(labels) for span in spans}
    predicted = {
        (i, span) for i, spans in enumerate(tagger.spans(texts)) for span in spans
    }
    assert len(predicted & expected) > 0.95 * max(len(predicted), len(expected))


def test_redacts_hand_written_sentences(spark, tagger):
    cases = {
        "😀 Ask Dr. Imelda Varga about it.": "😀 Ask Dr. <PERSON> about it.",
        "The Grand Canyon lies in Arizona. It is 446 km long.": "The Grand Canyon lies in Arizona. It is 446 km long.",
        "You can call 555-013-2468 or mail jo@example.com today": "You can call <PHONE> or mail <EMAIL> today",
        "Dial +1 (555) 013-2468, pay with 4242 4242 4242 4242.": "Dial <PHONE>, pay with <CARD>.",
        "She was born on 03/04/1971 and lives at 12 Alder Street.": (
            "She was born on <BIRTH_DATE> and lives at <ADDRESS>."
        ),
        "It was published on 03/04/1971 as version 2.10.1": "It was published on 03/04/1971 as version 2.10.1",
        'api_key="9f8a7b6c5d4e3f2a1b0c9d8e7f6a5b4c"\nSSN: 000-12-3456': 'api_key="<SECRET>"\nSSN: <NATIONAL_ID>',
        "from 10.0.0.1@example.com": "from <EMAIL>",
        None: None,
    }
    docs = documents(spark, list(enumerate(cases)))
    redacted = redact(docs, tagger)
    assert redacted.columns == docs.columns
    assert [row.text for row in redacted.orderBy("doc_id").collect()] == list(
        cases.values()
    )


def test_precision_and_recall_on_out_of_distribution_sentences(tagger):
    sentences = [
        "[John Smith] was admitted on Tuesday.",
        "Please contact [Maria Garcia] for details.",
        "Patient: [Robert Brown]",
        "Author: [Alice Johnson]",
        "The keys were handed to [David Okafor] and [Laura Bianchi] last week.",
        "According to [Susan Whitfield], the roof needs work.",
        "Thanks go to [Pierre Lefebvre] for the photographs.",
        "We met [Thaddeus Quill] at the fair.",
        "Transfer it to IBAN [DE00 1234 5678 0000 0000 00] by Friday.",
        "Deliveries go to [48 Maple Avenue] until June.",
        "Ring [555-010-4477] after six.",
        "Ask 𝐃𝐫. [𝐈𝐦𝐞𝐥𝐝𝐚 𝐕𝐚𝐫𝐠𝐚] about it.",
        "The United Nations met in New York.",
        "Chapter 12 covers Linear Algebra and Fourier Analysis.",
        "return f'Point({self.x}, {self.y})'",
        "Revenue rose from 1,250 to 3,400 units between 2019 and 2023.",
        "Open File Manager and choose Save As.",
    ]
    expected = {
        (i, entity)
        for i, text in enumerate(sentences)
        for entity in re.findall(r"\[(.*?)]", text)
    }
    texts = [re.sub(r"[][]", "", text) for text in sentences]
    predicted = {
        (i, texts[i][start:end])
        for i, spans in enumerate(tagger.spans(texts))
        for _, start, end in spans
    }
    assert len(predicted & expected) >= 0.8 * len(expected) and len(
        predicted & expected
    ) >= 0.9 * len(predicted)


def test_fully_redacts_spans_longer_than_any_training_span(spark, tagger):
    cases = {
        "She lives at 12 Old North Alder Mill Creek Park Street.": "She lives at <ADDRESS>.",
        "You can call 555 013 2468 555 013 2469 555 013 2470 today": "You can call <PHONE> today",
        "A, " * 120: "A, " * 120,
        "Lane " * 900: "Lane " * 900,
    }
    redacted = redact(documents(spark, list(enumerate(cases))), tagger)
    assert [row.text for row in redacted.orderBy("doc_id").collect()] == list(
        cases.values()
    )


def test_handles_edge_cases_and_pii_at_end_of_long_line(spark, tagger):
    rows = [(1, "word " * 20_000 + "Mrs. Imelda Varga at 10.0.0.1"), *edge_case_docs()]
    spans = [("person", 100_005, 100_017, False), ("ip", 100_021, 100_029, True)]
    actual = find_pii(documents(spark, rows), tagger)
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        (doc_id, spans if doc_id == 1 else []) for doc_id, _ in rows
    )
    assert find_pii(documents(spark, []), tagger).collect() == []


@pytest.mark.parametrize(
    "rows", [[], [(None, None), ("", []), ("a b", None), ("a b", [None, (None, 0, 1)])]]
)
def test_untrained_tagger_returns_only_pattern_matches(spark, rows):
    untrained = fit_tagger(spark.createDataFrame(rows, LABELLED_SCHEMA))
    actual = find_pii(
        documents(spark, [(1, "Dr. Imelda Varga, 10.0.0.1"), (2, None)]), untrained
    )
    assert to_sorted_tuples(actual) == [(1, (("ip", 18, 26, True),)), (2, ())]
