import os
from itertools import pairwise, product
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from sentencepiece import SentencePieceProcessor

from fridaycast.llm import prefix_bpe, token_counts
from fridaycast.llm.prefix_bpe import SPACE, PrefixTokenCounter
from fridaycast.llm.queries import TOKENIZER
from fridaycast.llm.token_counts import (
    budget_report,
    index_prefixes,
    load_tokenizer,
    n_tokens,
    truncate,
)
from tests.llm.corpora import documents, edge_case_docs, random_text, to_sorted_tuples

EDGE_CASE_TEXTS = [
    "",
    " ",
    "  two  spaces ",
    " " * 70 + "indented\n\t\r\n",
    "<s>special</s> <unk> <0x0A>",
    f"a{SPACE}b{SPACE}{SPACE} c",
    "\0�﻿\U0010ffff",
    "日本語のテキスト 😀🧿 привет, wörld é",
    "a" * 90 + "=" * 90,
    "internationalizationalistically 1234567890",
]


def make_reference_counter():
    model = SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    )
    return lambda text: len(model.encode(text or ""))


@pytest.fixture(scope="module")
def count():
    return make_reference_counter()


@pytest.fixture(scope="module")
def tokenizer():
    return load_tokenizer(TOKENIZER)


@pytest.fixture(params=[1, 10**9], ids=["side by side", "one by one"])
def either_way(request, monkeypatch):
    monkeypatch.setattr(prefix_bpe, "FEW_STRETCHES", request.param)


def prefix_counts(counter: PrefixTokenCounter, texts: list[str]) -> list[list[int]]:
    counts, offsets = counter.counts(texts)
    return [counts[start:end].tolist() for start, end in pairwise(offsets)]


def brute_force_prefix_counts(count_tokens, texts: list[str]) -> list[list[int]]:
    return [
        [count_tokens(text[:end]) for end in range(len(text) + 1)] for text in texts
    ]


def test_prefix_counts_match_reference_tokenizer(tokenizer, count, either_way):
    texts = [*EDGE_CASE_TEXTS, random_text(60, 1), *np.linalg.svd.__doc__.split("\n\n")]
    assert prefix_counts(tokenizer, texts) == brute_force_prefix_counts(count, texts)


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text() | st.text("aeinrst -=.\n"), min_size=1, max_size=4))
def test_prefix_counts_match_reference_tokenizer_on_arbitrary_text(
    tokenizer, count, texts
):
    assert prefix_counts(tokenizer, texts) == brute_force_prefix_counts(count, texts)


@pytest.mark.parametrize("seed", range(20))
def test_prefix_counts_handle_tied_unordered_and_unreachable_merges(seed, either_way):
    rng = Random(seed)
    multi_char_pieces = [
        "".join(letters)
        for size in (2, 3, 4, 5)
        for letters in product("ab" + SPACE, repeat=size)
    ]
    ranks = {
        piece: rng.randrange(6)
        for piece in ["a", "b", SPACE, *multi_char_pieces]
        if rng.random() < 1.8 / len(piece)
    }

    def count_tokens(text: str) -> int:
        tokens = list(SPACE + text) if text else []
        while merges := [
            (ranks[a + b], i)
            for i, (a, b) in enumerate(pairwise(tokens))
            if a + b in ranks
        ]:
            i = min(merges)[1]
            tokens[i : i + 2] = [tokens[i] + tokens[i + 1]]
        return len(tokens)

    texts = ["".join(rng.choices("ab" + SPACE, k=30)) for _ in range(20)]
    assert prefix_counts(PrefixTokenCounter(ranks), texts) == brute_force_prefix_counts(
        count_tokens, texts
    )


def test_edge_case_rows_and_long_texts_are_fully_indexed(spark, tokenizer, count):
    rows = [
        *edge_case_docs(),
        (1, "a" * 300_000),
        (2, " " * 100_001),
        (3, random_text(300_000, 3)),
    ]
    indexed_df = index_prefixes(
        documents(spark, rows).withColumn("counts", lit(1)), tokenizer
    )
    expected = [(doc_id, len(text or "") + 1, count(text)) for doc_id, text in rows]
    assert to_sorted_tuples(
        indexed_df.select("doc_id", F.size("counts"), n_tokens())
    ) == to_sorted_tuples(expected)
    assert index_prefixes(documents(spark, []), tokenizer).isEmpty()


def test_saved_index_supports_truncation_and_budget_report_without_tokenizer(
    spark, tokenizer, count, tmp_path
):
    index_prefixes(
        documents(spark, list(enumerate(EDGE_CASE_TEXTS))), tokenizer
    ).write.parquet(f"{tmp_path}/index")
    indexed_df = spark.read.parquet(f"{tmp_path}/index")
    expected_report = []
    for budget in (0, 1, 3, 20):
        truncated_texts = [
            text[
                : max(
                    end for end in range(len(text) + 1) if count(text[:end]) <= budget
                )
            ]
            for text in EDGE_CASE_TEXTS
        ]
        expected_rows = [
            (doc_id, text, count(text), text != EDGE_CASE_TEXTS[doc_id])
            for doc_id, text in enumerate(truncated_texts)
        ]
        assert to_sorted_tuples(truncate(indexed_df, budget)) == to_sorted_tuples(
            expected_rows
        )
        n_dropped_chars = sum(map(len, EDGE_CASE_TEXTS)) - sum(
            map(len, truncated_texts)
        )
        expected_report.append(
            (
                budget,
                sum(row[3] for row in expected_rows),
                sum(map(count, truncated_texts)),
                n_dropped_chars,
            )
        )
    assert to_sorted_tuples(
        budget_report(indexed_df, [0, 1, 3, 20])
    ) == to_sorted_tuples(expected_report)


def test_truncate_accepts_per_row_budgets_including_negative_and_null(spark, tokenizer):
    text = "one two three"
    indexed_df = index_prefixes(
        documents(spark, [(-5, text), (0, text), (2, text), (None, text), (-1, None)]),
        tokenizer,
    )
    expected = [
        (-5, "", 0, True),
        (0, "", 0, True),
        (2, "one two", 2, True),
        (None, text, 3, False),
    ]
    assert to_sorted_tuples(truncate(indexed_df, col("doc_id"))) == to_sorted_tuples(
        [*expected, (-1, "", 0, False)]
    )


def test_load_tokenizer_rejects_model_that_normalizes_text(monkeypatch):
    class WhitespaceNormalizingProcessor(SentencePieceProcessor):
        def encode(self, text):
            return super().encode(" ".join(text.split()))

    monkeypatch.setattr(
        token_counts, "SentencePieceProcessor", WhitespaceNormalizingProcessor
    )
    with pytest.raises(ValueError, match="without normalisation"):
        load_tokenizer(TOKENIZER)
