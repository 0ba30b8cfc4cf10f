"""Token counts for full texts and all their prefixes.

:func:`index_prefixes` encodes a corpus once. Its result can be stored as Parquet, and the other functions compute
truncation and token budget statistics from it using only Spark array functions. Each prefix is counted as if encoded
on its own, so counts are not monotonic: they can decrease when the next character completes a longer piece.
"""

import os
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    count_if,
    element_at,
    get,
    greatest,
    inline,
    least,
    left,
    lit,
    reverse,
    size,
    struct,
    transform,
    when,
)
from sentencepiece import SentencePieceProcessor

from fridaycast.llm.batches import iter_text_batches
from fridaycast.llm.documents import text_or_empty
from fridaycast.llm.prefix_bpe import PrefixTokenCounter

# Detects unsupported models: its token counts change with Unicode or whitespace normalisation, or without byte fallback.
PROBE_TEXT = "  Unbelievably ﬁne,\tｆull-width\n\U0001f9ff\U0001f9ff   tokenisation of 2,048 internationalisms "


def load_tokenizer(name: str, folder: str | None = None) -> PrefixTokenCounter:
    """Load the SentencePiece model ``name`` from ``folder``, by default the ``TOKENIZER_DIR`` environment variable.

    Raises ``ValueError`` unless it is a BPE model with byte fallback and no text normalisation.
    """
    model = SentencePieceProcessor(
        model_file=os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
    )
    special_checks = (
        model.is_byte,
        model.is_control,
        model.is_unknown,
        model.is_unused,
    )
    scores = {
        model.id_to_piece(i): model.get_score(i)
        for i in range(len(model))
        if not any(check(i) for check in special_checks)
    }
    rank_by_score = {
        score: index
        for index, score in enumerate(sorted(set(scores.values()), reverse=True))
    }
    counter = PrefixTokenCounter(
        {piece: rank_by_score[score] for piece, score in scores.items()}
    )
    if counter.counts([PROBE_TEXT])[0].tolist() != [
        len(model.encode(PROBE_TEXT[:end])) for end in range(len(PROBE_TEXT) + 1)
    ]:
        raise ValueError(
            f"{name} is not a byte-pair model with byte fallback and without normalisation"
        )
    return counter


def index_prefixes(docs: DataFrame, tokenizer: PrefixTokenCounter) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``counts``, where ``counts[k]`` is the token count of the first k code points.

    BOS and EOS tokens are not counted, and special token strings are treated as plain text. Null text is treated as
    empty and has counts ``[0]``. Texts are never truncated, so memory use is proportional to the longest one. Rows
    are processed independently: duplicates and null ids pass through, and empty input gives empty output. Other
    columns are ignored, regardless of their names. No shuffle is required.
    """

    def add_prefix_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in iter_text_batches(batch["text"]):
                counts, offsets = tokenizer.counts(texts)
                yield batch.slice(0, len(texts)).append_column(
                    "counts", pa.ListArray.from_arrays(offsets, counts)
                )
                batch = batch.slice(len(texts))

    texts = docs.select("doc_id", text_or_empty().alias("text"))
    return texts.mapInArrow(
        add_prefix_counts, f"{texts.schema.toNullable().toDDL()}, counts array<int>"
    )


def n_tokens() -> Column:
    """Return the token count of an indexed row's full text."""
    return element_at("counts", -1).cast("long")


def tokens_in_prefix(n_chars: Column | int) -> Column:
    """Return the token count of the first ``n_chars`` code points, or of the full text if it is shorter."""
    return get("counts", least(lit(n_chars), size("counts") - 1).cast("int")).cast(
        "long"
    )


def chars_within(budget: Column | int) -> Column:
    """Return the length in code points of the longest prefix with at most ``budget`` tokens.

    A negative budget, e.g. after a prompt overflows the context window, is treated as 0. A null budget means no limit.
    """
    budget = greatest(coalesce(lit(budget), n_tokens()), lit(0))
    position_from_end = array_position(
        transform(reverse("counts"), lambda count: count <= budget), True
    )
    return (
        size("counts") - when(n_tokens() <= budget, 1).otherwise(position_from_end)
    ).cast("int")


def truncate(indexed_docs: DataFrame, budget: Column | int) -> DataFrame:
    """Truncate each text to its longest prefix within ``budget``, adding its ``n_tokens`` and an ``is_cut`` flag."""
    return indexed_docs.select(
        "doc_id", "text", "counts", chars_within(budget).alias("end")
    ).select(
        "doc_id",
        left("text", "end").alias("text"),
        tokens_in_prefix(col("end")).alias("n_tokens"),
        (col("end") < size("counts") - 1).alias("is_cut"),
    )


def budget_report(indexed_docs: DataFrame, budgets: Sequence[int]) -> DataFrame:
    """Report the number of texts truncated, tokens kept and code points dropped at each ``budget``."""

    def build_stats(budget: int, end: Column) -> Column:
        dropped_chars = size("counts") - 1 - end
        return struct(
            lit(budget).alias("budget"),
            tokens_in_prefix(end).alias("kept"),
            dropped_chars.alias("lost"),
        )

    budgets = sorted(set(budgets))
    cutoffs = indexed_docs.select(
        "counts", array(*map(chars_within, budgets)).alias("ends")
    )
    stats = array(
        *[
            build_stats(budget, col("ends")[index])
            for index, budget in enumerate(budgets)
        ]
    )
    return (
        cutoffs.select(inline(stats))
        .groupBy("budget")
        .agg(
            count_if(col("lost") > 0).alias("n_cut"),
            F.sum("kept").alias("tokens_kept"),
            F.sum("lost").alias("chars_lost"),
        )
    )
