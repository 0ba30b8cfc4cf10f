"""Detect and redact PII using regexes for fixed formats and a conditional random field for shape and context cues."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, when, xxhash64

from fridaycast.llm.batches import map_texts
from fridaycast.llm.crf import Crf, train
from fridaycast.llm.pii_patterns import find_pattern_spans
from fridaycast.llm.word_shapes import Tokens, tokenize

Span = tuple[str, int, int]

# For each attribute, the relative offsets of the tokens on the same line whose values are used as features.
FEATURE_TEMPLATES = {
    "word": (-2, -1, 0, 1),
    "shape": (0,),
    "outline": (-1, 0, 1),
    "makeup": (0,),
    "before": (0,),
    "after": (0,),
    "echo": (0, 1),
}
MIN_OCCURRENCES = 3

# Per-token log-odds bias towards the outside tag, because PII is far rarer in a corpus than in the training data.
OUTSIDE_MARGIN = 1.25

SPANS_TYPE = "array<struct<kind: string, start: int, end: int, by_pattern: boolean>>"


@dataclass(frozen=True)
class Tagger:
    """A CRF tagger with BIO tags: 0 is outside any span, and 2k + 1 and 2k + 2 begin and continue a span of kind k."""

    kinds: list[str]
    vocabularies: dict[str, np.ndarray]
    crf: Crf

    @classmethod
    def fit(cls, examples: Sequence[tuple[str, Sequence[Span]]]) -> "Tagger":
        tokens = tokenize([text for text, _ in examples])
        kinds = sorted({kind for _, spans in examples for kind, _, _ in spans})
        tags = np.zeros(len(tokens.owners), np.intp)
        bounds = np.searchsorted(tokens.owners, np.arange(len(examples) + 1))
        for (_, spans), first, last in zip(examples, bounds, bounds[1:]):
            for kind, start, end in spans:
                token_indices = first + np.flatnonzero(
                    (tokens.starts[first:last] < end)
                    & (tokens.ends[first:last] > start)
                )
                if len(token_indices) and not tags[token_indices].any():
                    tags[token_indices] = 2 * kinds.index(kind) + 2
                    tags[token_indices[0]] -= 1

        value_counts = {
            name: np.unique(values, return_counts=True)
            for name, values in tokens.attributes.items()
        }
        vocabularies = {
            name: values[counts >= MIN_OCCURRENCES]
            for name, (values, counts) in value_counts.items()
        }
        from_tag, to_tag = np.indices((2 * len(kinds) + 1,) * 2)
        allowed_transitions = (
            (to_tag == 0)
            | (to_tag % 2 == 1)
            | (from_tag == to_tag)
            | (from_tag == to_tag - 1)
        )
        features, n_features = _encode_features(tokens, vocabularies)
        return cls(
            kinds,
            vocabularies,
            train(features, n_features, tokens.line_lengths, tags, allowed_transitions),
        )

    def spans(self, texts: Sequence[str]) -> list[list[Span]]:
        tokens = tokenize(texts)
        features = _encode_features(tokens, self.vocabularies)[0]
        tags = self.crf.decode(features, tokens.line_lengths, OUTSIDE_MARGIN)
        spans_by_text = [[] for _ in texts]
        for first, last in _iter_tagged_spans(tags):
            span = (
                self.kinds[tags[first] // 2],
                int(tokens.starts[first]),
                int(tokens.ends[last]),
            )
            spans_by_text[tokens.owners[first]].append(span)
        return spans_by_text


def fit_tagger(
    labelled_df: DataFrame, max_rows: int = 5_000, max_chars: int = 2_000
) -> Tagger:
    """Train a tagger on rows of ``text`` and ``spans`` (``kind``, ``start``, ``end``, in code points).

    Samples up to ``max_rows`` rows by hash from the distinct rows with at most ``max_chars`` characters. Null texts
    and incomplete spans are skipped, and when spans overlap the first listed is used. A tagger trained without any
    spans predicts none.
    """
    eligible_df = (
        labelled_df.filter(length("text") <= max_chars)
        .select("text", "spans")
        .distinct()
    )
    rows = eligible_df.orderBy(xxhash64("text", "spans")).limit(max_rows).collect()
    spans_by_row = [
        [(span.kind, span.start, span.end) for span in row.spans or [] if span]
        for row in rows
    ]
    return Tagger.fit(
        [
            (row.text, [span for span in spans if None not in span])
            for row, spans in zip(rows, spans_by_row)
        ]
    )


def find_pii(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Return each row's ``doc_id`` and PII ``spans`` (``kind``, ``start``, ``end`` in code points, ``by_pattern``).

    Includes every pattern match, plus every tagger span that does not overlap one. Spans are sorted by start and then
    by pattern order. Null and empty texts have no spans, texts are never truncated, duplicate rows get the same spans,
    other columns are ignored regardless of name, and empty input returns no rows.
    """
    return docs.select(
        "doc_id",
        map_texts(lambda texts: _detect_spans(texts, tagger), SPANS_TYPE).alias(
            "spans"
        ),
    )


def redact(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Replace every span detected by :func:`find_pii` with a placeholder for its kind, such as ``<EMAIL>``.

    Overlapping spans merge into one placeholder with the first span's kind. Other columns and null texts are unchanged.
    """
    redacted = map_texts(
        lambda texts: list(map(_replace, texts, _detect_spans(texts, tagger))), "string"
    )
    return docs.withColumn("text", when(col("text").isNotNull(), redacted))


def _detect_spans(
    texts: Sequence[str], tagger: Tagger
) -> list[list[tuple[str, int, int, bool]]]:
    spans_by_text = []
    for text, tagger_spans in zip(texts, tagger.spans(texts)):
        spans = [(*span, True) for span in find_pattern_spans(text)]
        if tagger_spans:
            pattern_mask = np.zeros(len(text), bool)
            for _, start, end, _ in spans:
                pattern_mask[start:end] = True
            spans += [
                (kind, start, end, False)
                for kind, start, end in tagger_spans
                if not pattern_mask[start:end].any()
            ]
        spans_by_text.append(sorted(spans, key=lambda span: span[1]))
    return spans_by_text


def _iter_tagged_spans(tags: np.ndarray) -> Iterator[tuple[int, int]]:
    """Iterate over the first and last token index of each span."""
    starts = np.flatnonzero(tags % 2)
    boundaries = np.append(np.flatnonzero((tags == 0) | (tags % 2 == 1)), len(tags))
    return zip(
        starts.tolist(),
        (boundaries[np.searchsorted(boundaries, starts) + 1] - 1).tolist(),
    )


def _replace(text: str, spans: list[tuple[str, int, int, bool]]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind.upper()}>"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]


def _encode_features(
    tokens: Tokens, vocabularies: dict[str, np.ndarray]
) -> tuple[np.ndarray, int]:
    """Return a matrix with one row of feature ids per template, and the total number of features.

    Within a template, 0 marks an out-of-vocabulary value and 1 a line boundary.
    """
    line_ids = np.repeat(np.arange(len(tokens.line_lengths)), tokens.line_lengths)
    rows, n_features = [], 0
    for name, offsets in FEATURE_TEMPLATES.items():
        value_ids = (
            pc.index_in(tokens.attributes[name], pa.array(vocabularies[name]))
            .fill_null(-2)
            .to_numpy()
            + 2
        )
        for offset in offsets:
            neighbours = np.arange(len(line_ids)) + offset
            on_same_line = (
                (neighbours >= 0)
                & (neighbours < len(line_ids))
                & (np.roll(line_ids, -offset) == line_ids)
            )
            rows.append(
                n_features + np.where(on_same_line, np.roll(value_ids, -offset), 1)
            )
            n_features += len(vocabularies[name]) + 2
    return np.stack(rows), n_features
