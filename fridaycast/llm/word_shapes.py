"""Vectorised tokenisation and word shape features for batches of texts."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from fridaycast.llm.batches import (
    IS_ALPHANUMERIC,
    LOWER_CASE,
    PLANE_SIZE,
    to_code_points,
    hash_spans,
    find_true_runs,
)

# These do not split a token when between two alphanumeric characters, so addresses, dates and numbers stay intact.
CONNECTORS = ".-_@:/'"

# Caps on the length feature and on character class runs. Above the run cap, the outline is just the set of classes.
MAX_LENGTH = 24
MAX_SHAPE_RUNS = 7


def _character_class(character: str) -> str:
    if character.isalnum():
        return "d" if character.isdigit() else "X" if character.isupper() else "x"
    return character if character.isascii() else " " if character.isspace() else "~"


CLASSES = np.array(
    [ord(_character_class(chr(code_point))) for code_point in range(PLANE_SIZE)],
    np.uint8,
)
IS_CONNECTOR = np.isin(np.arange(256), [*CONNECTORS.encode()])
CLASS_BITS = np.array(
    [1 << (f"dXx{CONNECTORS}".find(chr(code)) + 1) for code in range(256)], np.uint16
)


class Tokens(NamedTuple):
    """A batch's tokens in order: their text indices, code point spans, counts per line and features."""

    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    line_lengths: np.ndarray
    attributes: dict[str, np.ndarray]


def tokenize(texts: Sequence[str]) -> Tokens:
    """Split texts into tokens, each with these integer-encoded attributes:

    - ``word``: the lowercased token.
    - ``shape``: its character classes, e.g. "Xxx-ddd" for "Tel-042".
    - ``outline``: the shape with runs collapsed, e.g. "Xx-d".
    - ``makeup``: the set of classes it contains, and its length in buckets of four.
    - ``before`` and ``after``: the classes of the two characters on either side.
    - ``echo``: whether it repeats the previous word on the same line.
    """
    code_points, offsets = to_code_points(texts)
    classes = CLASSES[code_points]
    in_token = IS_ALPHANUMERIC[code_points]
    in_token[1:-1] |= IS_CONNECTOR.take(classes[1:-1]) & in_token[:-2] & in_token[2:]
    starts, ends = find_true_runs(in_token)
    text_ids = np.repeat(
        np.arange(len(texts)),
        np.diff(np.searchsorted(starts, offsets), append=len(starts)),
    )
    line_lengths = np.diff(
        np.searchsorted(starts, np.flatnonzero(code_points == ord("\n")))
    )

    is_run_start = np.append(True, classes[1:] != classes[:-1])
    runs = classes[is_run_start]
    run_ids = np.cumsum(is_run_start, dtype=np.int32) - 1
    first_run = run_ids[starts]
    end_run = run_ids[ends]
    bounds = np.column_stack([first_run, end_run]).ravel()
    class_mask = np.bitwise_or.reduceat(CLASS_BITS.take(runs), bounds)[::2].astype(
        np.uint64
    )

    def encode_context(near: np.ndarray, far: np.ndarray) -> np.ndarray:
        far_classes = np.where(
            classes[near] == ord("\n"), 0, classes.take(far, mode="clip")
        )
        return classes[near].astype(np.uint64) * 256 + far_classes

    word_hashes = hash_spans(LOWER_CASE[code_points], starts, ends)
    line_ids = np.repeat(np.arange(len(line_lengths)), line_lengths)
    attributes = {
        "word": word_hashes,
        "shape": hash_spans(classes, starts, ends),
        "outline": np.where(
            end_run - first_run > MAX_SHAPE_RUNS,
            class_mask,
            hash_spans(runs, first_run, end_run),
        ),
        "makeup": class_mask * 256
        + (np.minimum(ends - starts, MAX_LENGTH) // 4).astype(np.uint64),
        "before": encode_context(starts - 1, starts - 2),
        "after": encode_context(ends, ends + 1),
        "echo": (
            (word_hashes == np.roll(word_hashes, 1))
            & (np.diff(line_ids, prepend=-1) == 0)
        ).astype(np.uint64),
    }
    return Tokens(
        text_ids,
        starts - offsets[text_ids],
        ends - offsets[text_ids],
        line_lengths[line_lengths > 0],
        attributes,
    )
