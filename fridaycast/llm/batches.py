"""Batched text processing with NumPy, for the operators that score or tag words."""

import unicodedata
from collections.abc import Callable, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from fridaycast.llm.documents import text_or_empty

BATCH_BYTES = 1 << 20

# An odd multiplier for polynomial hashes modulo 2**64.
HASH_BASE = 0x9E3779B97F4A7C15

# Lookup tables cover the Basic Multilingual Plane (BMP). Higher code points are mapped to a BMP substitute.
PLANE_SIZE = 1 << 16
IDEOGRAPHS = range(0x4E00, 0xA000)
IS_ALPHANUMERIC = np.array(
    [chr(code_point).isalnum() for code_point in range(PLANE_SIZE)]
)
LOWER_CASE = np.array(
    [ord(chr(code_point).lower()[0]) for code_point in range(PLANE_SIZE)], np.uint16
)


def iter_text_batches(texts: pa.Array | pa.ChunkedArray):
    """Yield whole texts in batches of about ``BATCH_BYTES``, so that peak memory scales with the longest text."""
    batch_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // BATCH_BYTES
    )
    for start, end in pairwise(
        [*np.flatnonzero(np.diff(batch_ids, prepend=-1)), len(texts)]
    ):
        yield texts[start:end].to_pylist()


def map_texts(batch_fn: Callable[[list[str]], Sequence], result_type: str) -> Column:
    """Apply ``batch_fn`` to batches of the ``text`` column using an Arrow UDF."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(texts: pa.Array) -> pa.Array:
        results = [
            pa.array(batch_fn(batch), arrow_type) for batch in iter_text_batches(texts)
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    return arrow_udf(apply, spark_type)(text_or_empty())


def to_code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points, with a newline before and after each text, and each text's start offset."""
    code_points = np.frombuffer(
        "\n".join(["", *texts, ""]).encode("utf-32-le"), "<u4"
    ).astype(np.intp)
    non_bmp_idx = np.flatnonzero(code_points >= PLANE_SIZE)
    distinct, inverse = np.unique(code_points[non_bmp_idx], return_inverse=True)
    code_points[non_bmp_idx] = np.array(
        [_substitute_code_point(chr(cp)) for cp in distinct], np.intp
    )[inverse]
    return code_points, np.cumsum([1, *(len(text) + 1 for text in texts)])[:-1]


def _substitute_code_point(character: str) -> int:
    """Map a character into the BMP: its NFKC form if possible, else an ideograph if alphanumeric, else U+FFFF."""
    normalized = unicodedata.normalize("NFKC", character)
    if len(normalized) == 1 and ord(normalized) < PLANE_SIZE:
        return ord(normalized)
    return (
        IDEOGRAPHS[ord(character.lower()[0]) % len(IDEOGRAPHS)]
        if character.isalnum()
        else PLANE_SIZE - 1
    )


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each maximal run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the high and low bits of unsigned 64-bit integers. The mapping is bijective."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(HASH_BASE)
    return values ^ (values >> np.uint64(29))


def hash_spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a position-independent 64-bit polynomial hash for each span of ``values``."""
    powers = np.full(len(values) + 1, HASH_BASE, np.uint64).cumprod()
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(powers[:-1] * values, out=prefix_sums[1:])
    inverse_power = np.uint64(pow(HASH_BASE, -len(values), 1 << 64))
    return mix64(
        (prefix_sums[ends] - prefix_sums[starts])
        * powers[len(values) - starts]
        * inverse_power
    )
