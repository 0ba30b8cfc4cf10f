"""Small test corpora. All text is synthetic."""

from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from xxhash import xxh64_digest

Doc = tuple[int | None, str | None]

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "doc_key",
    "copy",
    "row",
    "size",
    "score",
    "words",
    "salt",
    "n_rows",
    "bucket",
    "draw",
    "spans",
    "a.b c",
]
VOCABULARY = [
    f"{prefix}{suffix}"
    for prefix in ("ba", "ké", "Lo", "mü", "Ñi", "ru", "so", "te")
    for suffix in range(40)
]


def random_text(n_words: int, seed: int) -> str:
    return " ".join(Random(seed).choices(VOCABULARY, k=n_words))


def edge_case_docs() -> list[Doc]:
    """Return null, empty, blank and very long texts, null and extreme ids, a duplicate row and an id with two texts."""
    multiline_text = "\n".join(random_text(25, seed) for seed in range(900, 904))
    return [
        (1001, None),
        (1002, ""),
        (1003, " \t\n\v\f\r"),
        (1004, multiline_text),
        (1004, multiline_text),
        (None, multiline_text),
        (None, None),
        (None, random_text(40, 905)),
        (1005, random_text(50, 906)),
        (1005, random_text(50, 907)),
        (-7, "One"),
        (2**62, "two 😀 WORDS"),
        (1006, "\n".join(random_text(50, seed) for seed in range(1000, 1800))),
    ]


def documents(
    spark: SparkSession, rows: list[Doc], sources: list[str | None] | None = None
) -> DataFrame:
    """Build a multi-partition DataFrame from ``rows``, adding ``source`` and ``CONFLICTING_COLUMNS``."""
    table = pa.table(
        {
            "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
            "text": pa.array([text for _, text in rows], pa.string()),
            "source": pa.array(sources or [None] * len(rows), pa.string()),
        }
    )
    return (
        spark.createDataFrame(table)
        .select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))
        .coalesce(3)
    )


def make_embeddings_df(
    spark: SparkSession, rows: list[tuple[int | None, list | None]]
) -> DataFrame:
    """Build a multi-partition DataFrame from (id, vector) pairs, adding columns with conflicting names."""
    ids = [vec_id for vec_id, _ in rows]
    vectors = [vector for _, vector in rows]
    table = pa.table(
        {
            "vec_id": pa.array(ids, pa.int64()),
            "embedding": pa.array(vectors, pa.list_(pa.float32())),
        }
    )
    conflicting_cols = [
        *CONFLICTING_COLUMNS,
        "code",
        "error",
        "cell",
        "value",
        "whitened",
        "deviation",
    ]
    return (
        spark.createDataFrame(table)
        .select("*", *(lit(name).alias(name) for name in conflicting_cols))
        .repartition(3)
    )


def invalid_vectors() -> list[tuple]:
    return [
        (-1, None),
        (-2, [0.5, None]),
        (-3, [float("nan")]),
        (-4, [1.0, float("inf")]),
        (-5, [float("-inf")]),
    ]


def corpus_order(doc: Doc) -> tuple:
    doc_id, text = doc
    return (
        doc_id is None,
        doc_id,
        int.from_bytes(xxh64_digest((text or "").encode(), 42), signed=True),
    )


def sorted_distinct_docs(rows: list[Doc]) -> list[Doc]:
    return sorted({(doc_id, text or "") for doc_id, text in rows}, key=corpus_order)


def to_sorted_tuples(rows) -> list[tuple]:
    """Convert rows to plain tuples in a deterministic order."""

    def to_tuple(value):
        return tuple(map(to_tuple, value)) if isinstance(value, tuple | list) else value

    return sorted(
        map(to_tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )


def positions_to_spans(positions: set[int]) -> list[tuple[int, int]]:
    starts = sorted(pos for pos in positions if pos - 1 not in positions)
    return list(
        zip(starts, sorted(pos + 1 for pos in positions if pos + 1 not in positions))
    )
