"""Document keys and edge-case handling shared by all operators.

- A null text is treated as an empty string.
- A null ``doc_id`` sorts last and is returned as null.
- Rows with the same id and text are one document; each of those rows gets that document's result.
- Rows with the same id but different texts are separate documents, ordered by a hash of the text.
- Other columns are never read, so their names cannot collide with an operator's internal columns.
- An empty input returns an empty result with the usual schema.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    row_number,
    struct,
    to_json,
    when,
    xxhash64,
)

NULL_ID_SENTINEL = 2**63 - 1


def text_or_empty() -> Column:
    return coalesce("text", lit(""))


def doc_key() -> Column:
    """Build a sortable struct key that identifies a document and has no null fields."""
    return struct(
        coalesce("doc_id", lit(NULL_ID_SENTINEL)).alias("id"),
        xxhash64(text_or_empty()).alias("tag"),
    )


def doc_id_from_key(key: Column) -> Column:
    """Extract the ``doc_id`` from a document key, mapping the sentinel back to null."""
    return when(key["id"] != NULL_ID_SENTINEL, key["id"])


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``doc_key`` and ``text``, replacing null texts with empty strings."""
    return docs.select(
        "doc_id", doc_key().alias("doc_key"), text_or_empty().alias("text")
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def row_tiebreaker(docs: DataFrame) -> Column:
    """Build a deterministic sort key for rows of the same document from all columns except ``text``."""
    other_columns = [
        col(f"`{name.replace('`', '``')}`") for name in docs.columns if name != "text"
    ]
    return to_json(struct(*other_columns))


def drop_documents(docs: DataFrame, keys_to_drop: DataFrame) -> DataFrame:
    """Drop the rows of ``docs`` whose key matches a ``doc_key`` in ``keys_to_drop``, preserving all columns."""
    key_column = unique_column_name(docs, "doc_key")
    return docs.join(
        keys_to_drop.select(col("doc_key").alias(key_column)),
        doc_key() == col(key_column),
        "left_anti",
    )


def keep_one_row_per_key(docs: DataFrame, keys_to_keep: DataFrame) -> DataFrame:
    """Return one row of ``docs`` for each ``doc_key`` in ``keys_to_keep``, preserving all columns."""
    key_column = unique_column_name(docs, "doc_key")
    rank_column = unique_column_name(docs, "copy")
    matched = docs.withColumn(key_column, doc_key()).join(
        keys_to_keep.select(col("doc_key").alias(key_column)), key_column, "left_semi"
    )
    ranked = matched.withColumn(
        rank_column,
        row_number().over(Window.partitionBy(key_column).orderBy(row_tiebreaker(docs))),
    )
    return ranked.filter(col(rank_column) == 1).drop(key_column, rank_column)
