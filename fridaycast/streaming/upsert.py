"""Upsert streaming micro-batches into a plain Parquet table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull
from pyspark.sql.streaming import DataStreamWriter

from fridaycast.operators.latest import latest_per_key
from fridaycast.session import checkpoint
from fridaycast.sources.tables import StoredTable


def build_upsert_writer(
    df: DataFrame,
    table: StoredTable,
    keys: Sequence[str],
    order_col: str,
    checkpoint_dir: str,
) -> DataStreamWriter:
    """Build a writer that upserts the row with the highest ``order_col`` for each key into ``table``."""
    writer = df.writeStream.foreachBatch(
        lambda batch, _: upsert_latest(table, batch, list(keys), order_col)
    )
    return writer.option("checkpointLocation", checkpoint_dir)


def upsert_latest(
    table: StoredTable, batch: DataFrame, keys: list[str], order_col: str
) -> None:
    """Idempotently upsert the rows of ``batch`` that have a new key or a higher ``order_col`` than the stored row.

    A batch with only new keys is appended. Updating an existing row rewrites the table, as plain Parquet requires,
    so streams with updates are best run on a schedule rather than continuously.
    """
    incoming = latest_per_key(batch, keys, [order_col])
    if not table.exists():
        return table.replace(incoming)
    incoming = checkpoint(incoming)
    existing = table.read()
    matched = existing.join(incoming, keys, "left_semi").select(
        *keys, col(order_col).alias("_stored")
    )
    should_upsert = isnull("_stored") | (col(order_col) > col("_stored"))
    changes = checkpoint(incoming.join(matched, keys, "left").filter(should_upsert))
    if changes.filter("_stored IS NOT NULL").isEmpty():
        table.append(changes, unless_empty=True)
    else:
        table.replace(
            changes.drop("_stored").unionByName(
                existing.join(changes, keys, "left_anti")
            ),
            "revised",
        )
