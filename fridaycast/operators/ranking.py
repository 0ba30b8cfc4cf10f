"""Global row numbering without an unpartitioned window."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    get,
    monotonically_increasing_id,
    shiftright,
)

from fridaycast.session import checkpoint

# monotonically_increasing_id() stores the row number within a partition in this many low bits.
ROW_BITS = 33


def with_row_index(
    df: DataFrame, *order: Column | str, name: str = "position"
) -> DataFrame:
    """Add a zero-based global row index in the given ``order``.

    Rows are range-partitioned, sorted and numbered within each partition. Only the partition row counts are
    collected to the driver, to compute each partition's global offset.
    """
    sorted_df = checkpoint(
        df.orderBy(*order).withColumn("_id", monotonically_increasing_id())
    )
    partition_id = shiftright("_id", ROW_BITS).cast("int")
    row_counts = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (row_counts.get(index, 0) for index in range(max(row_counts, default=0))),
        initial=0,
    )
    offset = get(
        expr(f"array({', '.join(f'{value}L' for value in offsets)})"), partition_id
    )
    return sorted_df.withColumn(name, offset + col("_id") % (1 << ROW_BITS)).drop("_id")
