"""A feed partitioned by month, so a refresh scans only the months with new data for the series being refreshed.

A global lower bound on the date is not enough: one series that stopped updating years ago would hold it back forever.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    explode,
    sort_array,
    trunc,
)

from fridaycast.operators.incremental import rows_after_mark
from fridaycast.sources.tables import StoredTable


class MonthlyFeed:
    """A table at ``path`` of series identified by ``key``, partitioned by batch and by the ``month`` of column ``day``.

    The table's state has one row per series, with ``last_days`` holding the latest date in each month that has data.
    """

    def __init__(self, spark: SparkSession, path: str, key: str, day: str):
        self.table = StoredTable(spark, path, partition_by=["month"])
        self._key, self._day = key, day

    def file(self, batch: DataFrame) -> None:
        """Append the rows of ``batch`` that have a series key and a date, including late-arriving rows."""
        df = batch.dropna(subset=[self._key, self._day]).withColumn(
            "month", trunc(self._day, "month")
        )
        previous_state = (
            self.table.read_with_state()[1] if self.table.exists() else None
        )

        def compute_state(appended: DataFrame) -> DataFrame:
            dates = appended.select(self._key, self._day)
            if previous_state is not None:
                dates = dates.union(
                    previous_state.select(self._key, explode("last_days"))
                )
            monthly = dates.groupBy(self._key, trunc(self._day, "month")).agg(
                F.max(self._day).alias("last_day")
            )
            return monthly.groupBy(self._key).agg(
                sort_array(collect_list("last_day")).alias("last_days")
            )

        # Batches are skewed towards one month, so rebalance to split that partition across tasks by size.
        self.table.append(
            df.hint("rebalance", "month"), compute_state, unless_empty=True
        )

    def after_marks(
        self, watermarks: DataFrame, through: date, salt_column: str
    ) -> DataFrame:
        """Return rows after their series' watermark (``mark``), up to ``through``, joined with ``watermarks``.

        The months to scan are few enough to broadcast, and dynamic partition pruning skips all others.
        """
        df, state = self.table.read_with_state()
        last_days = watermarks.join(state, self._key).select(
            "mark", explode("last_days").alias("last_day")
        )
        months = (
            last_days.filter("last_day > mark")
            .select(trunc("last_day", "month").alias("month"))
            .distinct()
        )
        pruned = df.filter(col(self._day) <= through).join(
            broadcast(months), "month", "left_semi"
        )
        return rows_after_mark(
            pruned.drop("month"), watermarks, self._key, self._day, salt_column
        )
