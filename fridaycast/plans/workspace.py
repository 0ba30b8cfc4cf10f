"""The workspace directory where jobs store their tables."""

from pyspark.sql import SparkSession

from fridaycast.sources.monthly import MonthlyFeed
from fridaycast.sources.tables import LedgerTable, StoredTable


class Workspace:
    """The persisted state of the forecasting pipeline, under one ``root`` in shared storage.

    ``prices``, ``market`` and ``ledger`` are loaded incrementally, and ``orders`` caches the SARIMA order search.
    ``features``, ``leaderboard`` and ``forecasts`` are rebuilt from them each week. ``bars`` holds the feed if it
    has been ingested.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.bars = MonthlyFeed(spark, f"{root}/bars", "ticker", "bar_date")
        self.prices = self.table("weekly_prices")
        self.market = self.table("market")
        self.orders = self.table("sarima_orders")
        self.ledger = LedgerTable(spark, f"{root}/ledger")
        self.features = self.table("features")
        self.leaderboard = self.table("leaderboard")
        self.forecasts = self.table("forecasts")

    def table(self, name: str) -> StoredTable:
        return StoredTable(self.spark, f"{self.root}/{name}")
