"""Fixed run dates and workspace setup shared by the queries."""

from datetime import UTC, date, datetime

from pyspark.sql import SparkSession

from fridaycast.functions.dates import friday_before
from fridaycast.plans.workspace import Workspace
from fridaycast.session import new_temp_path

RUN_TIME = datetime(2025, 9, 17, 9, tzinfo=UTC)
RUN_DATE = RUN_TIME.date()
LAST_FRIDAY = friday_before(RUN_DATE)

# Cutoff date for queries that hold out recent data.
YEAR_START = date(RUN_DATE.year, 1, 1)


def create_temp_workspace(spark: SparkSession) -> Workspace:
    return Workspace(spark, new_temp_path(spark, "workspace"))
