"""The landed input tables and their declared schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fridaycast.defaults import FORECAST_COLUMNS, MARKET_COLUMNS
from fridaycast.operators.columns import require_columns


def _double_columns_ddl(*names: str) -> str:
    return ", ".join(f"{name} double" for name in names)


_PRICES_DDL = f"{_double_columns_ddl('open_price', 'high_price', 'low_price', 'close_price')}, volume bigint"
_OBSERVATIONS_DDL = "obs_id bigint, series_id string, obs_date date, obs_value double"

SCHEMAS = {
    "price_bars": f"bar_id bigint, ticker string, bar_ts timestamp, tz_name string, {_PRICES_DDL}, landed_at timestamp",
    "index_bars": f"index_bar_id bigint, symbol string, bar_date date, prices struct<{_PRICES_DDL}>",
    "macro_observations": _OBSERVATIONS_DDL,
    "economic_panel": _OBSERVATIONS_DDL,
    "weekly_store": "ticker string, week_end date, weekly_close double",
    "market_store": f"week_end date, {_double_columns_ddl(*MARKET_COLUMNS)}",
    "forecast_ledger": (
        f"entry_id bigint, ticker string, week_end date, {_double_columns_ddl(*FORECAST_COLUMNS, 'actual')}, run_ts timestamp"
    ),
    "order_cache": "ticker string, arima_order array<int>, seasonal_order array<int>",
    "archive_files": "file_path string, body string, modified_at timestamp",
    "dividend_events": "dividend_id bigint, ticker string, ex_ts timestamp, tz_name string, dividend double",
    "analyst_grades": (
        "grade_id bigint, ticker string, grade_date string, firm string, "
        "to_grade string, from_grade string, grade_action string"
    ),
    "company_fetches": "fetch_id bigint, ticker string, fetched_at timestamp, news_json string, info_json string",
}


def landed_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"


def read_landed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table ``name`` from ``folder`` with its declared schema.

    An explicit schema would silently fill missing columns with nulls, so required columns are validated first.
    """
    schema = StructType.fromDDL(SCHEMAS[name])
    path = landed_path(folder, name)
    require_columns(spark.read.parquet(path), schema.names, name)
    return spark.read.schema(schema).parquet(path)
