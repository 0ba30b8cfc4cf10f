"""Catalog, validate and read the CSV archive as typed DataFrames.

    snapshots/TICKER_START_END/TICKER_data.csv
    snapshots/market_data_START_END/market_data.csv
    predictions/model_predictions_STAMP_TICKER_START_END.csv
    features/combined_data_until_N.csv

Functions that take ``files`` expect a DataFrame with a ``file_path`` column (see :mod:`fridaycast.sources.files`).
Those that take ``root`` list the folder on every call, so they pick up files from any writer, and skip only
files that an export has retired or not yet finished. Recency is determined by name, never by modification time.
"""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    equal_null,
    format_string,
    isnotnull,
    lit,
    nullif,
    size,
    when,
)

from fridaycast.defaults import FORECAST_COLUMNS, MARKET_COLUMNS
from fridaycast.functions.dates import parse_leading_date
from fridaycast.functions.names import (
    FEATURE_PREFIX,
    MARKET_DATASET,
    regexp_extract_or_null,
    is_ticker,
    extract_ledger_ticker,
    quoted,
    parse_snapshot_folder,
    extract_snapshot_ticker,
)
from fridaycast.operators.columns import (
    normalize_legacy_column_names,
    select_first_matching_columns,
)
from fridaycast.operators.latest import latest_per_key
from fridaycast.reporting import report
from fridaycast.session import checkpoint
from fridaycast.sources.csv import (
    LINE_ORDER,
    named_fields,
    read_csv,
    typed_rows,
    with_header,
)
from fridaycast.sources.files import list_files, read_files
from fridaycast.sources.storage import Storage
from fridaycast.sources.stored import forecast_columns
from fridaycast.sources.tables import StoredTable

# Mappings from CSV header to output column name for each file type.
PRICE_FIELDS = {"Date": "week_end", "Weekly_Close": "weekly_close"}
LEDGER_NUMERIC_COLUMNS = (*FORECAST_COLUMNS, "actual")
LEDGER_FIELDS = {"Date": "week_end", "ticker": "ticker"} | {
    name: name for name in LEDGER_NUMERIC_COLUMNS
}
MARKET_FIELDS = {
    "Date": "week_end",
    "SP500_Weekly_Close": "sp500_close",
    "NASDAQ_Weekly_Close": "nasdaq_close",
    "VIX_Weekly_Close": "vix_close",
    "CPI": "cpi",
    "UnemploymentRate": "unemployment_rate",
    "FEDFUNDS": "fedfunds",
    "DFF": "dff",
    "GDP": "gdp",
}
FEATURE_FIELDS = LEDGER_FIELDS | MARKET_FIELDS

SNAPSHOT_PATH_PATTERN = r"^snapshots/([^/]+)/"
LEDGER_PATH_PATTERN = r"^predictions/([^/]*\.csv)\z"
FEATURE_FILE_PATTERN = re.compile(rf"{FEATURE_PREFIX}([0-9]+)\.csv(?:/_SUCCESS)?")


def catalog_snapshots(files: DataFrame) -> DataFrame:
    """Return one row per snapshot folder with its parsed name; ``is_latest`` flags each dataset's latest."""
    folders = _parse_snapshot_folders(files)
    latest = _select_latest_snapshots(folders).select(
        "dataset", col("folder").alias("newest")
    )
    dataset = col("dataset")
    kind = (
        when(dataset == MARKET_DATASET, "market")
        .when(is_ticker(dataset), "ticker")
        .otherwise("other")
    )
    return folders.join(latest, "dataset", "left").select(
        "folder",
        kind.alias("kind"),
        "dataset",
        "start_date",
        "end_date",
        "n_files",
        equal_null("folder", "newest").alias("is_latest"),
    )


def discover_tickers(files: DataFrame) -> DataFrame:
    """Find tickers from snapshot and ledger paths alone, and report ledger file names without a ticker."""
    parts = {
        "folder": regexp_extract_or_null("file_path", SNAPSHOT_PATH_PATTERN),
        "ledger": regexp_extract_or_null("file_path", LEDGER_PATH_PATTERN),
    }
    ticker = coalesce(
        extract_snapshot_ticker("folder"), extract_ledger_ticker("ledger")
    )
    parsed = files.withColumns(parts).withColumn("ticker", ticker)
    report(
        parsed.filter("ledger IS NOT NULL AND ticker IS NULL").select("ledger"),
        "Ledger names without a ticker",
    )

    ticker_sources = (
        parsed.filter("ticker IS NOT NULL")
        .select("ticker", "folder", "ledger")
        .distinct()
    )
    return ticker_sources.groupBy("ticker").agg(
        count("folder").alias("n_snapshots"),
        count("ledger").alias("n_ledgers"),
        concat(lit("predictions/"), F.max("ledger")).alias("latest_ledger"),
        (count("ledger") == 0).alias("needs_first_build"),
    )


def validate_files(files: DataFrame) -> DataFrame:
    """Check the ``body`` of every price, market and ledger file for required columns and parseable dates."""
    path = col("file_path")
    kind = (
        when(path.startswith("predictions/"), "ledger")
        .when(path.endswith(f"/{MARKET_DATASET}.csv"), "market")
        .otherwise("prices")
    )
    required = array(
        lit("Date"),
        when(kind == "prices", "Weekly_Close").when(kind == "ledger", "actual"),
    )
    missing = concat_ws(",", array_except(required, "header"))

    csv_files = files.filter(
        path.rlike(r"(?s)^(snapshots|predictions)/.*\.csv\z")
    ).select("file_path", "body")
    annotated = with_header(csv_files).withColumns(
        {"kind": kind, "missing_columns": missing}
    )
    lines = named_fields(annotated, {"Date": "date_text"}, keep_empty_files=True)
    counts = lines.groupBy("file_path", "kind", "missing_columns").agg(
        count("line_no").alias("n_rows"),
        (count("line_no") - count(parse_leading_date("date_text"))).alias(
            "n_bad_dates"
        ),
    )
    return counts.withColumn("is_valid", col("missing_columns") == "")


def hidden_files_table(spark: SparkSession, folder: str) -> StoredTable:
    """Return the table that tracks the ``file_path`` of retired or in-progress export files under ``folder``."""
    return StoredTable(spark, f"{folder}/_hidden")


def exclude_hidden_files(files: DataFrame, folder: str, prefix: str = "") -> DataFrame:
    """Filter out hidden ``files``. Each ``file_path`` is ``prefix`` followed by a path relative to ``folder``.

    An export marks its files as hidden before writing them, so list the files before calling this function.
    """
    if not (table := hidden_files_table(files.sparkSession, folder)).exists():
        return files
    hidden = table.read().select(concat(lit(prefix), "file_path").alias("file_path"))
    return files.join(hidden, "file_path", "left_anti")


def list_snapshot_files(spark: SparkSession, root: str, prefix: str = "") -> DataFrame:
    """List the ``file_path`` of each file in the snapshot folders whose names start with ``prefix``."""
    return exclude_hidden_files(list_files(spark, root, "snapshots", prefix), root)


def list_ledger_files(spark: SparkSession, root: str) -> DataFrame:
    """List the ``file_path`` of each ledger file, with ``named_ticker`` parsed from the file name."""
    all_files = list_files(spark, root, "predictions", names="*.csv").filter(
        col("file_path").rlike(LEDGER_PATH_PATTERN)
    )
    files = exclude_hidden_files(all_files, f"{root}/predictions", "predictions/")
    return files.withColumn(
        "named_ticker",
        extract_ledger_ticker(regexp_extract_or_null("file_path", LEDGER_PATH_PATTERN)),
    )


def select_latest_snapshot_files(files: DataFrame) -> DataFrame:
    """Return the latest snapshot's date range and expected file path for each ticker or market ``dataset``."""
    dataset = col("dataset")
    latest = _select_latest_snapshots(_parse_snapshot_folders(files))
    stem = when(dataset == MARKET_DATASET, dataset).when(
        is_ticker(dataset), concat(dataset, lit("_data"))
    )
    file_path = format_string("snapshots/%s/%s.csv", "folder", stem).alias("file_path")
    return latest.filter(isnotnull(stem)).select(
        "dataset", "start_date", "end_date", file_path
    )


def parse_price_snapshots(snapshots: DataFrame) -> DataFrame:
    """Parse weekly prices from the ``body`` of ``snapshots``, keeping the last line per ticker and date.

    Tickers whose file is missing or lacks a required column are reported.
    """
    files = with_header(checkpoint(snapshots.withColumnRenamed("dataset", "ticker")))
    is_valid = size(array_except(lit(list(PRICE_FIELDS)), "header")) == 0
    report(
        files.filter(~is_valid).select("ticker"),
        "Snapshots that are absent or lack required columns",
    )

    lines = typed_rows(
        named_fields(files.filter(is_valid), PRICE_FIELDS), ["weekly_close"]
    )
    weekly_prices = latest_per_key(lines, ["ticker", "week_end"], ["line_no"])
    return weekly_prices.select(
        "ticker", "week_end", "weekly_close", "start_date", "end_date", "file_path"
    )


def read_market_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a weekly market file, normalizing legacy headers and keeping the last line per date."""
    raw_df = normalize_legacy_column_names(read_csv(spark, path))
    lines = select_first_matching_columns(raw_df, [*MARKET_FIELDS, LINE_ORDER]).toDF(
        *MARKET_FIELDS.values(), LINE_ORDER
    )
    return latest_per_key(
        typed_rows(lines, MARKET_COLUMNS), ["week_end"], [LINE_ORDER]
    ).drop(LINE_ORDER)


def parse_ledger_lines(files: DataFrame) -> DataFrame:
    """Parse the dated lines of loaded ledger files, matching the three standard forecast columns by name.

    A missing ticker falls back to the file name. See :mod:`fridaycast.sources.mixed_ledgers` for arbitrary forecasts.
    """
    lines = typed_rows(named_fields(files, LEDGER_FIELDS), LEDGER_NUMERIC_COLUMNS)
    ticker = coalesce(nullif("ticker", lit("")), "named_ticker")
    return lines.select(
        "file_path",
        "line_no",
        ticker.alias("ticker"),
        "week_end",
        *LEDGER_NUMERIC_COLUMNS,
    )


def read_price_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Read each ticker's latest snapshot into one DataFrame. Older snapshots are never read, even as a fallback."""
    latest = select_latest_snapshot_files(list_snapshot_files(spark, root))
    return parse_price_snapshots(
        read_files(latest.filter(col("dataset") != MARKET_DATASET), root)
    )


def read_market_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Read the latest market snapshot."""
    files = list_snapshot_files(spark, root, prefix=f"{MARKET_DATASET}_")
    latest = (
        select_latest_snapshot_files(files)
        .filter(col("dataset") == MARKET_DATASET)
        .first()
    )
    if latest is None:
        raise FileNotFoundError(f"There is no market snapshot under {root}/snapshots")
    return read_market_file(spark, f"{root}/{latest.file_path}")


def open_ledger_files(spark: SparkSession, root: str) -> DataFrame:
    """Load the ledger files with their ``header`` and ``lines``."""
    if (files := list_ledger_files(spark, root)).isEmpty():
        raise FileNotFoundError(f"There is no ledger file under {root}/predictions")
    return with_header(read_files(files, root))


def read_ledger_files(spark: SparkSession, root: str) -> DataFrame:
    """Read the dated lines of all ledger files."""
    return parse_ledger_lines(open_ledger_files(spark, root))


def read_latest_features(spark: SparkSession, root: str) -> DataFrame:
    """Read the highest-numbered feature file, which may also be a committed folder of part files.

    Includes every ``NAME_pred`` column, and ``entry_id`` if the file has it.
    """
    storage = Storage(spark)
    folder = f"{root}/features"
    paths = [
        path
        for suffix in ("", "/_SUCCESS")
        for path in storage.matches(folder, f"*.csv{suffix}", only_files=True)
    ]
    labels = [match[1] for match in map(FEATURE_FILE_PATTERN.fullmatch, paths) if match]
    if not labels:
        raise FileNotFoundError(f"There is no feature file under {folder}")
    label = max(labels, key=lambda digits: (int(digits), digits))
    raw_df = read_csv(spark, f"{folder}/{FEATURE_PREFIX}{label}.csv")

    # Spark column names are case-insensitive. If headers differ only by case, prefer the one closest to lowercase.
    forecasts = {
        name.lower(): name
        for name in [*forecast_columns(raw_df), *sorted(forecast_columns(raw_df))]
    }
    fields = FEATURE_FIELDS | {name: name for name in ("entry_id", *forecasts.values())}
    numeric_columns = [*forecasts.values(), "actual", *MARKET_COLUMNS]
    return typed_rows(
        select_first_matching_columns(raw_df, fields).toDF(*fields.values()),
        numeric_columns,
    ).select(
        lit(label).alias("until_label"),
        nullif("ticker", lit("")).alias("ticker"),
        "week_end",
        *map(quoted, numeric_columns),
        col("entry_id").try_cast("long").alias("entry_id"),
    )


def _parse_snapshot_folders(files: DataFrame) -> DataFrame:
    folders = files.select(
        regexp_extract_or_null("file_path", SNAPSHOT_PATH_PATTERN).alias("folder")
    ).filter("folder IS NOT NULL")
    file_counts = folders.groupBy("folder").agg(count("*").alias("n_files"))
    return file_counts.withColumn("fields", parse_snapshot_folder("folder")).select(
        "folder", "fields.*", "n_files"
    )


def _select_latest_snapshots(folders: DataFrame) -> DataFrame:
    return latest_per_key(
        folders.filter("dataset IS NOT NULL"), ["dataset"], ["end_date", "folder"]
    )
