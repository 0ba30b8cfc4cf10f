"""Helpers for ticker symbols, column names, and the folder and file names of the CSV archive."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    lit,
    nullif,
    regexp_extract,
    struct,
    try_to_timestamp,
    when,
)

from fridaycast.functions.dates import format_compact_date, parse_compact_date

# Archive naming conventions.
TICKER_PATTERN = r"[A-Z0-9.\-]+"
SNAPSHOT_FOLDER_PATTERN = r"(?s)^(.+)_(\d{8})_(\d{8})\z"
LEDGER_PREFIX = "model_predictions"
LEDGER_FILE_PATTERN = (
    rf"^{LEDGER_PREFIX}_\d{{8}}_\d{{6}}_({TICKER_PATTERN})_\d{{8}}_\d{{8}}\.csv\z"
)
FEATURE_PREFIX = "combined_data_until_"
MARKET_DATASET = "market_data"


def quoted(name: str) -> str:
    """Quote a column name with backticks, since forecaster names may contain dots, hyphens or quotes."""
    return f"`{name.replace('`', '``')}`"


def format_run_stamp(run_time: datetime) -> str:
    """Format ``run_time`` as a run identifier that sorts chronologically."""
    return f"{run_time:%Y%m%d_%H%M%S}"


def is_ticker(name: Column) -> Column:
    """Check whether ``name`` is a filename-safe ticker symbol, such as ``BRK-B`` or ``VOD.L``."""
    return name.rlike(rf"^{TICKER_PATTERN}\z")


def regexp_extract_or_null(text: Column | str, pattern: str, group: int = 1) -> Column:
    """Extract a capture group of ``pattern``, returning null if ``text`` does not match."""
    return nullif(regexp_extract(text, pattern, group), lit(""))


def parse_snapshot_folder(folder: Column | str) -> Column:
    """Parse a folder name into ``dataset``, ``start_date`` and ``end_date``, or null if either date is invalid."""
    dataset, start, end = (
        regexp_extract(folder, SNAPSHOT_FOLDER_PATTERN, group) for group in (1, 2, 3)
    )
    start = parse_compact_date(start)
    end = parse_compact_date(end)
    fields = struct(
        dataset.alias("dataset"), start.alias("start_date"), end.alias("end_date")
    )
    return when(start.isNotNull() & end.isNotNull(), fields)


def extract_snapshot_ticker(folder: Column | str) -> Column:
    """Extract the ticker from a snapshot folder name without validating its dates."""
    return regexp_extract_or_null(folder, rf"^({TICKER_PATTERN})_\d{{8}}_\d{{8}}\z")


def extract_ledger_ticker(file_name: Column | str) -> Column:
    """Extract the ticker from a ledger file name, returning null if the name does not match the expected format."""
    return regexp_extract_or_null(file_name, LEDGER_FILE_PATTERN)


def extract_ledger_stamp(file_name: Column | str) -> Column:
    """Extract the run stamp from the start of a ledger file name, returning an empty string if there is none."""
    return regexp_extract(file_name, rf"^{LEDGER_PREFIX}_(\d{{8}}_\d{{6}})", 1)


def parse_run_stamp(stamp: Column | str) -> Column:
    """Parse a run stamp as a UTC timestamp, returning null if it is invalid."""
    return try_to_timestamp(concat(stamp, lit("Z")), lit("yyyyMMdd_HHmmssX"))


def format_date_range_label(*parts: Column, start: Column, end: Column) -> Column:
    """Join ``parts`` and a date range with underscores. The range is omitted if either date is null."""
    return concat_ws(
        "_",
        *parts,
        concat(format_compact_date(start), lit("_"), format_compact_date(end)),
    )
