"""Helpers for the weekly calendar and exchange local time. All are independent of the session time zone."""

from datetime import date, timedelta
from functools import cache

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    date_sub,
    expr,
    floor,
    next_day,
    regexp_extract,
    regexp_replace,
    substring,
    timestamp_seconds,
    translate,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
)

FRIDAY = 4
SECONDS_PER_DAY = 86_400

# Time zones of the major exchanges. Other IANA zones are supported but slower to convert.
COMMON_ZONES = (
    "America/New_York",
    "America/Toronto",
    "Asia/Hong_Kong",
    "Asia/Kolkata",
    "Asia/Shanghai",
    "Asia/Tokyo",
    "Australia/Sydney",
    "Europe/Berlin",
    "Europe/London",
    "Europe/Paris",
)

ISO_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
ZONE_SUFFIX_PATTERN = r"(?:Z|[+-]\d\d:\d\d)"


def friday_before(day: date) -> date:
    """Return the Friday that ends the last complete week for a run on ``day``."""
    return day - timedelta(days=(day.weekday() - FRIDAY - 1) % 7 + 1)


def friday_after(day: date) -> date:
    """Return the Friday to forecast for a run on ``day``."""
    return day + timedelta(days=(FRIDAY - day.weekday() - 1) % 7 + 1)


def week_ending(day: Column | str, anchor: str = "Fri") -> Column:
    """Return the week-ending date: the first ``anchor`` weekday on or after ``day``."""
    return next_day(date_sub(day, 1), anchor)


def last_trading_friday(day: Column | str) -> Column:
    """Return the last Friday strictly before ``day``. Does not account for holidays."""
    return next_day(date_sub(day, 8), "Fri")


def next_friday(day: Column | str) -> Column:
    """Return the first Friday strictly after ``day``."""
    return next_day(day, "Fri")


def format_compact_date(day: Column) -> Column:
    """Format ``day`` as yyyyMMdd."""
    return translate(day.cast("string"), "-", "")


def parse_compact_date(text: Column) -> Column:
    """Parse a yyyyMMdd date, returning null if it is invalid."""
    return parse_leading_date(
        regexp_replace(text, r"^(\d{4})(\d\d)(\d\d)\z", "$1-$2-$3")
    )


def parse_leading_date(text: Column | str) -> Column:
    """Parse the yyyy-MM-dd prefix of ``text``, returning null if it is invalid. Any time of day is ignored."""
    return regexp_extract(text, f"^{ISO_DATE_PATTERN}", 0).try_cast("date")


def parse_timestamp_ntz(text: Column) -> Column:
    """Parse a date or datetime as ``timestamp_ntz``. Any time zone suffix is dropped without conversion."""
    is_valid_format = text.rlike(
        rf"^{ISO_DATE_PATTERN}(?:[ T]{TIME_PATTERN}{ZONE_SUFFIX_PATTERN}?)?\z"
    )
    return when(is_valid_format, substring(text, 1, 19).try_cast("timestamp_ntz"))


def utc_date(timestamp: Column | str) -> Column:
    """Return the date of ``timestamp`` in UTC."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_midnight(day: Column) -> Column:
    """Return the timestamp for the start of ``day`` in UTC."""
    return timestamp_seconds(unix_date(day).cast("long") * SECONDS_PER_DAY)


def local_date(ts_col: str, tz_col: str) -> Column:
    """Return the date of ``ts_col`` in the time zone given by ``tz_col``, falling back to UTC for non-IANA names."""
    return utc_date(_apply_zone_offset(ts_col, tz_col))


def to_local_timestamp(ts_col: str, tz_col: str) -> Column:
    """Convert ``ts_col`` to a local ``timestamp_ntz`` in the time zone given by ``tz_col``."""
    micros = unix_micros(_apply_zone_offset(ts_col, tz_col))
    return (
        expr("TIMESTAMP_NTZ '1970-01-01'") + expr("INTERVAL '0.000001' SECOND") * micros
    )


def _apply_zone_offset(ts_col: str, tz_col: str) -> Column:
    """Shift ``ts_col`` by its time zone's UTC offset. Spark converts much faster when the zone is a literal."""
    common_cases = [
        f"WHEN `{tz_col}` = '{name}' THEN from_utc_timestamp(`{ts_col}`, '{name}')"
        for name in COMMON_ZONES
    ]
    fallback_case = f"WHEN `{tz_col}` IN {_iana_zones()} THEN from_utc_timestamp(`{ts_col}`, `{tz_col}`)"
    return expr(f"CASE {' '.join(common_cases)} {fallback_case} ELSE `{ts_col}` END")


@cache
def _iana_zones() -> tuple[str, ...]:
    """Return the IANA time zones Spark supports. They come from the JVM, whose rules may differ from Python's."""
    zone_id = SparkContext.getOrCreate()._jvm.java.time.ZoneId
    available_zones = zone_id.getAvailableZoneIds().toString().strip("[]").split(", ")
    fixed_offsets = ["EST", "HST", "MST"]
    return tuple(
        sorted(
            {
                name
                for name in available_zones + fixed_offsets
                if not name.startswith("SystemV/")
            }
        )
    )
