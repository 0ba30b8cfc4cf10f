"""Numeric helpers. Missing values are always null, so NaN and infinity are converted to null on ingestion."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    floor,
    get,
    lit,
    nullif,
    regexp_extract,
    shiftright,
    try_divide,
    when,
)

DECIMAL_PATTERN = r"^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *\z"


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < math.inf, value)


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number, returning null otherwise. A plain cast would accept ``1d`` or hex."""
    number = regexp_extract(text, DECIMAL_PATTERN, 0).try_cast("double")
    return nullif(nullif(number, lit(math.inf)), lit(-math.inf))


def sql_double(value: float) -> str:
    """Format ``value`` as a SQL double literal without losing precision."""
    return f"double('{float(value)!r}')"


def sorted_median(values: Column) -> Column:
    """Return the median of an ascending array, or null if it is empty. Averages the middle two for even lengths."""
    size = F.size(values)
    return (get(values, shiftright(size - 1, 1)) + get(values, shiftright(size, 1))) / 2


def sorted_quantile(values: Column, quantile: float) -> Column:
    """Return the linearly interpolated quantile of an ascending array, or null if it is empty."""
    position = (F.size(values) - 1) * float(quantile)
    lower, upper = (
        get(values, round_fn(position).cast("int")) for round_fn in (floor, ceil)
    )
    return lower + (position - floor(position)) * (upper - lower)


def array_mean(values: Column) -> Column:
    """Return the mean of an array, or null if it is empty."""
    return try_divide(
        aggregate(values, lit(0.0), lambda acc, x: acc + x), F.size(values)
    )
