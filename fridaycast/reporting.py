"""Helpers for logging skipped rows and summarizing errors."""

import logging
import re

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

log = logging.getLogger("fridaycast")

MAX_LOGGED_EXAMPLES = 10


def report(df: DataFrame, message: str) -> None:
    """Log ``message`` as a warning with the row count and a few example rows. Log nothing if ``df`` is empty."""
    examples = df.orderBy(*df.columns).take(MAX_LOGGED_EXAMPLES)
    if examples:
        row_count = len(examples) if len(examples) < MAX_LOGGED_EXAMPLES else df.count()
        examples_text = ", ".join(" ".join(map(str, row)) for row in examples)
        log.warning(
            "%s (%d): %s%s",
            message,
            row_count,
            examples_text,
            ", ..." if row_count > len(examples) else "",
        )


def summarize_error(error: Exception) -> str:
    """Summarize an error. For Spark failures, extract the error condition or Python exception from the stack trace."""
    if isinstance(error, PySparkException | Py4JJavaError):
        causes = re.findall(
            r"^\w+(?:Error|Exception): .*|\[[A-Z][A-Z_.]+\] .*",
            str(error),
            re.MULTILINE,
        )
        return causes[-1] if causes else str(error).strip().partition("\n")[0]
    return f"{type(error).__name__}: {error}"
