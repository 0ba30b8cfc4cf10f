"""Isolate failures in user-defined Spark expressions so that they affect as few forecasts as possible.

An expression that raises on one row fails the whole job, so each user-defined forecaster runs in a separate job.
Failures are isolated in two steps:

1. Division by zero, invalid casts and invalid indices can affect any number of series. The job is retried once with
   ANSI mode disabled, so those operations return null and only the forecasts that depend on them are lost.
2. For any other error, the tickers are split into ranges, and failing ranges are split recursively down to single
   series. The origins are written sorted by ticker, so each attempt reads only its own range.
"""

from collections.abc import Callable
from functools import reduce
from itertools import pairwise

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from fridaycast.operators.ranking import with_row_index
from fridaycast.reporting import summarize_error, log
from fridaycast.session import map_concurrently, new_temp_path

ANSI_ERROR_CLASSES = (
    "DIVIDE_BY_ZERO",
    "REMAINDER_BY_ZERO",
    "CAST_INVALID_INPUT",
    "INVALID_ARRAY_INDEX",
)

N_SPLITS = 4

# Maximum number of jobs per forecaster. Ranges that still fail at this limit are marked as failed, with a warning.
MAX_ATTEMPTS = 200

ComputeFn = Callable[[DataFrame], DataFrame]


class FailureIsolator:
    """Runs forecasters with failure isolation, materializing ``origins`` once for reuse across all of them."""

    def __init__(self, origins: DataFrame):
        self._spark = origins.sparkSession
        self._folder = _write_temp_data(origins)
        self.origins = self._spark.read.schema(origins.schema).parquet(self._folder)

    def run(
        self, name: str, compute_fn: ComputeFn, data_type: str = "double"
    ) -> DataFrame:
        """Return ``ticker``, ``position``, ``forecast`` and ``error`` for every origin flagged as ``wanted``.

        ``compute_fn`` adds a ``forecast`` column of type ``data_type`` to the origins and must process each ticker
        independently. After a non-ANSI retry, all rows carry the original error because Spark does not report which
        row raised it.
        """

        def try_compute(origins: DataFrame) -> DataFrame | Exception:
            try:
                df = (
                    compute_fn(origins)
                    .filter("wanted")
                    .select("ticker", "position", col("forecast").cast(data_type))
                )
                return self._spark.read.schema(df.schema).parquet(_write_temp_data(df))
            except (PySparkException, Py4JJavaError) as error:
                return error

        def to_output(
            origins: DataFrame,
            result: DataFrame | Exception,
            cause: Exception | None = None,
        ) -> DataFrame:
            if isinstance(result, Exception):
                failed_df = origins.filter("wanted").select("ticker", "position")
                result, cause = (
                    failed_df.withColumn("forecast", lit(None).cast(data_type)),
                    result,
                )
            return result.withColumn(
                "error", lit(cause and summarize_error(cause)).cast("string")
            )

        try:
            compute_fn(self.origins).select(col("forecast").cast(data_type))
        except Exception as error:
            log.warning(
                "The forecaster %s could not be set up: %s",
                name,
                summarize_error(error),
            )
            return to_output(self.origins, error)
        if isinstance(first_result := try_compute(self.origins), DataFrame):
            return to_output(self.origins, first_result)

        log.warning(
            "The forecaster %s failed and is being narrowed down: %s",
            name,
            summarize_error(first_result),
        )
        if any(error_class in str(first_result) for error_class in ANSI_ERROR_CLASSES):
            if isinstance(
                retry_result := try_compute(
                    _create_non_ansi_session(self._spark).read.parquet(self._folder)
                ),
                DataFrame,
            ):
                return to_output(self.origins, retry_result, first_result)
        return reduce(
            DataFrame.union,
            (
                to_output(*split)
                for split in self._narrowed(name, try_compute, first_result)
            ),
        )

    def _narrowed(
        self, name: str, try_compute: Callable, error: Exception
    ) -> list[tuple]:
        """Split and retry failing ticker ranges. Return (origins, result or error) pairs covering all origins."""
        tickers = with_row_index(
            self.origins.select("ticker").distinct(), "ticker", name="_number"
        )
        indexed_df = self._spark.read.parquet(
            _write_temp_data(self.origins.join(tickers, "ticker").orderBy("_number"))
        )

        def filter_origins(split: range) -> DataFrame:
            return indexed_df.filter(
                col("_number").between(split.start, split.stop - 1)
            ).drop("_number")

        results, n_attempts = {range(tickers.count()): error}, 0
        while failed := [
            split
            for split, result in results.items()
            if isinstance(result, Exception) and len(split) > 1
        ]:
            splits = [subrange for split in failed for subrange in _split_range(split)]
            if (n_attempts := n_attempts + len(splits)) > MAX_ATTEMPTS:
                log.warning(
                    "The forecaster %s fails too often; giving up on %d series",
                    name,
                    sum(map(len, failed)),
                )
                break
            retry_results = map_concurrently(
                self._spark, lambda split: try_compute(filter_origins(split)), splits
            )
            results = {
                split: results[split] for split in results if split not in failed
            } | dict(zip(splits, retry_results))
        return [(filter_origins(split), result) for split, result in results.items()]


def _split_range(indices: range) -> list[range]:
    boundaries = sorted(
        {indices.start + len(indices) * i // N_SPLITS for i in range(N_SPLITS + 1)}
    )
    return [range(start, stop) for start, stop in pairwise(boundaries)]


def _write_temp_data(df: DataFrame) -> str:
    path = new_temp_path(df.sparkSession, "origins")
    df.write.parquet(path)
    return path


def _create_non_ansi_session(spark: SparkSession) -> SparkSession:
    """Copy the config of ``spark`` to a new session with ANSI mode disabled, so concurrent jobs are unaffected."""
    session = spark.newSession()
    for key, value in (spark.conf.getAll | {"spark.sql.ansi.enabled": "false"}).items():
        if session.conf.isModifiable(key):
            session.conf.set(key, value)
    return session
