"""A Spark data source that calls a user-supplied function to fetch each series from its own start date."""

from collections.abc import Callable, Iterator, Sequence
from datetime import date
from typing import Any
from urllib.parse import unquote
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from fridaycast.reporting import summarize_error
from fridaycast.session import new_temp_path, get_target_parallelism
from fridaycast.sources.files import open_filesystem

# Takes a series, an inclusive start date and an exclusive end date. Returns an Arrow table or pandas DataFrame.
Fetch = Callable[[str, date, date], Any]

FETCH_STATUS_TYPE = pa.struct(
    {
        "series": pa.string(),
        "asked_from": pa.date32(),
        "n_fetched": pa.int64(),
        "error": pa.string(),
    }
)
SERIES_PER_TASK = 200


def fetch_series(
    requests: DataFrame,
    fetch: Fetch,
    schema: str,
    end: date,
    series_per_task: int = SERIES_PER_TASK,
) -> DataFrame:
    """Call ``fetch`` for each ``series`` and ``start`` in ``requests`` and return the results cast to ``schema``.

    Each request also produces a status row with only ``receipt`` populated. If the call raises or its response does
    not match the schema, the status row records the ``error`` and no data rows are returned. Every evaluation of the
    result and every task retry fetches again, so the result should be materialised.

    The requests are written to shared storage in batches, and each batch is one input partition.
    """
    spark = requests.sparkSession
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    folder = new_temp_path(spark, "requests")
    batches = requests.select("series", "start")
    batches.repartition(get_target_parallelism(spark), "series").write.option(
        "maxRecordsPerFile", series_per_task
    ).parquet(folder)
    files = spark.read.schema(batches.schema).parquet(folder).inputFiles()
    reader = _FetchReader(
        folder,
        [unquote(uri.rpartition("/")[2]) for uri in files],
        fetch,
        arrow_schema,
        end,
    )
    source_name = f"fetch_{uuid4().hex}"

    class FetchSource(DataSource):
        @classmethod
        def name(cls) -> str:
            return source_name

        def schema(self) -> StructType:
            return from_arrow_schema(
                arrow_schema.append(pa.field("receipt", FETCH_STATUS_TYPE))
            )

        def reader(self, schema: StructType) -> DataSourceReader:
            return reader

    spark.dataSource.register(FetchSource)
    return spark.read.format(source_name).load()


class _FetchReader(DataSourceReader):
    def __init__(
        self,
        folder: str,
        batch_files: Sequence[str],
        fetch: Fetch,
        schema: pa.Schema,
        end: date,
    ):
        self._folder = folder
        self._batches = batch_files
        self._fetch = fetch
        self._schema = schema
        self._end = end

    def partitions(self) -> list[InputPartition]:
        return list(map(InputPartition, self._batches))

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        with open_filesystem(self._folder).open_input_file(partition.value) as file:
            requests = pq.ParquetFile(file).read().to_pylist()
        statuses = []
        for request in requests:
            response, error = self._answer(**request)
            statuses.append((request["series"], request["start"], len(response), error))
            yield from response.append_column(
                "receipt", pa.nulls(len(response), FETCH_STATUS_TYPE)
            ).to_batches()
        null_batch = pa.record_batch(
            [pa.nulls(len(statuses), dtype) for dtype in self._schema.types],
            self._schema,
        )
        yield null_batch.append_column("receipt", pa.array(statuses, FETCH_STATUS_TYPE))

    def _answer(self, series: str, start: date) -> tuple[pa.Table, str | None]:
        try:
            response = pa.table(self._fetch(series, start, self._end))
            if len(response):
                return response.select(self._schema.names).cast(self._schema), None
            return self._schema.empty_table(), None
        except Exception as error:
            return self._schema.empty_table(), summarize_error(error)
